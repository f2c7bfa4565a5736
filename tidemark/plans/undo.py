"""Take loads back: tables without their runs, and watermarks from before them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vocabulary import SETTLED, UNDONE, has_status, is_export_stage
from ..sinks import snapshots
from ..sinks.ledger import LedgerStore
from . import catalog

UNDO = "Undo"


def watermarks_before(store: LedgerStore, sources: dict[str, DataFrame], cursors: dict[str, tuple[str, str]], first_run: int,
                      db_name: str) -> DataFrame:
    """Per marked table, its watermark and the one from which ``first_run`` and all later runs started: the
    smallest readable start among their batches, as it was stored. Without any, the watermark stays."""
    markers = store.current("table_marker").where(F.col("db_name") == db_name)
    batches = store.current("process_statistics").where(is_export_stage("stage") & (F.col("process_id") >= first_run))
    parts = []
    for table, source in sources.items():
        start = F.col("starting_value").try_cast(source.schema[cursors[table][0]].dataType)
        earliest = batches.where((F.col("source_table") == table) & start.isNotNull()) \
            .agg(F.min(F.struct(start.alias("value"), F.col("starting_value").alias("text"))).alias("first"))
        parts.append(earliest.select(F.lit(table).alias("source_table"), F.col("first.text").alias("earliest")))
    return markers.select("source_table", F.col("column_end").alias("watermark_before")) \
        .join(reduce(DataFrame.unionByName, parts), "source_table") \
        .select("source_table", "watermark_before", F.coalesce("earliest", "watermark_before").alias("watermark_after"))


def undo_runs(store: LedgerStore, lakes: dict[str, tuple[str, str]], watermarks: DataFrame, first_run: int, db_name: str) -> None:
    """Undo ``first_run`` and all later runs. ``lakes`` gives each table's name and folder: the runs leave both in one step, and
    no file is copied or removed. Then the watermarks are reset as new marker versions, and the undone runs and what they
    left open are recorded as undone, so that no resume, rerun or conversion takes them up. Undoing the same runs again
    changes nothing."""
    spark = store.spark
    for name, path in lakes.values():
        if snapshots.newest(spark, path) is not None:
            snapshots.remove_runs(spark, path, first_run)
            catalog.publish(spark, name, path)
    markers = store.current("table_marker").where(F.col("db_name") == db_name).join(watermarks, "source_table") \
        .where(~F.col("column_end").eqNullSafe(F.col("watermark_after"))).withColumn("column_end", F.col("watermark_after"))
    changed = {"table_marker": markers}
    for table in ("process_statistics", "file_status"):
        changed[table] = store.current(table).where((F.col("process_id") >= first_run) & ~has_status("status", *SETTLED))
    changed["process_status"] = store.current("process_status").where((F.col("id") >= first_run) & ~has_status("status", UNDONE))
    for table, rows in changed.items():
        if not rows.isEmpty():
            rows = rows if table == "table_marker" else rows.withColumn("status", F.lit(UNDONE))
            store.append(table, rows.withColumn("updated_by", F.lit(UNDO)))
