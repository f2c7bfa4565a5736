"""Operations on the four ledger tables, each a ``(current, changes) -> new state`` DataFrame step.

Parquet tables take no ``UPDATE`` or ``MERGE``: a changed ledger row is appended again with a
higher version, and ``operators.current.latest`` reads the newest version per key. The functions
here compute those changed rows; ``sinks.ledger.LedgerStore`` appends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vocabulary import (COMPLETED, FAILED, PENDING, SETTLED, has_status, is_export_stage, is_stage,
                                    status_key)


def export_batches(stats_current: DataFrame) -> DataFrame:
    """Statistics rows of export batches (driver or worker stage), not conversions."""
    return stats_current.where(is_export_stage("stage"))


def unfinished(df: DataFrame) -> DataFrame:
    """Rows with work left: neither completed nor undone."""
    return df.where(~has_status("status", *SETTLED) | F.col("status").isNull())


def run_status(runs: DataFrame, stats_current: DataFrame, run_id: str = "id") -> DataFrame:
    """Status of every run from its current export batches.

    ``failed`` if any batch failed, else ``pending`` if any is unfinished, else ``completed``;
    a run with no batches is completed. Counts come from one partial aggregate per run.
    """
    per_run = export_batches(stats_current).groupBy("process_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(has_status("status", FAILED), 1)).alias("failed_batches"),
        F.count(F.when(~status_key("status").isin(FAILED, *SETTLED) | F.col("status").isNull(), 1)).alias("open_batches"),
    )
    ids = runs.select(F.col(run_id).alias("process_id")).distinct()
    joined = ids.join(per_run, "process_id", "left").select(
        "process_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("batches", "failed_batches", "open_batches")])
    status = (F.when(F.col("failed_batches") > 0, F.lit(FAILED))
              .when(F.col("open_batches") > 0, F.lit(PENDING)).otherwise(F.lit(COMPLETED)))
    return joined.withColumn("status", status)


def apply_by_key(current_rows: DataFrame, outcomes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every current row, with ``columns`` replaced by the outcome's values where the key matches.

    A matched row takes the outcome value even when it is NULL or empty (so a retry can clear an
    error); unmatched rows keep theirs. Adds ``_changed`` for the rows an outcome touched.
    """
    new = outcomes.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_new_{c}") for c in columns],
                          F.lit(True).alias("_changed"))
    joined = current_rows.join(new, current_rows[key] == new["_k"], "left")
    matched = F.col("_changed").isNotNull()
    cols = [F.when(matched, F.col(f"_new_{c}")).otherwise(current_rows[c]).alias(c) if c in columns
            else current_rows[c] for c in current_rows.columns]
    return joined.select(*cols, F.coalesce(F.col("_changed"), F.lit(False)).alias("_changed"))


def transition_files(files_current: DataFrame, batch_ids: DataFrame, from_stage: str, to_stage: str,
                     status: str, updated_by: str) -> DataFrame:
    """Move the files of the given batch ids that sit at ``from_stage`` to ``to_stage`` with a new
    status; files at other stages or of other batch ids keep their values. Adds ``_changed``."""
    ids = batch_ids.select(F.col("batch_id").alias("_b")).distinct().withColumn("_hit", F.lit(True))
    joined = files_current.join(ids, files_current["batch_id"] == ids["_b"], "left")
    move = F.col("_hit").isNotNull() & is_stage("stage", from_stage)
    changes = {"stage": F.lit(to_stage), "status": F.lit(status), "updated_by": F.lit(updated_by)}
    cols = [F.when(move, changes[c]).otherwise(files_current[c]).alias(c) if c in changes else files_current[c]
            for c in files_current.columns]
    return joined.select(*cols, move.alias("_changed"))


def upsert_markers(markers_current: DataFrame, changes: DataFrame,
                   replace: tuple[str, ...] = ("column_start", "column_end", "data_size")) -> DataFrame:
    """Markers after applying new watermarks by ``(db_name, source_table)``.

    A new table takes its change whole; an existing one takes only the ``replace`` columns and
    keeps every other value (its first run id and job count among them); untouched markers stay.
    Adds ``_changed``.
    """
    keys = ["db_name", "source_table"]
    cols = [c for c in markers_current.columns]
    ch = changes.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in cols if c not in keys],
                        F.lit(True).alias("_in_change"))
    cur = markers_current.withColumn("_in_current", F.lit(True))
    j = cur.join(ch, keys, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in replace:
            out.append(F.when(F.col("_in_change").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_in_current").isNotNull(), F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c))
    return j.select(*out, F.col("_in_change").isNotNull().alias("_changed"))


def pending_work_list(files_current: DataFrame, markers_current: DataFrame, stage: str) -> DataFrame:
    """Per table batch id that has a marker, its staged prefixes waiting at ``stage`` as one sorted,
    distinct list. Markers without pending files and files without a marker give no row."""
    pending = files_current.where(is_stage("stage", stage) & has_status("status", PENDING))
    with_marker = pending.join(markers_current.select("batch_id").distinct(), "batch_id", "left_semi")
    return with_marker.groupBy("batch_id", "source_table").agg(
        F.sort_array(F.collect_set("file_path")).alias("file_paths")
    ).withColumn("file_count", F.size("file_paths").cast("bigint"))
