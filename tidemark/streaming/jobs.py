"""Streaming jobs of the loader.

* ``hourly_volume``   edits per hour of their own timestamp, accepting rows up to a lateness bound.
* ``run_status``      each run's derived status, kept current as ledger rows stream in.
* ``convert_staged``  each newly arrived staged file converted into the lake exactly once.
* ``first_occurrences`` the first occurrence of every source key across all staged files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dialect
from ..functions.cursor import ntz_as_utc_instant
from ..functions.vocabulary import COMPLETED, FAILED, PENDING, SETTLED, is_export_stage, status_key
from ..plans import catalog
from ..sinks import lake as lake_sink
from ..sinks import snapshots
from .common import arriving_files, latest_per_key, publish_batch, published, run_until_done


def hourly_volume(spark: SparkSession, folder: str, name_glob: str | None, schema: T.StructType, out: str,
                  checkpoint: str, ts: str = "rev_ts", key: str = "page_id", size: str = "byte_len",
                  lateness: str = "21 days", files_per_trigger: int | None = None) -> DataFrame:
    """Revisions, bytes and distinct pages per hour of the rows' own timestamp.

    The stream keeps one state row per (hour, page), evicted once the watermark (largest timestamp
    seen minus ``lateness``) passes the hour; rows later than that are dropped by Spark. Each
    micro-batch publishes its updated (hour, page) rows; the final table rolls them up per hour,
    so the distinct page count is exact without holding a set of pages per hour.
    """
    rows = arriving_files(spark, folder, schema, name_glob, files_per_trigger).where(F.col(ts).isNotNull())
    timed = rows.withColumn("_event", ntz_as_utc_instant(ts)).withColumn("_hour", F.date_trunc("hour", F.col(ts)))
    per_page = (timed.withWatermark("_event", lateness)
                .groupBy(F.window("_event", "1 hour"), "_hour", key)
                .agg(F.count(F.lit(1)).alias("revisions"), F.sum(size).alias("bytes"))
                .select(F.col("_hour").alias("window_start"), key, "revisions", "bytes"))
    run_until_done(per_page, checkpoint, publish_batch(out), "update")
    state_schema = T.StructType([T.StructField("window_start", T.TimestampNTZType()), T.StructField(key, T.LongType()),
                                 T.StructField("revisions", T.LongType()), T.StructField("bytes", T.LongType())])
    current = latest_per_key(published(spark, out, state_schema), ["window_start", key])
    return current.groupBy("window_start").agg(
        F.sum("revisions").cast("bigint").alias("revisions"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("pages"),
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
             "revisions", "bytes", "pages")


def run_status(spark: SparkSession, folder: str, name_glob: str | None, schema: T.StructType, out: str,
               checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Each run's status from its export batches, as statistics rows stream in.

    The stream's state is the highest version seen per batch id (a repeat changes nothing); each
    micro-batch publishes the ids it changed, and the status per run is derived from the latest
    state of every id.
    """
    rows = arriving_files(spark, folder, schema, name_glob, files_per_trigger)
    state = rows.groupBy("id").agg(F.max_by(F.struct("process_id", "stage", "status"), "version").alias("_s")) \
        .select("id", "_s.process_id", "_s.stage", "_s.status")
    run_until_done(state, checkpoint, publish_batch(out), "update")
    s = T.StructType([T.StructField("id", T.StringType()), T.StructField("process_id", T.LongType()),
                      T.StructField("stage", T.StringType()), T.StructField("status", T.StringType())])
    cur = latest_per_key(published(spark, out, s), ["id"]).where(is_export_stage("stage"))
    per_run = cur.groupBy("process_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(status_key("status") == FAILED, 1)).alias("failed_batches"),
        F.count(F.when(~status_key("status").isin(FAILED, *SETTLED) | F.col("status").isNull(), 1)).alias("open_batches"))
    return per_run.withColumn("status", F.when(F.col("failed_batches") > 0, F.lit(FAILED))
                              .when(F.col("open_batches") > 0, F.lit(PENDING)).otherwise(F.lit(COMPLETED)))


def convert_staged(spark: SparkSession, folder: str, name_glob: str | None, file_schema: T.StructType,
                   schemas: dict[str, T.StructType], lake_root: str, quarantine_root: str, out: str,
                   checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Convert each newly arrived staged file once: good records to the streaming lake folder of
    its table, bad records to quarantine, and one result row per file. Returns the results."""
    files = arriving_files(spark, folder, file_schema, name_glob, files_per_trigger)

    def convert(batch: DataFrame, batch_id: int) -> None:
        results, cached = [], []
        for table, schema in schemas.items():
            parsed = dialect.parse_records(batch.where(F.col("source_table") == table), schema).cache()
            cached.append(parsed)
            parsed.where(F.col("reason").isNull()).select("file_path", *schema.fieldNames()) \
                .write.mode("overwrite").parquet(f"{lake_root}/{table}/batch_id={batch_id}")
            parsed.where(F.col("reason").isNotNull()).select("file_path", "record_no", "reason", "raw") \
                .write.mode("overwrite").parquet(f"{quarantine_root}/{table}/batch_id={batch_id}")
            results.append(parsed.groupBy("file_path").agg(
                F.lit(table).alias("source_table"),
                F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
                F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_records")))
        allr = results[0]
        for r in results[1:]:
            allr = allr.unionByName(r)
        # A file without any record still counts as converted.
        allr = batch.select("file_path", "source_table").join(allr.drop("source_table"), "file_path", "left") \
            .select("file_path", "source_table", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"))
        publish_batch(out)(allr, batch_id)
        for df in cached:
            df.unpersist()

    run_until_done(files, checkpoint, convert)
    s = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("source_table", T.StringType()),
                      T.StructField("rows_loaded", T.LongType()), T.StructField("bad_records", T.LongType())])
    return latest_per_key(published(spark, out, s), ["file_path"])


def first_occurrences(spark: SparkSession, folder: str, name_glob: str | None, file_schema: T.StructType,
                      schemas: dict[str, T.StructType], keys: dict[str, str], lake_root: str, out: str,
                      checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Across the whole stream of staged files, the first occurrence of every source key (file
    order, then record order) and how often the key occurred.

    The state per key is its earliest occurrence (the whole row) and a count; it is never evicted,
    since a key must be remembered for the whole stream. Each micro-batch publishes the keys it
    changed and appends the whole rows of new keys to the lake, so a restart without new files writes
    nothing. Files are expected in the order of their write times, as they arrive.
    """
    files = arriving_files(spark, folder, file_schema, name_glob, files_per_trigger)
    # Rows keep their types: one struct field per table, filled for the row's own.
    rows = T.StructType([T.StructField(t, T.StructType([T.StructField(f.name, f.dataType) for f in s.fields]))
                         for t, s in schemas.items()])
    parts = []
    for table, schema in schemas.items():
        recs = dialect.parse_records(files.where(F.col("source_table") == table), schema,
                                     keep=("file_path", "written_at"))
        good = recs.where(F.col("reason").isNull())
        parts.append(good.select(
            F.lit(table).alias("source_table"), F.col(keys[table]).cast("bigint").alias("row_key"),
            F.struct("written_at", "file_path", "record_no").alias("_order"),
            F.struct(*[(F.struct(*schema.fieldNames()) if t == table else F.lit(None)).cast(rows[t].dataType).alias(t)
                       for t in schemas]).alias("_row")))
    occ = parts[0]
    for p in parts[1:]:
        occ = occ.unionByName(p)
    state = occ.groupBy("source_table", "row_key").agg(
        F.min_by(F.struct(F.col("_order.file_path").alias("first_file"), F.col("_row").alias("first_row")),
                 "_order").alias("_first"),
        F.count(F.lit(1)).alias("copies")) \
        .select("source_table", "row_key", "_first.first_file", "_first.first_row", "copies")
    s = T.StructType([T.StructField("source_table", T.StringType()), T.StructField("row_key", T.LongType()),
                      T.StructField("first_file", T.StringType()), T.StructField("first_row", rows),
                      T.StructField("copies", T.LongType())])

    def take(batch: DataFrame, batch_id: int) -> None:
        """Publish the changed keys, and append the rows of those that no earlier micro-batch had."""
        publish_batch(out)(batch, batch_id)
        all_keys = published(spark, out, s).select("source_table", "row_key", "first_row", "batch_id")
        known = all_keys.where(F.col("batch_id") < batch_id).select("source_table", "row_key")
        new = all_keys.where(F.col("batch_id") == batch_id).join(known, ["source_table", "row_key"], "left_anti")
        for table in schemas:
            new.where(F.col("source_table") == table).select(f"first_row.{table}.*") \
                .write.mode("overwrite").parquet(f"{lake_root}/{table}/batch_id={batch_id}")

    run_until_done(state, checkpoint, take, "update")
    cur = latest_per_key(published(spark, out, s), ["source_table", "row_key"])
    return cur.select("source_table", "row_key", "first_file", "copies")


def apply_changes(spark: SparkSession, copy: DataFrame, folder: str, name_glob: str | None, schema: T.StructType, key: str,
                  lake_path: str, name: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``name`` equal to a source table by following its change log as a stream.

    ``copy`` is the table at the start and becomes run 0 of a log in the lake. Each micro-batch adds one run with the latest
    change of every key in it, deletions included, and is published whole. The table is the view that takes each key's
    latest change by ``change_id``, so neither order nor repeats of the delivery matter, and an older change never brings
    a deleted row back. A replayed micro-batch replaces its own run.
    """
    columns = copy.columns
    rest = [c for c in columns if c != key]
    kept = T.StructType([*copy.schema, T.StructField("change_id", T.LongType()), T.StructField("deleted", T.BooleanType())])

    def add(rows: DataFrame, run: int) -> None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in kept])
        lake_sink.write_run(rows, lake_path, run)
        snapshots.add_runs(spark, lake_path, [run], kept)
        catalog.publish(spark, f"{name}_changes", lake_path, [run])

    if snapshots.newest(spark, lake_path) is None:
        add(copy.withColumns({"change_id": F.lit(None), "deleted": F.lit(False)}), 0)
        latest = f"max_by(struct({', '.join(f'`{c}`' for c in rest)}, change_id, deleted), struct(change_id IS NOT NULL, change_id))"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{c}`' if c == key else f'row.`{c}`' for c in columns)}, row.change_id "
                  f"FROM (SELECT `{key}`, {latest} AS row FROM {name}_changes GROUP BY `{key}`) WHERE NOT row.deleted")
    deleted = F.coalesce(F.lower(F.trim("change_type")) == "delete", F.lit(False))

    def take(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("deleted", deleted)
        newest = changes.groupBy(key).agg(F.max_by(F.struct(*rest, "change_id", "deleted"), "change_id").alias("row"))
        add(newest.select(key, "row.*"), batch_id + 1)

    run_until_done(arriving_files(spark, folder, schema, name_glob, files_per_trigger), checkpoint, take)
    return spark.table(name)


def source_ingest(spark: SparkSession, folder: str, name_glob: str | None, schema: T.StructType, lake_path: str,
                  checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Append every newly arrived source row to the lake exactly once.

    Each micro-batch is written as its own lake partition ``batch_id=<n>`` (replaced whole if the
    batch is replayed), and the checkpoint records which files were taken, so a restart resumes
    where the stream stopped and a restart with nothing new adds nothing. Returns the lake.
    """
    rows = arriving_files(spark, folder, schema, name_glob, files_per_trigger)
    run_until_done(rows, checkpoint, publish_batch(lake_path))
    return published(spark, lake_path, schema).drop("batch_id")
