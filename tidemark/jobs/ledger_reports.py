"""Reports over the four ledger tables: current state, run status, work lists, gaps and lineage.

Every report starts from the current rows (``operators.current``), compares statuses and stages
through ``functions.vocabulary`` and stays a handful of aggregates and joins on ledger keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import layout, rerun
from ..functions.cursor import micros_between, parse_cursor_text, typed_literal, unix_day, watermark_text
from ..functions.vocabulary import (COMPLETED, FAILED, INGESTION_WORKER, PARQUET_CRAWLER, PARQUET_WORKER,
                                    PENDING, SETTLED, has_status, is_stage, normalized_stage, normalized_status,
                                    stage_alias_resolved, status_key)
from ..operators import ledger
from ..operators.current import current
from ..sources.tables import read_table
from .wiki import CURSORS, DB_NAME, STAGING_ROOT


def _cur(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return current(read_table(spark, tables_dir, table), table)


# Reference SQL fragments: the current rows of each ledger table.
CUR_RUNS = "(SELECT * FROM process_status QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1)"
CUR_MARKERS = ("(SELECT * FROM table_marker QUALIFY row_number() OVER "
               "(PARTITION BY db_name, source_table ORDER BY version DESC) = 1)")
CUR_STATS = "(SELECT * FROM process_statistics QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1)"
CUR_FILES = "(SELECT * FROM file_status QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1)"
EXPORT = "trim(stage) IN ('Ingestion-Driver', 'Ingestion-Worker')"


# ---------------------------------------------------------------------------------------------
# Current state
# ---------------------------------------------------------------------------------------------

def current_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every run, every column unchanged."""
    return _cur(spark, tables_dir, "process_status")


CURRENT_RUNS_SQL = f"SELECT * FROM {CUR_RUNS}"


def current_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current watermark of every (database, table)."""
    return _cur(spark, tables_dir, "table_marker").select(
        "db_name", "source_table", "process_id", "source_column", "status", "column_start", "column_end",
        "jobs_count", "data_size", "batch_id", "version")


CURRENT_MARKERS_SQL = f"""
SELECT db_name, source_table, process_id, source_column, status, column_start, column_end, jobs_count,
       data_size, batch_id, version FROM {CUR_MARKERS}
"""


def current_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every export batch and conversion."""
    return _cur(spark, tables_dir, "process_statistics").select(
        "id", "process_id", "source_table", "stage", "status", "batch_offset", "batch_limit",
        "job_records_count", "rerun_params", "error", "version")


CURRENT_BATCHES_SQL = f"""
SELECT id, process_id, source_table, stage, status, batch_offset, batch_limit, job_records_count,
       rerun_params, error, version FROM {CUR_STATS}
"""


def current_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every staged prefix and lake path entry."""
    return _cur(spark, tables_dir, "file_status").select(
        "id", "process_id", "file_path", "source_table", "stage", "batch_id", "job_id", "status",
        "start_time", "end_time", "version")


CURRENT_FILES_SQL = f"""
SELECT id, process_id, file_path, source_table, stage, batch_id, job_id, status, start_time, end_time, version
FROM {CUR_FILES}
"""


# ---------------------------------------------------------------------------------------------
# Vocabulary
# ---------------------------------------------------------------------------------------------

def ledger_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current entries per ledger, table, stage and status, with spellings unified."""
    parts = []
    for table in ("process_statistics", "file_status"):
        cur = _cur(spark, tables_dir, table)
        parts.append(cur.select(F.lit(table).alias("ledger"), "source_table",
                                stage_alias_resolved("stage").alias("stage"), status_key("status").alias("status")))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("ledger", "source_table", "stage", "status").agg(F.count(F.lit(1)).alias("entries"))


LEDGER_STAGE_SUMMARY_SQL = f"""
SELECT ledger, source_table, stage, status, count(*) AS entries FROM (
  SELECT 'process_statistics' AS ledger, source_table,
         CASE WHEN trim(stage) = 'Ingest-Driver' THEN 'Ingestion-Driver'
              WHEN trim(stage) = 'Ingest-Worker' THEN 'Ingestion-Worker' ELSE trim(stage) END AS stage,
         lower(trim(status)) AS status FROM {CUR_STATS}
  UNION ALL
  SELECT 'file_status', source_table,
         CASE WHEN trim(stage) = 'Ingest-Driver' THEN 'Ingestion-Driver'
              WHEN trim(stage) = 'Ingest-Worker' THEN 'Ingestion-Worker' ELSE trim(stage) END,
         lower(trim(status)) FROM {CUR_FILES})
GROUP BY ALL
"""


def status_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status and stage spelling of the ledgers, with its normalized value and row count."""
    parts = []
    for table, fields in (("process_status", ("status",)), ("process_statistics", ("status", "stage")),
                          ("file_status", ("status", "stage"))):
        t = read_table(spark, tables_dir, table)
        for field in fields:
            norm = normalized_status(field) if field == "status" else normalized_stage(field)
            parts.append(t.select(F.lit(table).alias("ledger"), F.lit(field).alias("field"),
                                  F.col(field).alias("raw_value"), norm.alias("normalized")))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return allv.groupBy("ledger", "field", "raw_value", "normalized").agg(F.count(F.lit(1)).alias("row_count")) \
        .select("ledger", "field", "raw_value", "normalized", "row_count")


_NORM_STATUS = ("CASE WHEN lower(trim(v)) IN ('pending', 'in progress', 'completed', 'failed') "
                "THEN lower(trim(v)) ELSE 'unknown' END")
_NORM_STAGE = ("CASE lower(trim(v)) WHEN 'ingest-driver' THEN 'Ingestion-Driver' WHEN 'ingest-worker' THEN 'Ingestion-Worker' "
               "WHEN 'ingestion-driver' THEN 'Ingestion-Driver' WHEN 'ingestion-controller' THEN 'Ingestion-Controller' "
               "WHEN 'ingestion-worker' THEN 'Ingestion-Worker' WHEN 'parquet-controller' THEN 'Parquet-Controller' "
               "WHEN 'parquet-worker' THEN 'Parquet-Worker' WHEN 'parquet-crawler' THEN 'Parquet-Crawler' ELSE 'unknown' END")
STATUS_NORMALIZE_SQL = f"""
WITH v AS (
  SELECT 'process_status' AS ledger, 'status' AS field, status AS v FROM process_status
  UNION ALL SELECT 'process_statistics', 'status', status FROM process_statistics
  UNION ALL SELECT 'process_statistics', 'stage', stage FROM process_statistics
  UNION ALL SELECT 'file_status', 'status', status FROM file_status
  UNION ALL SELECT 'file_status', 'stage', stage FROM file_status)
SELECT ledger, field, v AS raw_value,
       CASE WHEN field = 'status' THEN {_NORM_STATUS} ELSE {_NORM_STAGE} END AS normalized,
       count(*) AS row_count
FROM v GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------------
# Runs and batches
# ---------------------------------------------------------------------------------------------

def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's status derived from its current export batches."""
    runs = read_table(spark, tables_dir, "process_status")
    return ledger.run_status(runs, _cur(spark, tables_dir, "process_statistics"))


RUN_STATUS_SQL = f"""
WITH b AS (SELECT process_id, count(*) AS batches,
                  count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed_batches,
                  count(*) FILTER (WHERE lower(trim(status)) NOT IN ('completed', 'failed') OR status IS NULL) AS open_batches
           FROM {CUR_STATS} WHERE {EXPORT} GROUP BY process_id)
SELECT r.id AS process_id, coalesce(batches, 0) AS batches, coalesce(failed_batches, 0) AS failed_batches,
       coalesce(open_batches, 0) AS open_batches,
       CASE WHEN coalesce(failed_batches, 0) > 0 THEN 'failed' WHEN coalesce(open_batches, 0) > 0 THEN 'pending'
            ELSE 'completed' END AS status
FROM (SELECT DISTINCT id FROM process_status) r LEFT JOIN b ON b.process_id = r.id
"""


def run_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's export batches that still need work, with the fields an export needs."""
    stats = ledger.unfinished(ledger.export_batches(_cur(spark, tables_dir, "process_statistics")))
    return stats.select("id", "process_id", "source_table", "column_name", "starting_value", "batch_offset",
                        "batch_limit", "batch_id", "source_type", "data_source")


RUN_BATCHES_SQL = f"""
SELECT id, process_id, source_table, column_name, starting_value, batch_offset, batch_limit, batch_id,
       source_type, data_source
FROM {CUR_STATS} WHERE {EXPORT} AND (lower(trim(status)) <> 'completed' OR status IS NULL)
"""


def batch_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and table, whether the planned batches tile the delta: offsets 0, L, 2L, ... with no
    gap or repeat, L being the smallest batch limit of the group."""
    stats = ledger.export_batches(_cur(spark, tables_dir, "process_statistics"))
    g = stats.groupBy("process_id", "source_table").agg(
        F.count(F.lit(1)).alias("batches"), F.min("batch_limit").alias("_lim"),
        F.countDistinct("batch_offset").alias("_distinct"),
        F.collect_set("batch_offset").alias("_offsets"))
    valid = F.filter("_offsets", lambda o: (F.col("_lim") > 0) & (o % F.col("_lim") == 0)
                     & (o >= 0) & (o / F.col("_lim") < F.col("batches")))
    out = g.select(
        "process_id", "source_table", "batches",
        (F.col("batches") - F.size(valid)).cast("bigint").alias("missing_offsets"),
        (F.col("batches") - F.col("_distinct")).cast("bigint").alias("repeated_offsets"))
    return out.withColumn("ok", (F.col("missing_offsets") == 0) & (F.col("repeated_offsets") == 0))


BATCH_OFFSET_GAPS_SQL = f"""
WITH s AS (SELECT * FROM {CUR_STATS} WHERE {EXPORT}),
g AS (SELECT process_id, source_table, count(*) AS batches, min(batch_limit) AS lim,
             count(DISTINCT batch_offset) AS d FROM s GROUP BY ALL),
k AS (SELECT g.*, unnest(range(batches)) AS k FROM g),
m AS (SELECT k.process_id, k.source_table, count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM s WHERE s.process_id = k.process_id AND s.source_table = k.source_table
        AND s.batch_offset = k.k * k.lim)) AS missing FROM k GROUP BY ALL)
SELECT g.process_id, g.source_table, g.batches, coalesce(m.missing, 0) AS missing_offsets,
       g.batches - g.d AS repeated_offsets, coalesce(m.missing, 0) = 0 AND g.batches - g.d = 0 AS ok
FROM g LEFT JOIN m USING (process_id, source_table)
"""


def planned_vs_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and table, the record count the plan recorded against the count its conversion loaded."""
    stats = _cur(spark, tables_dir, "process_statistics")
    planned = ledger.export_batches(stats).groupBy("process_id", "source_table").agg(
        F.sum("job_records_count").cast("bigint").alias("planned"))
    loaded = stats.where(is_stage("stage", PARQUET_WORKER)).groupBy("process_id", "source_table").agg(
        F.sum("job_records_count").cast("bigint").alias("loaded"))
    return planned.join(loaded, ["process_id", "source_table"], "left").select(
        "process_id", "source_table", "planned", "loaded", (F.col("loaded") - F.col("planned")).alias("difference"))


PLANNED_VS_LOADED_SQL = f"""
WITH p AS (SELECT process_id, source_table, sum(job_records_count)::BIGINT AS planned FROM {CUR_STATS}
           WHERE {EXPORT} GROUP BY ALL),
l AS (SELECT process_id, source_table, sum(job_records_count)::BIGINT AS loaded FROM {CUR_STATS}
      WHERE trim(stage) = 'Parquet-Worker' GROUP BY ALL)
SELECT p.process_id, p.source_table, planned, loaded, loaded - planned AS difference
FROM p LEFT JOIN l USING (process_id, source_table)
"""


def failed_batch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export failures by table and error text, with how many of the failed batches completed later."""
    stats = read_table(spark, tables_dir, "process_statistics")
    events = stats.where(has_status("status", FAILED)).select(
        "id", "version", "source_table", F.trim(F.col("error")).alias("error")).dropDuplicates(["id", "version"])
    done = _cur(spark, tables_dir, "process_statistics").where(has_status("status", COMPLETED)).select(
        "id", F.lit(True).alias("_done"))
    j = events.join(done, "id", "left")
    return j.groupBy("source_table", "error").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("id").alias("batches"),
        F.countDistinct(F.when(F.col("_done"), F.col("id"))).alias("later_completed"))


FAILED_BATCH_ERRORS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id, version) id, version, source_table, trim(error) AS error
           FROM process_statistics WHERE lower(trim(status)) = 'failed'),
c AS (SELECT id FROM {CUR_STATS} WHERE lower(trim(status)) = 'completed')
SELECT source_table, error, count(*) AS failures, count(DISTINCT id) AS batches,
       count(DISTINCT CASE WHEN id IN (SELECT id FROM c) THEN id END) AS later_completed
FROM e GROUP BY ALL
"""


def failed_batch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export batches whose latest state is failed, with what is needed to export them again."""
    stats = read_table(spark, tables_dir, "process_statistics")
    cur = ledger.export_batches(current(stats, "process_statistics")).where(has_status("status", FAILED))
    fails = stats.where(has_status("status", FAILED)).groupBy("id").agg(
        F.countDistinct("version").alias("failures"))
    start = F.coalesce(F.get_json_object("rerun_params", "$.ColumnStart"), F.col("starting_value"))
    return cur.join(fails, "id", "left").select(
        "id", "process_id", "source_table", "column_name", start.alias("column_start"), "batch_offset",
        "batch_limit", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.col("error").alias("last_error"))


FAILED_BATCH_LIST_SQL = f"""
SELECT c.id, c.process_id, c.source_table, c.column_name,
       coalesce(json_extract_string(c.rerun_params, '$.ColumnStart'), c.starting_value) AS column_start,
       c.batch_offset, c.batch_limit,
       (SELECT count(DISTINCT version) FROM process_statistics s WHERE s.id = c.id
        AND lower(trim(s.status)) = 'failed') AS failures, c.error AS last_error
FROM {CUR_STATS} c WHERE {EXPORT} AND lower(trim(c.status)) = 'failed'
"""


def interrupted_run_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs stopped before completion and, per table, their export batches still open."""
    runs = _cur(spark, tables_dir, "process_status")
    interrupted = runs.where(~has_status("status", *SETTLED) | F.col("status").isNull()).select(
        F.col("id").alias("process_id"))
    open_batches = ledger.unfinished(ledger.export_batches(_cur(spark, tables_dir, "process_statistics")))
    j = open_batches.join(interrupted, "process_id", "left_semi")
    return j.groupBy("process_id", "source_table").agg(
        F.count(F.lit(1)).alias("open_batches"),
        F.count(F.when(has_status("status", FAILED), 1)).alias("failed_batches"),
        F.min("batch_offset").alias("first_open_offset"))


INTERRUPTED_RUN_LIST_SQL = f"""
SELECT s.process_id, s.source_table, count(*) AS open_batches,
       count(*) FILTER (WHERE lower(trim(s.status)) = 'failed') AS failed_batches,
       min(s.batch_offset) AS first_open_offset
FROM {CUR_STATS} s JOIN {CUR_RUNS} r ON r.id = s.process_id
WHERE {EXPORT.replace('stage', 's.stage')} AND (lower(trim(s.status)) <> 'completed' OR s.status IS NULL)
  AND (lower(trim(r.status)) <> 'completed' OR r.status IS NULL)
GROUP BY ALL
"""


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's span from its first to its last ledger event, with its batch and file counts."""
    runs = read_table(spark, tables_dir, "process_status")
    stats = read_table(spark, tables_dir, "process_statistics")
    files = read_table(spark, tables_dir, "file_status")
    events = (runs.select(F.col("id").alias("process_id"), "written_at")
              .unionByName(stats.select("process_id", "written_at"))
              .unionByName(files.select("process_id", "written_at")))
    span = events.groupBy("process_id").agg(F.min("written_at").alias("first_event"),
                                            F.max("written_at").alias("last_event"))
    batches = stats.where(is_stage("stage", "Ingestion-Driver", INGESTION_WORKER)).groupBy("process_id").agg(
        F.countDistinct("id").alias("export_batches"))
    staged = files.where(is_stage("stage", INGESTION_WORKER)).groupBy("process_id").agg(
        F.countDistinct("id").alias("staged_files"))
    ids = runs.select(F.col("id").alias("process_id")).distinct()
    dur = (F.unix_micros("last_event") - F.unix_micros("first_event")) / 1e6
    return (ids.join(span, "process_id", "left").join(batches, "process_id", "left").join(staged, "process_id", "left")
            .select("process_id", "first_event", "last_event", dur.alias("duration_seconds"),
                    F.coalesce("export_batches", F.lit(0)).cast("bigint").alias("export_batches"),
                    F.coalesce("staged_files", F.lit(0)).cast("bigint").alias("staged_files")))


RUN_DURATION_STATS_SQL = f"""
WITH e AS (SELECT id AS process_id, written_at FROM process_status
           UNION ALL SELECT process_id, written_at FROM process_statistics
           UNION ALL SELECT process_id, written_at FROM file_status),
sp AS (SELECT process_id, min(written_at) AS first_event, max(written_at) AS last_event FROM e GROUP BY 1),
b AS (SELECT process_id, count(DISTINCT id) AS n FROM process_statistics WHERE {EXPORT} GROUP BY 1),
f AS (SELECT process_id, count(DISTINCT id) AS n FROM file_status WHERE trim(stage) = 'Ingestion-Worker' GROUP BY 1)
SELECT r.id AS process_id, sp.first_event, sp.last_event,
       epoch_us(sp.last_event) / 1e6 - epoch_us(sp.first_event) / 1e6 AS duration_seconds,
       coalesce(b.n, 0) AS export_batches, coalesce(f.n, 0) AS staged_files
FROM (SELECT DISTINCT id FROM process_status) r LEFT JOIN sp ON sp.process_id = r.id
LEFT JOIN b ON b.process_id = r.id LEFT JOIN f ON f.process_id = r.id
"""


# ---------------------------------------------------------------------------------------------
# Files
# ---------------------------------------------------------------------------------------------

def _marker_batch_id(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    markers = _cur(spark, tables_dir, "table_marker")
    # One (database, table) key: at most one row, so it is safe to broadcast.
    return F.broadcast(markers.where((F.col("db_name") == DB_NAME) & (F.col("source_table") == table))
                       .select("batch_id"))


def files_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger files of page_revision's table batch id that are pending at the export worker stage."""
    files = _cur(spark, tables_dir, "file_status").where(
        has_status("status", PENDING) & is_stage("stage", INGESTION_WORKER))
    return files.join(_marker_batch_id(spark, tables_dir, "page_revision"), "batch_id", "left_semi").select(
        "id", "source_type", "data_source", "process_id", "file_path", "source_table", "batch_id", "job_id", "status")


FILES_BY_STATUS_SQL = f"""
SELECT id, source_type, data_source, process_id, file_path, source_table, batch_id, job_id, status
FROM {CUR_FILES} WHERE lower(trim(status)) = 'pending' AND lower(trim(stage)) = 'ingestion-worker'
  AND batch_id IN (SELECT batch_id FROM {CUR_MARKERS} WHERE db_name = 'wiki' AND source_table = 'page_revision')
"""


def catalog_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted lake paths still waiting to be catalogued, one row per path and table."""
    files = _cur(spark, tables_dir, "file_status").where(
        is_stage("stage", PARQUET_WORKER) & has_status("status", PENDING))
    return files.select("file_path", "source_table").distinct()


CATALOG_TARGETS_SQL = f"""
SELECT DISTINCT file_path, source_table FROM {CUR_FILES}
WHERE lower(trim(stage)) = 'parquet-worker' AND lower(trim(status)) = 'pending'
"""


def pending_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table batch id with a marker, the staged prefixes waiting for conversion as one list."""
    return ledger.pending_work_list(_cur(spark, tables_dir, "file_status"), _cur(spark, tables_dir, "table_marker"),
                                    INGESTION_WORKER)


PENDING_CONVERSIONS_SQL = f"""
SELECT batch_id, source_table, list_sort(list(DISTINCT file_path)) AS file_paths,
       count(DISTINCT file_path) AS file_count
FROM {CUR_FILES} WHERE lower(trim(stage)) = 'ingestion-worker' AND lower(trim(status)) = 'pending'
  AND batch_id IN (SELECT batch_id FROM {CUR_MARKERS})
GROUP BY ALL
"""


def stale_pending_files(spark: SparkSession, tables_dir: str, max_age_hours: float = 24.0) -> DataFrame:
    """Staged prefixes that have waited more than a day for conversion, measured against the ledger's
    newest write (a single value)."""
    files = read_table(spark, tables_dir, "file_status")
    ref = files.agg(F.max(F.unix_micros("written_at"))).first()[0]
    cur = current(files, "file_status").where(is_stage("stage", INGESTION_WORKER) & has_status("status", PENDING))
    age = (F.lit(ref).cast("bigint") - F.unix_micros("end_time")) / 3.6e9
    return cur.where(age > max_age_hours).select("id", "file_path", "source_table", "process_id", age.alias("age_hours"))


STALE_PENDING_FILES_SQL = f"""
SELECT id, file_path, source_table, process_id,
       (epoch_us((SELECT max(written_at) FROM file_status)) - epoch_us(end_time)) / 3.6e9 AS age_hours
FROM {CUR_FILES} WHERE lower(trim(stage)) = 'ingestion-worker' AND lower(trim(status)) = 'pending'
  AND (epoch_us((SELECT max(written_at) FROM file_status)) - epoch_us(end_time)) / 3.6e9 > 24
"""


def orphan_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries that point at nothing: files or batches without a marker or run, and markers
    without batches. Each finding is an anti join on a ledger key."""
    runs = _cur(spark, tables_dir, "process_status").select(F.col("id").alias("process_id"))
    markers = _cur(spark, tables_dir, "table_marker")
    stats = _cur(spark, tables_dir, "process_statistics")
    files = _cur(spark, tables_dir, "file_status")
    all_stats = read_table(spark, tables_dir, "process_statistics").select("batch_id").distinct()
    a = files.join(markers.select("batch_id").distinct(), "batch_id", "left_anti").select(
        F.lit("file_without_marker").alias("kind"), F.col("id").alias("ref"))
    b = stats.join(runs, "process_id", "left_anti").select(F.lit("batch_without_run").alias("kind"), F.col("id").alias("ref"))
    c = files.join(runs, "process_id", "left_anti").select(F.lit("file_without_run").alias("kind"), F.col("id").alias("ref"))
    d = markers.join(all_stats, "batch_id", "left_anti").select(
        F.lit("marker_without_batches").alias("kind"), F.concat_ws("/", "db_name", "source_table").alias("ref"))
    return a.unionByName(b).unionByName(c).unionByName(d)


ORPHAN_LEDGER_ENTRIES_SQL = f"""
SELECT 'file_without_marker' AS kind, id AS ref FROM {CUR_FILES}
  WHERE batch_id NOT IN (SELECT batch_id FROM {CUR_MARKERS} WHERE batch_id IS NOT NULL) OR batch_id IS NULL
UNION ALL SELECT 'batch_without_run', id FROM {CUR_STATS} WHERE process_id NOT IN (SELECT id FROM process_status) OR process_id IS NULL
UNION ALL SELECT 'file_without_run', id FROM {CUR_FILES} WHERE process_id NOT IN (SELECT id FROM process_status) OR process_id IS NULL
UNION ALL SELECT 'marker_without_batches', db_name || '/' || source_table FROM {CUR_MARKERS}
  WHERE batch_id NOT IN (SELECT batch_id FROM process_statistics WHERE batch_id IS NOT NULL) OR batch_id IS NULL
"""


def manifest_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's real lake output path once, however many ledger rows repeat it, with its crawl state."""
    files = _cur(spark, tables_dir, "file_status").where(is_stage("stage", PARQUET_WORKER, PARQUET_CRAWLER))
    g = files.groupBy("process_id", "file_path").agg(
        F.min("source_table").alias("source_table"), F.count(F.lit(1)).alias("ledger_rows"),
        F.count(F.when(has_status("status", FAILED), 1)).alias("_failed"),
        F.count(F.when(has_status("status", COMPLETED), 1)).alias("_completed"))
    state = (F.when(F.col("_failed") > 0, F.lit(FAILED))
             .when(F.col("_completed") == F.col("ledger_rows"), F.lit(COMPLETED)).otherwise(F.lit(PENDING)))
    return g.select("process_id", "file_path", "source_table", "ledger_rows", state.alias("crawl_status"))


MANIFEST_DEDUPE_SQL = f"""
SELECT process_id, file_path, min(source_table) AS source_table, count(*) AS ledger_rows,
       CASE WHEN count(*) FILTER (WHERE lower(trim(status)) = 'failed') > 0 THEN 'failed'
            WHEN count(*) FILTER (WHERE lower(trim(status)) = 'completed') = count(*) THEN 'completed'
            ELSE 'pending' END AS crawl_status
FROM {CUR_FILES} WHERE lower(trim(stage)) IN ('parquet-worker', 'parquet-crawler') GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------------
# Parameters, layout and lineage
# ---------------------------------------------------------------------------------------------

def rerun_params_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current export batch's rerun parameters as a JSON object."""
    stats = ledger.export_batches(_cur(spark, tables_dir, "process_statistics"))
    return stats.select("id", rerun.encode_export_params().alias("rerun_params"))


RERUN_PARAMS_ENCODE_SQL = f"""
SELECT id, to_json(json_object('BatchID', batch_id, 'TableName', source_table, 'ColumnName', column_name,
                               'ColumnStart', starting_value, 'OverrideInfo', 'overwrite'))::VARCHAR AS rerun_params
FROM {CUR_STATS} WHERE {EXPORT}
"""


def rerun_params_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rerun parameters decoded: batch objects into fields, file lists into one row per file."""
    return rerun.decode_rerun_params(_cur(spark, tables_dir, "process_statistics"))


def dated_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export batch's staging prefix: table, date of its starting watermark, batch id and run."""
    stats = ledger.export_batches(_cur(spark, tables_dir, "process_statistics"))
    runs = _cur(spark, tables_dir, "process_status").select(F.col("id").alias("process_id"), "start_time")
    j = stats.join(runs, "process_id", "left")
    day = layout.staging_date(F.col("starting_value"), F.col("start_time"))
    prefix = layout.staged_prefix(STAGING_ROOT, F.col("source_type"), DB_NAME, F.col("source_table"), day,
                                  F.col("batch_id"), F.col("process_id"))
    return j.select("id", prefix.alias("staged_prefix"))


DATED_LAYOUT_SQL = f"""
WITH s AS (SELECT * FROM {CUR_STATS} WHERE {EXPORT}),
d AS (SELECT s.*, coalesce(
        try_cast(regexp_extract(s.starting_value, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:$|[ T])', 1) AS DATE),
        CAST(timezone('UTC', r.start_time) AS DATE)) AS day
      FROM s LEFT JOIN {CUR_RUNS} r ON r.id = s.process_id)
SELECT id, CASE WHEN day IS NULL OR batch_id IS NULL OR source_type IS NULL OR source_table IS NULL THEN NULL
       ELSE 'store://lake-bucket-7/' || source_type || '/wiki/' || source_table || '/' || strftime(day, '%Y/%m/%d')
            || '/' || batch_id || '/' || process_id || '/' || source_table END AS staged_prefix
FROM d
"""


def conversion_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversion tied to the prefixes it listed, the prefixes its run staged, the rows it
    reported and the rows the lake holds for its run."""
    stats = _cur(spark, tables_dir, "process_statistics").where(is_stage("stage", PARQUET_WORKER))
    files = _cur(spark, tables_dir, "file_status").where(is_stage("stage", INGESTION_WORKER)) \
        .groupBy("process_id", "source_table").agg(F.count(F.lit(1)).alias("staged_prefixes"))
    lake = read_table(spark, tables_dir, "lake_page").groupBy("process_id").agg(F.count(F.lit(1)).alias("_lake"))
    listed = F.coalesce(F.json_array_length("rerun_params"), F.lit(0)).cast("bigint")
    j = stats.join(files, ["process_id", "source_table"], "left").join(lake, "process_id", "left")
    return j.select("process_id", "source_table", listed.alias("listed_files"),
                    F.coalesce("staged_prefixes", F.lit(0)).cast("bigint").alias("staged_prefixes"),
                    F.col("job_records_count").alias("reported_rows"),
                    F.when(F.col("source_table") == "wiki_page", F.coalesce("_lake", F.lit(0))).cast("bigint")
                    .alias("lake_rows"))


CONVERSION_LINEAGE_SQL = f"""
SELECT s.process_id, s.source_table,
       CASE WHEN json_valid(s.rerun_params) AND json_type(s.rerun_params) = 'ARRAY'
            THEN json_array_length(s.rerun_params) ELSE 0 END::BIGINT AS listed_files,
       (SELECT count(*) FROM {CUR_FILES} f WHERE f.process_id = s.process_id AND f.source_table = s.source_table
          AND lower(trim(f.stage)) = 'ingestion-worker') AS staged_prefixes,
       s.job_records_count AS reported_rows,
       CASE WHEN s.source_table = 'wiki_page' THEN (SELECT count(*) FROM lake_page l WHERE l.process_id = s.process_id)
       END AS lake_rows
FROM {CUR_STATS} s WHERE lower(trim(s.stage)) = 'parquet-worker'
"""


# ---------------------------------------------------------------------------------------------
# Markers
# ---------------------------------------------------------------------------------------------

def marker_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every marker version with the previous version's end, flagging moves that go backwards or
    overlap the previous range. Values compare as the cursor's own type."""
    markers = read_table(spark, tables_dir, "table_marker").dropDuplicates()
    types = {spec.cursor: read_table(spark, tables_dir, spec.table).schema[spec.cursor].dataType
             for spec in CURSORS.values()}
    w = Window.partitionBy("db_name", "source_table").orderBy("version")
    h = markers.select("db_name", "source_table", "version", "source_column", "column_start", "column_end",
                       F.lag("column_end").over(w).alias("previous_end"))

    def typed_time(c: str):
        return parse_cursor_text(F.col(c), T.TimestampNTZType())

    def typed_int(c: str):
        return parse_cursor_text(F.col(c), T.LongType())

    int_cols = [col for col, dt in types.items() if isinstance(dt, (T.LongType, T.IntegerType))]
    is_int = F.col("source_column").isin(*int_cols)
    moved_back = F.when(is_int, typed_int("column_end") < typed_int("previous_end")).otherwise(
        typed_time("column_end") < typed_time("previous_end"))
    overlaps = F.when(is_int, typed_int("column_start") <= typed_int("previous_end")).otherwise(
        typed_time("column_start") <= typed_time("previous_end"))
    first = F.col("previous_end").isNull()
    return h.select("db_name", "source_table", "version", "column_start", "column_end", "previous_end",
                    F.when(first, F.lit(None).cast("boolean")).otherwise(moved_back).alias("moved_back"),
                    F.when(first, F.lit(None).cast("boolean")).otherwise(overlaps).alias("overlaps"))


MARKER_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM table_marker),
h AS (SELECT db_name, source_table, version, source_column, column_start, column_end,
             lag(column_end) OVER (PARTITION BY db_name, source_table ORDER BY version) AS previous_end FROM m)
SELECT db_name, source_table, version, column_start, column_end, previous_end,
       CASE WHEN previous_end IS NULL THEN NULL WHEN source_column = 'user_id'
            THEN try_cast(column_end AS BIGINT) < try_cast(previous_end AS BIGINT)
            ELSE try_cast(column_end AS TIMESTAMP) < try_cast(previous_end AS TIMESTAMP) END AS moved_back,
       CASE WHEN previous_end IS NULL THEN NULL WHEN source_column = 'user_id'
            THEN try_cast(column_start AS BIGINT) <= try_cast(previous_end AS BIGINT)
            ELSE try_cast(column_start AS TIMESTAMP) <= try_cast(previous_end AS TIMESTAMP) END AS overlaps
FROM h
"""


def new_batch_id(db_name: F.Column, table: F.Column) -> F.Column:
    """A table batch id for a table without marker: the same on every call for the same database
    and table (an MD5 of both, laid out like a UUID)."""
    h = F.md5(F.concat_ws("/", db_name, table))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def resolve_specs(specs: DataFrame, markers_current: DataFrame) -> DataFrame:
    """Where each table's next load starts: its current marker when one exists, else its spec.

    A full outer join on (database, table) decides every table at once, with no separate "is the
    marker table empty" probe: tables with a marker resume, tables without one start from config,
    and a marker with no spec still resumes.
    """
    keys = ["db_name", "source_table"]
    s = specs.withColumn("_spec", F.lit(True))
    m = markers_current.select(*keys, "source_column", "column_end", "data_size", "batch_id",
                               F.lit(True).alias("_marker"))
    j = s.join(m, keys, "full")
    return j.select(
        *keys,
        F.coalesce(F.col("source_column"), F.col("column_name")).alias("column_name"),
        F.when(F.col("_spec").isNotNull(), F.col("column_type")).alias("column_type"),
        F.when(F.col("_marker").isNotNull(), F.col("column_end")).otherwise(F.col("starting_value")).alias("start_value"),
        F.when(F.col("_marker").isNotNull(), F.col("data_size")).otherwise(F.col("batch_size")).cast("bigint").alias("batch_size"),
        F.when(F.col("_marker").isNotNull(), F.col("batch_id")).otherwise(new_batch_id(F.col("db_name"), F.col("source_table")))
        .alias("batch_id"),
        F.col("_marker").isNotNull().alias("from_marker"),
        *[F.col(c) for c in ("key_columns",) if c in specs.columns],
    )


def resume_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured or marked table, where its next load starts."""
    specs = read_table(spark, tables_dir, "table_spec")
    return resolve_specs(specs, _cur(spark, tables_dir, "table_marker")).select(
        "db_name", "source_table", "column_name", "column_type", "start_value", "batch_size", "batch_id", "from_marker")


RESUME_SPECS_SQL = f"""
WITH m AS {CUR_MARKERS}
SELECT coalesce(s.db_name, m.db_name) AS db_name, coalesce(s.source_table, m.source_table) AS source_table,
       coalesce(m.source_column, s.column_name) AS column_name, s.column_type,
       CASE WHEN m.db_name IS NOT NULL THEN m.column_end ELSE s.starting_value END AS start_value,
       CASE WHEN m.db_name IS NOT NULL THEN m.data_size ELSE s.batch_size END::BIGINT AS batch_size,
       CASE WHEN m.db_name IS NOT NULL THEN m.batch_id ELSE (
         WITH h AS (SELECT md5(coalesce(s.db_name, m.db_name) || '/' || coalesce(s.source_table, m.source_table)) AS x)
         SELECT x[1:8] || '-' || x[9:12] || '-' || x[13:16] || '-' || x[17:20] || '-' || x[21:32] FROM h) END AS batch_id,
       m.db_name IS NOT NULL AS from_marker
FROM table_spec s FULL OUTER JOIN m ON s.db_name = m.db_name AND s.source_table = m.source_table
"""


def table_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and day, how many rows conversions loaded into the lake and how many runs did so."""
    conv = _cur(spark, tables_dir, "process_statistics").where(is_stage("stage", PARQUET_WORKER))
    return conv.groupBy("source_table", unix_day("written_at").alias("load_date")).agg(
        F.countDistinct("process_id").alias("runs"), F.sum("job_records_count").cast("bigint").alias("rows_loaded"))


TABLE_LOAD_HISTORY_SQL = f"""
SELECT source_table, CAST(timezone('UTC', written_at) AS DATE) AS load_date, count(DISTINCT process_id) AS runs,
       sum(job_records_count)::BIGINT AS rows_loaded
FROM {CUR_STATS} WHERE lower(trim(stage)) = 'parquet-worker' GROUP BY ALL
"""


def stuck_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that are not completed although nothing of them is under way: a failed batch blocks them,
    all their batches finished, or they never had one."""
    runs = _cur(spark, tables_dir, "process_status").where(~F.coalesce(has_status("status", *SETTLED), F.lit(False)))
    batches = _cur(spark, tables_dir, "process_statistics")
    batches = batches.where(F.lower(F.trim("stage")).isin("ingestion-driver", "ingestion-worker")).groupBy("process_id").agg(
        F.count_if(has_status("status", FAILED)).alias("failed"), F.count_if(has_status("status", COMPLETED)).alias("completed"),
        F.count(F.lit(1)).alias("batches"))
    reason = (F.when(F.col("failed") > 0, "failed_batch").when(F.col("batches").isNull(), "no_batches")
              .when(F.col("completed") == F.col("batches"), "all_done"))
    joined = runs.select(F.col("id").alias("process_id"), F.col("status").alias("recorded_status")).join(batches, "process_id", "left")
    return joined.select("process_id", "recorded_status", reason.alias("reason")).where(F.col("reason").isNotNull())


STUCK_RUNS_SQL = f"""
WITH b AS (SELECT process_id, count(*) AS n, count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS f,
                  count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS c
           FROM {CUR_STATS} WHERE lower(trim(stage)) IN ('ingestion-driver', 'ingestion-worker') GROUP BY 1)
SELECT r.id AS process_id, r.status AS recorded_status,
       CASE WHEN f > 0 THEN 'failed_batch' WHEN n IS NULL THEN 'no_batches' ELSE 'all_done' END AS reason
FROM {CUR_RUNS} r LEFT JOIN b ON b.process_id = r.id
WHERE lower(trim(r.status)) <> 'completed' AND (n IS NULL OR f > 0 OR c = n)
"""


def watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source table, how far its watermark trails the source: rows waiting past it, and for time
    cursors the seconds to the source's newest one."""
    markers = _cur(spark, tables_dir, "table_marker").where(F.col("db_name") == DB_NAME)
    parts = []
    for table, spec in CURSORS.items():
        src = read_table(spark, tables_dir, table)
        dtype = src.schema[spec.cursor].dataType
        m = markers.where(F.col("source_table") == table).select("column_end").first()
        if m is None:
            continue
        end = typed_literal(spark.range(1).select(parse_cursor_text(F.lit(m[0]), dtype)).first()[0], dtype)
        is_time = isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
        agg = src.agg(F.count_if(F.col(spec.cursor) > end).alias("pending_rows"), F.max(spec.cursor).alias("_high"))
        seconds = (micros_between(F.col("_high"), end) / 1e6) if is_time else F.lit(None).cast("double")
        high = watermark_text("_high") if is_time else F.col("_high").cast("string")
        parts.append(agg.select(F.lit(table).alias("source_table"), F.lit(m[0]).alias("marker_end"),
                                high.alias("source_max"), "pending_rows", seconds.alias("lag_seconds")))
    return reduce(DataFrame.unionByName, parts)


WATERMARK_LAG_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, m.column_end AS marker_end, CAST(s.high AS VARCHAR) AS source_max,
       (SELECT count(*) FROM {table} WHERE {cursor} > CAST(m.column_end AS {kind})) AS pending_rows, {lag} AS lag_seconds
FROM (SELECT * FROM {CUR_MARKERS} WHERE db_name = 'wiki' AND source_table = '{table}') m, (SELECT max({cursor}) AS high FROM {table}) s
""" for table, cursor, kind, lag in (
    ("wiki_page", "touched", "TIMESTAMP", "epoch_us(s.high - CAST(m.column_end AS TIMESTAMP)) / 1e6"),
    ("page_revision", "rev_ts", "TIMESTAMP", "epoch_us(s.high - CAST(m.column_end AS TIMESTAMP)) / 1e6"),
    ("wiki_user", "user_id", "BIGINT", "NULL::DOUBLE")))
