"""Loads and ledger changes over a folder of tables.

Each job starts a ledger store seeded with the folder's four ledger tables, writes its lake,
staging and ledger output under a fresh folder of the shared root (``session.new_work_dir``), and
returns its report. The source folder is only read.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cursor import parse_cursor_text, typed_literal
from ..functions.vocabulary import (COMPLETED, FAILED, INGESTION_WORKER, JOB_TYPE_WORKER,
                                    PARQUET_CRAWLER, PARQUET_WORKER, PENDING, has_status, is_stage)
from ..operators import ledger as ledger_ops
from ..operators.incremental import key_range
from ..operators.specs import NUMBERS, SPEC_OK, TIMES, spec_fault
from ..plans import catalog, catch_up, convert, ingest, recovery, undo
from ..plans.reexport import reexport
from ..session import new_work_dir
from ..sinks import lake as lake_sink
from ..sinks import snapshots
from ..sinks.ledger import LedgerStore
from ..sources.config import config_entries, is_config
from ..sources.tables import LEDGER_TABLES, read_table
from .ledger_reports import (CUR_FILES, CUR_MARKERS, CUR_STATS, FAILED_BATCH_LIST_SQL, INTERRUPTED_RUN_LIST_SQL,
                             failed_batch_list, interrupted_run_list, resolve_specs)
from .wiki import CURSORS, DATA_SOURCE, DB_NAME, SOURCE_TABLES, SOURCE_TYPE

LOG = logging.getLogger(__name__)

BACKFILL_LOW, BACKFILL_HIGH = 1, 100
APPEND_AFTER = "2024-03-15 00:00:00"
CATCH_UP_START, CATCH_UP_CAP = "2024-01-01 00:00:00", 50_000
UPSERT_BATCH = 1000
NEW_TABLE_CHANGE = dict(source_table="page_link", process_id=0, column_start="1", column_end="9", data_size=1000,
                        jobs_count=1)


def _store(spark: SparkSession, tables_dir: str) -> LedgerStore:
    return LedgerStore(spark, new_work_dir(spark, "ledger"), seed_dir=tables_dir)


def _sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in SOURCE_TABLES}


def _resolved(spark: SparkSession, tables_dir: str, store: LedgerStore) -> DataFrame:
    return resolve_specs(read_table(spark, tables_dir, "table_spec"), store.current("table_marker"))


# ---------------------------------------------------------------------------------------------
# Specs and runs
# ---------------------------------------------------------------------------------------------

def validate_table_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured table spec with the first thing that is wrong with it, or ``ok``, so one bad
    entry never stops the others."""
    specs = read_table(spark, tables_dir, "table_spec")
    reason = spec_fault(list(SOURCE_TABLES), *map(F.col, ("column_name", "column_type", "starting_value", "batch_size")))
    return specs.select("db_name", "source_table", (reason == SPEC_OK).alias("valid"), reason.alias("reason"))


_SPEC_START = f"""
WITH m AS {CUR_MARKERS},
s AS (SELECT DISTINCT ON (db_name, source_table) * FROM table_spec
      WHERE source_table IN ('wiki_page', 'page_revision', 'wiki_user')),
r AS (SELECT s.source_table, CASE WHEN m.db_name IS NOT NULL THEN m.column_end ELSE s.starting_value END AS start_value,
             CASE WHEN m.db_name IS NOT NULL THEN m.data_size ELSE s.batch_size END AS bs
      FROM s LEFT JOIN m ON m.db_name = s.db_name AND m.source_table = s.source_table)"""


def plan_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open a run and plan every configured table's delta and batches, exporting nothing."""
    store = _store(spark, tables_dir)
    return ingest.plan_run(store, _resolved(spark, tables_dir, store), _sources(spark, tables_dir),
                           SOURCE_TYPE, DATA_SOURCE).report


PLAN_INGEST_RUN_SQL = _SPEC_START + """
SELECT r.source_table, r.start_value, d.n AS delta_rows, CAST(ceil(d.n / r.bs) AS BIGINT) AS batch_count,
       CAST(d.lo AS VARCHAR) AS first_cursor, CAST(d.hi AS VARCHAR) AS last_cursor
FROM r, LATERAL (SELECT count(*) AS n, min(touched) AS lo, max(touched) AS hi FROM wiki_page
                 WHERE touched > CAST(r.start_value AS TIMESTAMP)) d WHERE r.source_table = 'wiki_page'
UNION ALL
SELECT r.source_table, r.start_value, d.n, CAST(ceil(d.n / r.bs) AS BIGINT), CAST(d.lo AS VARCHAR), CAST(d.hi AS VARCHAR)
FROM r, LATERAL (SELECT count(*) AS n, min(rev_ts) AS lo, max(rev_ts) AS hi FROM page_revision
                 WHERE rev_ts > CAST(r.start_value AS TIMESTAMP)) d WHERE r.source_table = 'page_revision'
UNION ALL
SELECT r.source_table, r.start_value, d.n, CAST(ceil(d.n / r.bs) AS BIGINT), CAST(d.lo AS VARCHAR), CAST(d.hi AS VARCHAR)
FROM r, LATERAL (SELECT count(*) AS n, min(user_id) AS lo, max(user_id) AS hi FROM wiki_user
                 WHERE user_id > CAST(r.start_value AS BIGINT)) d WHERE r.source_table = 'wiki_user'
"""


def incremental_ingest_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every configured table's delta straight into the lake, record the run, move markers."""
    store = _store(spark, tables_dir)
    lake_root = new_work_dir(spark, "lake")
    return ingest.ingest_direct(store, _resolved(spark, tables_dir, store), _sources(spark, tables_dir), lake_root,
                                SOURCE_TYPE, DATA_SOURCE).report


def load_new_rows(spark: SparkSession, specs: DataFrame, sources: dict[str, DataFrame], ledger_root: str, lake_root: str,
                  run_id: int | None = None, stop_after: str | None = None) -> ingest.RunResult:
    """Load what lies past the last saved watermarks into a lasting lake, with a lasting ledger.

    The first call starts at the values in ``specs``; each later call with the same folders goes on where
    the last one ended. If a load before it broke off, that one is finished first, under its own id and with the bounds that
    it had, so every row lands once; its tables must still be in the specs. ``run_id`` only finishes the given load.
    """
    store = LedgerStore(spark, ledger_root)
    for broken in ingest.broken_runs(store) if run_id is None else ():
        load_new_rows(spark, specs, sources, ledger_root, lake_root, run_id=broken)
    if run_id is None:
        store = LedgerStore(spark, ledger_root)  # the finished runs added to the ledger
    return ingest.ingest_direct(store, resolve_specs(specs, store.current("table_marker")), sources, lake_root,
                                SOURCE_TYPE, DATA_SOURCE, run_id=run_id, stop_after=stop_after)


def config_specs(entries: DataFrame, sources: dict[str, DataFrame], db_name: str) -> DataFrame:
    """Config entries with ``reason``: the first thing that is wrong with one, or ``ok``, and with the columns of a table spec.
    A table's first good entry counts. The cursor must be an integer or time column."""
    kinds = {(t, f.name): f.dataType.simpleString() for t, src in sources.items() for f in src.schema
             if f.dataType.simpleString() in (*TIMES, *NUMBERS)}
    kind = F.lit(None).cast("string")
    for (t, c), name in kinds.items():
        kind = F.when((F.col("source_table") == t) & (F.col("column_name") == c), F.lit(name)).otherwise(kind)
    specs = entries.withColumnRenamed("table_name", "source_table").withColumn("column_type", kind) \
        .withColumn("batch_size", F.col("batch_size").try_cast("bigint"))
    here = F.when(F.col("db_name") == db_name, F.col("source_table"))
    fault = spec_fault(list(sources), F.when(F.col("column_type").isNotNull(), F.col("column_name")), F.col("column_type"),
                       F.col("starting_value"), F.col("batch_size"))
    fault = F.when(here.isNull(), "missing_table").when(fault == "missing_cursor", "bad_cursor").otherwise(fault)
    before = Window.partitionBy("db_name", "source_table").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    repeated = (F.col("reason") == SPEC_OK) & (F.coalesce(F.max(F.col("reason") == SPEC_OK).over(before), F.lit(False)))
    return specs.withColumn("reason", fault).withColumn("reason", F.when(repeated, "repeated_table").otherwise(F.col("reason")))


def good_specs(entries: DataFrame) -> DataFrame:
    """The entries without a fault, each with its table's key."""
    keys = F.create_map(*[F.lit(x) for t, c in CURSORS.items() for x in (t, c.key)])
    return entries.where(F.col("reason") == SPEC_OK).withColumn("key_columns", F.array(keys[F.col("source_table")]))


def load_from_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the first load from the newest config that can be read. Bad entries are named and stop no other."""
    configs = read_table(spark, tables_dir, "config_file")
    broken = sorted(r[0] for r in configs.where(~is_config("content")).select("config_id").collect())
    if broken:
        LOG.warning("these versions of the config cannot be read: %s", broken)
    newest = configs.where(is_config("content")).orderBy(F.desc("config_id")).limit(1)
    sources = _sources(spark, tables_dir)
    entries = _saved(spark, config_specs(config_entries(newest), sources, DB_NAME), "config_entries")
    report = load_new_rows(spark, good_specs(entries), sources, new_work_dir(spark, "ledger"), new_work_dir(spark, "lake")).report
    loaded = report.select("source_table", F.lit(SPEC_OK).alias("reason"), "rows_loaded", "range_end")
    return entries.join(loaded, ["source_table", "reason"], "left").select("db_name", "position", "source_table", "reason", "rows_loaded", "range_end")


INCREMENTAL_INGEST_DIRECT_SQL = _SPEC_START + """
SELECT r.source_table, d.n AS rows_loaded, r.start_value AS range_start, CAST(d.hi AS VARCHAR) AS range_end
FROM r, LATERAL (SELECT count(*) AS n, max(touched) AS hi FROM wiki_page
                 WHERE touched > CAST(r.start_value AS TIMESTAMP)) d WHERE r.source_table = 'wiki_page'
UNION ALL
SELECT r.source_table, d.n, r.start_value, CAST(d.hi AS VARCHAR)
FROM r, LATERAL (SELECT count(*) AS n, max(rev_ts) AS hi FROM page_revision
                 WHERE rev_ts > CAST(r.start_value AS TIMESTAMP)) d WHERE r.source_table = 'page_revision'
UNION ALL
SELECT r.source_table, d.n, r.start_value, CAST(d.hi AS VARCHAR)
FROM r, LATERAL (SELECT count(*) AS n, max(user_id) AS hi FROM wiki_user
                 WHERE user_id > CAST(r.start_value AS BIGINT)) d WHERE r.source_table = 'wiki_user'
"""


def incremental_ingest_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan every configured table's delta into batches and export them as staged CSV."""
    store = _store(spark, tables_dir)
    staging = new_work_dir(spark, "staging")
    return ingest.ingest_staged(store, _resolved(spark, tables_dir, store), _sources(spark, tables_dir), staging,
                                SOURCE_TYPE, DATA_SOURCE).report


INCREMENTAL_INGEST_STAGED_SQL = _SPEC_START + """,
k AS (SELECT s.source_table, s.key_columns FROM table_spec s),
d AS (
  SELECT 'wiki_page' AS source_table, CAST(touched AS VARCHAR) AS c,
         (row_number() OVER (ORDER BY touched, page_id) - 1) // (SELECT bs FROM r WHERE source_table = 'wiki_page') AS batch_no,
         row_number() OVER (ORDER BY touched, page_id) AS p
  FROM wiki_page WHERE touched > (SELECT CAST(start_value AS TIMESTAMP) FROM r WHERE source_table = 'wiki_page')
  UNION ALL
  SELECT 'page_revision', CAST(rev_ts AS VARCHAR),
         (row_number() OVER (ORDER BY rev_ts, rev_id) - 1) // (SELECT bs FROM r WHERE source_table = 'page_revision'),
         row_number() OVER (ORDER BY rev_ts, rev_id)
  FROM page_revision WHERE rev_ts > (SELECT CAST(start_value AS TIMESTAMP) FROM r WHERE source_table = 'page_revision')
  UNION ALL
  SELECT 'wiki_user', CAST(user_id AS VARCHAR),
         (row_number() OVER (ORDER BY user_id) - 1) // (SELECT bs FROM r WHERE source_table = 'wiki_user'),
         row_number() OVER (ORDER BY user_id)
  FROM wiki_user WHERE user_id > (SELECT CAST(start_value AS BIGINT) FROM r WHERE source_table = 'wiki_user'))
SELECT source_table, batch_no, count(*) AS row_count, arg_min(c, p) AS first_cursor, arg_max(c, p) AS last_cursor
FROM d GROUP BY ALL
"""


def convert_pending_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every pending staged file with its table's schema, load the good records into the
    lake, quarantine the bad ones, and record counts and file states."""
    store = _store(spark, tables_dir)
    schemas = {t: read_table(spark, tables_dir, t).schema for t in SOURCE_TABLES}
    root = new_work_dir(spark, "convert")
    return convert.convert_pending(store, read_table(spark, tables_dir, "staged_file"), schemas, f"{root}/lake",
                                   f"{root}/quarantine").report


# ---------------------------------------------------------------------------------------------
# Lake and catalog
# ---------------------------------------------------------------------------------------------

def _lake_from_copy(spark: SparkSession, tables_dir: str) -> str:
    """A lake folder for wiki_page holding the rows of the lake copy, one partition per run."""
    path = new_work_dir(spark, "lake") + "/wiki_page"
    lake_sink.write_runs(read_table(spark, tables_dir, "lake_page"), path)
    return path


def _named_lake(spark: SparkSession, tables_dir: str, name: str) -> str:
    """That folder with its runs published under a name."""
    path = _lake_from_copy(spark, tables_dir)
    rows = read_table(spark, tables_dir, "lake_page")
    snapshots.add_runs(spark, path, [], rows.drop(lake_sink.RUN_COLUMN).schema)
    catalog.publish(spark, name, path)
    return path


def lake_file_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the small files of the wiki_page lake, which has at least one for each run, and return the table by name."""
    path = _named_lake(spark, tables_dir, "wiki_page_merged")
    before, after = snapshots.merge_small_files(spark, path)
    LOG.info("wiki_page_merged: %s files before, %s after", before, after)
    catalog.publish(spark, "wiki_page_merged", path)
    return spark.table("wiki_page_merged")


LAKE_FILE_COMPACTION_SQL = "SELECT page_id, namespace, title, touched, is_redirect, page_len, lang, process_id FROM lake_page"


def parquet_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a new run to the lake twice; the repeat replaces only that run's partition."""
    path = _lake_from_copy(spark, tables_dir)
    run_id = int(read_table(spark, tables_dir, "lake_page").agg(F.max("process_id")).first()[0] or 0) + 1
    pages = read_table(spark, tables_dir, "wiki_page")
    rows = pages.where(F.col("touched") > F.lit(APPEND_AFTER).cast("timestamp_ntz"))
    lake_sink.write_run(rows, path, run_id)
    lake_sink.write_run(rows, path, run_id)
    lake = lake_sink.read_lake(spark, path)
    return lake.select(*pages.columns, F.col("process_id").cast("bigint"))


PARQUET_APPEND_SQL = """
SELECT page_id, namespace, title, touched, is_redirect, page_len, lang, process_id FROM lake_page
UNION ALL
SELECT *, (SELECT coalesce(max(process_id), 0) + 1 FROM lake_page) FROM wiki_page
WHERE touched > TIMESTAMP '2024-03-15 00:00:00'
"""


def catalog_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the wiki_page lake by name and count its rows per run through the name."""
    path = _lake_from_copy(spark, tables_dir)
    catalog.register(spark, "wiki_page_lake", path)
    return catalog.count_by_partition(spark, "wiki_page_lake").select(
        F.col("process_id").cast("bigint"), "row_count")


CATALOG_REGISTER_SQL = "SELECT process_id, count(*) AS row_count FROM lake_page GROUP BY 1"


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the catalog entry of the wiki_page lake (register, recover partitions, sync the
    schema), then mark its waiting crawl entries completed; only after success."""
    store = _store(spark, tables_dir)
    crawled = store.current("file_status").where(
        (F.col("source_table") == "wiki_page") & is_stage("stage", PARQUET_CRAWLER) & has_status("status", COMPLETED)
    ).select("process_id").distinct().withColumn("crawled", F.lit(True))
    crawled = spark.createDataFrame(crawled.collect(), "process_id bigint, crawled boolean")
    path = _lake_from_copy(spark, tables_dir)
    name = "wiki_page_lake"
    waiting = store.current("file_status").where(
        (F.col("source_table") == "wiki_page") & is_stage("stage", PARQUET_WORKER) & has_status("status", PENDING))
    try:
        catalog.sync_schema(spark, name, path)
        store.append("file_status", waiting.drop("version", "written_at").withColumn("stage", F.lit(PARQUET_CRAWLER))
                     .withColumn("status", F.lit(COMPLETED)).withColumn("updated_by", F.lit(PARQUET_CRAWLER)))
    except Exception as exc:  # the failure is recorded on the waiting entries, then raised
        failed = {"stage": F.lit(PARQUET_CRAWLER), "status": F.lit(FAILED), "updated_by": F.lit(PARQUET_CRAWLER)}
        store.append("file_status", waiting.drop("version", "written_at").withColumns(failed))
        runs = waiting.select("process_id", "source_type", "data_source", "source_table").distinct()
        store.append("process_statistics", store.filled("process_statistics", runs.withColumns(failed | {
            "id": F.concat_ws("/", F.col("process_id").cast("string"), "source_table", F.lit("crawler")),
            "error": F.lit(str(exc)), "created_by": F.lit(PARQUET_CRAWLER)})))
        raise
    counts = catalog.count_by_partition(spark, name).select(F.col("process_id").cast("bigint"), "row_count")
    return counts.join(crawled, "process_id", "left").select(
        "process_id", "row_count", F.coalesce("crawled", F.lit(False)).alias("crawled"))


CATALOG_REFRESH_SQL = f"""
SELECT l.process_id, count(*) AS row_count,
       coalesce(max(c.crawled), false) AS crawled
FROM lake_page l LEFT JOIN (SELECT DISTINCT process_id, true AS crawled FROM {CUR_FILES}
   WHERE source_table = 'wiki_page' AND lower(trim(stage)) = 'parquet-crawler' AND lower(trim(status)) = 'completed') c
  ON c.process_id = l.process_id
GROUP BY l.process_id
"""


def backfill_key_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload revisions 1 to 100 (both ends included, whatever their cursor) into the lake as
    their own run, recording the run and its files; the cursor marker does not move."""
    store = _store(spark, tables_dir)
    revisions = read_table(spark, tables_dir, "page_revision")
    rows = key_range(revisions, "rev_id", BACKFILL_LOW, BACKFILL_HIGH)
    run_id = ingest.open_run(store, SOURCE_TYPE, DATA_SOURCE)
    path = new_work_dir(spark, "lake") + "/page_revision"
    store.append("process_statistics", store.rows("process_statistics", [dict(
        id=f"{run_id}/page_revision/backfill", process_id=run_id, source_type=SOURCE_TYPE, data_source=DATA_SOURCE,
        source_table="page_revision", target_table="page_revision", stage="Ingestion-Driver", status=PENDING,
        column_start=str(BACKFILL_LOW), column_end=str(BACKFILL_HIGH), column_name="rev_id",
        created_by="Ingestion-Driver", updated_by="Ingestion-Driver")]))
    lake_sink.write_run(rows, path, run_id)
    files = lake_sink.written_files(spark, path, run_id)
    now = F.current_timestamp()
    store.append("file_status", files.select(
        F.concat_ws("/", F.lit(str(run_id)), F.lit("page_revision"), F.lit("backfill"), F.sha2("file_path", 256)).alias("id"),
        F.lit(SOURCE_TYPE).alias("source_type"), F.lit(DATA_SOURCE).alias("data_source"),
        F.lit(run_id).cast("bigint").alias("process_id"), "file_path", F.lit("page_revision").alias("source_table"),
        F.lit(PARQUET_WORKER).alias("stage"), F.lit(None).cast("string").alias("batch_id"), F.lit(str(run_id)).alias("job_id"),
        F.lit(PENDING).alias("status"), now.alias("start_time"), now.alias("end_time"),
        F.lit(PARQUET_WORKER).alias("created_by"), F.lit(PARQUET_WORKER).alias("updated_by")))
    ingest.close_run(store, run_id, COMPLETED)
    return spark.read.parquet(f"{path}/process_id={run_id}").select(*revisions.columns)


BACKFILL_KEY_RANGE_SQL = "SELECT * FROM page_revision WHERE rev_id BETWEEN 1 AND 100"


def null_cursor_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows whose cursor is NULL, which no incremental load can pick up. The rows are also
    written whole to a side table per source."""
    root = new_work_dir(spark, "null_cursor")
    parts = []
    for t in SOURCE_TABLES:
        spec = CURSORS[t]
        rows = read_table(spark, tables_dir, t).where(F.col(spec.cursor).isNull())
        rows.write.mode("overwrite").parquet(f"{root}/{t}")
        parts.append(spark.read.parquet(f"{root}/{t}").select(F.lit(t).alias("source_table"),
                                                              F.col(spec.key).cast("bigint").alias("row_key")))
    return reduce(lambda a, b: a.unionByName(b), parts)


NULL_CURSOR_QUARANTINE_SQL = """
SELECT 'wiki_page' AS source_table, page_id AS row_key FROM wiki_page WHERE touched IS NULL
UNION ALL SELECT 'page_revision', rev_id FROM page_revision WHERE rev_ts IS NULL
UNION ALL SELECT 'wiki_user', user_id FROM wiki_user WHERE user_id IS NULL
"""


# ---------------------------------------------------------------------------------------------
# Ledger changes
# ---------------------------------------------------------------------------------------------

def marker_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply new watermarks: each source table with rows past its marker gets its delta's first and
    last cursor and a batch size of 1000; a new table (page_link) is inserted whole."""
    store = _store(spark, tables_dir)
    cur = store.current("table_marker").drop("version", "written_at")
    changes = []
    for t in SOURCE_TABLES:
        spec = CURSORS[t]
        src = read_table(spark, tables_dir, t)
        dtype = src.schema[spec.cursor].dataType
        m = cur.where((F.col("db_name") == DB_NAME) & (F.col("source_table") == t)).select(
            parse_cursor_text(F.col("column_end"), dtype).alias("e")).first()
        if m is None or m["e"] is None:
            continue
        agg = src.where(F.col(spec.cursor) > typed_literal(m["e"], dtype)).agg(
            F.count(F.lit(1)).alias("n"), F.min(spec.cursor).cast("string").alias("lo"),
            F.max(spec.cursor).cast("string").alias("hi")).first()
        if agg["n"]:
            changes.append(dict(db_name=DB_NAME, source_table=t, process_id=0, source_column=spec.cursor,
                                status=PENDING, column_start=agg["lo"], column_end=agg["hi"],
                                jobs_count=-(-agg["n"] // UPSERT_BATCH), data_size=UPSERT_BATCH))
    changes.append(dict(db_name=DB_NAME, status=PENDING, **NEW_TABLE_CHANGE))
    change_df = store.rows("table_marker", changes)
    merged = ledger_ops.upsert_markers(cur, change_df)
    store.append("table_marker", merged.where("_changed").drop("_changed"))
    return store.current("table_marker").select(
        "db_name", "source_table", "process_id", "column_start", "column_end", "jobs_count", "data_size")


MARKER_UPSERT_SQL = f"""
WITH m AS {CUR_MARKERS},
ch AS (
  SELECT 'wiki_page' AS source_table, CAST(min(touched) AS VARCHAR) AS s, CAST(max(touched) AS VARCHAR) AS e, count(*) AS n
  FROM wiki_page WHERE touched > (SELECT CAST(column_end AS TIMESTAMP) FROM m WHERE db_name = 'wiki' AND source_table = 'wiki_page')
  UNION ALL
  SELECT 'page_revision', CAST(min(rev_ts) AS VARCHAR), CAST(max(rev_ts) AS VARCHAR), count(*)
  FROM page_revision WHERE rev_ts > (SELECT CAST(column_end AS TIMESTAMP) FROM m WHERE db_name = 'wiki' AND source_table = 'page_revision')
  UNION ALL
  SELECT 'wiki_user', CAST(min(user_id) AS VARCHAR), CAST(max(user_id) AS VARCHAR), count(*)
  FROM wiki_user WHERE user_id > (SELECT CAST(column_end AS BIGINT) FROM m WHERE db_name = 'wiki' AND source_table = 'wiki_user')),
c AS (SELECT 'wiki' AS db_name, source_table, 0::BIGINT AS process_id, s AS column_start, e AS column_end,
             CAST(ceil(n / 1000) AS BIGINT) AS jobs_count, 1000::BIGINT AS data_size FROM ch WHERE n > 0
      UNION ALL SELECT 'wiki', 'page_link', 0, '1', '9', 1, 1000)
SELECT coalesce(m.db_name, c.db_name) AS db_name, coalesce(m.source_table, c.source_table) AS source_table,
       CASE WHEN m.db_name IS NOT NULL THEN m.process_id ELSE c.process_id END AS process_id,
       CASE WHEN c.db_name IS NOT NULL THEN c.column_start ELSE m.column_start END AS column_start,
       CASE WHEN c.db_name IS NOT NULL THEN c.column_end ELSE m.column_end END AS column_end,
       CASE WHEN m.db_name IS NOT NULL THEN m.jobs_count ELSE c.jobs_count END AS jobs_count,
       CASE WHEN c.db_name IS NOT NULL THEN c.data_size ELSE m.data_size END AS data_size
FROM m FULL OUTER JOIN c ON m.db_name = c.db_name AND m.source_table = c.source_table
"""


def batch_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every currently failed export batch completed by the export worker, clearing its error;
    other batches keep all their values. Changed rows are appended as new versions."""
    store = _store(spark, tables_dir)
    cur = store.current("process_statistics").drop("version", "written_at")
    failed = ledger_ops.export_batches(cur).where(has_status("status", FAILED))
    outcomes = failed.select("id", F.lit(INGESTION_WORKER).alias("stage"), F.lit(COMPLETED).alias("status"),
                             F.lit(JOB_TYPE_WORKER).alias("job_type"), F.lit(INGESTION_WORKER).alias("updated_by"),
                             "rerun_params", F.lit(None).cast("string").alias("error"))
    applied = ledger_ops.apply_by_key(cur, outcomes, "id",
                                      ["stage", "status", "job_type", "updated_by", "rerun_params", "error"])
    store.append("process_statistics", applied.where("_changed").drop("_changed"))
    return store.current("process_statistics").select("id", "stage", "status", "job_type", "updated_by", "error")


BATCH_STATUS_UPDATE_SQL = f"""
SELECT id,
       CASE WHEN f THEN 'Ingestion-Worker' ELSE stage END AS stage,
       CASE WHEN f THEN 'completed' ELSE status END AS status,
       CASE WHEN f THEN 'Worker' ELSE job_type END AS job_type,
       CASE WHEN f THEN 'Ingestion-Worker' ELSE updated_by END AS updated_by,
       CASE WHEN f THEN NULL ELSE error END AS error
FROM (SELECT *, trim(stage) IN ('Ingestion-Driver', 'Ingestion-Worker') AND lower(trim(status)) = 'failed' AS f
      FROM {CUR_STATS})
"""


def file_status_transition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move wiki_page's staged files from the export worker stage to the conversion stage as
    completed; files at other stages or of other batch ids keep their values."""
    store = _store(spark, tables_dir)
    markers = store.current("table_marker")
    # One (database, table) key: at most one batch id.
    batch_ids = markers.where((F.col("db_name") == DB_NAME) & (F.col("source_table") == "wiki_page")).select("batch_id")
    cur = store.current("file_status").drop("version", "written_at")
    moved = ledger_ops.transition_files(cur, batch_ids, INGESTION_WORKER, PARQUET_WORKER, COMPLETED, PARQUET_WORKER)
    store.append("file_status", moved.where("_changed").drop("_changed"))
    return store.current("file_status").select("id", "stage", "status", "updated_by")


FILE_STATUS_TRANSITION_SQL = f"""
SELECT id, CASE WHEN mv THEN 'Parquet-Worker' ELSE stage END AS stage,
       CASE WHEN mv THEN 'completed' ELSE status END AS status,
       CASE WHEN mv THEN 'Parquet-Worker' ELSE updated_by END AS updated_by
FROM (SELECT *, batch_id IN (SELECT batch_id FROM {CUR_MARKERS} WHERE db_name = 'wiki' AND source_table = 'wiki_page')
              AND lower(trim(stage)) = 'ingestion-worker' AS mv FROM {CUR_FILES})
"""


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite each ledger table to its current rows, as a new generation readers switch to whole."""
    store = _store(spark, tables_dir)
    rows = []
    for t in LEDGER_TABLES:
        before, after = store.compact(t)
        rows.append((t, before, after))
    return spark.createDataFrame(rows, "ledger string, rows_before bigint, rows_after bigint")


LEDGER_COMPACTION_SQL = """
SELECT 'process_status' AS ledger, count(*) AS rows_before, count(DISTINCT id) AS rows_after FROM process_status
UNION ALL SELECT 'table_marker', count(*), count(DISTINCT (db_name, source_table)) FROM table_marker
UNION ALL SELECT 'process_statistics', count(*), count(DISTINCT id) FROM process_statistics
UNION ALL SELECT 'file_status', count(*), count(DISTINCT id) FROM file_status
"""


def run_status_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each run's status from its batches and append it to the run ledger where it differs."""
    store = _store(spark, tables_dir)
    derived = ledger_ops.run_status(store.read("process_status"), store.current("process_statistics"))
    cur = store.current("process_status").drop("version", "written_at")
    differs = cur.join(derived.select(F.col("process_id").alias("id"), F.col("status").alias("_derived")), "id") \
        .where(F.lower(F.trim("status")) != F.col("_derived"))
    store.append("process_status", differs.withColumn("status", F.col("_derived")).drop("_derived"))
    return derived



def catch_up_until_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load page_revision in runs of at most 50,000 rows (plus the ties of the last cursor value)
    from 2024-01-01 until no rows are left, moving the marker after each run's data is written."""
    store = _store(spark, tables_dir)
    revisions = read_table(spark, tables_dir, "page_revision")
    path = new_work_dir(spark, "lake") + "/page_revision"
    start = spark.range(1).select(F.lit(CATCH_UP_START).cast("timestamp_ntz")).first()[0]

    marker: dict = {}

    def move_marker(run: catch_up.CatchUpRun) -> None:
        moved = dict(column_start=ingest.cursor_text(run.range_start), column_end=ingest.cursor_text(run.range_end), data_size=CATCH_UP_CAP)
        if marker:  # this job is the ledger's only writer, so the marker is as the run before left it
            marker.update(moved)
        else:
            cur = store.current("table_marker").drop("version", "written_at")
            change = store.rows("table_marker", [dict(
                db_name=DB_NAME, source_table="page_revision", source_column="rev_ts", status=PENDING,
                process_id=run.run_no, jobs_count=1, **moved)])
            marker.update(ledger_ops.upsert_markers(cur, change).where("_changed").drop("_changed").first().asDict())
        store.append("table_marker", store.rows("table_marker", [marker]))

    runs = catch_up.catch_up(spark, revisions, "rev_ts", "rev_id", start, CATCH_UP_CAP, path, move_marker)
    return spark.createDataFrame([(r.run_no, r.range_start, r.range_end, r.rows_loaded) for r in runs],
                                 "run_no int, range_start timestamp_ntz, range_end timestamp_ntz, rows_loaded bigint")


CATCH_UP_UNTIL_EMPTY_SQL = """
WITH RECURSIVE runs(run_no, range_start, range_end, rows_loaded) AS (
  SELECT 0, NULL::TIMESTAMP, TIMESTAMP '2024-01-01 00:00:00', 0::BIGINT
  UNION ALL
  SELECT r.run_no + 1, r.range_end, e.hi,
         (SELECT count(*) FROM page_revision p WHERE p.rev_ts > r.range_end AND p.rev_ts <= e.hi)
  FROM runs r, LATERAL (SELECT max(rev_ts) AS hi FROM (SELECT rev_ts FROM page_revision
                        WHERE rev_ts > r.range_end ORDER BY rev_ts, rev_id LIMIT 50000)) e
  WHERE e.hi IS NOT NULL)
SELECT run_no::INTEGER AS run_no, range_start, range_end, rows_loaded FROM runs WHERE run_no > 0
"""


def failure_recovery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a direct load after each commit step, resume it, and compare the lake and the markers
    with one uninterrupted load."""
    return recovery.recovery_drill(
        spark, lambda: _store(spark, tables_dir), lambda name: new_work_dir(spark, name),
        lambda store: _resolved(spark, tables_dir, store), _sources(spark, tables_dir), SOURCE_TYPE, DATA_SOURCE)


REPLAY_START, REPLAY_WEEKS = dt.datetime(2024, 1, 1), 14


def weekly_backfill_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load page_revision in weekly runs, each from the watermark that the run before left; together they
    hold exactly the rows of one load."""
    revisions = read_table(spark, tables_dir, "page_revision")
    cuts = [REPLAY_START + dt.timedelta(weeks=k) for k in range(1, REPLAY_WEEKS + 1)]
    runs = catch_up.load_up_to(revisions, "rev_ts", REPLAY_START, cuts, new_work_dir(spark, "lake") + "/page_revision")
    return spark.createDataFrame([(r.run_no, r.range_start, r.range_end, r.rows_loaded) for r in runs],
                                 "run_no int, range_start timestamp_ntz, range_end timestamp_ntz, rows_loaded bigint")


WEEKLY_BACKFILL_REPLAY_SQL = """
WITH k AS (SELECT unnest(range(1, 15)) AS run_no),
w AS (SELECT run_no, max(rev_ts) AS range_end, count(rev_ts) AS rows_loaded
      FROM k LEFT JOIN page_revision ON rev_ts > TIMESTAMP '2024-01-01' + (run_no - 1) * INTERVAL 7 DAY
                                    AND rev_ts <= TIMESTAMP '2024-01-01' + run_no * INTERVAL 7 DAY GROUP BY run_no)
SELECT run_no::INTEGER AS run_no,
       coalesce(max(range_end) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                TIMESTAMP '2024-01-01') AS range_start, range_end, rows_loaded
FROM w
"""


def _saved(spark: SparkSession, listing: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(spark, name)
    listing.write.parquet(path)
    return spark.read.parquet(path)


ORDERS = {t: (spec.cursor, spec.key) for t, spec in CURSORS.items()}


def _rerun(spark: SparkSession, tables_dir: str, store: LedgerStore) -> tuple[DataFrame, DataFrame]:
    """The failed batches of the ledger, and what became of them when exported again."""
    failed = _saved(spark, ledger_ops.export_batches(store.current("process_statistics")).where(has_status("status", FAILED)),
                    "failed_batches")
    return failed, reexport(store, failed, _sources(spark, tables_dir), ORDERS, new_work_dir(spark, "staging"), DB_NAME)


def rerun_failed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every export batch whose latest state is failed, then export each again with its run's
    bounds over its earlier output. A second rerun finds only what failed again."""
    listing = _saved(spark, failed_batch_list(spark, tables_dir), "rerun_list")
    _rerun(spark, tables_dir, _store(spark, tables_dir))
    return listing


def rerun_failed_batches_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every failed batch again and show the state that this leaves: its new version, whether an
    error remains, and the rows exported."""
    failed, outcomes = _rerun(spark, tables_dir, _store(spark, tables_dir))
    return failed.select("id", F.col("version").alias("old_version")).join(outcomes, "id").select(
        "id", "old_version", F.col("version").alias("new_version"), "status", F.col("error").isNotNull().alias("has_error"),
        "exported_rows", "first_key", "last_key")


def _resume(spark: SparkSession, tables_dir: str, store: LedgerStore) -> DataFrame:
    root = new_work_dir(spark, "resume")
    return recovery.resume_runs(store, _sources(spark, tables_dir), ORDERS, f"{root}/staging", f"{root}/lake",
                                f"{root}/quarantine", DB_NAME, read_table(spark, tables_dir, "staged_file"))


def resume_interrupted_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the interrupted runs with their open batches per table, then finish each run with its
    own id and bounds: export the open batches, convert, move markers, record its final status."""
    listing = _saved(spark, interrupted_run_list(spark, tables_dir), "resume_list")
    _resume(spark, tables_dir, _store(spark, tables_dir))
    return listing


def resume_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish every interrupted run and show, per run, what was exported and how it ended."""
    return _resume(spark, tables_dir, _store(spark, tables_dir))


def undo_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the lake copy's latest run and every later run back, so that the next load repeats them: per
    table, the watermark before and after, the lake rows removed and the source rows to load again."""
    store, sources = _store(spark, tables_dir), _sources(spark, tables_dir)
    lake = read_table(spark, tables_dir, "lake_page")
    first_run = lake.agg(F.max("process_id")).first()[0] or 0
    path = _named_lake(spark, tables_dir, "wiki_page_loaded")
    before = spark.table("wiki_page_loaded").count()
    watermarks = _saved(spark, undo.watermarks_before(store, sources, ORDERS, first_run, DB_NAME), "watermarks")
    undo.undo_runs(store, {"wiki_page": ("wiki_page_loaded", path)}, watermarks, first_run, DB_NAME)
    removed = spark.table("wiki_page_loaded").agg((F.lit(before) - F.count(F.lit(1))).alias("removed_rows")) \
        .withColumn("source_table", F.lit("wiki_page"))
    resets = {r["source_table"]: r["watermark_after"] for r in watermarks.collect()}
    reload = [sources[t].where(F.col(ORDERS[t][0]) > F.lit(text).try_cast(sources[t].schema[ORDERS[t][0]].dataType))
              .agg(F.count(F.lit(1)).alias("reload_rows")).withColumn("source_table", F.lit(t)) for t, text in resets.items()]
    if not reload:
        return watermarks.select("*", F.lit(0).cast("bigint").alias("removed_rows"), F.lit(0).cast("bigint").alias("reload_rows"))
    return watermarks.join(removed, "source_table", "left").join(reduce(DataFrame.unionByName, reload), "source_table") \
        .select("source_table", "watermark_before", "watermark_after", "removed_rows", "reload_rows")


_UNDONE = " UNION ALL ".join(f"""
SELECT m.source_table, m.column_end AS watermark_before, coalesce(a.text, m.column_end) AS watermark_after,
       {removed} AS removed_rows,
       (SELECT count(*) FROM {t} WHERE {c} > try_cast(coalesce(a.text, m.column_end) AS {kind})) AS reload_rows
FROM m, (SELECT arg_min(starting_value, try_cast(starting_value AS {kind})) AS text FROM b WHERE source_table = '{t}') a
WHERE m.source_table = '{t}'""" for t, c, kind, removed in (
    ("wiki_page", "touched", "TIMESTAMP", "(SELECT count(*) FROM lake_page WHERE process_id >= (SELECT max(process_id) FROM lake_page))"),
    ("page_revision", "rev_ts", "TIMESTAMP", "NULL"), ("wiki_user", "user_id", "BIGINT", "NULL")))
UNDO_LOADS_SQL = f"""
WITH m AS (SELECT * FROM {CUR_MARKERS} WHERE db_name = 'wiki'),
b AS (SELECT * FROM {CUR_STATS} WHERE trim(stage) IN ('Ingestion-Driver', 'Ingestion-Worker')
      AND process_id >= (SELECT max(process_id) FROM lake_page))
""" + _UNDONE

RERUN_FAILED_BATCHES_SQL = FAILED_BATCH_LIST_SQL
RESUME_INTERRUPTED_RUN_SQL = INTERRUPTED_RUN_LIST_SQL

# Each unfinished batch with the rows between its run's bounds, cut at its offset and limit.
_EXPORTED = f"""
WITH s AS (SELECT *, coalesce(json_extract_string(rerun_params, '$.ColumnStart'), starting_value) AS start_text,
                  lower(trim(status)) AS state
           FROM {CUR_STATS} WHERE trim(stage) IN ('Ingestion-Driver', 'Ingestion-Worker')),
p AS (SELECT * FROM process_status QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1),
b AS (SELECT s.*, (SELECT arg_min(m.column_end, m.written_at) FROM table_marker m WHERE m.db_name = 'wiki'
                   AND m.source_table = s.source_table AND m.written_at >= p.start_time) AS end_text
      FROM s LEFT JOIN p ON p.id = s.process_id WHERE s.state <> 'completed'),
r AS (SELECT 'wiki_page' AS t, touched AS ts, NULL::BIGINT AS n, page_id AS key FROM wiki_page WHERE touched IS NOT NULL
      UNION ALL SELECT 'page_revision', rev_ts, NULL, rev_id FROM page_revision WHERE rev_ts IS NOT NULL
      UNION ALL SELECT 'wiki_user', NULL, user_id, user_id FROM wiki_user),
x AS (SELECT b.id, r.key, row_number() OVER (PARTITION BY b.id ORDER BY r.ts, r.n, r.key) AS k, b.batch_offset, b.batch_limit
      FROM b JOIN r ON r.t = b.source_table AND CASE WHEN r.t = 'wiki_user'
        THEN r.n > try_cast(start_text AS BIGINT) AND r.n <= try_cast(end_text AS BIGINT)
        ELSE r.ts > try_cast(start_text AS TIMESTAMP) AND r.ts <= try_cast(end_text AS TIMESTAMP) END),
e AS (SELECT id, count(*) AS exported_rows, arg_min(key, k) AS first_key, arg_max(key, k) AS last_key FROM x
      WHERE k > batch_offset AND k <= batch_offset + batch_limit GROUP BY id),
o AS (SELECT b.id, b.process_id, b.version, b.state, coalesce(exported_rows, 0) AS exported_rows, first_key, last_key,
             CASE WHEN b.source_table = 'wiki_user'
                  THEN try_cast(start_text AS BIGINT) IS NOT NULL AND try_cast(end_text AS BIGINT) IS NOT NULL
                  ELSE try_cast(start_text AS TIMESTAMP) IS NOT NULL AND try_cast(end_text AS TIMESTAMP) IS NOT NULL
             END AND batch_offset IS NOT NULL AND batch_limit IS NOT NULL
             AND b.source_table IN ('wiki_page', 'page_revision', 'wiki_user') AS good
      FROM b LEFT JOIN e ON e.id = b.id)"""
RERUN_FAILED_BATCHES_OUTCOME_SQL = _EXPORTED + """
SELECT id, version AS old_version, (SELECT max(version) + 1 FROM process_statistics) AS new_version,
       CASE WHEN good THEN 'completed' ELSE 'failed' END AS status, NOT good AS has_error, exported_rows, first_key, last_key
FROM o WHERE state = 'failed'
"""
RESUME_OUTCOME_SQL = _EXPORTED + """
SELECT p.id AS process_id, count(o.id) FILTER (good) AS exported_batches,
       coalesce(sum(exported_rows), 0)::BIGINT AS exported_rows, count(o.id) FILTER (NOT good) AS failed_batches,
       CASE WHEN count(o.id) FILTER (NOT good) > 0 THEN 'failed' ELSE 'completed' END AS final_status
FROM p LEFT JOIN o ON o.process_id = p.id WHERE lower(trim(p.status)) <> 'completed' GROUP BY p.id
"""
