"""Streaming jobs over the folder of tables: each table's files are the stream's arriving input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..sinks import fs
from ..sources.tables import read_table, table_path
from ..streaming import jobs
from .wiki import CURSORS, SOURCE_TABLES

LATENESS = "21 days"


def _schemas(spark: SparkSession, tables_dir: str) -> dict:
    return {t: read_table(spark, tables_dir, t).schema for t in SOURCE_TABLES}


def _arrivals(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder where a table's files arrive, and the file name to take from it if the table is a single file there."""
    path = table_path(tables_dir, name)
    return (path, None) if fs.is_dir(spark, path) else (tables_dir, f"{name}.parquet")


def stream_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per hour of their own timestamp, counted as a stream that accepts rows up to three
    weeks late."""
    root = new_work_dir(spark, "stream_hourly")
    schema = read_table(spark, tables_dir, "page_revision").schema
    return jobs.hourly_volume(spark, *_arrivals(spark, tables_dir, "page_revision"), schema, f"{root}/out", f"{root}/checkpoint",
                              lateness=LATENESS)


STREAM_HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', rev_ts) AS window_start, date_trunc('hour', rev_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS revisions, sum(byte_len)::BIGINT AS bytes, count(DISTINCT page_id) AS pages
FROM page_revision WHERE rev_ts IS NOT NULL GROUP BY 1, 2
"""


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's derived status, kept current while the batch ledger streams in."""
    root = new_work_dir(spark, "stream_run_status")
    schema = read_table(spark, tables_dir, "process_statistics").schema
    return jobs.run_status(spark, *_arrivals(spark, tables_dir, "process_statistics"), schema, f"{root}/out", f"{root}/checkpoint")


STREAM_RUN_STATUS_SQL = """
WITH c AS (SELECT * FROM process_statistics QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1)
SELECT process_id, count(*) AS batches, count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed_batches,
       count(*) FILTER (WHERE lower(trim(status)) NOT IN ('completed', 'failed') OR status IS NULL) AS open_batches,
       CASE WHEN count(*) FILTER (WHERE lower(trim(status)) = 'failed') > 0 THEN 'failed'
            WHEN count(*) FILTER (WHERE lower(trim(status)) NOT IN ('completed', 'failed') OR status IS NULL) > 0
            THEN 'pending' ELSE 'completed' END AS status
FROM c WHERE trim(stage) IN ('Ingestion-Driver', 'Ingestion-Worker') GROUP BY 1
"""


def stream_convert_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged file converted into the streaming lake exactly once, as files arrive."""
    root = new_work_dir(spark, "stream_convert")
    file_schema = read_table(spark, tables_dir, "staged_file").schema
    return jobs.convert_staged(spark, *_arrivals(spark, tables_dir, "staged_file"), file_schema, _schemas(spark, tables_dir),
                               f"{root}/lake", f"{root}/quarantine", f"{root}/out", f"{root}/checkpoint")


def stream_dedupe_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first occurrence of every source key across the stream of staged files."""
    root = new_work_dir(spark, "stream_dedupe")
    file_schema = read_table(spark, tables_dir, "staged_file").schema
    keys = {t: CURSORS[t].key for t in SOURCE_TABLES}
    return jobs.first_occurrences(spark, *_arrivals(spark, tables_dir, "staged_file"), file_schema, _schemas(spark, tables_dir),
                                  keys, f"{root}/lake", f"{root}/out", f"{root}/checkpoint")


def stream_source_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_revision read as a stream of newly inserted rows and appended to the lake exactly once."""
    root = new_work_dir(spark, "stream_ingest")
    schema = read_table(spark, tables_dir, "page_revision").schema
    return jobs.source_ingest(spark, *_arrivals(spark, tables_dir, "page_revision"), schema, f"{root}/lake", f"{root}/checkpoint")


STREAM_SOURCE_INGEST_SQL = "SELECT * FROM page_revision"


def stream_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wiki_page as its change log leaves it, with each page's latest change."""
    root = new_work_dir(spark, "stream_changes")
    return jobs.apply_changes(spark, read_table(spark, tables_dir, "wiki_page"), *_arrivals(spark, tables_dir, "page_change"),
                              read_table(spark, tables_dir, "page_change").schema, "page_id", f"{root}/lake", "wiki_page_followed",
                              f"{root}/checkpoint")


STREAM_APPLY_CHANGES_SQL = """
WITH c AS (SELECT * FROM page_change QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY change_id DESC) = 1)
SELECT page_id, namespace, title, touched, is_redirect, page_len, lang, change_id FROM c WHERE lower(trim(change_type)) <> 'delete'
UNION ALL SELECT *, NULL FROM wiki_page WHERE page_id NOT IN (SELECT page_id FROM c)
"""
