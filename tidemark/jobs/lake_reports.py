"""Audits of the lake copy of wiki_page against its source: counts, duplicates, snapshot, merge,
late rows and deleted keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cursor import parse_cursor_text, typed_literal
from ..operators import lake as lake_ops
from ..operators.current import current
from ..session import new_work_dir
from ..sinks import lake as lake_sink
from ..sources.tables import read_table
from .wiki import DB_NAME

PAGE_COLUMNS = ["page_id", "namespace", "title", "touched", "is_redirect", "page_len", "lang"]


def _lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_page")


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_ops.latest_snapshot(_lake(spark, tables_dir), "page_id", ["touched", "process_id", "page_len"], ["title"])


def _marker_end(spark: SparkSession, tables_dir: str, table: str):
    """The current marker's end for one table, read as the cursor's type (one value)."""
    markers = current(read_table(spark, tables_dir, "table_marker"), "table_marker")
    row = markers.where((F.col("db_name") == DB_NAME) & (F.col("source_table") == table)) \
        .select(parse_cursor_text(F.col("column_end"), read_table(spark, tables_dir, table).schema["touched"].dataType)
                .alias("e")).first()
    return None if row is None else row["e"]


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each run wrote to the lake, repeats included."""
    return _lake(spark, tables_dir).groupBy("process_id").agg(F.count(F.lit(1)).alias("row_count"))


LOAD_COUNTS_SQL = "SELECT process_id, count(*) AS row_count FROM lake_page GROUP BY 1"


def lake_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended to the lake more than once, as a repeated non-idempotent load leaves them."""
    return lake_ops.identical_groups(_lake(spark, tables_dir)).select("page_id", "process_id", "touched", "copies")


LAKE_DUPLICATE_ROWS_SQL = """
SELECT page_id, process_id, touched, count(*) AS copies FROM lake_page
GROUP BY page_id, namespace, title, touched, is_redirect, page_len, lang, process_id HAVING count(*) > 1
"""


def lake_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake reduced to the latest version of each page, as an upserted table would hold it."""
    return _snapshot(spark, tables_dir)


LAKE_LATEST_SNAPSHOT_SQL = """
SELECT page_id, namespace, title, touched, is_redirect, page_len, lang, process_id FROM lake_page
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY touched DESC, process_id DESC, page_len DESC, title ASC) = 1
"""


def deleted_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages still in the lake whose source rows were deleted. The lake is aggregated per page first,
    so the anti join moves one row per page."""
    per_page = _lake(spark, tables_dir).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("lake_rows"), F.max("process_id").alias("last_process_id"))
    return per_page.join(read_table(spark, tables_dir, "wiki_page").select("page_id"), "page_id", "left_anti")


DELETED_ROWS_AUDIT_SQL = """
SELECT page_id, count(*) AS lake_rows, max(process_id) AS last_process_id FROM lake_page
WHERE page_id NOT IN (SELECT page_id FROM wiki_page) GROUP BY 1
"""


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows at or below the lake's high point that never reached the lake: a later cursor
    load will not see them either."""
    lake = _lake(spark, tables_dir)
    high = lake.agg(F.max("touched")).first()[0]
    pages = read_table(spark, tables_dir, "wiki_page")
    if high is None:
        return pages.limit(0).select("page_id", "touched", F.lit(0).cast("bigint").alias("lake_copies"))
    due = pages.where(F.col("touched") <= typed_literal(high, pages.schema["touched"].dataType))
    missing = lake_ops.null_safe_match(due, lake.select(*PAGE_COLUMNS).distinct(), PAGE_COLUMNS, "left_anti")
    copies = lake.groupBy("page_id").agg(F.count(F.lit(1)).alias("lake_copies"))
    return missing.join(copies, "page_id", "left").select(
        "page_id", "touched", F.coalesce("lake_copies", F.lit(0)).cast("bigint").alias("lake_copies"))


LATE_ROW_AUDIT_SQL = """
SELECT w.page_id, w.touched, (SELECT count(*) FROM lake_page l WHERE l.page_id = w.page_id) AS lake_copies
FROM wiki_page w
WHERE w.touched <= (SELECT max(touched) FROM lake_page)
  AND NOT EXISTS (SELECT 1 FROM lake_page l WHERE l.page_id IS NOT DISTINCT FROM w.page_id
    AND l.namespace IS NOT DISTINCT FROM w.namespace AND l.title IS NOT DISTINCT FROM w.title
    AND l.touched IS NOT DISTINCT FROM w.touched AND l.is_redirect IS NOT DISTINCT FROM w.is_redirect
    AND l.page_len IS NOT DISTINCT FROM w.page_len AND l.lang IS NOT DISTINCT FROM w.lang)
"""


def lake_source_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake reconciled with its source both ways, in one row: rows due but missing, superseded
    lake rows, and lake rows of deleted pages."""
    pages = read_table(spark, tables_dir, "wiki_page")
    lake = _lake(spark, tables_dir)
    high = _marker_end(spark, tables_dir, "wiki_page")
    due = pages.where(F.col("touched") <= typed_literal(high, pages.schema["touched"].dataType)) if high is not None \
        else pages.limit(0)
    lake_rows = lake.select(*PAGE_COLUMNS)
    missing = lake_ops.null_safe_match(due, lake_rows.distinct(), PAGE_COLUMNS, "left_anti")
    known = lake_rows.join(pages.select("page_id"), "page_id", "left_semi")
    superseded = lake_ops.null_safe_match(known, pages.select(*PAGE_COLUMNS), PAGE_COLUMNS, "left_anti")
    deleted = lake_rows.join(pages.select("page_id"), "page_id", "left_anti")

    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v"))

    return lake_ops.one_row({"source_due": n(due), "lake_rows": n(lake), "missing": n(missing),
                             "superseded": n(superseded), "deleted": n(deleted)})


_SAME = " AND ".join(f"l.{c} IS NOT DISTINCT FROM w.{c}" for c in PAGE_COLUMNS)
_END = ("(SELECT CAST(arg_max(column_end, version) AS TIMESTAMP) FROM table_marker "
        "WHERE db_name = 'wiki' AND source_table = 'wiki_page')")
LAKE_SOURCE_RECONCILE_SQL = f"""
SELECT (SELECT count(*) FROM wiki_page WHERE touched <= {_END}) AS source_due,
       (SELECT count(*) FROM lake_page) AS lake_rows,
       (SELECT count(*) FROM wiki_page w WHERE w.touched <= {_END}
          AND NOT EXISTS (SELECT 1 FROM lake_page l WHERE {_SAME})) AS missing,
       (SELECT count(*) FROM lake_page l WHERE l.page_id IN (SELECT page_id FROM wiki_page)
          AND NOT EXISTS (SELECT 1 FROM wiki_page w WHERE {_SAME})) AS superseded,
       (SELECT count(*) FROM lake_page l WHERE l.page_id NOT IN (SELECT page_id FROM wiki_page)) AS deleted
"""


def merge_changes_into_snapshot(spark: SparkSession, changes: DataFrame, key: str, columns: list[str],
                                table_root: str, version: int) -> DataFrame:
    """Merge changes into the newest snapshot of a table and publish the result as its next version.

    Readers use ``lake_sink.read_newest_version``, which passes over a version until it is complete.
    """
    snapshot = lake_sink.read_newest_version(spark, table_root).select(*columns)
    lake_sink.write_version(lake_ops.merge_snapshot(snapshot, changes, key, columns), table_root, version)
    return lake_sink.read_newest_version(spark, table_root)


def lake_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows changed since wiki_page's watermark merged into the latest-snapshot table by page."""
    pages = read_table(spark, tables_dir, "wiki_page")
    end = _marker_end(spark, tables_dir, "wiki_page")
    delta = pages.where(F.col("touched") > typed_literal(end, pages.schema["touched"].dataType)) if end is not None \
        else pages.where(F.col("touched").isNotNull())
    snapshot = _snapshot(spark, tables_dir).select(*PAGE_COLUMNS)
    root = new_work_dir(spark, "lake_snapshot")
    lake_sink.write_version(snapshot, root, 1)
    return merge_changes_into_snapshot(spark, delta.select(*PAGE_COLUMNS), "page_id", PAGE_COLUMNS, root, 2)


LAKE_UPSERT_MERGE_SQL = f"""
WITH s AS (SELECT * FROM lake_page QUALIFY row_number() OVER
             (PARTITION BY page_id ORDER BY touched DESC, process_id DESC, page_len DESC, title ASC) = 1),
d AS (SELECT * FROM wiki_page WHERE touched > (SELECT CAST(arg_max(column_end, version) AS TIMESTAMP)
      FROM table_marker WHERE db_name = 'wiki' AND source_table = 'wiki_page'))
SELECT coalesce(d.page_id, s.page_id) AS page_id,
       CASE WHEN d.page_id IS NOT NULL THEN d.namespace ELSE s.namespace END AS namespace,
       CASE WHEN d.page_id IS NOT NULL THEN d.title ELSE s.title END AS title,
       CASE WHEN d.page_id IS NOT NULL THEN d.touched ELSE s.touched END AS touched,
       CASE WHEN d.page_id IS NOT NULL THEN d.is_redirect ELSE s.is_redirect END AS is_redirect,
       CASE WHEN d.page_id IS NOT NULL THEN d.page_len ELSE s.page_len END AS page_len,
       CASE WHEN d.page_id IS NOT NULL THEN d.lang ELSE s.lang END AS lang,
       CASE WHEN d.page_id IS NOT NULL AND s.page_id IS NOT NULL THEN 'updated'
            WHEN d.page_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS action
FROM s FULL OUTER JOIN d ON s.page_id = d.page_id
"""
