"""Reports on deltas and their batches: exact batch assignment, plans, pages, edge ties, late rows.

All positions come from ``operators.ordering.rank_in_order`` (two-phase ranking), never from a
window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cursor import display_text, micros_between, parse_cursor_text, typed_literal, watermark_text
from ..functions.vocabulary import INGESTION_DRIVER
from ..operators import ordering
from ..operators.current import current
from ..operators.incremental import delta_summary as summarize_delta
from ..operators.incremental import incremental_filter as keep_after
from ..operators.incremental import key_range
from ..session import new_work_dir, saved
from ..sinks.ledger import LedgerStore
from ..sources.tables import read_table
from .wiki import CURSORS, DB_NAME

# Parameters of the page_revision batching reports.
REVISION_START = "2024-01-01 00:00:00"
REVISION_BATCH = 2000
PLAN_START = "2024-03-20 00:00:00"
PAGE_OFFSET, PAGE_LIMIT = 4000, 2000
FILTER_LOW, FILTER_HIGH = "2024-03-01 00:00:00", "2024-03-15 00:00:00"
USER_LOW, USER_HIGH = 50, 5000
# Batch sizes of the edge-tie report, per table.
EDGE_BATCHES = {"wiki_page": 500, "page_revision": 2000}


def _revision_delta(spark: SparkSession, tables_dir: str, start: str) -> DataFrame:
    return keep_after(read_table(spark, tables_dir, "page_revision"), "rev_ts", start)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page_revision row past the start, with its exact position in (rev_ts, rev_id) order
    and its batch of 2000 rows."""
    delta = _revision_delta(spark, tables_dir, REVISION_START).select("rev_id", "rev_ts")
    batched = ordering.assign_batches(delta, ["rev_ts", "rev_id"], REVISION_BATCH)
    return batched.select("rev_id", "rev_ts", "position", "batch_no")


ASSIGN_BATCHES_SQL = """
SELECT rev_id, rev_ts, position, position // 2000 AS batch_no
FROM (SELECT rev_id, rev_ts, row_number() OVER (ORDER BY rev_ts, rev_id) - 1 AS position
      FROM page_revision WHERE rev_ts > TIMESTAMP '2024-01-01 00:00:00')
"""


def plan_batches(delta: DataFrame, cursor: str, key: str, batch_size: int) -> DataFrame:
    """One pending plan row per batch of a delta: offset, limit, true count and its bounds."""
    batched = ordering.assign_batches(delta.select(cursor, key), [cursor, key], batch_size)
    bounds = ordering.batch_bounds(batched, cursor, key)
    return bounds.select(
        "batch_no", (F.col("batch_no") * F.lit(batch_size)).alias("batch_offset"),
        F.lit(batch_size).cast("bigint").alias("batch_limit"), "record_count",
        "first_cursor", "last_cursor", "first_key", "last_key", F.lit("pending").alias("status"))


def batch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch plan of page_revision's rows after 2024-03-20, 2000 rows per batch, appended to
    the statistics ledger as pending batches of a new run."""
    plan = saved(plan_batches(_revision_delta(spark, tables_dir, PLAN_START), "rev_ts", "rev_id", REVISION_BATCH), "batch_plan")
    store = LedgerStore(spark, new_work_dir(spark, "ledger"), seed_dir=tables_dir)
    run_id = int(store.read("process_status").agg(F.max("id")).first()[0] or 0) + 1
    store.append("process_statistics", plan.select(
        F.concat_ws("/", F.lit(str(run_id)), F.lit("page_revision"), F.col("batch_no").cast("string")).alias("id"),
        F.lit(run_id).cast("bigint").alias("process_id"), F.lit("Structured").alias("source_type"),
        F.lit("Aurora").alias("data_source"), F.lit("page_revision").alias("source_table"),
        F.lit("page_revision").alias("target_table"), F.lit(INGESTION_DRIVER).alias("stage"), "status",
        F.col("first_cursor").cast("string").alias("column_start"), F.col("last_cursor").cast("string").alias("column_end"),
        "batch_limit", "batch_offset", F.lit(None).cast("string").alias("batch_id"), F.lit("rev_ts").alias("column_name"),
        F.lit(PLAN_START).alias("starting_value"), F.col("record_count").alias("job_records_count"),
        F.lit(None).cast("string").alias("rerun_params"), F.lit(None).cast("string").alias("job_type"),
        F.lit(None).cast("string").alias("error"), F.lit(INGESTION_DRIVER).alias("created_by"),
        F.lit(INGESTION_DRIVER).alias("updated_by")))
    return plan


BATCH_PLAN_SQL = """
WITH d AS (SELECT rev_id, rev_ts, row_number() OVER (ORDER BY rev_ts, rev_id) - 1 AS position
           FROM page_revision WHERE rev_ts > TIMESTAMP '2024-03-20 00:00:00')
SELECT position // 2000 AS batch_no, (position // 2000) * 2000 AS batch_offset,
       CAST(2000 AS BIGINT) AS batch_limit, count(*) AS record_count,
       arg_min(rev_ts, position) AS first_cursor, arg_max(rev_ts, position) AS last_cursor,
       arg_min(rev_id, position) AS first_key, arg_max(rev_id, position) AS last_key,
       'pending' AS status
FROM d GROUP BY 1
"""


def ordered_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 4000 to 5999 of page_revision's delta in (rev_ts, rev_id) order, all columns."""
    delta = _revision_delta(spark, tables_dir, REVISION_START)
    page = ordering.ordered_page(delta, ["rev_ts", "rev_id"], PAGE_OFFSET, PAGE_LIMIT)
    return page.select("position", *delta.columns)


ORDERED_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY rev_ts, rev_id) - 1 AS position, *
  FROM page_revision WHERE rev_ts > TIMESTAMP '2024-01-01 00:00:00')
WHERE position >= 4000 AND position < 6000
"""


def batch_edge_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, how many batch edges fall inside a run of equal cursor values."""
    parts = []
    for table, size in EDGE_BATCHES.items():
        spec = CURSORS[table]
        delta = keep_after(read_table(spark, tables_dir, table), spec.cursor, REVISION_START)
        batched = ordering.assign_batches(delta.select(spec.cursor, spec.key), [spec.cursor, spec.key], size)
        bounds = saved(ordering.batch_bounds(batched, spec.cursor, spec.key), "batch_bounds")
        ties = ordering.edge_ties(bounds)
        per_batch = bounds.join(ties, "batch_no", "left")
        parts.append(per_batch.agg(
            F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("delta_rows"),
            F.count(F.lit(1)).alias("batches"),
            F.count(F.when(F.col("tied"), 1)).alias("tied_edges"),
        ).select(F.lit(table).alias("source_table"), "delta_rows", "batches",
                 F.greatest(F.col("batches") - 1, F.lit(0)).cast("bigint").alias("edges"), "tied_edges"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BATCH_EDGE_TIES_SQL = """
WITH d AS (
  SELECT 'wiki_page' AS source_table, touched AS c,
         (row_number() OVER (ORDER BY touched, page_id) - 1) // 500 AS b, page_id AS k
  FROM wiki_page WHERE touched > TIMESTAMP '2024-01-01 00:00:00'
  UNION ALL
  SELECT 'page_revision', rev_ts, (row_number() OVER (ORDER BY rev_ts, rev_id) - 1) // 2000, rev_id
  FROM page_revision WHERE rev_ts > TIMESTAMP '2024-01-01 00:00:00'),
bb AS (SELECT source_table, b, count(*) AS n, arg_min(c, struct_pack(c, k)) AS first_c,
              arg_max(c, struct_pack(c, k)) AS last_c FROM d GROUP BY 1, 2),
t AS (SELECT 'wiki_page' AS source_table UNION ALL SELECT 'page_revision')
SELECT t.source_table, coalesce(sum(bb.n), 0)::BIGINT AS delta_rows, count(bb.b) AS batches,
       greatest(count(bb.b) - 1, 0)::BIGINT AS edges,
       (SELECT count(*) FROM bb x JOIN bb y ON x.source_table = y.source_table AND y.b = x.b + 1
        WHERE x.source_table = t.source_table AND x.last_c = y.first_c) AS tied_edges
FROM t LEFT JOIN bb ON bb.source_table = t.source_table GROUP BY t.source_table
"""


def _current_marker(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    markers = current(read_table(spark, tables_dir, "table_marker"), "table_marker")
    return markers.where((F.col("db_name") == DB_NAME) & (F.col("source_table") == table))


def delta_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_revision's delta past its current marker: size, batches needed, first and last cursor.

    The marker row is one value; it is read as a typed literal so the cursor filter is pushed to
    the scan.
    """
    marker = _current_marker(spark, tables_dir, "page_revision").select(
        parse_cursor_text(F.col("column_end"), read_table(spark, tables_dir, "page_revision").schema["rev_ts"].dataType)
        .alias("start"), "data_size").collect()
    revisions = read_table(spark, tables_dir, "page_revision")
    if not marker:
        return spark.createDataFrame([], "source_table string, delta_rows bigint, batch_count bigint, "
                                         "first_cursor timestamp_ntz, last_cursor timestamp_ntz")
    start, size = marker[0]["start"], marker[0]["data_size"]
    delta = revisions.where(F.col("rev_ts") > typed_literal(start, revisions.schema["rev_ts"].dataType))
    return summarize_delta(delta, "rev_ts", size).select(
        F.lit("page_revision").alias("source_table"), "delta_rows", "batch_count", "first_cursor", "last_cursor")


DELTA_SUMMARY_SQL = """
WITH m AS (SELECT arg_max(column_end, version) AS e, arg_max(data_size, version) AS s FROM table_marker
           WHERE db_name = 'wiki' AND source_table = 'page_revision')
SELECT 'page_revision' AS source_table, count(p.rev_id) AS delta_rows,
       CAST(ceil(count(p.rev_id) / max(m.s)) AS BIGINT) AS batch_count,
       min(p.rev_ts) AS first_cursor, max(p.rev_ts) AS last_cursor
FROM m LEFT JOIN page_revision p ON p.rev_ts > CAST(m.e AS TIMESTAMP)
"""


def incremental_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_revision rows with 2024-03-01 < rev_ts <= 2024-03-15, every column unchanged."""
    return keep_after(read_table(spark, tables_dir, "page_revision"), "rev_ts", FILTER_LOW, FILTER_HIGH)


INCREMENTAL_FILTER_SQL = """
SELECT * FROM page_revision
WHERE rev_ts > TIMESTAMP '2024-03-01 00:00:00' AND rev_ts <= TIMESTAMP '2024-03-15 00:00:00'
"""


def key_range_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wiki_user rows with 50 <= user_id <= 5000, both ends included."""
    return key_range(read_table(spark, tables_dir, "wiki_user"), "user_id", USER_LOW, USER_HIGH)


KEY_RANGE_EXTRACT_SQL = "SELECT * FROM wiki_user WHERE user_id BETWEEN 50 AND 5000"


def late_row_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions whose rev_ts is older than the newest rev_ts of any revision with a smaller rev_id:
    rows a cursor load would miss, with how far behind they are."""
    revs = read_table(spark, tables_dir, "page_revision").select("rev_id", "rev_ts").where(F.col("rev_ts").isNotNull())
    with_prev = ordering.max_before(revs, "rev_id", "rev_ts", out="_prev")
    late = with_prev.where(F.col("rev_ts") < F.col("_prev"))
    lag = micros_between(F.col("_prev"), F.col("rev_ts")) / 1e6
    return late.select("rev_id", "rev_ts", lag.alias("lag_seconds"))


LATE_ROW_CANDIDATES_SQL = """
SELECT rev_id, rev_ts, epoch_us(prev - rev_ts) / 1e6 AS lag_seconds FROM (
  SELECT rev_id, rev_ts, max(rev_ts) OVER (ORDER BY rev_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM page_revision WHERE rev_ts IS NOT NULL)
WHERE rev_ts < prev
"""


def approx_distinct_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages per planned batch of 2000 revisions (HyperLogLog++, 1% error)."""
    delta = _revision_delta(spark, tables_dir, REVISION_START).select("rev_id", "rev_ts", "page_id")
    batched = ordering.assign_batches(delta, ["rev_ts", "rev_id"], REVISION_BATCH)
    return batched.groupBy("batch_no").agg(F.approx_count_distinct("page_id", 0.01).cast("double").alias("distinct_pages"))


def watermark_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revision's cursor rendered two ways: whole-second display text, and the lossless text
    stored as a watermark (fraction kept, trailing zeros dropped)."""
    revs = read_table(spark, tables_dir, "page_revision")
    return revs.select("rev_id", display_text("rev_ts").alias("display"), watermark_text("rev_ts").alias("stored"))


WATERMARK_FORMAT_SQL = """
SELECT rev_id, strftime(rev_ts, '%Y-%m-%d %H:%M:%S') AS display, CAST(rev_ts AS VARCHAR) AS stored
FROM page_revision
"""
