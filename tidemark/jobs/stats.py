"""Statistics for planning big loads: cursor cut points, hot keys, sliced reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import approx, ordering
from ..operators.risk import score_failure_risk
from ..sources import jdbc
from ..sources.tables import read_table
from .wiki import CURSORS

HOT_SHARE = 0.01
SLICE_LOWER, SLICE_UPPER, SLICES = 1, 100_000, 8


def approx_cursor_cut_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile cut points 1..99 of page_revision's cursor, to split a huge delta into ordered
    buckets of similar size."""
    qs = [q / 100 for q in range(1, 100)]
    cuts = approx.cut_points(read_table(spark, tables_dir, "page_revision"), "rev_ts", qs)
    return cuts.select((F.col("_i") + 1).cast("int").alias("q"), "cut")


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages holding at least 1% of all revisions, so batching and joins can treat them apart."""
    return approx.heavy_hitters(read_table(spark, tables_dir, "page_revision"), "page_id", HOT_SHARE)


def jdbc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_revision read as parallel slices over rev_id, the way a database table is read; each
    row exactly once whatever the bounds."""
    return jdbc.read_sliced(read_table(spark, tables_dir, "page_revision"), "rev_id", SLICE_LOWER, SLICE_UPPER, SLICES)


JDBC_SCAN_SQL = "SELECT * FROM page_revision"


def batch_failure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export batch scored with a failure probability learned from the ledger."""
    return score_failure_risk(read_table(spark, tables_dir, "process_statistics"))


def column_profile(table: DataFrame, key: str) -> DataFrame:
    """For every integer and timestamp column: rows without value, distinct values, the most rows that
    share one value, and rows whose value is below that of a row with a smaller key."""
    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.TimestampNTZType, T.TimestampType)
    columns = [f.name for f in table.schema.fields if isinstance(f.dataType, whole)]
    cells = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                             for c in columns])).alias("cell")).select("cell.*")
    has_value = F.col("value").isNotNull()
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(~has_value, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(has_value, F.col("n"))), F.lit(0)).alias("largest_tie"))
    seen = ordering.largest_before(table.select(*columns), [key], {f"{c}_before": c for c in columns})
    late = seen.agg(*[F.count(F.when(F.col(c) < F.col(f"{c}_before"), 1)).alias(c) for c in columns]) \
        .unpivot([], columns, "column_name", "late_rows")
    zero = F.lit(0).cast("bigint")
    return late.join(values, "column_name", "left").select(
        "column_name", *[F.coalesce(c, zero).alias(c) for c in ("null_rows", "distinct_values", "largest_tie", "late_rows")])


def cursor_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column that could serve as a table's cursor, with what a load by it would miss or tie."""
    parts = [column_profile(read_table(spark, tables_dir, t), spec.key).select(F.lit(t).alias("source_table"), "*")
             for t, spec in CURSORS.items()]
    return reduce(DataFrame.unionByName, parts)


_PROFILED = [("wiki_page", "page_id", ("page_id", "namespace", "touched", "page_len")),
             ("page_revision", "rev_id", ("rev_id", "page_id", "actor_id", "rev_ts", "byte_len")),
             ("wiki_user", "user_id", ("user_id", "registered", "edit_count"))]
CURSOR_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source_table, '{c}' AS column_name, count(*) FILTER (v IS NULL) AS null_rows,
       count(DISTINCT v) AS distinct_values,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})) AS largest_tie,
       count(*) FILTER (v < top) AS late_rows
FROM (SELECT {c} AS v, max({c}) OVER (ORDER BY {key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM {t})
""" for t, key, columns in _PROFILED for c in columns)
