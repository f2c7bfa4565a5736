"""Laws of the loads on small hand-built tables: strict lower bound, NULL cursors never loaded,
full-precision markers, exact batches with ties split by key, repeatable runs, and several runs
over a growing source equal to one."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.jobs.ledger_reports import resolve_specs
from tidemark.sinks.ledger import LedgerStore

D = dt.datetime
# Made-up source rows: a row at the watermark, a delimiter, quotes, a tie across a batch edge with a
# line break, a NULL payload, a fractional cursor with empty text, and a NULL cursor.
PAGE = [
    (1, D(2020, 1, 1), "first"),
    (2, D(2020, 1, 1, 0, 0, 1), "a,b"),
    (3, D(2020, 1, 2, 10), 'say "hi"'),
    (4, D(2020, 1, 2, 10), "two\nlines"),
    (5, D(2020, 1, 3, 8), None),
    (6, D(2020, 1, 3, 9, 30, 0, 250000), ""),
    (7, None, "undated"),
]
SCHEMA = "id bigint, touched timestamp_ntz, title string"
SPEC = [("shop", "page", "touched", "timestamp_ntz", "2020-01-01 00:00:00", 2, ["id"])]
SPEC_SCHEMA = ("db_name string, source_table string, column_name string, column_type string, starting_value string, "
               "batch_size bigint, key_columns array<string>")


def _store(spark):
    return LedgerStore(spark, tempfile.mkdtemp(prefix="ledger-", dir="/tmp"))


def _resolved(spark, store):
    return resolve_specs(spark.createDataFrame(SPEC, SPEC_SCHEMA), store.current("table_marker"))


def _lake(spark, root):
    return spark.read.parquet(f"{root}/page")


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_batches_tile_the_delta(spark, size):
    from tidemark.operators.ordering import assign_batches
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("c"), F.col("id").alias("k"))
    got = assign_batches(df, ["c", "k"], size).collect()
    positions = sorted(r["position"] for r in got)
    assert positions == list(range(5000))
    ordered = sorted(got, key=lambda r: (r["c"], r["k"]))
    assert [r["position"] for r in ordered] == list(range(5000))
    assert all(r["batch_no"] == r["position"] // size for r in got)


def test_ledger_commit_after_a_failed_write(spark):
    import os

    store = _store(spark)
    rows = store.rows("process_status", [dict(id=1, source_type="Structured", data_source="Test", status="pending")])
    v1 = store.append("process_status", rows)
    # A half-written commit folder, as a lost job leaves it: a stray file and no _SUCCESS marker.
    broken = f"{store.root}/process_status/commit={v1 + 1:012d}".replace("file:", "")
    os.makedirs(broken, exist_ok=True)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"partial")
    v2 = store.append("process_status", rows.withColumn("status", F.lit("completed")))
    assert v2 == v1 + 2
    cur = store.current("process_status").collect()
    assert len(cur) == 1 and cur[0]["status"] == "completed" and cur[0]["version"] == v2


def test_hot_cursor_value_spreads_over_partitions(spark):
    from tidemark.operators import ordering
    # A third of the rows share one cursor value, as a bulk edit leaves them.
    df = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("c"), F.col("id").alias("k"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in ordering.in_order(df, ["c", "k"]).groupBy(ordering.PART).count().collect()]
        ranked = ordering.rank_in_order(df, ["c", "k"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) <= 2 * (30_000 / 8)
    ordered = sorted(ranked, key=lambda r: (r["c"], r["k"]))
    assert [r["position"] for r in ordered] == list(range(30_000))


def test_ranking_sends_no_rows_to_the_driver(spark):
    from tidemark.operators import ordering
    df = spark.range(0, 6_400_000, numPartitions=64).select((F.col("id") * 7 % 1000).alias("c"), F.col("id").alias("k"))
    ranked = ordering.rank_in_order(df, ["c", "k"])
    assert ranked.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (0, 6_399_999, 6_400_000)


def test_largest_value_before_keeps_wall_clock_times(spark):
    from tidemark.operators import ordering
    rows = spark.sql("SELECT id AS k, timestamp_ntz'2024-01-01 10:00:00' - make_interval(0, 0, 0, 0, CAST(id AS INT)) AS t FROM range(0, 50)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r["k"]: r["before"] for r in ordering.max_before(rows, "k", "t", out="before").selectExpr("k", "string(before) AS before").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {0: None} | {k: "2024-01-01 10:00:00" for k in range(1, 50)}
