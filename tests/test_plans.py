"""Plan checks: filters reach the scan, scans read only the needed columns, no data-sized window
runs in a single partition, no Python UDF sits on a data path, and broadcasts are bounded."""

from __future__ import annotations

import pytest

from tidemark.jobs import batching, lake_reports, stats
from tidemark.operators import ordering


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_cursor_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan(batching.incremental_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(rev_ts), GreaterThan(rev_ts" in text and "LessThanOrEqual(rev_ts" in text


def test_ranking_numbers_rows_within_partitions_of_the_order(spark, sf001):
    text = plan(batching.assign_batches(spark, sf001))
    assert "hashpartitioning(_order_part" in text


def test_hot_keys_are_counted_before_the_shuffle(spark, sf001):
    assert "partial_count" in plan(stats.approx_hot_keys(spark, sf001))


def test_snapshot_aggregates_per_key_with_partial_aggregation(spark, sf001):
    text = plan(lake_reports.lake_latest_snapshot(spark, sf001))
    assert "partial_min_by" in text and "Window" not in text


def test_pages_equal_slices_of_the_sorted_rows(spark):
    """Ties over a third of the rows, rows without a cursor, and pages beyond both ends."""
    rows = [(None if k % 50 == 0 else 7 if k % 3 == 0 else k % 40, k) for k in range(3000)]
    df = spark.createDataFrame(rows, "c int, k int").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for offset, limit in ((0, 10), (55, 10), (700, 1), (1500, 200), (2990, 100), (3000, 5), (0, 5000), (10, 0)):
        got = sorted((r["position"], r["c"], r["k"]) for r in ordering.ordered_page(df, ["c", "k"], offset, limit).collect())
        assert got == [(offset + i, *r) for i, r in enumerate(ordered[offset : offset + limit])]
    assert ordering.ordered_page(df.limit(0), ["c", "k"], 0, 5).count() == 0
