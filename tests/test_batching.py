"""Batching reports against their reference SQL, at two scales."""

from __future__ import annotations

import pytest

from tidemark.jobs import batching

from .oracle import assert_matches

CASES = [
    (batching.assign_batches, batching.ASSIGN_BATCHES_SQL),
    (batching.batch_plan, batching.BATCH_PLAN_SQL),
    (batching.ordered_page, batching.ORDERED_PAGE_SQL),
    (batching.batch_edge_ties, batching.BATCH_EDGE_TIES_SQL),
    (batching.delta_summary, batching.DELTA_SUMMARY_SQL),
    (batching.incremental_filter, batching.INCREMENTAL_FILTER_SQL),
    (batching.key_range_extract, batching.KEY_RANGE_EXTRACT_SQL),
    (batching.late_row_candidates, batching.LATE_ROW_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)
