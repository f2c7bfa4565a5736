"""Lake audits against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tidemark.jobs import lake_reports as lk

from .oracle import assert_matches

NAMES = ["load_counts", "lake_duplicate_rows", "lake_latest_snapshot", "deleted_rows_audit", "late_row_audit",
         "lake_source_reconcile", "lake_upsert_merge"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_matches(getattr(lk, name)(spark, sf001), getattr(lk, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd, name):
    assert_matches(getattr(lk, name)(spark, odd), getattr(lk, name.upper() + "_SQL"), odd)
