"""Results do not depend on the session time zone: time-sensitive jobs run under a zone with
daylight saving still match their reference SQL, which works in UTC."""

from __future__ import annotations

import pytest

from tidemark.jobs import batching, lake_reports, ledger_reports

from .oracle import assert_matches

CASES = [
    (batching.incremental_filter, batching.INCREMENTAL_FILTER_SQL),
    (batching.delta_summary, batching.DELTA_SUMMARY_SQL),
    (batching.batch_plan, batching.BATCH_PLAN_SQL),
    (batching.late_row_candidates, batching.LATE_ROW_CANDIDATES_SQL),
    (lake_reports.lake_latest_snapshot, lake_reports.LAKE_LATEST_SNAPSHOT_SQL),
    (lake_reports.lake_source_reconcile, lake_reports.LAKE_SOURCE_RECONCILE_SQL),
    (ledger_reports.dated_layout, ledger_reports.DATED_LAYOUT_SQL),
    (ledger_reports.stale_pending_files, ledger_reports.STALE_PENDING_FILES_SQL),
    (ledger_reports.table_load_history, ledger_reports.TABLE_LOAD_HISTORY_SQL),
    (ledger_reports.watermark_lag, ledger_reports.WATERMARK_LAG_SQL),
]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_zone(new_york, sf001, job, sql):
    assert_matches(job(new_york, sf001), sql, sf001)
