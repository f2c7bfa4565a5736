"""Ledger reports against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tidemark.jobs import ledger_reports as lr

from .oracle import assert_matches

NAMES = ["current_runs", "current_markers", "current_batches", "current_files", "ledger_stage_summary",
         "status_normalize", "run_status", "run_batches", "batch_offset_gaps", "planned_vs_loaded",
         "failed_batch_errors", "failed_batch_list", "interrupted_run_list", "run_duration_stats",
         "files_by_status", "catalog_targets", "pending_conversions", "stale_pending_files",
         "orphan_ledger_entries", "manifest_dedupe", "dated_layout", "conversion_lineage", "marker_history",
         "resume_specs"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_matches(getattr(lr, name)(spark, sf001), getattr(lr, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd, name):
    assert_matches(getattr(lr, name)(spark, odd), getattr(lr, name.upper() + "_SQL"), odd)
