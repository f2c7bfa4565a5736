"""Load jobs and ledger changes against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tidemark.jobs import loads

from .conftest import data_root
from .oracle import assert_matches

NAMES = ["plan_ingest_run", "incremental_ingest_direct", "incremental_ingest_staged", "parquet_append",
         "catalog_register", "catalog_refresh", "backfill_key_range", "null_cursor_quarantine", "marker_upsert",
         "batch_status_update", "file_status_transition", "ledger_compaction", "catch_up_until_empty", "undo_loads", "lake_file_compaction"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_matches(getattr(loads, name)(spark, sf001), getattr(loads, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd, name):
    assert_matches(getattr(loads, name)(spark, odd), getattr(loads, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("name", ["rerun_failed_batches_outcome", "resume_outcome"])
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_unfinished_batches_export_their_rows(spark, name, folder):
    tables = f"{data_root()}/{folder}"
    assert_matches(getattr(loads, name)(spark, tables), getattr(loads, name.upper() + "_SQL"), tables)


@pytest.mark.parametrize("name", ["incremental_ingest_direct", "incremental_ingest_staged", "plan_ingest_run"])
def test_matches_sql_grown_tables(spark, grown, name):
    assert_matches(getattr(loads, name)(spark, grown), getattr(loads, name.upper() + "_SQL"), grown)
