"""Rerun parameters decoded against a plain JSON reading, spec validation by name, and the
recovery drill."""

from __future__ import annotations

import json
import os

import pytest

from tidemark.jobs import ledger_reports, loads

from .conftest import data_root
from .oracle import duck

CURRENT = "SELECT id, rerun_params FROM process_statistics QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1"


def _expected(rows):
    out = []
    for id_, params in rows:
        if params is None or not params.strip():
            continue
        try:
            value = json.loads(params)
        except ValueError:
            value = None
        if isinstance(value, dict):
            out.append((id_, "export", value.get("BatchID"), value.get("TableName"), value.get("ColumnName"),
                        value.get("ColumnStart"), None, None, None))
        elif isinstance(value, list):
            out += [(id_, "files", e.get("batch_id"), e.get("source_table"), None, None, e.get("id"),
                     e.get("file_path"), e.get("process_id")) for e in value]
        else:
            out.append((id_, "invalid", None, None, None, None, None, None, None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_rerun_params_decode(spark, folder):
    d = os.path.join(data_root(), folder)
    got = sorted((tuple(r) for r in ledger_reports.rerun_params_decode(spark, d).collect()), key=repr)
    assert got == _expected(duck(d).execute(CURRENT).fetchall())


def test_specs_rejected_by_name(spark, tmp_path):
    good = ("wiki", "wiki_page", "touched", "timestamp_ntz", "2024-01-01", 10)
    rows = {
        good: "ok",
        ("wiki", "Wiki_Page ", *good[2:]): "missing_table",
        ("wiki", "page_link", *good[2:]): "missing_table",
        ("wiki", "wiki_page", "", "text", "x", 0): "missing_cursor",
        ("wiki", "wiki_page", "touched", "text", "x", 0): "bad_type",
        ("wiki", "wiki_user", "user_id", "bigint", "2024-01-01", 0): "bad_start",
        ("wiki", "wiki_user", "user_id", "int", "99999999999", 1): "bad_start",
        ("wiki", "page_revision", "rev_ts", "timestamp", None, 5): "bad_start",
        ("wiki", "page_revision", "rev_ts", "date", "2024-02-03", None): "bad_batch_size",
        ("other", "wiki_user", "user_id", "bigint", "17", -1): "bad_batch_size",
    }
    schema = "db_name string, source_table string, column_name string, column_type string, starting_value string, batch_size long"
    spark.createDataFrame([*rows, good], schema).write.parquet(f"{tmp_path}/table_spec.parquet")
    got = sorted(tuple(r) for r in loads.validate_table_specs(spark, str(tmp_path)).collect())
    assert got == sorted((r[0], r[1], reason == "ok", reason) for r, reason in [*rows.items(), (good, "ok")])


def test_recovery_drill_converges(spark, sf0001):
    rows = loads.failure_recovery_check(spark, sf0001).collect()
    assert len(rows) == 4 and all(r["lake_identical"] and r["markers_identical"] for r in rows)
    assert all(r["lake_rows"] == r["expected_rows"] > 0 for r in rows)


def test_recovery_drill_with_user_ids_of_five_digits(spark, grown):
    rows = loads.failure_recovery_check(spark, grown).collect()
    assert len(rows) == 4 and all(r["lake_identical"] and r["markers_identical"] for r in rows)
