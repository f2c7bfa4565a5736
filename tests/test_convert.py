"""Conversion of pending staged files against the brute-force reader."""

from __future__ import annotations

import os

import pytest

from tidemark.jobs import loads

from . import staged_reference as ref
from .conftest import data_root
from .oracle import duck

PENDING = """
WITH f AS (SELECT * FROM file_status QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1),
m AS (SELECT * FROM table_marker QUALIFY row_number() OVER (PARTITION BY db_name, source_table ORDER BY version DESC) = 1)
SELECT file_path FROM f WHERE lower(trim(stage)) = 'ingestion-worker' AND lower(trim(status)) = 'pending'
  AND batch_id IN (SELECT batch_id FROM m)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_convert_counts_match_brute_force(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    prefixes = [r[0] for r in con.execute(PENDING).fetchall()]
    expected = {}
    for path, table, content in con.execute("SELECT file_path, source_table, content FROM staged_file").fetchall():
        if not any(path.startswith(p) for p in prefixes):
            continue
        kinds = [c[1].lower() for c in con.execute(f"DESCRIBE {table}").fetchall()]
        kinds = [{"timestamp": "timestamp_ntz", "integer": "int", "varchar": "string"}.get(k, k) for k in kinds]
        e = expected.setdefault(table, [0, 0, 0])
        e[0] += 1
        for rec in ref.split_records(content):
            reason, _ = ref.parse_record(rec, kinds)
            e[1 if reason is None else 2] += 1
    got = {r["source_table"]: [r["files_read"], r["rows_loaded"], r["bad_records"]]
           for r in loads.convert_pending_staged(spark, d).collect()}
    assert got == expected
