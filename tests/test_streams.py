"""Streaming jobs: final results against SQL or the brute-force reader, and restarts from the same
checkpoint that neither repeat nor lose files."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tidemark.jobs import streams
from tidemark.streaming import jobs

from . import staged_reference as ref
from .conftest import data_root
from .oracle import assert_matches, duck

KEYS = {"wiki_page": "page_id", "page_revision": "rev_id", "wiki_user": "user_id"}


def _expected_files(d):
    con = duck(d)
    out = {}
    for path, table, content in con.execute("SELECT file_path, source_table, content FROM staged_file").fetchall():
        kinds = [{"timestamp": "timestamp_ntz", "integer": "int", "varchar": "string"}.get(c[1].lower(), c[1].lower())
                 for c in con.execute(f"DESCRIBE {table}").fetchall()]
        good = bad = 0
        for rec in ref.split_records(content):
            reason, _ = ref.parse_record(rec, kinds)
            good, bad = (good + 1, bad) if reason is None else (good, bad + 1)
        out[path] = (table, good, bad)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_volume_and_run_status_match_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_matches(streams.stream_hourly_volume(spark, d), streams.STREAM_HOURLY_VOLUME_SQL, d)
    assert_matches(streams.stream_run_status(spark, d), streams.STREAM_RUN_STATUS_SQL, d)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_convert_staged_matches_brute_force(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r["file_path"]: (r["source_table"], r["rows_loaded"], r["bad_records"])
           for r in streams.stream_convert_staged(spark, d).collect()}
    assert got == _expected_files(d)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_dedupe_matches_brute_force(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    expected = {}
    rows = con.execute("SELECT file_path, source_table, content FROM staged_file ORDER BY written_at, file_path").fetchall()
    for path, table, content in rows:
        kinds = [{"timestamp": "timestamp_ntz", "integer": "int", "varchar": "string"}.get(c[1].lower(), c[1].lower())
                 for c in con.execute(f"DESCRIBE {table}").fetchall()]
        names = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        for rec in ref.split_records(content):
            reason, values = ref.parse_record(rec, kinds)
            if reason is None:
                key = (table, values[names.index(KEYS[table])])
                first, n = expected.get(key, (path, 0))
                expected[key] = (first, n + 1)
    got = {(r["source_table"], r["row_key"]): (r["first_file"], r["copies"])
           for r in streams.stream_dedupe_staged(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["stream_hourly_volume", "stream_run_status", "stream_source_ingest", "stream_apply_changes"])
def test_tables_of_several_files_match_sql(spark, grown, name):
    assert_matches(getattr(streams, name)(spark, grown), getattr(streams, name.upper() + "_SQL"), grown)


def test_converts_a_table_of_several_files(spark, grown):
    got = {r["file_path"]: (r["source_table"], r["rows_loaded"], r["bad_records"])
           for r in streams.stream_convert_staged(spark, grown).collect()}
    assert got == _expected_files(grown)


def test_dedupes_a_table_of_several_files(spark, grown):
    copies = sum(r["copies"] for r in streams.stream_dedupe_staged(spark, grown).collect())
    assert copies == sum(good for _, good, _ in _expected_files(grown).values()) > 0


def test_restart_repeats_nothing(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_file.parquet").orderBy("written_at", "file_path").collect()
    landing, work = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(prefix="work-", dir="/tmp")
    file_schema = spark.read.parquet(f"{sf001}/staged_file.parquet").schema
    schemas = {t: spark.read.parquet(f"{sf001}/{t}.parquet").schema for t in KEYS}

    def land(rows, name):
        spark.createDataFrame(rows, file_schema).coalesce(1).write.parquet(f"{landing}/{name}")

    def run():
        return jobs.convert_staged(spark, f"{landing}/*", None, file_schema, schemas, f"{work}/lake",
                                   f"{work}/quarantine", f"{work}/out", f"{work}/checkpoint", files_per_trigger=1)

    half = len(staged) // 2
    land(staged[:half], "part1")
    first = {r["file_path"] for r in run().collect()}
    assert len(first) == half
    batches_before = spark.read.parquet(f"{work}/out").select("batch_id").distinct().count()
    run()
    assert spark.read.parquet(f"{work}/out").select("batch_id").distinct().count() == batches_before
    land(staged[half:], "part2")
    final = {r["file_path"]: r for r in run().collect()}
    assert set(final) == {r["file_path"] for r in staged}
    lake_rows = sum(spark.read.parquet(f"{work}/lake/{t}").count() for t in KEYS)
    assert lake_rows == sum(r["rows_loaded"] for r in final.values())


def test_first_occurrences_keep_microseconds(spark):
    from tidemark.streaming import jobs as stream_jobs
    landing, work = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(prefix="work-", dir="/tmp")
    # A made-up staged file with one key twice.
    text = '7,"2024-01-02 03:04:05.123456"\n7,"2024-01-02 03:04:06"\n'
    files = spark.createDataFrame([("f", "t", text)], "file_path string, source_table string, content string") \
        .selectExpr("*", "timestamp'2024-01-03 00:00:00' AS written_at")
    files.write.parquet(f"{landing}/a")
    schema = spark.createDataFrame([], "k bigint, at timestamp_ntz").schema
    found = stream_jobs.first_occurrences(spark, f"{landing}/*", None, files.schema, {"t": schema}, {"t": "k"},
                                          f"{work}/lake", f"{work}/out", f"{work}/checkpoint")
    assert found.first()["copies"] == 2
    files_before = sorted(glob.glob(f"{work}/lake/**/*.parquet", recursive=True))
    stream_jobs.first_occurrences(spark, f"{landing}/*", None, files.schema, {"t": schema}, {"t": "k"},
                                  f"{work}/lake", f"{work}/out", f"{work}/checkpoint")
    assert files_before == sorted(glob.glob(f"{work}/lake/**/*.parquet", recursive=True))
    assert spark.read.parquet(f"{work}/lake/t").selectExpr("string(at)").first()[0] == "2024-01-02 03:04:05.123456"
