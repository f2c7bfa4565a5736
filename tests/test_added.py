"""Queries built from their stated purpose: against reference SQL, and a restart of the source
stream that adds nothing."""

from __future__ import annotations

import tempfile

import pytest

from tidemark.jobs import batching, lake_history, ledger_reports, loads, stats, streams
from tidemark.streaming import jobs

from .oracle import assert_matches

CASES = [
    (batching.watermark_format, batching.WATERMARK_FORMAT_SQL),
    (ledger_reports.table_load_history, ledger_reports.TABLE_LOAD_HISTORY_SQL),
    (ledger_reports.stuck_runs, ledger_reports.STUCK_RUNS_SQL),
    (ledger_reports.watermark_lag, ledger_reports.WATERMARK_LAG_SQL),
    (loads.weekly_backfill_replay, loads.WEEKLY_BACKFILL_REPLAY_SQL),
    (lake_history.page_version_history, lake_history.PAGE_VERSION_HISTORY_SQL),
    (lake_history.enrich_revisions, lake_history.ENRICH_REVISIONS_SQL),
    (lake_history.lake_full_resync, lake_history.LAKE_FULL_RESYNC_SQL),
    (stats.cursor_column_profile, stats.CURSOR_COLUMN_PROFILE_SQL),
    (streams.stream_source_ingest, streams.STREAM_SOURCE_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_source_stream_restart_adds_nothing(spark, sf001):
    revs = spark.read.parquet(f"{sf001}/page_revision.parquet")
    landing, work = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(prefix="work-", dir="/tmp")
    revs.where("rev_id % 2 = 0").coalesce(1).write.parquet(f"{landing}/a")

    def run():
        return jobs.source_ingest(spark, f"{landing}/*", None, revs.schema, f"{work}/lake", f"{work}/ckpt")

    assert run().count() == revs.where("rev_id % 2 = 0").count()
    assert run().count() == revs.where("rev_id % 2 = 0").count()
    revs.where("rev_id % 2 = 1").coalesce(1).write.parquet(f"{landing}/b")
    lake = run()
    assert lake.exceptAll(revs).isEmpty() and revs.exceptAll(lake).isEmpty()


def test_second_resync_finds_no_change(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/wiki_page.parquet")
    lake = spark.read.parquet(f"{sf001}/lake_page.parquet")
    first, copy = lake_history.resync(lake, pages, tempfile.mkdtemp(prefix="resync-", dir="/tmp") + "/a")
    assert first.count() > 0
    assert copy.select(pages.columns).exceptAll(pages).isEmpty() and copy.count() == pages.count()
    again, _ = lake_history.resync(copy, pages, tempfile.mkdtemp(prefix="resync-", dir="/tmp") + "/b")
    assert again.isEmpty()


def test_text_order_is_mirrored(spark):
    words = ["", "a", "ab", "b", "é", "zz", "\U0001F600"]
    rows = spark.createDataFrame([(w,) for w in words], "w string")
    mirrored = rows.orderBy(lake_history._smallest_last(rows["w"]).desc()).collect()
    assert [r["w"] for r in mirrored] == sorted(words, key=lambda w: w.encode())
