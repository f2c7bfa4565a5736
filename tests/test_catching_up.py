"""Loads by arrival, from a config file and from a change log."""

from __future__ import annotations

import json
import logging
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import catching_up, loads, streams
from tidemark.session import new_work_dir
from tidemark.sources.config import config_entries
from tidemark.streaming import jobs

from .conftest import data_root
from .oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module, name", [(catching_up, "lookback_load"), (catching_up, "page_activity_refresh"), (streams, "stream_apply_changes")])
def test_matches_sql(spark, folder, module, name):
    tables = f"{data_root()}/{folder}"
    assert_matches(getattr(module, name)(spark, tables), getattr(module, name.upper() + "_SQL"), tables)


def test_lookback_equals_loads_day_by_day(spark, sf0001):
    """The loads played through one after another."""
    rows = duck(sf0001).execute("SELECT arrived_at::DATE, rev_ts FROM page_revision JOIN revision_arrival USING (rev_id) ORDER BY 1").fetchall()
    import datetime as dt
    want, top = [], None
    for day in sorted({d for d, _ in rows}):
        own, counts = [t for d, t in rows if d == day and t is not None], [0, 0, 0]
        for t in own:
            counts[0 if top is None or t > top else 1 if t > top - dt.timedelta(days=7) else 2] += 1
        want.append((day, top, *counts))
        taken = [t for t in own if top is None or t > top - dt.timedelta(days=7)]
        top = max([*taken, *([top] if top else [])], default=None)
    assert sorted(map(tuple, catching_up.lookback_load(spark, sf0001).collect())) == want


def test_a_repeated_refresh_changes_nothing(spark):
    # Made-up edits: page, editor (one without), time, minor.
    edits = [(1, 7, "2024-01-05 10:00:00", True), (1, None, "2024-01-06 10:00:00", False), (2, 7, "2024-02-01 00:00:00", False), (2, 7, None, False)]
    later = [(1, 7, "2024-01-07 10:00:00", False), (1, 8, "2024-01-04 10:00:00", True)]
    first, second = (spark.createDataFrame(e, "page_id long, actor_id long, t string, is_minor boolean").withColumn("rev_ts", F.col("t").cast("timestamp_ntz")) for e in (edits, later))
    root, name = new_work_dir(spark, "activity"), "activity_" + uuid.uuid4().hex[:8]

    def table():
        return sorted((r.page_id, str(r.month), r.edits, r.editors, r.minor_edits, str(r.last_edit), r.refreshed_by) for r in spark.table(name).collect())

    catching_up.refresh_activity(first, root, 1, name)
    catching_up.refresh_activity(second, root, 2, name)
    want = [(1, "2024-01-01", 4, 2, 2, "2024-01-07 10:00:00", 2), (2, "2024-02-01", 1, 1, 0, "2024-02-01 00:00:00", 1)]
    assert table() == want
    catching_up.refresh_activity(second, root, 2, name)
    assert table() == want


def test_changes_in_any_order_and_after_a_restart(spark):
    # Made-up changes: delivered late, twice, and with an update older than the page's deletion.
    copy = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "page_id long, title string")
    parts = [[(5, " DELETE ", 1, None), (3, "update", 2, "b3")], [(4, "update", 1, "a4"), (3, "update", 2, "b3"), (7, "insert", 9, None)], [(6, "delete", 2, None), (8, "insert", 2, "b8")]]
    folder, name = new_work_dir(spark, "changes"), "followed_" + uuid.uuid4().hex[:8]
    schema = "change_id long, change_type string, page_id long, title string"
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):
            got = jobs.apply_changes(spark, copy, folder, None, spark.createDataFrame([], schema).schema, "page_id", f"{folder}_lake", name, f"{folder}_checkpoint")
    assert sorted(map(tuple, got.collect())) == [(2, "b8", 8), (3, "c", None), (9, None, 7)]


def test_config_entries_are_judged_and_loaded(spark, tmp_path, sf0001, caplog):
    # A made-up config with one fault of each kind.
    entry = dict(table_name="wiki_user", column_name="user_id", starting_value=0, batch_size="100", column_type="odd")
    entries = [entry, entry | {"table_name": "Wiki_user"}, entry | {"column_name": "user_name"}, entry | {"starting_value": "soon"}, entry | {"batch_size": 0},
               entry, {}, entry | {"table_name": "wiki_page", "column_name": "touched", "starting_value": "2024-03-01"}, "text"]
    text = json.dumps({"databases": ["wiki", "shop", "none"], "wiki": entries, "shop": [entry], "more": 1})
    rows = [(1, "{}"), (2, text), (3, "[1]"), (4, text[:-20])]
    spark.createDataFrame(rows, "config_id long, content string").write.parquet(f"{tmp_path}/config_file.parquet")
    for t in ("wiki_page", "page_revision", "wiki_user"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")
    with caplog.at_level(logging.WARNING):
        got = {(r.db_name, r.position): tuple(r)[2:] for r in loads.load_from_config(spark, str(tmp_path)).collect()}
    assert "[3, 4]" in caplog.text
    con = duck(sf0001)
    users, pages = con.execute("SELECT count(*), max(user_id)::VARCHAR FROM wiki_user WHERE user_id > 0").fetchone(), con.execute(
        "SELECT count(*), max(touched)::VARCHAR FROM wiki_page WHERE touched > '2024-03-01'").fetchone()
    reasons = ["ok", "missing_table", "bad_cursor", "bad_start", "bad_batch_size", "repeated_table", "missing_table", "ok", "missing_table"]
    assert [got["wiki", i][1] for i in range(9)] == reasons and got["shop", 0][1] == "missing_table" and len(got) == 10
    assert got["wiki", 0][2:] == users and got["wiki", 7][2:] == pages and got["wiki", 5][2:] == (None, None)
    assert config_entries(spark.createDataFrame([("null",), (None,), ("{\"databases\": 5}",)], "content string")).count() == 0


def test_load_from_the_given_configs(spark, sf001, odd):
    for tables in (sf001, odd):
        rows = loads.load_from_config(spark, tables).collect()
        assert len({(r.db_name, r.position) for r in rows}) == len(rows) > 0 and any(r.reason == "ok" and r.rows_loaded for r in rows)
