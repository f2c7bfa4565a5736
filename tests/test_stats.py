"""Approximate statistics within their stated error, and sliced reads as exact bags."""

from __future__ import annotations

import bisect
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.jobs import batching, stats
from tidemark.sources import jdbc

from .conftest import data_root
from .oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cut_points_within_error(spark, folder):
    d = os.path.join(data_root(), folder)
    values = sorted(r[0] for r in duck(d).execute("SELECT rev_ts FROM page_revision WHERE rev_ts IS NOT NULL").fetchall())
    n = len(values)
    rows = sorted(stats.approx_cursor_cut_points(spark, d).collect())
    assert [r["q"] for r in rows] == list(range(1, 100))
    cuts = [r["cut"] for r in rows]
    assert cuts == sorted(cuts)
    for q, cut in zip(range(1, 100), cuts):
        below, at_or_below = bisect.bisect_left(values, cut), bisect.bisect_right(values, cut)
        assert below <= (q / 100 + 0.01) * n and at_or_below >= (q / 100 - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_keys_within_error(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    n = con.execute("SELECT count(*) FROM page_revision").fetchone()[0]
    true = dict(con.execute("SELECT page_id, count(*) FROM page_revision GROUP BY 1").fetchall())
    got = {r["page_id"]: r for r in stats.approx_hot_keys(spark, d).collect()}
    for k, c in true.items():
        if c / n >= 0.011:
            assert k in got
        if c / n < 0.009:
            assert k not in got
    for k, r in got.items():
        assert abs(r["approx_rows"] - true[k]) <= 0.001 * n and abs(r["share"] - r["approx_rows"] / n) < 1e-12


def test_every_key_above_the_share_is_listed(spark):
    from tidemark.operators.approx import heavy_hitters
    for hot in range(9):
        keys = [hot] * 5 + list(range(100, 494))
        got = heavy_hitters(spark.createDataFrame([(k,) for k in keys], "k long"), "k", 0.01).collect()
        assert [(r["k"], r["approx_rows"]) for r in got] == [(hot, 5)]


def test_distinct_pages_per_batch_within_error(spark, sf001):
    exact = dict(duck(sf001).execute("""
        SELECT (row_number() OVER (ORDER BY rev_ts, rev_id) - 1) // 2000 AS b, page_id FROM page_revision
        WHERE rev_ts > TIMESTAMP '2024-01-01 00:00:00'""").df().groupby("b")["page_id"].nunique())
    got = {r["batch_no"]: r["distinct_pages"] for r in batching.approx_distinct_per_batch(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_jdbc_scan_is_the_whole_table(spark, sf001):
    assert_matches(stats.jdbc_scan(spark, sf001), stats.JDBC_SCAN_SQL, sf001)


@settings(max_examples=40, deadline=None)
@given(lower=st.integers(-50, 50), width=st.integers(0, 200), slices=st.integers(1, 30),
       values=st.lists(st.one_of(st.none(), st.integers(-300, 300)), max_size=60))
def test_slices_select_each_row_once(lower, width, slices, values):
    preds = jdbc.slice_predicates("v", lower, lower + width, slices)

    def holds(pred: str, v) -> bool:
        expr = pred.replace("v IS NULL", "(v is None)").replace("AND", "and").replace("OR", "or")
        if v is None:
            return "is None" in expr or pred == "1 = 1"
        return eval(expr.replace("1 = 1", "True"), {}, {"v": v})

    for v in values:
        assert sum(holds(p, v) for p in preds) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_failure_risk_is_calibrated_and_ranks(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = stats.batch_failure_risk(spark, d).collect()
    ids = {r[0] for r in duck(d).execute(
        "SELECT DISTINCT id FROM process_statistics WHERE trim(stage) IN ('Ingestion-Driver', 'Ingestion-Worker')").fetchall()}
    assert {r["id"] for r in rows} == ids and len(rows) == len(ids)
    share = sum(r["failed"] for r in rows) / len(rows)
    probs = [r["failure_probability"] for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert abs(sum(probs) / len(probs) - share) <= 0.02
    pos = [r["failure_probability"] for r in rows if r["failed"]]
    neg = [r["failure_probability"] for r in rows if not r["failed"]]
    if pos and neg:
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert wins / (len(pos) * len(neg)) >= 0.45
