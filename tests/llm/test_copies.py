import random

from tidemark.llm.components import connected_components
from tidemark.llm.exact_copies import group_copies
from tidemark.llm.near_copies import near_copies


def components(nodes, linked):
    """Smallest reachable node, by plain search."""
    out = {}
    for start in sorted(nodes):
        if start in out:
            continue
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += [x for x in nodes if x not in out and linked(node, x)]
    return out


def test_copies_share_every_byte(spark):
    rng = random.Random(1)
    texts = ["", None, "a", "a\0", "é", "é" * 40, "x" * 64, "x" * 65, "x" * 1088, "x" * 1089, "Y" + "x" * 63]
    rows = [(i, rng.choice(texts), i * 2) for i in range(200)] + [(None, "a", 5), (500, "x" * 20000 + "y", 0), (501, "x" * 20000 + "z", 0)]
    got = group_copies(spark.createDataFrame(rows, "doc_id long, text string, digit long"), carry=["digit"]).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    want = sorted((i or -1, max(x or -1 for x in groups[t or ""]), len(groups[t or ""]), d) for i, t, d in rows)
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.digit) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_groups_with_the_same_largest_id_stay_apart(spark):
    rows = [(i, first * 64 + "same end") for i, first in [(1, "a"), (9, "a"), (2, "b"), (9, "b")]]
    got = group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 9, 2, False), (2, 9, 2, False), (9, 9, 2, True), (9, 9, 2, True)]


def test_copies_of_an_empty_table(spark):
    assert group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7)]
    both = {*edges, *((b, a) for a, b in edges)}
    want = components({x for e in edges if e[0] != e[1] for x in e}, lambda a, b: (a, b) in both)
    assert {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()} == {k: v for k, v in want.items() if k != v}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.near_copies.BLOCK", 16)
    rng = random.Random(2)
    rows = []
    for _ in range(12):
        base = [f"W{rng.randrange(500)}" for _ in range(rng.choice([1, 2, 40, 120, 400]))]
        for _ in range(rng.choice([1, 3, 60])):
            words = list(base)
            for _ in range(rng.randrange(8)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
            rows.append((len(rows) * 3, rng.choice([" ", "\n"]).join(words)))
    rows += [(10001, None), (10002, ""), (10003, " \t"), (10004, "a b"), (10005, "A B")]
    sets = {i: shingles(t, 3) for i, t in rows}
    want = components(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component", "0 AS pair")
    got = near_copies(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_near_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (4, "A b c d e f"), (4, "a b c d e f"), (9, "q")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, 4, False), (4, 4, True), (4, 4, True), (9, 9, True)]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
