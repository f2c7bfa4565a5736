import random
import re

from tidemark.llm.contamination import find_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    out = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            length = min(size, len(w))
            for at in range(len(w) - length + 1) if w else ():
                for start in range(len(own) - length + 1):
                    if own[start : start + length] == w[at : at + length]:
                        hit.update(range(start, start + length))
                        found.add(item)
        out.append((i, len(own), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    draw = lambda n: [rng.choice(["The", "of", "Été", "x1", "b", "c", "d"]) for _ in range(n)]
    items = [(i, rng.choice([" ", ", ", "\n"]).join(draw(rng.choice([2, 4, 7, 9, 14])))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "..."), (33, "Zeta"), (None, "omega psi chi"), (9, items[3][1]), items[5]]
    docs = []
    for i in range(120):
        parts = draw(rng.randrange(40))
        if i % 3 == 0:
            parts += [rng.choice(items)[1] or "", *draw(3)]
        docs.append((i, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, "zeta"), (203, "a omega-psi; CHI"), (None, "zeta"), (204, "the " * 3000), (202, "zeta")]
    left = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS words")
    got = find_contamination(left, spark.createDataFrame(items, "item_id long, text string"), size=7)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=str) == brute_force(docs, items, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert find_contamination(none, one).count() == 0
    assert [tuple(r) for r in find_contamination(one, none).collect()] == [(1, 2, 0, [])]
