import random

from tidemark.llm.passages import remove_repeated_passages


def brute_force(rows, size):
    words = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, w in words:
        for at in range(len(w) - size + 1):
            key = tuple(w[at : at + size])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = {at + k for at in range(len(w) - size + 1) if first[tuple(w[at : at + size])] < i for k in range(size)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def test_equals_brute_force_on_odd_texts(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randint(3, 30))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t\x0b "]).join(rng.choices(passages, k=rng.randint(0, 6)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "a " * 5000), (403, "a " * 300), (-5, passages[0]), (404, "é ß " * 9), (405, "é ß " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnsRenamed({}).selectExpr("*", "1 AS bucket", "'x' AS home")
    got = remove_repeated_passages(docs.repartition(5), size=5, bucket_bytes=2000)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == brute_force(rows, 5)


def test_intervals_are_maximal_and_ids_may_be_missing_or_repeated(spark):
    rows = [(1, "a b c d e f"), (2, "x a b c d e y c d e f"), (None, "b c d"), (3, "q r s"), (3, "q r s")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), size=3)
    found = {(r.doc_id, r.text): [(s.start, s.stop) for s in r.removed] for r in got.collect()}
    assert found == {(1, "a b c d e f"): [], (2, "x y"): [(1, 6), (7, 11)], (None, ""): [(0, 3)], (3, "q r s"): []}
    assert got.count() == 5


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
