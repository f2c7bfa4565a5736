"""Byte-pair tokens, phrases and vector codes against brute-force versions, through their queries."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import tiktoken

from tidemark.llm import byte_pairs
from tidemark.llm.phrases import collocations, frequent_phrases
from tidemark.llm.queries import common_phrases, document_tokens, vector_codes
from tidemark.llm.token_counts import encoded_lengths

DOCS = "doc_id long, text string, lang string, ids int, n long, phrase string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_docs(spark, path, texts, langs=None):
    rows = [(i, text, langs[i] if langs else "en", 1, 2, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.read_ranks(byte_pairs.rank_file())
    return tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library(spark, tmp_path, library):
    rng = random.Random(4)
    made = ["".join(rng.choices("aeinrst -.é漢\n🙂'", k=rng.randint(1, 60))) for _ in range(300)]
    texts = [None, "", " ", "\0", "it's  we'll\r\n\t x", "<|endoftext|>", "the the", "the the", "word " * 5000, "x" * 9000, "é漢" * 5000, "-" * 9000, *made]
    write_docs(spark, tmp_path, texts)
    got = {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, str(tmp_path)).collect()}
    ids = [library.encode_ordinary(t or "") for t in texts]
    assert got == {i: (len(own), sha(" ".join(map(str, own))), sha(texts[i] or "")) for i, own in enumerate(ids)}


def test_texts_without_a_break_take_time_in_proportion(spark):
    texts = [" " * 1_000_000, "漢字" * 200_000]
    encoded = byte_pairs.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.text for r in byte_pairs.decode_texts(encoded).collect()} == dict(enumerate(texts))
    assert byte_pairs.encode_texts(encoded.limit(0).select("doc_id", "ids", byte_pairs.F.lit("").alias("text"))).count() == 0


def test_token_counts_of_long_runs(spark, library):
    """They equal the library's where it copes."""
    texts = ["a" + " " * 20_000 + "b", "=" * 12_000 + " the end", "漢字" * 6000, " " * 1_000_000]
    got = {r.doc_id: r.n_tokens for r in encoded_lengths(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), byte_pairs.rank_file()).collect()}
    assert [got[i] for i in range(3)] == [len(library.encode_ordinary(t)) for t in texts[:3]] and got[3] > 0


def test_decoding_holds_back_half_a_character():
    parts = ["é🙂".encode()[i : i + 1] for i in range(6)]
    assert list(byte_pairs.decode_stream(parts)) == ["", "é", "", "", "", "🙂", ""]
    assert "".join(byte_pairs.decode_stream([b"a\xff", b"\xf0\x9f"])) == "a��"


def brute_phrases(rows, least, top):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        ranked = []
        for p, a in own.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(100 * c >= 50 * a and p in (q[:2], q[1:]) for q, c in own.items() if len(q) == 3 and c >= least):
                continue
            cuts = [(1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_phrases_equal_a_full_count(spark, share):
    """Whatever the sample proposes, all, some or none of the frequent phrases, the counts are the same."""
    rng = random.Random(7)
    words = ["a", "B", "b", "cc", "é", "d,", "e.f", "g\n", "h\t", "rare"]
    rows = [(" ".join(rng.choices(words, [9, 5, 5, 4, 3, 2, 2, 1, 1, 1], k=rng.randint(0, 40))), rng.choice(["en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "fr"), ("x y z x y z x y z", "fr"), ("x y z " * 9, "fr"), ("o o o o o o o o o o o o o", "fr")]
    docs = spark.createDataFrame([(t, g, 1, "p") for t, g in rows], "text string, lang string, n int, phrase string").repartition(4)
    got = collocations(frequent_phrases(docs, least=10, share=share), top=20)
    assert sorted(map(tuple, got.collect())) == brute_phrases(rows, 10, 20)


def test_phrases_of_no_documents(spark, tmp_path):
    write_docs(spark, tmp_path, [])
    assert common_phrases(spark, str(tmp_path)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 123_456_789_012_345
    counts = [("en", "", 0, 9 * big), ("en", "a", 1, 2 * big), ("en", "b", 1, big + 1), ("en", "a b", 2, big)]
    row = collocations(spark.createDataFrame(counts, "lang string, phrase string, size int, n long")).first()
    assert row.score == 1_000_000 * big * big // (2 * big * (big + 1)) and (row.l, row.r, row.n) == (2 * big, big + 1, 9 * big)


def brute_codes(rows):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(4)]
    books = [own[:256] for own in cut]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(e, part)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p in range(4):
            used = {}
            for part in cut[p]:
                used.setdefault(nearest(books[p], part)[1], []).append(part)
            books[p] = [[sum(x) // len(used[k]) for x in zip(*used[k])] if k in used else e for k, e in enumerate(books[p])]
    codes = [[nearest(books[p], cut[p][i]) for p in range(4)] for i in range(len(kept))]
    errors = Counter()
    for (_, _, label), own in zip(kept, codes):
        errors[label] += sum(d for d, _ in own)
    digest = sha(",".join(str(x) for book in books for e in book for x in e))
    return sorted((i, "".join(f"{k:02x}" for _, k in own), sum(d for d, _ in own), errors[label], digest) for (i, _, label), own in zip(kept, codes))


@pytest.mark.parametrize("count, spread", [(5, 1.0), (400, 0.2), (400, 0.004)])
def test_vector_codes_equal_full_search(spark, tmp_path, count, spread):
    """Few vectors, many, and many in so little room that distances tie."""
    rng = random.Random(count)
    rows = [(i * 3, [rng.gauss(0, spread) for _ in range(8)], rng.choice([0, 1, None])) for i in range(count)]
    rows += [(1, None, 1), (4, [None] + [0.0] * 7, 1), (7, [math.nan] * 8, 1), (10, [math.inf] * 8, 1), (9000, rows[0][1], 0), (9003, rows[0][1], 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, vector_codes(spark, str(tmp_path)).collect())) == brute_codes(rows)


def test_vectors_that_cannot_be_coded(spark, tmp_path):
    rows = [(1, [0.5] * 8, 1), (2, [0.5] * 4, 1), (3, [1e30] + [0.0] * 7, 1), (4, None, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/a/embeddings.parquet")
    assert {r.vec_id: (r.code, r.error) for r in vector_codes(spark, f"{tmp_path}/a").collect()} == {1: ("00000000", 0), 2: (None, None), 3: (None, None)}
    spark.createDataFrame(rows[3:], "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert vector_codes(spark, f"{tmp_path}/b").count() == 0


def test_phrase_counts_reach_spark_in_small_batches():
    import pyarrow as pa

    from tidemark.llm import phrases
    text = " ".join(f"w{i}" for i in range(200_000))  # made up for the test: every word is another one
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    found = list(phrases._counts_of(iter([batch]), 2, None, None))
    assert max(b.num_rows for b in found) <= 1 << 16
    assert sum(b.num_rows for b in found) == 1 + 200_000 + 199_999
