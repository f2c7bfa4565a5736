import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.languages import _suffix_automaton, count_phrases, fit_languages, identify_languages
from tidemark.sources.tables import read_table


def greedy(text, known):
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in known:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_are_the_longest_known_strings():
    rng = np.random.default_rng(1)
    known = rng.integers(0, 3, 300, dtype=np.uint8)
    texts = [rng.integers(0, 4, n, dtype=np.uint8) for n in (1, 2, 50, 1024)] + [known[20:200]]
    got = count_phrases(texts, _suffix_automaton(known.tolist(), 5))
    assert got.tolist() == [greedy(t.tobytes(), known.tobytes()) for t in texts]


def test_phrases_cross_the_blocks_of_long_texts():
    rng = np.random.default_rng(2)
    known = rng.integers(0, 3, 6000, dtype=np.uint8)
    texts = [rng.integers(0, 4, n, dtype=np.uint8) for n in (1025, 2048, 5000)]
    texts += [known[7:5900], np.tile(known[3:2903], 3), known[:1], np.zeros(4000, np.uint8)]
    got = count_phrases(texts, _suffix_automaton(known.tolist(), 5))
    assert got.tolist() == [greedy(t.tobytes(), known.tobytes()) for t in texts]


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")


def test_held_out_accuracy(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(documents.where(held_out), fit_languages(documents.where(~held_out)), "lang").where("lang IS NOT NULL")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert total > 100 and right >= 0.98


def test_odd_texts(spark, documents):
    model = fit_languages(documents)
    rows = [(1, None), (2, ""), (3, "12 ... !"), (None, "the of and " * 40_000), (5, "漢字"), (5, "É")]
    got = identify_languages(spark.createDataFrame(rows, "doc_id int, text string").withColumn("score", F.lit(7)), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in got[:4]] == [(1, "und"), (2, "und"), (3, "und"), (None, "en")]
    assert all(r.lang_pred in ("de", "en", "es", "fr") and 0 < r.score <= 1 for r in got[4:])
    none = documents.limit(0)
    assert identify_languages(none, model).count() == 0
    assert {r.lang_pred for r in identify_languages(documents.limit(3), fit_languages(none)).collect()} == {"und"}
