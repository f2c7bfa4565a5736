import hashlib
import heapq
import itertools
import random
import time

import pytest

from tidemark.llm.pieces import GAP, Pieces, _Lexicon, best_segmentations, decode_texts, encode_texts, read_pieces
from tidemark.llm.queries import document_pieces
from tidemark.llm.token_counts import encoded_lengths, length_profile

ODD_TEXTS = [None, "", " ", "a", "  two  gaps ", "line\nbreak\t漢字 é 🙂", "x" * 3000, "the the the", "\0"]


def cuts(text):
    for mask in itertools.product([False, True], repeat=max(0, len(text) - 1)):
        at = [0, *(i + 1 for i, cut in enumerate(mask) if cut), len(text)]
        yield [text[i:j] for i, j in zip(at[:-1], at[1:])]


@pytest.fixture(scope="module")
def small():
    """A vocabulary of every string of up to three letters from a few, with made-up scores."""
    rng = random.Random(8)
    texts = [GAP, "a", "b", GAP + "a", "ab", "ba", "aa", "bb", "aba", GAP + "ab", GAP + GAP]
    return Pieces.of({i: (t, -float(rng.randint(1, 400))) for i, t in enumerate(texts)}, list(range(20, 276)))


def all_ways(text, pieces):
    """Scores of all segmentations of a whole text, best first."""
    lattice = GAP + text.replace(" ", GAP)
    score = lambda p: pieces.scores[pieces.ids[p]] if p in pieces.ids else pieces.rare
    return sorted((sum(map(score, way)) for way in cuts(lattice) if all(p in pieces.ids or len(p) == 1 for p in way)), reverse=True)


def test_n_best_equal_all_segmentations(spark, small):
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab c", [4, 4, 2, 1], k=rng.randint(1, 9))) for _ in range(60)]
    got = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS ids"), small, count=5)
    for row in got.collect():
        want = all_ways(texts[row.doc_id], small)[:5]
        assert [row.score, *(row.score - way.loss for way in row.alternatives)] == pytest.approx(want)
        assert len({str(way.changes) for way in row.alternatives}) == len(row.alternatives)


def test_tied_segmentations_are_all_different(spark):
    pieces = Pieces.of({i: (t, -1.0) for i, t in enumerate([GAP, "&", "&&", "b"])}, list(range(20, 276)))
    words = ["&", "&&&", "&&&&&", "b&&&"]
    for row in encode_texts(spark.createDataFrame(list(enumerate(words)), "doc_id int, text string"), pieces, count=4).collect():
        every = {tuple(pieces.ids[p] for p in way): -len(way) for way in cuts(GAP + words[row.doc_id]) if all(p in pieces.ids for p in way)}
        got = [(tuple(row.ids), row.score), *((tuple(way.changes[0].ids), row.score - way.loss) for way in row.alternatives)]
        assert len(dict(got)) == len(got) == min(4, len(every))
        assert dict(got).items() <= every.items()
        assert [score for _, score in got] == sorted(every.values(), reverse=True)[:4]


def test_search_returns_paths_in_order(small):
    ways = best_segmentations(GAP + "abab", small, 100)
    assert [s for s, _ in ways] == sorted((s for s, _ in ways), reverse=True)
    assert len({tuple(ids) for _, ids in ways}) == len(ways) == len(all_ways("abab", small))
    assert all(b"".join(small.data[i] for i in ids) == b" abab" for _, ids in ways)


@pytest.mark.parametrize("length", [511, 5000])
def test_search_passes_long_runs_of_one_letter(length, monkeypatch):
    steps = itertools.count()
    pop = heapq.heappop
    monkeypatch.setattr("tidemark.llm.pieces.heapq.heappop", lambda heap: pop(heap) if next(steps) < 5 * length else pytest.fail("too many steps"))
    pieces = read_pieces()
    ways = best_segmentations(GAP + "-" * length, pieces, 4)
    assert len({tuple(ids) for _, ids in ways}) == 4
    assert all(b"".join(pieces.data[i] for i in ids) == b" " + b"-" * length for _, ids in ways)


def test_long_words_equal_uncut_ones(spark, small):
    rng = random.Random(10)
    texts = ["".join(rng.choices("abcd", [4, 4, 1, 1], k=rng.randint(70, 200))) for _ in range(40)] + ["ab" * 60, "c" * 90]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in encode_texts(docs, small, count=5).collect():
        ways = best_segmentations(GAP + texts[row.doc_id], small, 5)
        assert [row.score, *(row.score - way.loss for way in row.alternatives)] == pytest.approx([score for score, _ in ways])
        found = [row.ids, *(way.changes[0].ids for way in row.alternatives)]
        assert len({tuple(ids) for ids in found}) == len(ways)
        assert all(b"".join(small.data[i] for i in ids).decode() == " " + texts[row.doc_id] for ids in found)


def test_texts_without_spaces_take_seconds():
    pieces = read_pieces()
    rng = random.Random(11)
    lexicon = _Lexicon(pieces)
    started = time.monotonic()
    # No piece joins two of the first letters, so there is one way to cut them.
    for letters, others in (([chr(c) for c in range(0x4E00, 0x9FA5)], 0), ("abcdefghijklmnopqrstuvwxyz", 3)):
        word = GAP + "".join(rng.choices(letters, k=800_000))
        row = lexicon.look_up([word])
        assert b"".join(pieces.data[i] for i in lexicon.gather(row)[0]).decode() == word.replace(GAP, " ")
        assert len(lexicon.ways(word, row[0], 4)) == others
    assert time.monotonic() - started < 20


def test_forgotten_words_are_solved_again(small):
    rng = random.Random(12)
    texts = ["".join(rng.choices("ab c", k=30)) for _ in range(50)]
    lexicon = _Lexicon(small)
    before = [lexicon.gather(lexicon.look_up([text]))[0].tolist() for text in texts]
    lexicon.forget()
    assert not lexicon.letters and [lexicon.gather(lexicon.look_up([text]))[0].tolist() for text in reversed(texts)] == before[::-1]


def test_round_trip(spark):
    pieces = read_pieces()
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string")
    encoded = encode_texts(docs, pieces)
    assert {r.doc_id: r.text for r in decode_texts(encoded, pieces).collect()} == dict(enumerate(ODD_TEXTS))
    assert encode_texts(docs.limit(0), pieces).count() == 0


def test_every_document_is_decoded_again(spark, tmp_path):
    texts = [*ODD_TEXTS, "a" + GAP + "b"]  # the gap sign comes back as a space
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_pieces(spark, str(tmp_path)).collect()}
    decoded = [*ODD_TEXTS, "a b"]
    assert [got[i].decoded_sha256 for i in range(len(texts))] == [t if t is None else hashlib.sha256(t.encode()).hexdigest() for t in decoded]
    assert [got[i].restored for i in range(len(texts))] == [True] * len(ODD_TEXTS) + [False]


def test_length_profile_answers_every_limit(spark):
    rng = random.Random(1)
    lengths = [rng.choice([0, 3, rng.randrange(20_000)]) for _ in range(300)]
    profile = {r.n_tokens: r for r in length_profile(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()}
    assert set(profile) == set(lengths)
    for limit, row in profile.items():
        assert row.documents == lengths.count(limit)
        assert row.documents_from == sum(n >= limit for n in lengths)
        assert row.truncated_total == sum(min(n, limit) for n in lengths)
        assert row.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_encoded_lengths_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string")
    got = {r.doc_id: r.n_tokens for r in encoded_lengths(docs).collect()}
    assert got[0] == got[1] == 0 and got[7] == 3 and all(got[i] > 0 for i in range(2, len(ODD_TEXTS)))
    assert length_profile(encoded_lengths(docs.limit(0))).count() == 0
