"""Find the phrases whose words occur together more often than apart, with exact counts.

Counting every phrase of a corpus moves far more rows than are ever frequent. Toivonen's method counts few and
misses none. A phrase can only be frequent if its parts are, so a sample proposes the words and phrases that seem
frequent, and one pass over all texts counts what these allow: the proposals and their border, the phrases whose
parts are all proposed. The counts are exact. If a frequent part was not proposed, phrases that contain it are
still uncounted, and an expansion pass counts those.

Which parts are allowed is sent to the tasks as a bitmap of hashes. Its size is bounded; where two phrases share a bit,
a phrase too many is counted and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import mix, slices, split_edges, split_words
from tidemark.session import saved

BREAKS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
NO_LANGUAGE = "und"
_GROUP = 1 << 15  # bits of one row of a bitmap
_MOST_BITS = 1 << 28
_BUCKETS = 64
_SLICE = 4 << 20  # bytes of text that a task works on at once: its arrays take some thirty times as much
_ROWS = 1 << 16  # rows that a task hands to Spark at once, since Spark holds each batch whole outside its heap


class Allowed(NamedTuple):
    """A set of phrases as a bitmap over their hashes."""

    bits: np.ndarray

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = codes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its first words and of its last word."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _of_language(codes: np.ndarray, lang: str) -> np.ndarray:
    return mix(codes ^ split_words(pa.array([lang + "\0"]), b"").codes[0])


def _phrase_codes(phrases: pa.Array, lang: str) -> np.ndarray:
    """The same hashes for phrases given as text."""
    words = split_words(phrases, SPACES)
    codes, size = _of_language(words.codes, lang), np.diff(words.first)
    found = codes[words.first[:-1]]
    for k in range(1, int(size.max(initial=1))):
        longer = np.flatnonzero(size > k)
        found[longer] = _join(found[longer], codes[words.first[longer] + k])
    return found


def _allow(phrases: DataFrame) -> Allowed:
    """The bitmap of a table of phrases: 16 bits a phrase up to a fixed size."""
    size = max(phrases.count(), 1)
    bits = min(max(1 << (16 * size).bit_length(), _GROUP), _MOST_BITS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("phrase")
                place = np.unique(_phrase_codes(own, lang) & np.uint64(bits - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place // _GROUP), pa.array(place % _GROUP)], names=["row", "bit"])

    rows = phrases.select("lang", "phrase").mapInArrow(places, "row long, bit long").groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((bits // _GROUP, _GROUP // 8), np.uint8)
    for row in rows.collect():  # no more than the bitmap's own size
        found[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return Allowed(found.ravel())


class _Texts(NamedTuple):
    """The words of some texts as numbers into their distinct ones, and where the next word continues the phrase."""

    words: pa.Array
    ids: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Texts:
        raw, begin, end, first = split_edges(texts, SPACES + BREAKS, lower=True)
        if not len(begin):
            return cls(pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, bool))
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        inside, breaks = np.ones(256, bool), np.zeros(256, bool)
        inside[list(SPACES + BREAKS)], breaks[list(BREAKS)] = False, True
        offsets = np.append(0, np.cumsum(end - begin))
        own = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(lower[raw[inside[raw]]])])
        coded = own.dictionary_encode()
        breaks = np.flatnonzero(breaks[raw])
        goes_on = np.append(np.searchsorted(breaks, begin[1:]) == np.searchsorted(breaks, end[:-1]), False)
        goes_on[first[1:][first[1:] > 0] - 1] = False
        return cls(coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64), goes_on)


def _phrases_of(texts: pa.Array, lang: str, longest: int, now: Allowed | None, before: Allowed | None) -> Iterator[tuple[pa.Array, np.ndarray, int]]:
    """Distinct phrases of each length with their counts, as far as ``now`` allows them and ``before`` did not.

    A part that was not counted before may turn out frequent in this pass, so it counts as allowed too.
    """
    found = _Texts.of(texts)
    if not len(found.ids):
        return
    if before is None:
        yield found.words, np.bincount(found.ids, minlength=len(found.words)), 1
    codes = words = _of_language(split_words(found.words, b"").codes, lang)
    text = found.words
    may = np.ones(len(text), bool) if now is None else now.has(codes)  # per distinct phrase of the last length
    had = None if before is None else before.has(codes)
    ids, at = found.ids, np.arange(len(found.ids))  # phrases of the last length: which, and where they start
    for length in range(2, longest + 1):
        # A phrase goes on with the one that starts a word later: these two are its parts.
        here = np.full(len(found.ids) + 1, -1)
        here[at] = ids
        keep = found.goes_on[at + length - 2] & (here[at + 1] >= 0)
        at, left, right = at[keep], ids[keep], here[at[keep] + 1]
        keep = may[left] & may[right]
        at, left, right = at[keep], left[keep], right[keep]
        last = found.ids[at + length - 1]
        if not len(at):
            return
        keys, one, ids, count = np.unique(left * len(found.words) + last, return_index=True, return_inverse=True, return_counts=True)
        head, tail = left[one], last[one]
        codes = _join(codes[head], words[tail])
        text = pc.binary_join_element_wise(text.take(pa.array(head)), found.words.take(pa.array(tail)), " ")
        counted = np.zeros(len(keys), bool) if before is None else had[head] & had[right[one]]
        may = np.ones(len(keys), bool) if now is None else now.has(codes) | (~counted & (before is not None))
        had = None if before is None else counted & before.has(codes)
        new = np.flatnonzero(~counted)
        if len(new):
            yield text.take(pa.array(new)), count[new], length


def _counts_of(batches: Iterator[pa.RecordBatch], longest: int, now: Allowed | None, before: Allowed | None) -> Iterator[pa.RecordBatch]:
    """The allowed phrases of ``_SLICE`` bytes of text at a time, with their counts there, at most ``_ROWS`` in one batch."""
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            for lang in pc.unique(part.column("lang")).to_pylist():
                texts = part.filter(pc.equal(part.column("lang"), lang)).column("text")
                for phrases, counts, size in _phrases_of(texts, lang, longest, now, before):
                    if size == 1:
                        yield _rows(lang, pa.array([""]), np.array([counts.sum()]), 0)
                    for at in range(0, len(phrases), _ROWS):
                        yield _rows(lang, phrases.slice(at, _ROWS), counts[at : at + _ROWS], size)


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray, size: int) -> pa.RecordBatch:
    same = [pa.repeat(value, len(phrases)) for value in (pa.scalar(lang), pa.scalar(size, pa.int32()))]
    return pa.RecordBatch.from_arrays([same[0], phrases, same[1], pa.array(counts.astype(np.int64))], names=["lang", "phrase", "size", "n"])


def _count(docs: DataFrame, longest: int, least: int, now: Allowed | None = None, before: Allowed | None = None) -> DataFrame:
    """``lang, phrase, size, n`` of the allowed phrases with ``least`` occurrences; size 0 holds each language's words."""
    found = docs.mapInArrow(lambda batches: _counts_of(batches, longest, now, before), "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: float = 0.1) -> DataFrame:
    """``lang, phrase, size, n`` of every word and phrase of up to ``longest`` words with at least ``least`` occurrences.

    ``docs`` needs ``text`` and ``lang``. A-Z count as a-z; phrases do not cross ``.,;:!?`` or line ends. Each language is
    counted for itself, documents without one together as ``und``. The row of size 0 holds a language's number of words.
    Null and empty texts have no phrases. ``share`` is the part of the documents from which the first guess is taken:
    it decides how much a second pass has to add, never the result.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    seen_often = max(2, int(least * share))
    guess = saved(_count(docs.sample(share, seed=1), longest - 1, seen_often), "proposed_phrases")
    proposed = _allow(guess.where("size > 0"))
    counts = saved(_count(docs, longest, least, proposed), "phrase_counts")
    parts = counts.where((F.col("size") > 0) & (F.col("size") < longest))
    if _missing(parts, proposed):
        # This pass also counts what its own findings may allow, so nothing is open after it.
        counts = counts.unionByName(saved(_count(docs, longest, least, _allow(parts), proposed), "phrase_counts"))
    return counts


def _missing(parts: DataFrame, allowed: Allowed) -> bool:
    """Whether a frequent part was not proposed, so that phrases with it are uncounted."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("phrase")
                if not allowed.has(_phrase_codes(own, lang)).all():
                    yield pa.RecordBatch.from_arrays([pa.array([lang])], names=["lang"])

    return not parts.select("lang", "phrase").mapInArrow(test, "lang string").isEmpty()


def collocations(counts: DataFrame, contained_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how often they occur against what their parts would suggest.

    ``counts`` is the result of ``frequent_phrases``. A phrase of ``a`` occurrences that is cut in two parts with ``l``
    and ``r`` has the score ``a * a / (l * r)`` in millionths, rounded down; the cut with the lowest counts, the first of
    equals. A phrase inside a longer one that has ``contained_percent`` of its occurrences is left out. Equal scores
    are ordered by occurrences, then by the phrase's bytes. Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1")
    parts = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))

    def some(first, size):
        return F.array_join(F.slice(words, first, size), " ")

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("*", some(1, F.col("k")).alias("left"), some(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.withColumnsRenamed({"part": side, "part_n": name}), ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("n", "l", "r")}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["n"] * exact["n"]), exact["l"] * exact["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cut.groupBy("lang", "phrase", F.col("n").alias("a")).agg(lowest.alias("cut"))

    inner = phrases.where("size > 2").select("lang", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: some(first, size))))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))

    # The best of each bucket first, so that no task orders a whole language.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    bucket = F.pmod(F.hash("phrase"), F.lit(_BUCKETS))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
