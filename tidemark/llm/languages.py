"""Identify languages by cross-parsing entropy.

For each language a suffix automaton of labelled text knows every string that occurs in it. A new text
is cut greedily into the longest phrases that the automaton knows. The closer the text is to the
language, the longer and so the fewer its phrases. A phrase costs log2(size of the labelled text) bits,
which makes languages with more and with less labelled text comparable; the fewest bits win.

Texts are read as lower-case letters with single gaps, in UTF-8 bytes. They are parsed whole, in
blocks of 1,024 symbols side by side. A block is read again from the state in which the block before it
ended, until no such state changes: greedy parses soon fall into step, so two readings are mostly enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import slices

BLOCK = 1024
UNKNOWN = "und"
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[128:] = True


class Language(NamedTuple):
    name: str
    #: ``steps[state + symbol]`` is the next state; where the phrase ends there, the complement of the
    #: state in which the next phrase begins. States are multiples of the number of symbols.
    steps: np.ndarray
    bits: float


class LanguageModel(NamedTuple):
    symbols: np.ndarray
    languages: list[Language]


def _read(data: np.ndarray) -> np.ndarray:
    """Replace each run of other bytes by one gap (byte 32)."""
    letter = _LETTERS[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, data, 32)[keep]


def _suffix_automaton(text: list[int], symbols: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts exactly the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    lost = len(moves)
    begin = np.array([moves[0].get(c, lost) for c in range(symbols)], np.int32) * symbols
    steps = np.tile(~begin, (lost + 1, 1))
    steps[0] = begin  # a text starts with a phrase and ends none
    for state, to in enumerate(moves):
        steps[state, list(to)] = np.array(list(to.values()), np.int32) * symbols
    return steps.ravel()


def fit_languages(labelled: DataFrame, rows: int = 200, symbols: int = 40_000) -> LanguageModel:
    """Learn from a bounded sample: of each language, ``rows`` texts and their first ``symbols`` bytes.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows without text or language are left out. The
    sample is the same for the same rows, however they are stored.
    """
    labelled = labelled.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
    chosen = chosen.select("doc_id").distinct()  # at most ``rows`` ids a language
    short = F.substring(F.lower("text"), 1, symbols)
    texts: dict[str, list[bytes]] = {}
    for lang, text in sorted(map(tuple, labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", short).collect())):
        texts.setdefault(lang, []).append(text.encode())
    # Shorter texts first, so that one long text does not make up a language's whole sample.
    samples = {lang: _read(np.frombuffer(b" ".join(sorted(parts, key=len)), np.uint8))[:symbols] for lang, parts in texts.items()}
    samples = {lang: data for lang, data in samples.items() if _LETTERS[data].any()}
    known = np.unique(np.concatenate([*samples.values(), [32]])).astype(int)
    place = np.full(256, len(known), np.uint8)
    place[known] = np.arange(len(known))
    return LanguageModel(place, [Language(lang, _suffix_automaton(place[data].tolist(), len(known) + 1), float(np.log2(len(data) + 1))) for lang, data in samples.items()])


def count_phrases(texts: list[np.ndarray], steps: np.ndarray) -> np.ndarray:
    """Phrases of the greedy parse of each text."""
    sizes = np.array([len(t) for t in texts])
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    data = np.concatenate([*texts, np.zeros(BLOCK, np.uint8)])
    within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = (np.cumsum(sizes) - sizes)[owner] + within * BLOCK
    length = np.minimum(sizes[owner] - within * BLOCK, BLOCK)
    entered, left, ends = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int64)
    unsettled = np.arange(len(owner))
    while len(unsettled):
        order = unsettled[np.argsort(-length[unsettled], kind="stable")]
        left[order], ends[order] = _read_blocks(data, start[order], length[order], entered[order], steps)
        following = unsettled[unsettled + 1 < len(owner)] + 1
        following = following[within[following] > 0]
        unsettled = following[entered[following] != left[following - 1]]
        entered[unsettled] = left[unsettled - 1]
    return np.bincount(owner, ends, len(texts)) + 1


def _read_blocks(data: np.ndarray, start: np.ndarray, length: np.ndarray, entered: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state in which each block ends and the phrases that end in it; longer blocks come first."""
    active = np.searchsorted(-length, -np.arange(BLOCK), side="left")
    state, ends = entered.copy(), np.zeros(len(start), np.int64)
    for at in range(BLOCK):
        n = active[at]
        if not n:
            break
        step = steps[state[:n] + data[start[:n] + at]]
        ended = step >> 31
        ends[:n] -= ended
        state[:n] = step ^ ended
    return state, ends


def identify_languages(docs: DataFrame, model: LanguageModel, *carry: Column) -> DataFrame:
    """Name the language of each whole text.

    Returns one row per row of ``docs``: ``doc_id``, the columns given as ``carry``, ``lang_pred`` (the
    smaller name wins a tie; ``und`` for a text that is null or has no letter, or if nothing was learnt)
    and ``score`` (0 to 1: the winner's share if each language has the weight 2 ** -bits).
    """
    rows = docs.select("doc_id", *carry, F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).alias("read_text"))
    names, bits = [x.name for x in model.languages], np.array([x.bits for x in model.languages])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "read_text", 4 << 20):
                texts = part.column("read_text").cast(pa.large_binary()).to_pylist()
                filled = [i for i, text in enumerate(texts) if text and names]
                best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if filled:
                    read = [model.symbols[_read(np.frombuffer(texts[i], np.uint8))] for i in filled]
                    cost = np.stack([count_phrases(read, x.steps) for x in model.languages], axis=1) * bits
                    weight = np.exp2(cost.min(axis=1, keepdims=True) - cost)
                    score[filled] = 1 / weight.sum(axis=1)
                    for i, k in zip(filled, cost.argmin(axis=1), strict=True):
                        best[i] = names[k]
                rest = [part.column(c) for c in part.schema.names[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(best, pa.string()), pa.array(score)], names=[*part.schema.names[:-1], "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(identify, f"{schema}, lang_pred string, score double")
