"""Word and window hashes of whole Arrow text columns, computed with numpy inside Spark tasks.

A word is a longest run of bytes of one class. All classes used here treat every byte of a
multi-byte UTF-8 character alike, so cutting bytes gives the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_CHUNK = 1 << 17
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """``codes`` holds one hash per word; text ``i`` owns ``codes[first[i]:first[i + 1]]``."""

    codes: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd word base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_WORD_BASE), -1, 1 << 64))

    def powers(base: np.uint64) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_WORD_BASE), powers(inverse)


def split_edges(texts: pa.Array, separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, where words begin and end in them, and where each text's words start."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    none = np.zeros(0, np.int64)
    if len(texts) == 0:
        return none, none, none, np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return none, none, none, np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    if lower:
        inside[65:91] = inside[97:123]
    is_word = inside[raw]
    begins, ends = is_word.copy(), is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    filled = np.flatnonzero(np.diff(bounds))
    begins[bounds[filled]] = is_word[bounds[filled]]
    ends[bounds[filled + 1] - 1] = is_word[bounds[filled + 1] - 1]
    begin = np.flatnonzero(begins)
    return raw, begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, bounds)


def count_words(texts: pa.Array, separators: bytes, lower: bool = False) -> np.ndarray:
    return np.diff(split_edges(texts, separators, lower)[3])


def split_words(texts: pa.Array, separators: bytes, lower: bool = False) -> Words:
    """Hash the words of every text; ``lower`` treats A-Z like a-z. A null text has no words."""
    raw, begin, end, first = split_edges(texts, separators, lower)
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    codes = np.empty(len(begin), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(begin, np.arange(0, len(raw), _CHUNK)), len(begin)))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        low, size = begin[i], int(end[j - 1] - begin[i])
        power, inverse = _powers(max(2 * _CHUNK, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[raw[low : low + size]] * power[:size], out=sums[1:])
        codes[i:j] = (sums[end[i:j] - low] - sums[begin[i:j] - low]) * inverse[begin[i:j] - low]
    return Words(mix(codes + (end - begin).astype(np.uint64)), first)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive words, built from windows of doubled length.

    The hash of two adjoining windows is ``left * base**len(right) + right`` modulo 2**64.
    """
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, covered, power, span = None, 0, codes, 1
    while True:
        if size & span:
            part = power[covered : covered + count]
            total = part if total is None else total * np.uint64(pow(_WINDOW_BASE, span, 1 << 64)) + part
            covered += span
        if span * 2 > size:
            return mix(total)
        power = power[:-span] * np.uint64(pow(_WINDOW_BASE, span, 1 << 64)) + power[span:]
        span *= 2


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Start positions (over all words) of the windows that lie within one text."""
    owner = words.owner()
    if len(owner) < size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``limit`` bytes, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        if j > i:
            yield batch.slice(i, j - i)
