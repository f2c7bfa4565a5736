"""Encode texts with byte-level BPE by a transducer, and decode the ids again.

Merging a text pair by pair needs all of it at once. The transducer reads it byte by byte instead. It rests on
one property of BPE: a sequence of tokens is the encoding of its bytes exactly if each two neighbours are the
encoding of theirs. So every prefix of a text has one last token, and all that matters for the next ones is from
which boundaries a vocabulary token may still go on. A state is the set of these open boundaries; tokens before the
latest boundary that all of them descend from are final and emitted. States and transitions are built when a text
first needs them and then looked up, so a text costs one look-up a byte, however long it is without a break.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.words import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TRANSITIONS = 1 << 20
_MATCHES = 1 << 19
_LONG = 64
_DECODED = 1 << 16
_PENDING = 1 << 12
_NO_RANK = 1 << 62


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that the environment names in every Python process of the cluster."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair encoding by its definition: join the neighbours of lowest rank, the first of equals, until none is left."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        joined = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        if (rank := min(joined)) == _NO_RANK:
            break
        i = joined.index(rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


class Transducer:
    """The merges of a vocabulary, compiled into states as texts need them.

    A state is a tuple of open boundaries, each with the trie node of what was read since and the last token before
    it (-1 at the start). Each step gives the last token of the encoding of all that was read so far.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.data = ranks, {i: token for token, i in ranks.items()}
        self.next_node: dict[int, int] = {}
        self.token_at, self.depth = [-1], [0]
        for token, i in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                node = self.next_node.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
                    self.depth.append(depth)
            self.token_at[node] = i
        self.inner = {key >> 8 for key in self.next_node}
        self.fits: dict[tuple[int, int], bool] = {}
        self.states: list[tuple[tuple[int, int], ...]] = []
        self.number: dict[tuple[tuple[int, int], ...], int] = {}
        self.steps: dict[int, tuple[int, int]] = {}
        self._forget()

    def _forget(self) -> None:
        for memory in (self.states, self.number, self.steps):
            memory.clear()
        self._state(((0, -1),))

    def _state(self, boundaries: tuple[tuple[int, int], ...]) -> int:
        number = self.number.setdefault(boundaries, len(self.states))
        if number == len(self.states):
            self.states.append(boundaries)
        return number

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together."""
        pair = left, right
        if pair not in self.fits:
            if len(self.fits) >= _TRANSITIONS:
                self.fits.clear()
            joined = self.data[left] + self.data[right]
            self.fits[pair] = joined not in self.ranks and merge_pairs(joined, self.ranks) == [left, right]
        return self.fits[pair]

    def _step(self, boundaries: tuple[tuple[int, int], ...], byte: int) -> tuple[tuple[tuple[int, int], ...], int]:
        after, last = [], -1
        for node, before in boundaries:
            node = self.next_node.get(node << 8 | byte)
            if node is not None:
                token = self.token_at[node]
                if last < 0 <= token and (before < 0 or self._neighbours(before, token)):
                    last = token
                if node in self.inner:
                    after.append((node, before))
        return (*after, (0, last)), last

    def _settled(self, state: int, last: list[int]) -> int:
        """The latest boundary that every open one descends from: what lies before it can no longer change."""
        ends = {len(last) - self.depth[node] for node, _ in self.states[state]}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(self.data[last[end - 1]]))
        return ends.pop()

    def _path(self, last: list[int], end: int) -> list[int]:
        """The tokens up to a boundary, found from its last one backwards."""
        ids = []
        while end > 0:
            ids.append(last[end - 1])
            end -= len(self.data[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        state, ids, last, steps = 0, [], [], self.steps
        for byte in data:
            step = steps.get(state << 8 | byte)
            if step is None:
                here = self.states[state]
                if len(steps) >= _TRANSITIONS:
                    self._forget()
                    state = self._state(here)
                after, token = self._step(here, byte)
                step = steps[state << 8 | byte] = self._state(after), token
            state = step[0]
            last.append(step[1])
            if len(last) == _PENDING:
                end = self._settled(state, last)
                ids += self._path(last, end)
                del last[:end]
        return ids + self._path(last, len(last))


class _Lexicon(dict):
    """The ids of each match seen so far; emptied when it has grown large."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, match: str) -> tuple[int, ...]:
        ids = tuple(self.transducer.encode(match.encode()))
        if len(match) < _LONG:
            if len(self) >= _MATCHES:
                self.clear()
            self[match] = ids
        return ids


@lru_cache(maxsize=2)
def _lexicon(path: str) -> _Lexicon:
    """Kept for the tasks that follow in the same Python process."""
    return _Lexicon(Transducer(read_ranks(path)))


def encode_text(text: str, path: str) -> list[int]:
    """The ids of one text by the rank file at ``path``."""
    return list(chain.from_iterable(map(_lexicon(path).__getitem__, regex.findall(SPLIT, text))))


def decode_stream(parts: Iterable[bytes]) -> Iterator[str]:
    """Text of the tokens' bytes as they arrive. A character cut between two parts is held back until it is whole; bytes
    that are no UTF-8 become replacement characters."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield decoder.decode(part)
    yield decoder.decode(b"", final=True)


def _decode(ids: Sequence[int], data: dict[int, bytes]) -> str:
    return "".join(decode_stream(b"".join(map(data.__getitem__, ids[i : i + _DECODED])) for i in range(0, len(ids), _DECODED)))


def encode_texts(docs: DataFrame, ranks: str | None = None, carry: Sequence[str] = (), decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text: each match of the split pattern is encoded on its own, without
    special tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks`` is the path of a rank file that every machine can read. A null
    text counts as empty and gives an empty list. Repeated rows each give a row. The columns named in ``carry``
    follow, and ``decoded``, the text that the ids give, if ``decode`` is set: this needs no second Python process.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = ranks or rank_file()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                rows = [encode_text(text or "", path) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, rows)])
                flat = pa.array(np.fromiter(chain.from_iterable(rows), np.int32, int(ends[-1])))
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), *map(part.column, carry)]
                if decode:
                    columns.append(pa.array([_decode(ids, _lexicon(path).transducer.data) for ids in rows], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), *carry)
    made = StructType.fromDDL("ids array<int>")
    schema = StructType([docs.schema["doc_id"], *made, *(docs.schema[c] for c in carry), *([StructField("decoded", StringType())] if decode else [])])
    return docs.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = _lexicon(ranks or rank_file()).transducer.data
        for batch in batches:
            texts = [None if ids is None else _decode(ids, data) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(decode, StructType([encoded.schema["doc_id"], StructField("text", StringType())]))
