"""Encode texts with the vocabulary of a SentencePiece model, keeping the N best segmentations.

The lattice of a text has an edge for every vocabulary piece that occurs in it, weighted with the
model's score; a character that is no piece becomes its UTF-8 byte pieces. Pieces never cross the start
of a word, so the lattice falls apart into words, and a word is solved once per task however often it
occurs.

The forward pass (Viterbi) gives the best score from the start to every node. This is the exact
remaining cost for a search that runs backwards from the end, so A* pops segmentations in order of
their score and touches no other. The forward pass also yields each word's loss for its second-best
segmentation. The N best segmentations of a document change only its N - 1 words of least loss, so only
those are searched.

Long words, such as whole texts of a script without spaces, fall apart once more: between two letters that
no piece holds side by side, every segmentation has a cut. A task forgets its words when they reach a
fixed number of letters, so its memory does not grow with the texts it reads.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.words import mix, slices

GAP = "▁"
_WORD = re.compile(f"{GAP}+[^{GAP}]*|[^{GAP}]+")
_LANES = 1 << 17
#: Words of more letters are cut where every segmentation is.
_LONG = 64
#: Letters and ids that a task remembers before it starts afresh.
_KEPT = 1 << 23


def model_file(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Pieces(NamedTuple):
    """A vocabulary: text, score and bytes of each piece, and the ids of the 256 byte pieces."""

    ids: dict[str, int]
    scores: np.ndarray
    data: list[bytes]
    bytes: list[int]
    rare: float
    longest: int

    @classmethod
    def of(cls, pieces: dict[int, tuple[str, float]], byte_ids: list[int]) -> Pieces:
        size = max([*pieces, *byte_ids]) + 1
        scores, data = np.zeros(size), [b""] * size
        for i, (text, score) in pieces.items():
            scores[i], data[i] = score, text.replace(GAP, " ").encode()
        for value, i in enumerate(byte_ids):
            data[i] = bytes([value])
        rare = min(scores) - 10  # the library's penalty for a character outside the vocabulary
        return cls({text: i for i, (text, _) in pieces.items()}, scores, data, byte_ids, rare, max(len(text) for text, _ in pieces.values()))


def read_pieces(path: str | None = None) -> Pieces:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or model_file())
    normal = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    return Pieces.of({i: (model.id_to_piece(i), model.get_score(i)) for i in normal}, byte_ids)


def best_segmentations(word: str, pieces: Pieces, count: int) -> list[tuple[float, list[int]]]:
    """The ``count`` best segmentations by backward A*.

    Paths are ordered by what they lose against the best one, and equal ones by the node they have reached. The best
    edge into a node loses exactly nothing, so the search runs straight to the start of the word however many paths tie.
    """
    edges: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(word) + 1)]
    forward = [0.0]
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - pieces.longest), end):
            i = pieces.ids.get(word[start:end])
            if i is not None:
                edges[end].append((start, float(pieces.scores[i]), (i,)))
        if word[end - 1] not in pieces.ids:
            edges[end].append((end - 1, pieces.rare, tuple(pieces.bytes[b] for b in word[end - 1].encode())))
        forward.append(max(forward[start] + score for start, score, _ in edges[end]))
    found: list[tuple[float, list[int]]] = []
    heap = [(0.0, len(word), 0, ())]
    order = 0
    while heap and len(found) < count:
        lost, node, _, tail = heapq.heappop(heap)
        if node == 0:
            path = []
            while tail:
                path += tail[0]
                tail = tail[1]
            found.append((forward[-1] - lost, path))
            continue
        for start, score, ids in edges[node]:
            order += 1
            heapq.heappush(heap, (lost + (forward[node] - (forward[start] + score)), start, order, (ids, tail)))
    return found


def _pairs(text: str) -> np.ndarray:
    """Every two neighbouring letters as one number."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return letters[:-1] << np.uint64(32) | letters[1:]


class _Lexicon:
    """The best segmentation of every word seen, found for many words side by side."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.tables = pieces, {}
        self.joined = np.unique(np.concatenate([_pairs(p) for p in pieces.ids]))
        for size in sorted({len(p) for p in pieces.ids}):
            own = [p for p in pieces.ids if len(p) == size]
            hashes = self._hashes("".join(own), size)[size][::size]
            order = np.argsort(hashes)
            filled = np.zeros(1 << 18, bool)
            filled[hashes >> np.uint64(46)] = True
            self.tables[size] = filled, hashes[order], np.array([pieces.ids[p] for p in own])[order]
        self.forget()

    def forget(self) -> None:
        self.index, self.searched, self.letters = {}, {}, 0
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.score, self.loss = np.zeros(0), np.zeros(0)

    @staticmethod
    def _hashes(text: str, longest: int) -> dict[int, np.ndarray]:
        """A hash of every run of 1 to ``longest`` letters, by length."""
        letters = mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
        found = {1: letters}
        for size in range(2, min(longest, len(text)) + 1):
            found[size] = found[size - 1][:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[size - 1 :]
        return found

    def parts(self, word: str) -> list[str]:
        """The word, cut between letters that no piece holds side by side."""
        pairs = _pairs(word)
        at = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
        cuts = (np.flatnonzero(self.joined[at] != pairs) + 1).tolist() if len(self.joined) else range(1, len(word))
        return [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def look_up(self, words: list[str]) -> np.ndarray:
        """The row of each word, valid until the next call of ``forget``."""
        new = [w for w in dict.fromkeys(words) if w not in self.index]
        self.letters += sum(map(len, new))
        long = [(w, parts) for w in new if len(w) > _LONG and len(parts := self.parts(w)) > 1]
        if long:
            self._join(*zip(*long, strict=True))
        new = [w for w in new if w not in self.index]
        new.sort(key=len)
        ends = np.cumsum([len(w) for w in new]) if new else np.zeros(0, np.int64)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], _LANES), side="right"), len(new))) if new else []
        for i, j in zip([0, *cuts[:-1]], cuts, strict=True) if new else ():
            if j > i:
                self._solve(new[i:j])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def _join(self, words: Sequence[str], parts: Sequence[list[str]]) -> None:
        """Add words that are made of the given parts."""
        rows = self.look_up([part for own in parts for part in own])
        ids, to = self.gather(rows)
        ends = np.cumsum([0, *map(len, parts)])
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))
        self.score = np.append(self.score, np.add.reduceat(self.score[rows], ends[:-1]))
        self.loss = np.append(self.loss, np.minimum.reduceat(self.loss[rows], ends[:-1]))
        self.first = np.append(self.first, self.first[-1] + to[ends[1:]])
        self.ids = np.append(self.ids, ids)

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the rows one after another, and where each row's begin."""
        first, size = self.first[rows], np.diff(self.first)[rows]
        to = np.append(0, np.cumsum(size))
        return self.ids[np.repeat(first - to[:-1], size) + np.arange(to[-1])], to

    def ways(self, word: str, row: int, count: int) -> list[tuple[float, list[int]]]:
        """The next best segmentations of a word after its own, with their loss."""
        if word not in self.searched:
            own = self.ids[self.first[row] : self.first[row + 1]].tolist()  # any of those that tie for the best
            if len(word) > _LONG and len(parts := self.parts(word)) > 1:
                rows = self.look_up(parts)
                _, to = self.gather(rows)
                found = []
                for way in _alternatives(parts, rows, self, count):
                    ids, end = [], 0
                    for change in sorted(way["changes"], key=lambda c: c["word"]):
                        ids += own[end : to[change["word"]]] + change["ids"]
                        end = to[change["word"] + 1]
                    found.append((way["loss"], ids + own[end:]))
            else:
                best = best_segmentations(word, self.pieces, count)
                found = [(best[0][0] - score, ids) for score, ids in best if ids != own][: count - 1]
            self.searched[word] = found
            self.letters += sum(len(ids) for _, ids in found)
        return self.searched[word]

    def _solve(self, words: list[str]) -> None:
        sizes = np.array([len(w) for w in words])
        text = "".join(words)
        stop = np.cumsum(sizes)
        place = np.arange(len(text)) - np.repeat(stop - sizes, sizes)
        longest = self.pieces.longest
        score = np.full((len(text) + 1, longest + 1), -np.inf)  # of the piece of each length that ends at a node
        piece = np.full((len(text) + 1, longest + 1), -1, np.int32)
        hashes = self._hashes(text, longest)
        for size in self.tables.keys() & hashes.keys():
            filled, known, ids = self.tables[size]
            hit = np.flatnonzero(filled[hashes[size] >> np.uint64(46)])
            hit = hit[place[hit + size - 1] >= size - 1]
            at = np.minimum(np.searchsorted(known, hashes[size][hit]), len(known) - 1)
            hit, at = hit[same := known[at] == hashes[size][hit]], at[same]
            score[hit + size, size], piece[hit + size, size] = self.pieces.scores[ids[at]], ids[at]
        alone = np.flatnonzero(piece[1:, 1] < 0) + 1
        score[alone, 1] = self.pieces.rare

        # Words are sorted by length: those that reach a place are the last ones. Node k stands before letter k + 1
        # of the joined text; the start of a word shares its node with the end of the one before.
        best, back, loss = np.zeros(len(text) + 1), np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1)
        start = stop - sizes
        spans = np.arange(longest + 1)
        for at in range(1, int(sizes[-1]) + 1):
            node = start[np.searchsorted(sizes, at) :] + at
            reach = min(at, longest)
            before = best[node[:, None] - spans[1 : reach + 1]]
            if reach == at:
                before[:, -1] = 0.0
            total = before + score[node, 1 : reach + 1]
            take = total.argmax(axis=1)
            rows = np.arange(len(node))
            best[node], back[node] = total[rows, take], take + 1
            total[rows, take] = -np.inf
            loss[node] = best[node] - total.max(axis=1)

        node, live, found, least = stop.copy(), np.arange(len(words)), [], np.full(len(words), np.inf)
        while len(live):
            at = node[live]
            found.append((live, at, back[at]))
            least[live] = np.minimum(least[live], loss[at])
            node[live] -= back[at]
            live = live[node[live] > start[live]]
        owner, at, span = (np.concatenate(x[::-1]) for x in zip(*found, strict=True))
        order = np.lexsort((at, owner))
        owner, at, span = owner[order], at[order], span[order]
        ids = piece[at, span].tolist()
        counts = np.ones(len(ids), np.int64)
        for k in np.flatnonzero(np.array(ids) < 0)[::-1].tolist():
            own = [self.pieces.bytes[b] for b in text[at[k] - 1].encode()]
            counts[k] = len(own)
            ids[k] = own
        if counts.max() > 1 or any(isinstance(i, list) for i in ids):
            ids = [x for i in ids for x in (i if isinstance(i, list) else (i,))]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))
        self.first = np.append(self.first, self.first[-1] + np.cumsum(np.bincount(owner, counts, len(words)).astype(np.int64)))
        self.ids = np.append(self.ids, np.array(ids, np.int32))
        self.score, self.loss = np.append(self.score, best[stop]), np.append(self.loss, least)


def _alternatives(words: list[str], rows: np.ndarray, lexicon: _Lexicon, count: int) -> list[dict]:
    """The segmentations after the best one: their loss and the words that they cut differently."""
    loss = lexicon.loss[rows]
    near = np.argsort(loss, kind="stable")[: count - 1] if len(loss) < 4 * count else np.argpartition(loss, count - 1)[: count - 1]
    found: list[tuple[float, list[dict]]] = [(0.0, [])]
    for i in sorted(near[np.isfinite(loss[near])].tolist()):
        changes = [(0.0, [])] + [(lost, [{"word": i, "ids": ids}]) for lost, ids in lexicon.ways(words[i], rows[i], count)]
        found = heapq.nsmallest(count, ((a + b, x + y) for a, x in found for b, y in changes), key=lambda way: way[0])
    return [{"loss": lost, "changes": changes} for lost, changes in found[1:]]


_CHANGE = pa.struct([("word", pa.int32()), ("ids", pa.list_(pa.int32()))])
_WAY = pa.struct([("loss", pa.float64()), ("changes", pa.list_(_CHANGE))])


def _decode(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
    rows = zip(ids.is_null().to_pylist(), ends[:-1], ends[1:], strict=True)
    return pa.array([None if null else b"".join(map(pieces.data.__getitem__, flat[i:j].tolist()))[1:].decode(errors="replace") for null, i, j in rows], pa.string())


def encode_texts(docs: DataFrame, pieces: Pieces, count: int = 4, carry: Sequence[str] = (), decode: bool = False) -> DataFrame:
    """Segment every whole text into vocabulary pieces, in the ``count`` best ways.

    ``docs`` needs ``doc_id`` and ``text``. A text is read with a gap before it and with its spaces as gaps,
    as SentencePiece does; nothing else is changed, so decoding gives the text back (the gap sign itself
    comes back as a space). A null text gives nulls, an empty one an empty list.

    Returns one row per input row: ``doc_id``, ``ids`` (the best segmentation), ``score`` (the sum of its
    pieces' scores) and ``alternatives``: the next best ones in order, each with its ``loss`` against the
    best and its ``changes``, the words (counted from 0) that have other ``ids``. The columns named in ``carry`` follow,
    and ``decoded``, the text that the ids give, if ``decode`` is set: this needs no second Python process.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _Lexicon(pieces)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                texts = part.column("text").to_pylist()
                words = [_WORD.findall(GAP + text.replace(" ", GAP)) if text else [] for text in texts]
                if lexicon.letters > _KEPT:
                    lexicon.forget()
                rows = lexicon.look_up([w for own in words for w in own])
                ends = np.cumsum([0, *map(len, words)])
                ids, to = lexicon.gather(rows)
                sums = np.append(0, np.cumsum(lexicon.score[rows]))
                ways = [_alternatives(own, rows[i:j], lexicon, count) for own, i, j in zip(words, ends[:-1], ends[1:], strict=True)]
                null = pa.array([text is None for text in texts])
                lists = pa.ListArray.from_arrays(pa.array(to[ends], pa.int32()), pa.array(ids, pa.int32()))
                columns = [lists, pa.array(sums[ends[1:]] - sums[ends[:-1]]), pa.array(ways, pa.list_(_WAY))]
                columns = [pa.compute.if_else(null, pa.scalar(None, c.type), c) for c in columns]
                columns += [*map(part.column, carry), *([_decode(columns[0], pieces)] if decode else [])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=schema.names)

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), *carry)
    made = StructType.fromDDL("ids array<int>, score double, alternatives array<struct<loss: double, changes: array<struct<word: int, ids: array<int>>>>>")
    schema = StructType([docs.schema["doc_id"], *made, *(docs.schema[c] for c in carry), *([StructField("decoded", StringType())] if decode else [])])
    return docs.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``text`` of encoded rows; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _decode(batch.column("ids"), pieces)], names=["doc_id", "text"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
