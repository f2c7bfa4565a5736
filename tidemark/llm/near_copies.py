"""Group documents whose sets of word shingles are nearly equal.

1. Every document gets the minima of many universal hash functions over its distinct shingles.
   Documents with equal sets are one class, and only the class takes part from here on.
2. Bands of minima deal the classes into buckets. Within a bucket, signatures that agree enough are
   linked. Components of these links are clusters that hold every true link.
3. Within a cluster, links are confirmed on the full shingle sets. Components of those are the result.

A bucket or cluster is never compared in one piece: its members are cut into blocks, and each pair of
blocks is a group of its own. A group returns a spanning forest of its links and not all pairs, which
leaves the components unchanged: each link lies in some pair of blocks, whose forest joins both ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_or_last, id_or_null
from tidemark.llm.components import connected_components
from tidemark.llm.words import WHITE_SPACE, mix, slices, split_words, whole_windows, window_hashes
from tidemark.session import saved

BANDS, ROWS = 25, 4
BLOCK = 1024
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle."""
    words = split_words(texts, WHITE_SPACE, lower=True)
    counts, owner = np.diff(words.first), words.owner()
    at = whole_windows(words, size)
    hashes, ends = window_hashes(words.codes, size)[at], np.searchsorted(owner[at], np.arange(len(counts) + 1))
    sets = [np.unique(hashes[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            found = window_hashes(words.codes, few)
            for i in short:
                sets[i] = found[words.first[i] : words.first[i] + 1]
    return sets


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minima for each set; no set may be empty."""
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], 1 << 15), side="right"), len(sets)))
    for i, j in zip(np.append(0, cuts[:-1]), cuts, strict=True):
        if j > i:
            values = np.concatenate(sets[i:j])
            first = np.cumsum([0, *(len(s) for s in sets[i : j - 1])])
            for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
                out[i:j, k] = np.minimum.reduceat(values * factor + shift, first) >> np.uint64(32)
    return out


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys, minima, bands = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if filled:
                    rows = _minima([sets[i] for i in filled])
                    quads = rows.reshape(len(rows), BANDS, ROWS).astype(np.uint64)
                    bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
                    for k in range(ROWS):
                        bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + quads[:, :, k])
                    for i, row, band in zip(filled, rows, bucket.view(np.int64), strict=True):
                        keys[i], minima[i], bands[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest(), row.tobytes(), band
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(minima, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "minima", "bands"],
                )

    return sign


def _forest(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join whatever ``similar`` joins, leaving out pairs that are joined already."""
    label = np.arange(count)
    for i in range(count - 1):
        other = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        if len(other) and len(near := other[similar(i, other)]):
            joined, at = np.unique(label[near], return_index=True)
            yield from ((i, int(j)) for j in near[at])
            label[np.isin(label, joined)] = label[i]


def _by_signature(percent: int) -> Callable:
    """Signatures that may belong to sets of the wanted similarity: five standard errors of room."""
    share = percent / 100
    least = BANDS * ROWS * (share - 5 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5)

    def compare(sizes: np.ndarray, data: list[bytes]):
        rows = np.frombuffer(b"".join(data), np.uint32).reshape(len(data), -1)

        def similar(i: int, other: np.ndarray) -> np.ndarray:
            fits = 100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i])
            return fits & ((rows[other] == rows[i]).sum(axis=1) >= least)

        return similar

    return compare


def _by_set(percent: int) -> Callable:
    def compare(sizes: np.ndarray, data: list[bytes]):
        values, place = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        first = np.append(0, np.cumsum(sizes))
        marked = np.zeros(len(values), bool)

        def similar(i: int, other: np.ndarray) -> np.ndarray:
            own = place[first[i] : first[i + 1]]
            marked[own] = True
            low = first[other[0]]
            common = np.add.reduceat(marked[place[low:]].astype(np.int64), first[other[0] : -1] - low)[other - other[0]]
            marked[own] = False
            return 100 * common >= percent * (sizes[other] + sizes[i] - common)

        return similar

    return compare


def _link(compare: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``compare`` on each run of rows with one ``pair``; rows arrive sorted by it."""

    def links(table: pa.Table) -> Iterator[tuple[int, int]]:
        pair, ids, sizes = (table.column(c).to_numpy() for c in ("pair", "doc_id", "n_shingles"))
        data = table.column("data").to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(pair)) + 1).tolist(), len(pair)]
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            if j - i > 1:
                yield from ((ids[i + a], ids[i + b]) for a, b in _forest(j - i, compare(sizes[i:j], data[i:j])))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def flush(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            found = list(links(pa.Table.from_batches(parts))) if parts else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            pair = batch.column("pair").to_numpy()
            last = int(np.searchsorted(pair, pair[-1]))
            if last or (waiting and waiting[-1].column("pair")[-1].as_py() != pair[0]):
                yield flush([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        yield flush(waiting)

    return link


def _pairs_of_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal the members of each group into blocks; each row goes to every pair that holds its block."""
    sizes = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    rows = members.join(sizes, group).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 OR own != other")
    return rows.withColumn("pair", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).select("pair", "doc_id")


def _linked(pairs: DataFrame, data: DataFrame, compare: Callable) -> DataFrame:
    rows = pairs.join(data, "doc_id").select("pair", "doc_id", "n_shingles", "data")
    return connected_components(rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(_link(compare), "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs without ASCII white space, with A-Z
    lower-cased; a text of fewer words than a shingle is one shingle, and one without words is linked
    with nothing. A missing id counts as the largest, and rows with one id count as one document.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (true for that document). A pair at exactly 85 percent is missed
    with a chance of about 1e-7, as 25 bands of 4 minima leave it; at 80 percent about 2e-6.

    Different texts that stay unlinked although they share a bucket are compared pair by pair, so a
    bucket of m such texts costs m * m / 2 signature comparisons, spread over its pairs of blocks.
    """
    docs = docs.select(id_or_last("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(docs.mapInArrow(_sign(shingle), "doc_id long, n_shingles long, set_key binary, minima binary, bands array<long>"), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    classes = saved(classes, "classes")
    heads = signed.join(classes, (signed.set_key == classes.set_key) & (signed.doc_id == classes.class_id), "left_semi")

    banded = heads.select("doc_id", F.explode("bands").alias("bucket"))
    signatures = heads.select("doc_id", "n_shingles", F.col("minima").alias("data"))
    clusters = _linked(_pairs_of_blocks(banded, "bucket"), signatures, _by_signature(percent))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shingle_sets(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                    names=["doc_id", "n_shingles", "data"],
                )

    members = clusters.select(F.col("node").alias("doc_id"), "component").unionByName(clusters.select(F.col("component").alias("doc_id"), "component").distinct())
    texts = docs.join(members.select("doc_id"), "doc_id", "left_semi").mapInArrow(sets, "doc_id long, n_shingles long, data binary")
    confirmed = _linked(_pairs_of_blocks(members, "component"), texts, _by_set(percent))

    grouped = signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").join(confirmed, F.col("class_id") == F.col("node"), "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return grouped.select(
        id_or_null("doc_id").alias("doc_id"), "n_shingles", F.nullif(component, F.lit((1 << 63) - 1)).alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
