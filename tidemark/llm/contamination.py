"""Find benchmark passages in a corpus by a prefix-filtered set join.

Every benchmark item is cut into windows; a document is hit where it holds a whole window. A window is
treated as a set of word shingles, all of which must occur. For such full containment the necessary
prefix is one token: the shingle that is rarest in the corpus. So only places where a window's rarest
shingle stands become candidates. Its position in the window fixes where the window would start, which
must leave room on both sides, and the words there are then compared one by one.

Shingles of the corpus that no item has are dropped in the first pass by a bit table of a fixed size,
made from the items' shingle hashes. It may let others through, which then find no partner.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_or_last, id_or_null
from tidemark.llm.words import NOT_ALPHANUMERIC, count_words, slices, split_words, whole_windows, window_hashes
from tidemark.session import saved

SHINGLE = 5
TABLE_BITS = 23
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_HIT = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64())]))


def _words(text: str | None) -> list[bytes]:
    """Words of letters and digits, A-Z lower-cased; bytes.lower changes no other letter."""
    return _WORD.findall((text or "").encode().lower())


def _item_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per window: its words joined by a space, and the hash of each of its shingles."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                rows = []
                for item, text in zip(part.column("item_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    words = _words(text)
                    length = min(size, len(words))
                    codes = split_words(pa.array([text]), NOT_ALPHANUMERIC, lower=True).codes
                    hashes = window_hashes(codes, min(SHINGLE, length)).view(np.int64).tolist() if length else []
                    for at in range(len(words) - length + 1) if length else ():
                        rows.append((item, b" ".join(words[at : at + length]).decode(), length, hashes[at : at + length - min(SHINGLE, length) + 1]))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = (pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["item_id", "words", "length", "shingles"])

    return windows


def _places(sizes: list[int], table: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where a document has a shingle that the bit table knows."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                owner, found = words.owner(), []
                for size in sizes:
                    hashes = window_hashes(words.codes, size)
                    slot = hashes & np.uint64((1 << TABLE_BITS) - 1)
                    known = table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)
                    at = np.intersect1d(np.flatnonzero(known), whole_windows(words, size), assume_unique=True)
                    found.append((owner[at], hashes[at].view(np.int64), at - words.first[owner[at]]))
                doc, shingle, at = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
                order = np.argsort(doc, kind="stable")
                ends = np.searchsorted(doc[order], np.arange(part.num_rows + 1))
                hits = pa.StructArray.from_arrays([pa.array(shingle[order]), pa.array(at[order])], fields=list(_HIT.value_type))
                counts = pa.array(np.diff(words.first))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hits)], names=["doc_id", "n_words", "hits"])

    return places


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each candidate window; count the words that true ones cover."""
    for batch in batches:
        for part in slices(batch, "text"):
            hit, items = [0] * part.num_rows, [[]] * part.num_rows
            candidates = part.column("candidates")
            for i in np.flatnonzero(candidates.is_valid().to_numpy(zero_copy_only=False)).tolist():
                words, depth, found = _words(part.column("text")[i].as_py()), None, set()
                depth = np.zeros(len(words) + 1, np.int64)
                for c in candidates[i].as_py():
                    start, stop = c["start"], c["start"] + c["length"]
                    if b" ".join(words[start:stop]) == c["words"].encode():
                        depth[start] += 1
                        depth[stop] -= 1
                        found.update(c["items"])
                hit[i], items[i] = int((np.cumsum(depth) > 0).sum()), sorted(found)
            counts = pa.array(count_words(part.column("text"), NOT_ALPHANUMERIC, lower=True))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), counts, pa.array(hit, pa.int64()), pa.array(items, pa.list_(pa.string()))], names=["doc_id", "n_words", "n_hit", "items"]
            )


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document, how many of its words lie in a benchmark window, and of which items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Words are runs
    of letters and digits (any character beyond ASCII counts as a letter), A-Z lower-cased. A window
    is ``size`` consecutive words of an item; an item of fewer words is one window, and one without
    words is never found. A null text has no words. An item without an id still marks words but is not
    listed; a document without an id keeps its null.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids as text, sorted).
    """
    docs = docs.select(id_or_last("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = benchmark.mapInArrow(_item_windows(size), "item_id string, words string, length long, shingles array<long>")
    windows = saved(windows.groupBy("words", "length", "shingles").agg(F.collect_set("item_id").alias("items")), "windows")

    tokens = windows.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    slot = F.col("shingle").bitwiseAND((1 << TABLE_BITS) - 1)
    bit = F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")
    filled = tokens.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("part")).agg(F.bit_or(bit).alias("bits")).collect()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for row in filled:
        table[row.part] = row.bits
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]

    hits = docs.mapInArrow(_places(sizes, table.view(np.uint64)), "doc_id long, n_words long, hits array<struct<shingle: long, at: long>>")
    hits = saved(hits.select("doc_id", "n_words", F.inline("hits")), "places")
    rarity = hits.groupBy("shingle").agg(F.count("*").alias("places"))
    rarest = tokens.join(rarity, "shingle", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "offset", "shingle")).alias("rarest")
    )
    prefix = windows.join(rarest.where("rarest.places > 0"), "words").select("words", "length", "items", "rarest.offset", "rarest.shingle")
    start = F.col("at") - F.col("offset")
    candidates = hits.join(prefix, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
    candidates = candidates.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length", "words", "items")).alias("candidates"))
    out = docs.join(candidates, "doc_id", "left").mapInArrow(_confirm, "doc_id long, n_words long, n_hit long, items array<string>")
    return out.withColumn("doc_id", id_or_null("doc_id"))
