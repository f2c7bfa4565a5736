"""Remove passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Spark deals the hashes into
buckets, where equal ones meet; a window is repeated when a document with a smaller id starts the
same window. Repeated windows of a document merge into maximal intervals, whose words are removed.

Hashes travel packed, many to a row, at about ten bytes each. A task first settles the repeats among
its own documents and sends each hash on for one of them only, so a passage that very many documents
share reaches its bucket once per block of text and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import id_or_last, id_or_null, pack, text_bytes, unpack
from tidemark.llm.words import WHITE_SPACE, slices, split_words, whole_windows, window_hashes

_FOUND = "home long, n long, docs binary, starts binary, stops binary"
_SENT = "bucket long, home long, n long, hashes binary, docs binary, starts binary, stops binary"


def _spans(homes: int, docs: np.ndarray, starts: np.ndarray, size: int) -> Iterator[dict]:
    """Merge window starts into word intervals and pack them by the group their document is in."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + size)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(docs)) - 1 if len(docs) else first
    docs, starts, stops = docs[first], starts[first], starts[last] + size
    home = docs % homes
    order = np.argsort(home, kind="stable")
    edges = np.flatnonzero(np.diff(home[order])) + 1
    for part in np.split(order, edges) if len(order) else ():
        yield {"home": int(home[part[0]]), "n": len(part), "docs": pack(docs[part]), "starts": pack(starts[part]), "stops": pack(stops[part])}


def _send_windows(size: int, buckets: int, homes: int):
    schema = pa.schema([("bucket", pa.int64()), ("home", pa.int64()), ("n", pa.int64()), *((c, pa.binary()) for c in ("hashes", "docs", "starts", "stops"))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.take(pa.compute.sort_indices(part.column("doc_id")))
                ids = part.column("doc_id").to_numpy()
                words = split_words(part.column("text"), WHITE_SPACE)
                at = whole_windows(words, size)
                hashes = window_hashes(words.codes, size)[at]
                owner = words.owner()[at]
                docs, starts = ids[owner], at - words.first[owner]
                order = np.argsort(hashes, kind="stable")
                new = np.ones(len(order), bool)
                new[1:] = np.diff(hashes[order]) != 0
                earliest = docs[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else docs
                settled = np.zeros(len(order), bool)
                settled[order] = docs[order] > earliest
                rows = [{"bucket": row["home"] % buckets, **row} for row in _spans(homes, docs[settled], starts[settled], size)]
                left = np.flatnonzero(~settled)
                bucket = ((hashes[left] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
                    i = left[some]
                    rows.append({"bucket": int(bucket[some[0]]), "n": len(i), "hashes": hashes[i].tobytes(), "docs": pack(docs[i]), "starts": pack(starts[i])})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return send


def _match_windows(size: int, homes: int):
    schema = pa.schema([("home", pa.int64()), ("n", pa.int64()), *((c, pa.binary()) for c in ("docs", "starts", "stops"))])

    def match(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        out = [{c: row[c] for c in schema.names} for row in rows if row["hashes"] is None]
        rows = [row for row in rows if row["hashes"] is not None]
        if rows:
            hashes = np.concatenate([np.frombuffer(row["hashes"], np.uint64) for row in rows])
            docs = np.concatenate([unpack(row["docs"], row["n"]) for row in rows])
            starts = np.concatenate([unpack(row["starts"], row["n"]) for row in rows])
            order = np.argsort(hashes)
            same = np.zeros(len(order) + 1, bool)
            same[1:-1] = np.diff(hashes[order]) == 0
            order = order[same[1:] | same[:-1]]
            if len(order):
                begin = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
                earliest = np.repeat(np.minimum.reduceat(docs[order], begin), np.diff(np.append(begin, len(order))))
                order = order[docs[order] > earliest]
                out += _spans(homes, docs[order], starts[order], size)
        return pa.Table.from_pylist(out, schema=schema)

    return match


def _cut(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Remove the covered words of a group of documents."""
    spans = [(unpack(r["docs"], r["n"]), unpack(r["starts"], r["n"]), unpack(r["stops"], r["n"])) for r in found.to_pylist()]
    ids, starts, stops = (np.concatenate(x) for x in zip(*spans, strict=True)) if spans else (np.zeros(0, np.int64),) * 3
    order = np.argsort(ids, kind="stable")
    ids, starts, stops = ids[order], starts[order], stops[order]
    rows = []
    for doc_id, text in zip(docs.column("doc_id").to_pylist(), docs.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
        words = (text or b"").split()
        i, j = np.searchsorted(ids, [doc_id, doc_id + 1]) if doc_id < np.iinfo(np.int64).max else (np.searchsorted(ids, doc_id), len(ids))
        removed = []
        kept = words
        if j > i:
            depth = np.bincount(starts[i:j], minlength=len(words) + 1) - np.bincount(stops[i:j], minlength=len(words) + 1)
            edge = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False, append=False)).tolist()
            removed = [{"start": a, "stop": b} for a, b in zip(edge[::2], edge[1::2], strict=True)]
            kept, at = [], 0
            for a, b in [*zip(edge[::2], edge[1::2], strict=True), (len(words), 0)]:
                kept += words[at:a]
                at = b
        rows.append((doc_id, len(words), len(words) - len(kept), removed, b" ".join(kept)))
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    types = (pa.int64(), pa.int64(), pa.int64(), span, pa.binary())
    table = pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_words", "n_removed", "removed", "text"])
    return table.set_column(4, "text", table.column("text").cast(pa.string()))


def remove_repeated_passages(docs: DataFrame, size: int = 50, bucket_bytes: int = 4 << 20) -> DataFrame:
    """Cut every word that lies in a window of ``size`` words which an earlier document also holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs without ASCII
    white space. "Earlier" means a smaller ``doc_id``; a missing id counts as the largest. Repeats
    within one document stay, and so do both of two rows with one id. A null or empty text has no
    words. Windows are judged on the input, not on what is left of it.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal word
    intervals, end excluded) and ``text`` (the kept words, joined by one space).

    ``bucket_bytes`` is the amount of text whose window hashes meet in one group. Windows are
    compared by 64-bit hashes.
    """
    docs = docs.select(id_or_last("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text"))
    groups = text_bytes(docs) // bucket_bytes + 1
    sent = docs.mapInArrow(_send_windows(size, groups, groups), _SENT)
    found = sent.groupBy("bucket").applyInArrow(_match_windows(size, groups), _FOUND)
    homed = docs.select(F.pmod("doc_id", F.lit(groups)).alias("home"), "doc_id", "text")
    cut = homed.groupBy("home").cogroup(found.groupBy("home")).applyInArrow(
        _cut, "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, text string"
    )
    return cut.withColumn("doc_id", id_or_null("doc_id"))
