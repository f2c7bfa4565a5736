"""Compress vectors to one byte for each of their parts, with codebooks trained on all of them.

Each part of a vector is replaced by the number of the nearest entry in that part's codebook. Only few entries can be
nearest to any point of a small cell of space: those whose least distance to the cell does not exceed the greatest
distance of another entry. These lists are kept for each cell that occurs, and a part is compared exactly with the
entries in its cell's list alone.

Components are whole numbers (1024ths, rounded down), so distances, means and codes are exact and do not depend on
how the rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import saved

SCALE = 1024
ENTRIES = 256
_LARGEST = 1 << 27  # of a component: squared distances of a whole vector then fit in 64 bits
_CELLS = 1 << 17
_ROWS = 2048
_GROUPS = 64
_FEW_LABELS = 1_000_000


class Coded(NamedTuple):
    """``rows`` with ``id, label, code, error`` and the codebooks, one array of entries for each part."""

    rows: DataFrame
    codebooks: list[np.ndarray]

    def sha256(self) -> str:
        """Digest of all entries' components in decimal, comma-joined by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel().tolist()).encode()).hexdigest()


class Nearest:
    """The nearest entry of one codebook, with the entries worth comparing remembered for each grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, int(entries.std()) // 4)
        self.row: dict[bytes, int] = {}
        self.open = np.zeros((0, len(entries)), bool)

    def _compare(self, cells: np.ndarray) -> np.ndarray:
        """Which entries no other one beats everywhere in each cell."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = np.zeros_like(least)
        for axis in range(cells.shape[1]):
            found, at = np.unique(cells[:, axis], return_inverse=True)
            low = found[:, None] * self.side - self.entries[:, axis]
            high = low + self.side - 1
            least += (np.maximum(np.maximum(low, -high), 0) ** 2)[at]
            most += (np.maximum(np.abs(low), np.abs(high)) ** 2)[at]
        return least <= most.min(axis=1, keepdims=True)

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equals, and its squared distance."""
        cells = parts // self.side
        keys = cells.view(f"V{8 * cells.shape[1]}").ravel().tolist()
        if len(self.row) > _CELLS:
            self.row, self.open = {}, self.open[:0]
        new = {}
        for i, key in enumerate(keys):
            if key not in self.row and key not in new:
                new[key] = i
        if new:
            self.row.update(zip(new, range(len(self.row), len(self.row) + len(new)), strict=True))
            self.open = np.concatenate([self.open, self._compare(cells[list(new.values())])])
        part, entry = np.nonzero(self.open[[self.row[key] for key in keys]])
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        first = np.searchsorted(part, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, first)
        # Entries rise within a part, so the first hit is the lowest one.
        hit = np.flatnonzero(distance == least[part])
        return entry[hit[np.searchsorted(part[hit], np.arange(len(parts)))]], least


def _whole_vectors(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows are vectors of finite numbers, which of those can be coded, and the latter's components as whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    finite = np.isfinite(values)
    owner = np.repeat(np.arange(len(lengths)), np.maximum(lengths, 0))
    kept = (lengths >= 0) & (np.bincount(owner[~finite], minlength=len(lengths)) == 0)
    large = np.abs(np.where(finite, values, 0)) >= _LARGEST / SCALE
    fits = kept & (lengths == size) & (np.bincount(owner[large], minlength=len(lengths)) == 0)
    return kept, fits, np.floor(SCALE * values[fits[owner]]).astype(np.int64).reshape(-1, size or 1)


def _parts(whole: np.ndarray, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    return [np.ascontiguousarray(p) for p in np.split(whole, len(codebooks), axis=1)]


def _is_vector(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def _first_entries(vectors: DataFrame, parts: int) -> list[np.ndarray]:
    """The vectors of the smallest ids, cut into parts. Only the first ones of each group of partitions are compared."""
    fits = vectors.where(_is_vector("vector") & F.forall("vector", lambda x: F.abs(x) < _LARGEST // SCALE))
    order = [F.asc_nulls_last("id"), F.asc("vector")]
    near = fits.select("id", "vector", (F.spark_partition_id() % _GROUPS).alias("group"))
    near = near.withColumn("n", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("n") <= ENTRIES)
    first = [row["vector"] for row in near.orderBy(*order).limit(ENTRIES).collect()]
    if not first:
        return []
    size = len(first[0])
    if size == 0 or size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    whole = np.floor(SCALE * np.array([v for v in first if len(v) == size], np.float64)).astype(np.int64)
    return [p.copy() for p in np.split(whole, parts, axis=1)]


def _improved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean of the parts nearest to it."""
    size, width = sum(b.shape[1] for b in codebooks), codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Nearest(book) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        sums = [np.zeros_like(book) for book in codebooks]
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                whole = _whole_vectors(batch.column("vector")[start : start + _ROWS], size)[2]
                if len(whole):
                    for finder, count, total, part in zip(finders, counts, sums, _parts(whole, codebooks), strict=True):
                        code = finder.find(part)[0]
                        count += np.bincount(code, minlength=len(count))
                        np.add.at(total, code, part)
        for i, (count, total) in enumerate(zip(counts, sums, strict=True)):
            used = np.flatnonzero(count)
            columns = [pa.array(np.full(len(used), i)), pa.array(used), pa.array(count[used]), *map(pa.array, total[used].T)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["part", "entry", "n", *(f"x{i}" for i in range(width))]
    found = vectors.select("vector").mapInArrow(add_up, ", ".join(f"{c} long" for c in names))
    sums = found.groupBy("part", "entry").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in names[2:]))
    better = [book.copy() for book in codebooks]
    for row in sums.collect():  # one row per entry at most
        better[row["part"]][row["entry"]] = [int(row[c]) // int(row["n"]) for c in names[3:]]
    return better


def compress(table: DataFrame, vector: str, vec_id: str, label: str, parts: int = 4, rounds: int = 4) -> Coded:
    """Code every vector of a table by the nearest entries of codebooks trained in ``rounds`` passes over all of them.

    A codebook starts as the parts of the 256 vectors of smallest id (fewer, if there are fewer vectors). Each round
    moves every entry to the mean of its parts; one that no part uses stays. ``code`` has two hex digits for each part,
    ``error`` is the squared distance between the vector and its code.

    Rows whose vector is null, or holds a null or a number that is not finite, are left out. A vector of another length
    than the first one, or with a component of 131072 or more, cannot be coded: its row has a null code and error.
    Repeated rows are coded each; a missing id comes last. The table is read once a round, so pass one that is stored.
    """
    vectors = table.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    codebooks = _first_entries(vectors, parts)
    for _ in range(rounds if codebooks else 0):
        codebooks = _improved(vectors, codebooks)
    size = sum(b.shape[1] for b in codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Nearest(book) for book in codebooks]
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                kept, fits, whole = _whole_vectors(rows.column("vector"), size)
                codes, errors = np.full(len(kept), None, object), np.full(len(kept), None, object)
                if len(whole):
                    found = [finder.find(part) for finder, part in zip(finders, _parts(whole, codebooks), strict=True)]
                    digits = np.stack([c for c, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                    codes[fits] = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                    errors[fits] = sum(d for _, d in found).tolist()
                columns = [rows.column("id"), rows.column("label"), pa.array(codes, pa.string()), pa.array(errors, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(kept))

    schema = StructType([vectors.schema["id"], vectors.schema["label"], *StructType.fromDDL("code string, error long")])
    return Coded(vectors.mapInArrow(code, schema), codebooks)


def with_label_errors(rows: DataFrame) -> DataFrame:
    """Coded rows with ``label_error``, the sum of the errors of their label; missing labels count as one."""
    rows = saved(rows, "vector_codes")
    totals = saved(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    if totals.count() <= _FEW_LABELS:
        totals = F.broadcast(totals)
    return rows.join(totals, rows["label"].eqNullSafe(totals["of"])).drop("of")
