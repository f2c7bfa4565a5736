"""Exact positions in a total order, and everything built on them: batches, pages, prefix maxima.

A global ``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are laid out in order once:

1. Range-partition them by the whole ordering tuple (cursor *and* key), so a cursor value shared by
   a third of the rows still splits over partitions by its key, and write them to the shared folder
   with the number of their partition. Later passes read this table, so they agree even if the
   source changes meanwhile.
2. Count the rows of each partition; the running sum of these few numbers is where each one starts.
3. Number the rows inside each partition with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cursor import typed_literal
from ..session import new_work_dir

PART = "_order_part"
CUTS = 50


def in_order(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` written once in ascending order of partitions, with the partition number as a column."""
    path = new_work_dir(df.sparkSession, "ordered")
    df.repartitionByRange(*[F.col(c).asc() for c in order_cols]).withColumn(PART, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _before_part(parts: DataFrame, value: str, combine) -> DataFrame:
    """Per partition, ``combine`` over the values of all earlier ones; one row per partition."""
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(parts.select(PART, combine(value).over(earlier).alias(value)))


def rank_in_order(df: DataFrame, order_cols: list[str], position: str = "position") -> DataFrame:
    """``df`` plus the exact 0-based position of each row in ascending ``order_cols`` order.

    The ordering columns must identify a row (add a key to the cursor); rows equal in all of them
    get distinct, arbitrary positions. NULLs come first.
    """
    rows = in_order(df, order_cols)
    starts = _before_part(rows.groupBy(PART).agg(F.count(F.lit(1)).alias("_start")), "_start", F.sum)
    w = Window.partitionBy(PART).orderBy(*[F.col(c).asc() for c in order_cols])
    numbered = rows.withColumn(position, F.row_number().over(w).cast("bigint") - 1).join(starts, PART)
    return numbered.withColumn(position, F.col(position) + F.coalesce("_start", F.lit(0))).select(*df.columns, position)


def assign_batches(df: DataFrame, order_cols: list[str], batch_size: int, position: str = "position",
                   batch_no: str = "batch_no") -> DataFrame:
    """Consecutive batches of ``batch_size`` rows in order: ``batch_no = position div batch_size``.

    Batches are disjoint, cover the input, and all but the last are full. Rows that share a cursor
    value on both sides of a batch edge are split by the key, never lost or repeated.
    """
    if batch_size is None or batch_size <= 0:
        raise ValueError(f"batch size must be positive, got {batch_size}")
    ranked = rank_in_order(df, order_cols, position)
    return ranked.withColumn(batch_no, F.floor(F.col(position) / F.lit(batch_size)).cast("bigint"))


def batch_bounds(batched: DataFrame, cursor: str, key: str, position: str = "position",
                 batch_no: str = "batch_no") -> DataFrame:
    """One row per batch: its record count and the cursor and key of its first and last row."""
    return batched.groupBy(batch_no).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min_by(cursor, position).alias("first_cursor"), F.max_by(cursor, position).alias("last_cursor"),
        F.min_by(key, position).alias("first_key"), F.max_by(key, position).alias("last_key"),
    )


def edge_ties(bounds: DataFrame, batch_no: str = "batch_no") -> DataFrame:
    """Batch edges inside a run of equal cursor values: the last cursor of a batch equals the first
    cursor of the next. Joins the per-batch bounds with themselves, shifted by one batch."""
    left = bounds.select(F.col(batch_no).alias("_b"), F.col("last_cursor").alias("_last"))
    right = bounds.select((F.col(batch_no) - 1).alias("_b"), F.col("first_cursor").alias("_next_first"))
    return left.join(right, "_b").select(
        F.col("_b").alias(batch_no), (F.col("_last") == F.col("_next_first")).alias("tied"))


def ordered_page(df: DataFrame, order_cols: list[str], offset: int, limit: int,
                 position: str = "position") -> DataFrame:
    """Rows at positions ``offset <= position < offset + limit`` in ascending order.

    The first ordering column must be a number or a time. Counts between its quantiles tell within which values the page
    lies, and only rows with these are read in full and ranked. The table is read three times, so it must not change.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    first, kind = F.col(order_cols[0]), df.schema[order_cols[0]].dataType
    found = df.agg(F.percentile_approx(first, [k / CUTS for k in range(1, CUTS)]).alias("cuts")).first()["cuts"]
    cuts = sorted(set(found or []))
    counts = df.agg(F.count_if(first.isNull()).alias("none"), *[F.count_if(first <= typed_literal(c, kind)).alias(f"c{i}") for i, c in enumerate(cuts)]).first()
    upto = [counts["none"] + counts[f"c{i}"] for i in range(len(cuts))]  # rows up to each cut; NULLs come first
    passed = [i for i, n in enumerate(upto) if n <= offset]
    enough = [i for i, n in enumerate(upto) if n >= offset + limit]
    near, skipped = df, 0
    if passed:
        near, skipped = near.where(first > typed_literal(cuts[passed[-1]], kind)), upto[passed[-1]]
    if enough:
        near = near.where((first <= typed_literal(cuts[enough[0]], kind)) | (F.lit(not passed) & first.isNull()))
    numbered = rank_in_order(near, order_cols, position).withColumn(position, F.col(position) + skipped)
    return numbered.where((F.col(position) >= offset) & (F.col(position) < offset + limit))


def largest_before(df: DataFrame, order_cols: list[str], values: dict[str, str]) -> DataFrame:
    """``df`` plus, for each ``out: column`` of ``values``, the largest value of that column among the
    rows strictly earlier in order (NULLs ignored; NULL when there is none): the larger of the maximum
    of all earlier partitions and a running maximum inside the row's own."""
    rows = in_order(df, order_cols)
    parts = rows.groupBy(PART).agg(*[F.max(c).alias(f"_earlier_{out}") for out, c in values.items()])
    w = Window.partitionBy(PART).orderBy(*[F.col(c).asc() for c in order_cols]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    found = rows.select("*", *[F.max(c).over(w).alias(out) for out, c in values.items()])
    for out in values:
        found = found.join(_before_part(parts, f"_earlier_{out}", F.max), PART)
    return found.select(*df.columns, *[F.greatest(f"_earlier_{out}", out).alias(out) for out in values])


def max_before(df: DataFrame, order_col: str, value_col: str, out: str = "max_before") -> DataFrame:
    """``df`` plus, per row, the largest ``value_col`` among rows earlier in ``order_col`` order."""
    return largest_before(df, [order_col], {out: value_col})


def next_in_order(df: DataFrame, order_cols: list[str], out: str = "next") -> DataFrame:
    """``df`` plus the ordering columns of the row that follows, as a struct (NULL after the last)."""
    rows = in_order(df, order_cols)
    here = F.struct(*order_cols)
    later = Window.orderBy(F.col(PART).desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = F.broadcast(rows.groupBy(PART).agg(F.min(here).alias("_first"))
                         .select(PART, F.min("_first").over(later).alias("_after")))
    w = Window.partitionBy(PART).orderBy(*[F.col(c).asc() for c in order_cols])
    return rows.withColumn(out, F.lead(here).over(w)).join(firsts, PART) \
        .select(*df.columns, F.coalesce(out, "_after").alias(out))
