"""Deltas: the rows of a source past its watermark, and closed key ranges for backfills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cursor import typed_literal


def _literal_like(df: DataFrame, column: str, value) -> Column:
    """A literal of the column's own type. The column is never cast, so the filter reaches the
    scan (``PushedFilters``) and compares typed values, not text."""
    if isinstance(value, Column):
        return value.cast(df.schema[column].dataType)
    return F.lit(value).try_cast(df.schema[column].dataType) if isinstance(value, str) \
        else typed_literal(value, df.schema[column].dataType)


def incremental_filter(df: DataFrame, cursor: str, low, high=None) -> DataFrame:
    """Rows with ``low < cursor <= high`` (``high`` optional). The lower bound is strict, the upper
    bound inclusive, and a NULL cursor never passes."""
    cond = F.col(cursor) > _literal_like(df, cursor, low)
    if high is not None:
        cond = cond & (F.col(cursor) <= _literal_like(df, cursor, high))
    return df.where(cond)


def key_range(df: DataFrame, key: str, low, high) -> DataFrame:
    """Rows with ``low <= key <= high``, both ends included, whatever their cursor."""
    return df.where(F.col(key).between(_literal_like(df, key, low), _literal_like(df, key, high)))


def delta_summary(delta: DataFrame, cursor: str, batch_size: int) -> DataFrame:
    """One row: the delta's size, the batches it needs (``ceil(n / batch_size)``) and its first and
    last cursor values (NULL when empty). One aggregate, no sort."""
    if batch_size is None or batch_size <= 0:
        raise ValueError(f"batch size must be positive, got {batch_size}")
    agg = delta.agg(F.count(F.lit(1)).alias("delta_rows"), F.min(cursor).alias("first_cursor"),
                    F.max(cursor).alias("last_cursor"))
    return agg.select("delta_rows", F.ceil(F.col("delta_rows") / F.lit(batch_size)).cast("bigint").alias("batch_count"),
                      "first_cursor", "last_cursor")
