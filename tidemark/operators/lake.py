"""Operations on an append-only lake copy of a source table.

A cursor load appends a changed row again and never sees deletes, so the lake holds several rows
per key. These operators reduce it to one row per key, merge new changes into that snapshot, and
reconcile it with the source. Per-key choices are hash aggregates (``min_by`` over an ordering
struct, combined map-side), so a key holding a third of all rows still splits across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cursor import ntz_as_utc_instant

ACTION_UPDATED, ACTION_INSERTED, ACTION_KEPT = "updated", "inserted", "kept"


def _negated(c: Column, dtype_name: str) -> Column:
    if dtype_name == "timestamp_ntz":
        return -F.unix_micros(ntz_as_utc_instant(c))
    if dtype_name.startswith("timestamp"):
        return -F.unix_micros(c)
    if dtype_name == "date":
        return -F.unix_date(c)
    return -c


def latest_snapshot(lake: DataFrame, key: str, newest_first: list[str], then_smallest: list[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``newest_first`` values (in order), ties broken by
    the smallest ``then_smallest`` values. Identical repeated rows count once."""
    types = dict(lake.dtypes)
    order = F.struct(*[_negated(F.col(c), types[c]).alias(f"_o{i}") for i, c in enumerate(newest_first)],
                     *[F.col(c).alias(f"_s{i}") for i, c in enumerate(then_smallest)])
    rest = [c for c in lake.columns if c != key]
    agg = lake.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("_row"))
    return agg.select(key, *[F.col("_row")[c].alias(c) for c in rest]).select(*lake.columns)


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on equality of all ``columns``, NULL equal to NULL (an equi-join on every column)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in columns])
    return left.join(r, cond, how)


def merge_snapshot(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Changes merged into the snapshot by key: changed keys take the change (even if older), new
    keys are inserted, other keys are kept. Adds ``action``."""
    s = snapshot.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns if c != key], F.lit(True).alias("_in_s"))
    d = changes.select(key, *[F.col(c).alias(f"_d_{c}") for c in columns if c != key], F.lit(True).alias("_in_d"))
    j = s.join(d, key, "full")
    out = [F.col(key)] + [F.when(F.col("_in_d").isNotNull(), F.col(f"_d_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)
                          for c in columns if c != key]
    action = (F.when(F.col("_in_s").isNotNull() & F.col("_in_d").isNotNull(), F.lit(ACTION_UPDATED))
              .when(F.col("_in_d").isNotNull(), F.lit(ACTION_INSERTED)).otherwise(F.lit(ACTION_KEPT)))
    return j.select(*out, action.alias("action")).select(*columns, "action")


def identical_groups(lake: DataFrame, min_copies: int = 2) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) with at least ``min_copies`` members."""
    return lake.groupBy(*lake.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= min_copies)


def one_row(metrics: dict[str, DataFrame]) -> DataFrame:
    """Several one-value DataFrames (column ``v``) side by side in a single row, without a cross
    join: the values are stacked, then folded by one global aggregate."""
    stacked = reduce(lambda a, b: a.unionByName(b),
                     [df.select(F.lit(name).alias("_m"), F.col("v").cast("bigint").alias("_v")) for name, df in metrics.items()])
    return stacked.groupBy().agg(*[F.coalesce(F.max(F.when(F.col("_m") == n, F.col("_v"))), F.lit(0)).alias(n)
                                   for n in metrics])
