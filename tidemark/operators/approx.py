"""Approximate statistics that plan big loads: cursor cut points and hot keys.

Both run as one or two passes with partial aggregation; nothing data-sized reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_points(df: DataFrame, column: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """Cut points of ``column`` at the given quantiles (Greenwald-Khanna sketch, relative rank error
    about ``1 / accuracy``). Each cut is a value present in the column; NULLs are ignored."""
    agg = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, [float(q) for q in quantiles], accuracy).alias("_cuts"))
    return agg.select(F.posexplode("_cuts").alias("_i", "cut"))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their exact counts and shares.

    Counts are combined before the shuffle, so a hot key costs one row per task. A NULL key counts
    like any other."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    shares = counts.join(F.broadcast(total)).withColumn("share", F.col("approx_rows") / F.col("_total"))
    return shares.where(F.col("share") >= min_share).drop("_total")
