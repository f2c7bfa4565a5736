"""Read a relational table as parallel slices over a numeric column.

The bounds only set the width of the slices; they never filter. The first slice also takes every
value below its upper edge and the NULLs, the last every value from its lower edge up, so each row
is read exactly once for any bounds and slice count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """SQL predicates, one per slice, that together select every row exactly once."""
    if slices < 1:
        raise ValueError("at least one slice is needed")
    slices = min(slices, max(upper - lower, 1))
    if slices == 1:
        return ["1 = 1"]
    stride = (upper - lower) // slices
    edges = [lower + i * stride for i in range(1, slices)]
    preds = [f"{column} < {edges[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:])]
    preds.append(f"{column} >= {edges[-1]}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, slices: int,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """All columns of a database table, read by ``slices`` parallel queries (one connection each)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, predicates=slice_predicates(column, lower, upper, slices), properties=props)


def read_sliced(source: DataFrame, column: str, lower: int, upper: int, slices: int) -> DataFrame:
    """The same slicing over any DataFrame source: one filtered read per slice, then a bag union."""
    return reduce(lambda a, b: a.unionAll(b), [source.where(p) for p in slice_predicates(column, lower, upper, slices)])
