"""Find identical texts by distributed radix partitioning, most significant bytes first.

All documents start in one group. Each pass splits every open group by its texts' next bytes; a
group is settled once it holds one document or its texts have ended. Texts that come through every
split together are equal, so no digest is compared. Later passes read more bytes at a time, since
few texts are left and most of those are true copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved


def group_copies(docs: DataFrame, carry: Sequence[str] = (), first_bytes: int = 64, growth: int = 16) -> DataFrame:
    """Per document, the copy that stays: the one with the largest ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty, and a missing id as the
    smallest. Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the
    columns named in ``carry``. Rows equal in id and text are all kept or all dropped.

    The first pass reads ``first_bytes`` of each text, every later one ``growth`` times as many.
    """
    extra = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    rest = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("long").alias("group"), rest.alias("rest"), *extra)
    settled, size = [], first_bytes
    while True:
        digit = F.substring("rest", 1, size)
        cut = rows.withColumn("digit", digit)
        groups = cut.groupBy(F.col("group").alias("within"), F.col("digit").alias("bytes")).agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Groups are numbered, since ids can repeat; the numbers are written, so that a repeated task finds the same ones.
        groups = saved(groups.withColumn("number", F.monotonically_increasing_id()), "copy_groups")
        split = cut.join(groups, F.col("group").eqNullSafe(F.col("within")) & (F.col("digit") == F.col("bytes")))
        done = (F.col("group_size") == 1) | (F.octet_length("digit") < size)
        after = F.when(~done, F.substring(F.col("rest"), size + 1, 2**31 - 1))
        carried = [c for c in rows.columns if c.startswith("carried_")]
        split = saved(split.select("doc_id", "keep_id", F.col("number").alias("group"), after.alias("rest"), *carried, "group_size"), "copies")
        settled.append(split.where("rest IS NULL").drop("rest", "group"))
        rows = split.where("rest IS NOT NULL").drop("keep_id", "group_size")
        if rows.isEmpty():
            break
        size *= growth
    names = [F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)]
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return reduce(DataFrame.unionByName, settled).select("doc_id", "keep_id", "group_size", kept, *names)
