"""Remove lines that many sites share.

What marks boilerplate is not how often a line occurs but on how many sites. Each line hash gets a
HyperLogLog sketch of its sites; sketches merge while rows are aggregated, so a line that a third of all
documents hold is one small row per task. Only lines whose estimate is too near the threshold to tell
get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 12
#: Six standard errors of a sketch with 2 ** 12 registers: about one estimate in a billion is further off.
ERROR = 0.1


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def common_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``line``: hashes of the lines that occur on at least ``min_sites`` different sites."""
    lines = docs.where("site IS NOT NULL").select("site", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.trim("line") != "").select("site", _key(F.col("line")).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("sites"))
    room = max(1.0, ERROR * min_sites)
    spread = spread.where(F.col("sites") >= min_sites - room)
    sure = spread.where(F.col("sites") > min_sites + room).select("line")
    near = spread.where(F.col("sites") <= min_sites + room).select("line")
    pairs = lines.join(near, "line", "left_semi").distinct()
    exact = pairs.groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites).select("line")
    return sure.unionByName(exact)


def remove_common_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Drop every line that occurs on at least ``min_sites`` sites, from all texts that hold it.

    Lines end at LF and are equal when they are so without the spaces around them; blank lines are
    never counted or removed. Rows without a site do not count towards the spread but are cleaned too.

    Returns one row per row of ``docs``: ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text``. A
    null text has no lines and stays null.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(site).cast("string").alias("site"))
    split = F.split("text", "\n")
    # Rows can share an id, so a text is known by its id and hash: equal texts lose the same lines.
    own = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(split).alias("at", "line")).where(F.trim("line") != "")
    found = own.select("doc_id", "digest", "at", _key(F.col("line")).alias("line")).join(common_lines(docs, min_sites), "line")
    found = found.groupBy(F.col("doc_id").alias("found_in"), F.col("digest").alias("found_text")).agg(F.collect_set("at").alias("gone"))
    same = docs["doc_id"].eqNullSafe(found["found_in"]) & (F.xxhash64(docs["text"]) == found["found_text"])
    # array_except hashes the positions, so the work is linear in the lines of a document.
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda at: F.get(lines, at))
    cut = lambda lines: F.struct(F.size(lines).alias("n_lines"), F.when(F.col("gone").isNull(), lines).otherwise(kept(lines)).alias("kept"))
    joined = docs.join(found, same, "left").select("doc_id", F.get(F.transform(F.array(split), cut), F.lit(0)).alias("cut"))
    n_lines, n_kept = (F.when(n > 0, n).otherwise(0).cast("long") for n in (F.col("cut.n_lines"), F.size("cut.kept")))
    return joined.select("doc_id", n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_removed"), F.array_join("cut.kept", "\n").alias("text"))
