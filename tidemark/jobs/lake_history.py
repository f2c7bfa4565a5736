"""What the append-only lake copy says about the past: page versions with their time spans, revisions
with the title of their time, and a full comparison of the copy with its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ordering
from ..session import new_work_dir
from ..sources.tables import read_table
from .lake_reports import PAGE_COLUMNS

INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"


def _smallest_last(text: Column) -> Column:
    """Text whose order is the reverse of the given text's: its bytes in hexadecimal with every digit
    mirrored, closed by a letter above all digits so that a prefix comes after its extensions."""
    return F.concat(F.translate(F.hex(F.encode(text, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def page_versions(lake: DataFrame, keys: list[str]) -> DataFrame:
    """One lake row per ``keys``: the newest by ``touched``, then run, then length; then the smallest
    title, and the greatest language, namespace and redirect flag. NULL counts as lowest."""
    order = F.struct("touched", "process_id", "page_len", _smallest_last(F.col("title")), "lang", "namespace", "is_redirect")
    rest = [c for c in lake.columns if c not in keys]
    best = lake.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return best.select(*keys, "_row.*").select(*lake.columns)


def page_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each page in the lake copy with the time span in which it held. A version that
    was loaded late still takes its place by ``touched``."""
    versions = page_versions(read_table(spark, tables_dir, "lake_page"), ["page_id", "touched"]).select(*PAGE_COLUMNS)
    followed = ordering.next_in_order(versions, ["page_id", "touched"])
    valid_to = F.when(F.col("next.page_id") == F.col("page_id"), F.col("next.touched"))
    return followed.select(*PAGE_COLUMNS, valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


_VERSION_ORDER = ("process_id DESC, page_len DESC, title, lang DESC NULLS LAST, namespace DESC NULLS LAST, "
                  "is_redirect DESC NULLS LAST")
PAGE_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM lake_page
           QUALIFY row_number() OVER (PARTITION BY page_id, touched ORDER BY {_VERSION_ORDER}) = 1)
SELECT page_id, namespace, title, touched, is_redirect, page_len, lang,
       lead(touched) OVER (PARTITION BY page_id ORDER BY touched) AS valid_to,
       lead(touched) OVER (PARTITION BY page_id ORDER BY touched) IS NULL AS is_current
FROM v
"""


def enrich_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revision with its page's title at that time, its author's name and the bytes it added.

    Page versions and revisions are laid out together by page and time, so the version in force and the
    revision before are the largest earlier ones, and a page with very many revisions still splits.
    A revision without time has neither title nor byte change, and precedes none.
    """
    revisions = read_table(spark, tables_dir, "page_revision").select("rev_id", "page_id", "rev_ts", "actor_id", "byte_len")
    versions = page_versions(read_table(spark, tables_dir, "lake_page"), ["page_id", "touched"])
    version = versions.select("page_id", F.col("touched").alias("at"), F.lit(0).alias("kind"),
                              F.struct("page_id", "touched", "title").alias("version"))
    edit = revisions.where("rev_ts IS NOT NULL").select(
        "page_id", F.col("rev_ts").alias("at"), F.lit(1).alias("kind"), "rev_id", "actor_id", "byte_len",
        F.struct("page_id", "rev_ts", "rev_id", "byte_len").alias("edit"))
    placed = ordering.largest_before(version.unionByName(edit, allowMissingColumns=True),
                                     ["page_id", "at", "kind", "rev_id"], {"held": "version", "before": "edit"})
    same_page = F.col("before.page_id") == F.col("page_id")
    timed = placed.where("kind = 1").select(
        "rev_id", "page_id", F.col("at").alias("rev_ts"), "actor_id",
        F.when(F.col("held.page_id") == F.col("page_id"), F.col("held.title")).alias("page_title"),
        (F.col("byte_len") - F.when(same_page, F.col("before.byte_len")).otherwise(0)).cast("bigint").alias("byte_change"))
    untimed = revisions.where("rev_ts IS NULL").drop("byte_len")
    users = read_table(spark, tables_dir, "wiki_user").select(F.col("user_id").alias("actor_id"), "user_name")
    return timed.unionByName(untimed, allowMissingColumns=True).join(users, "actor_id", "left") \
        .select("rev_id", "page_id", "rev_ts", "page_title", "user_name", "byte_change")


ENRICH_REVISIONS_SQL = """
WITH v AS (SELECT page_id, touched, title FROM lake_page
           QUALIFY row_number() OVER (PARTITION BY page_id, touched ORDER BY process_id DESC, page_len DESC, title) = 1),
b AS (SELECT rev_id, byte_len - coalesce(lag(byte_len) OVER (PARTITION BY page_id ORDER BY rev_ts, rev_id), 0) AS byte_change
      FROM page_revision WHERE rev_ts IS NOT NULL)
SELECT r.rev_id, r.page_id, r.rev_ts, v.title AS page_title, u.user_name, b.byte_change::BIGINT AS byte_change
FROM page_revision r ASOF LEFT JOIN v ON v.page_id = r.page_id AND r.rev_ts >= v.touched
LEFT JOIN wiki_user u ON u.user_id = r.actor_id LEFT JOIN b ON b.rev_id = r.rev_id
"""


def copy_changes(copy: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """What must change in a copy (one row per key) to equal its source: one row per key that differs,
    with the names of the differing columns when both sides hold it. NULL equals NULL."""
    columns = source.columns
    theirs = source.select(key, F.struct(*columns).alias("s"))
    ours = copy.select(key, F.struct(*columns).alias("c"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")), F.lit(c)) for c in columns]))
    both = F.col("s").isNotNull() & F.col("c").isNotNull()
    change = F.when(F.col("c").isNull(), INSERTED).when(F.col("s").isNull(), DELETED).otherwise(UPDATED)
    found = theirs.join(ours, key, "full").select(
        key, change.alias("change"), F.when(both, differs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return found.where((F.col("change") != UPDATED) | (F.size("changed_columns") > 0))


def resync(lake: DataFrame, source: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the changes that a lake copy of pages needs to ``root/changes`` and the corrected copy to
    ``root/copy``, where changed pages carry a new run id. Returns both as written; no watermark moves."""
    spark = lake.sparkSession
    held = page_versions(lake, ["page_id"])
    copy_changes(held, source, "page_id").write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    run_id = int(lake.agg(F.max("process_id")).first()[0] or 0) + 1
    fresh = source.join(changes.where(F.col("change") != DELETED), "page_id", "left_semi") \
        .withColumn("process_id", F.lit(run_id).cast(lake.schema["process_id"].dataType))
    held.join(changes, "page_id", "left_anti").unionByName(fresh).write.parquet(f"{root}/copy")
    return changes, spark.read.parquet(f"{root}/copy")


def lake_full_resync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the lake copy of wiki_page in line with its source, including deleted, late and cursor-less
    rows that no incremental load sees; returns the changes made."""
    changes, _ = resync(read_table(spark, tables_dir, "lake_page"),
                        read_table(spark, tables_dir, "wiki_page").select(*PAGE_COLUMNS), new_work_dir(spark, "resync"))
    return changes


_DIFFERING = reduce(lambda a, b: f"{a}, {b}",
                    [f"CASE WHEN s.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in PAGE_COLUMNS])
LAKE_FULL_RESYNC_SQL = f"""
WITH l AS (SELECT * FROM lake_page
           QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY touched DESC, {_VERSION_ORDER}) = 1),
d AS (SELECT coalesce(s.page_id, l.page_id) AS page_id,
             CASE WHEN l.page_id IS NULL THEN 'inserted' WHEN s.page_id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
             CASE WHEN l.page_id IS NULL OR s.page_id IS NULL THEN []
                  ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS changed_columns
      FROM wiki_page s FULL JOIN l ON l.page_id = s.page_id)
SELECT * FROM d WHERE change <> 'updated' OR len(changed_columns) > 0
"""
