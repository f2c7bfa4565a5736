"""Loads that follow a source by when its rows arrived: late rows are caught, and a summary is kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.vocabulary import PENDING
from ..plans import catalog
from ..session import new_work_dir, saved
from ..sinks import lake as lake_sink
from ..sinks import snapshots
from ..sinks.ledger import LedgerStore
from ..sources.tables import read_table
from .wiki import DB_NAME

LOOKBACK_DAYS = 7
ACTIVITY = "page_activity"
ACTIVITY_CUTS = ("2024-02-01 00:00:00", "2024-03-01 00:00:00")


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions with the time at which the source inserted them."""
    return read_table(spark, tables_dir, "page_revision").join(read_table(spark, tables_dir, "revision_arrival"), "rev_id")


def classify_arrivals(arrivals: DataFrame, cursor: str, arrived_at: str, days: int) -> tuple[DataFrame, DataFrame]:
    """What a load at the end of each day does with that day's arrivals, for a load that looks ``days`` back.

    The row with the largest cursor seen so far is always taken, so the watermark before a load is the largest cursor of all
    earlier arrivals: every day is decided at once, from one row a day. Returns the days with their ``watermark``, and the
    arrivals that have a cursor with their ``load_date``, ``watermark`` and ``outcome``: new, late or missed.
    """
    dated = arrivals.withColumn("load_date", F.col(arrived_at).cast("date"))
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    loads = dated.groupBy("load_date").agg(F.max(cursor).alias("top")).select("load_date", F.max("top").over(earlier).alias("watermark"))
    loads = saved(loads, "load_dates")
    value, watermark = F.col(cursor), F.col("watermark")
    outcome = F.when(watermark.isNull() | (value > watermark), "new").when(value > watermark - F.make_dt_interval(F.lit(days)), "late").otherwise("missed")
    return loads, dated.where(value.isNotNull()).join(F.broadcast(loads), "load_date").withColumn("outcome", outcome)  # one row a day


def lookback_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load edits daily with a week's overlap: late arrivals are caught once, and those that came too late are listed for a
    backfill. Loads are numbered by date, so a repeated one replaces its own rows."""
    root = new_work_dir(spark, "lookback")
    path = f"{root}/lake/page_revision"
    loads, decided = classify_arrivals(_arrivals(spark, tables_dir), "rev_ts", "arrived_at", LOOKBACK_DAYS)
    run = F.date_format("load_date", "yyyyMMdd").cast("bigint").alias(lake_sink.RUN_COLUMN)
    decided = decided.select("*", run)
    columns = read_table(spark, tables_dir, "page_revision").columns
    taken = decided.where("outcome <> 'missed'")
    lake_sink.write_runs(taken.select(*columns, "outcome", run), path)
    decided.where("outcome = 'missed'").select(*columns, "load_date").write.parquet(f"{root}/missed")
    kept = {"load_date": F.to_date(F.col(lake_sink.RUN_COLUMN).cast("string"), "yyyyMMdd")}
    late = spark.read.parquet(f"{root}/missed").groupBy("load_date").agg(F.count(F.lit(1)).alias("missed_rows"))
    if loads.isEmpty():
        return loads.select("load_date", "watermark", *[F.lit(0).cast("bigint").alias(c) for c in ("new_rows", "late_rows", "missed_rows")])
    snapshots.add_runs(spark, path, [], taken.select(*columns, "outcome").schema)
    lake = snapshots.rows_of(spark, path, snapshots.newest(spark, path))
    top = lake.agg(F.max("rev_ts").cast("string").alias("top"), F.max(lake_sink.RUN_COLUMN).alias("run")).first()
    store = LedgerStore(spark, f"{root}/ledger")
    if top["top"] is not None:
        store.append("table_marker", store.rows("table_marker", [dict(
            db_name=DB_NAME, source_table="page_revision", source_column="rev_ts", process_id=top["run"], status=PENDING, column_end=top["top"])]))
    counts = lake.withColumns(kept).groupBy("load_date").agg(F.count_if(F.col("outcome") == "new").alias("new_rows"),
                                                             F.count_if(F.col("outcome") == "late").alias("late_rows"))
    return loads.join(counts, "load_date", "left").join(late, "load_date", "left").fillna(0, ["new_rows", "late_rows", "missed_rows"]) \
        .select("load_date", "watermark", "new_rows", "late_rows", "missed_rows")


LOOKBACK_LOAD_SQL = """
WITH a AS (SELECT rev_ts, CAST(arrived_at AS DATE) AS load_date FROM page_revision JOIN revision_arrival USING (rev_id)),
d AS (SELECT load_date, max(max(rev_ts)) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM a GROUP BY load_date)
SELECT load_date, watermark, count(rev_ts) FILTER (watermark IS NULL OR rev_ts > watermark) AS new_rows,
       count(rev_ts) FILTER (rev_ts <= watermark AND rev_ts > watermark - INTERVAL 7 DAY) AS late_rows,
       count(rev_ts) FILTER (rev_ts <= watermark - INTERVAL 7 DAY) AS missed_rows
FROM a JOIN d USING (load_date) GROUP BY ALL
"""


def refresh_activity(edits: DataFrame, root: str, load_no: int, name: str = ACTIVITY) -> None:
    """Fold one load's edits into the activity table ``name``.

    Only what the load adds is written: per page and month its sums, and the editors not seen there before. The table is a
    view that adds the loads up, so no earlier row is read or written again except the editors, which are looked up by page
    and month. A repeated refresh replaces its own rows.
    """
    spark = edits.sparkSession
    people, sums = f"{root}/editors", f"{root}/sums"
    keys = ["page_id", "month"]
    dated = edits.where("rev_ts IS NOT NULL").withColumn("month", F.trunc("rev_ts", "month"))
    here = dated.where("actor_id IS NOT NULL").select(*keys, "actor_id").distinct()
    state = snapshots.newest(spark, people)
    if state is not None:
        known = snapshots.rows_of(spark, people, state).where(F.col(lake_sink.RUN_COLUMN) < load_no)
        here = here.join(known, [*keys, "actor_id"], "left_anti")
    lake_sink.write_run(here, people, load_no)
    snapshots.add_runs(spark, people, [load_no], here.schema)
    editors = snapshots.rows_of(spark, people, snapshots.newest(spark, people)).where(F.col(lake_sink.RUN_COLUMN) == load_no)
    added = dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("edits"), F.count_if("is_minor").alias("minor_edits"), F.max("rev_ts").alias("last_edit"))
    added = added.join(editors.groupBy(*keys).agg(F.count(F.lit(1)).alias("editors")), keys, "left").fillna(0, ["editors"])
    lake_sink.write_run(added, sums, load_no)
    snapshots.add_runs(spark, sums, [load_no], added.schema)
    catalog.publish(spark, f"{name}_by_load", sums, [load_no])
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT page_id, month, sum(edits) AS edits, sum(editors) AS editors, sum(minor_edits) AS minor_edits, "
              f"max(last_edit) AS last_edit, CAST(max({lake_sink.RUN_COLUMN}) AS INT) AS refreshed_by FROM {name}_by_load GROUP BY page_id, month")


def page_activity_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per page and month, kept current over three loads that bring revisions as they arrived."""
    root = new_work_dir(spark, "activity")
    arrivals = _arrivals(spark, tables_dir)
    cuts = [F.lit(c).cast("timestamp_ntz") for c in ACTIVITY_CUTS]
    arrived = F.col("arrived_at")
    loads = [arrived < cuts[0], (arrived >= cuts[0]) & (arrived < cuts[1]), arrived >= cuts[1]]
    for load_no, part in enumerate(loads, 1):
        refresh_activity(arrivals.where(part), root, load_no)
    return spark.table(ACTIVITY)


PAGE_ACTIVITY_REFRESH_SQL = """
SELECT page_id, CAST(date_trunc('month', rev_ts) AS DATE) AS month, count(*) AS edits, count(DISTINCT actor_id) AS editors,
       count(*) FILTER (is_minor) AS minor_edits, max(rev_ts) AS last_edit,
       max(CASE WHEN arrived_at < TIMESTAMP '2024-02-01' THEN 1 WHEN arrived_at < TIMESTAMP '2024-03-01' THEN 2 ELSE 3 END) AS refreshed_by
FROM page_revision JOIN revision_arrival USING (rev_id) WHERE rev_ts IS NOT NULL GROUP BY 1, 2
"""
