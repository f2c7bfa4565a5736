"""The lake: one Parquet folder per table, partitioned by the run that loaded the rows.

A run writes its rows with dynamic partition overwrite, so it replaces its own partition and only
that one: repeating a run after a failure changes nothing, and other runs stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fs

RUN_COLUMN = "process_id"


def write_run(rows: DataFrame, lake_path: str, run_id: int, run_col: str = RUN_COLUMN) -> None:
    """Replace the partition of ``run_id`` in the lake table with ``rows`` (names and types kept)."""
    (rows.withColumn(run_col, F.lit(run_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_col).parquet(lake_path))


def write_runs(rows: DataFrame, lake_path: str, run_col: str = RUN_COLUMN) -> None:
    """Replace the partitions of every run present in ``rows`` (which carry their run column)."""
    (rows.withColumn(run_col, F.col(run_col).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_col).parquet(lake_path))


def written_files(spark: SparkSession, lake_path: str, run_id: int, run_col: str = RUN_COLUMN) -> DataFrame:
    """One row per real file of a run's partition with its record count, read from file metadata."""
    part = spark.read.parquet(f"{lake_path.rstrip('/')}/{run_col}={run_id}")
    return part.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("records"))


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    return spark.read.parquet(lake_path)


def write_version(rows: DataFrame, table_root: str, version: int) -> None:
    """Write a whole new version of a table beside the earlier ones, which stay as they are."""
    rows.write.mode("errorifexists").parquet(f"{table_root.rstrip('/')}/version={version:06d}")


def read_newest_version(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version whose write has ended. While a version is being written, or after its write
    has failed, readers get the one before it, and never rows of two versions."""
    root = table_root.rstrip("/")
    versions = [d for d in fs.list_dirs(spark, root) if d.startswith("version=")]
    for version in sorted(versions, key=lambda d: int(d.split("=")[1]), reverse=True):
        if fs.exists(spark, f"{root}/{version}/_SUCCESS"):
            return spark.read.parquet(f"{root}/{version}")
    raise FileNotFoundError(f"no complete version under {root}")
