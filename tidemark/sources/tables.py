"""Read the tables the loader works on from a folder of Parquet tables, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = ("process_status", "table_marker", "process_statistics", "file_status")
SOURCE_TABLES = ("wiki_page", "page_revision", "wiki_user")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
