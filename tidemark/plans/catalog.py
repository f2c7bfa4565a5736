"""Make lake folders queryable by name in the Spark catalog, and keep their schema in line.

Replaces a crawler service: the table is an external (unmanaged) table over the lake folder, so
dropping it never deletes files, and partition recovery makes every run's partition visible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks import fs, snapshots
from ..sinks.lake import RUN_COLUMN
from ..sinks.snapshots import schema_changes, widest_schema


def _partitions(spark: SparkSession, table: str, column: str, values: list) -> None:
    for i in range(0, len(values), 1000):
        chosen = " ".join(f"PARTITION (`{column}` = '{v}')" for v in values[i : i + 1000])
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {chosen}")
    spark.catalog.refreshTable(table)


def publish(spark: SparkSession, name: str, path: str, added: list[int] | None = None) -> None:
    """Make the newest state of a lake table readable as ``name``, a view over tables of its live folders.

    Runs that were only ``added`` become partitions of the present table, at a cost that does not grow with the runs before
    them. Any other change builds new tables first and then replaces the view, so readers always find the old or the new state.
    """
    state = snapshots.newest(spark, path)
    runs, merged = f"{name}_runs_{state.layout}", f"{name}_merged_{state.layout}"
    if added is not None and spark.catalog.tableExists(runs) and spark.catalog.tableExists(name):
        _partitions(spark, runs, RUN_COLUMN, added)
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {runs} ({columns}, `{RUN_COLUMN}` BIGINT) USING parquet PARTITIONED BY (`{RUN_COLUMN}`) LOCATION '{location}'")
    _partitions(spark, runs, RUN_COLUMN, state.runs)
    listed = ", ".join(f"`{c}`" for c in [*state.schema.names, RUN_COLUMN])
    view = f"SELECT {listed} FROM {runs}"
    if state.merged:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {merged} ({columns}, `{RUN_COLUMN}` BIGINT, `{snapshots.FOLDER}` STRING) USING parquet "
                  f"PARTITIONED BY (`{snapshots.FOLDER}`) LOCATION '{location}/{snapshots.MERGED}'")
        _partitions(spark, merged, snapshots.FOLDER, list(state.merged))
        gone = [f"(`{snapshots.FOLDER}` = '{f}' AND `{RUN_COLUMN}` NOT IN ({', '.join(map(str, held['runs']))}))"
                for f, held in state.merged.items() if not held["all"]]
        view += f" UNION ALL SELECT {listed} FROM {merged}" + (f" WHERE NOT ({' OR '.join(gone)})" if gone else "")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # registered in another way; its files stay
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view}")


def register(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None,
             partition_col: str | None = None) -> None:
    """Register ``path`` as an external Parquet table called ``name`` (replacing an earlier
    registration) and make all of its partitions visible. With a schema, the table is declared
    with it (partitioned by ``partition_col`` when given, which must be the schema's last column)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY (`{partition_col}`)" if partition_col in schema.fieldNames() else ""
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{location}'")
    if any("=" in d for d in fs.list_dirs(spark, path)) and _partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


@dataclass
class SyncResult:
    dropped: bool
    changes: DataFrame


def sync_schema(spark: SparkSession, name: str, path: str, partition_col: str = "process_id",
                previous: T.StructType | None = None) -> SyncResult:
    """Bring table ``name`` in line with the files under ``path``.

    New columns are added, widened types replace narrower ones (reading every partition with the
    widest schema), and a table whose folder holds no data file any more is dropped, never its
    files. Returns the change per column against the previous schema.
    """
    if not fs.has_data_files(spark, path):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        empty = spark.createDataFrame([], "column_name string, data_type string, change string")
        return SyncResult(True, empty)
    dirs = [d for d in fs.list_dirs(spark, path) if d.startswith(f"{partition_col}=")]
    data_schema = widest_schema(spark, path, dirs) if dirs else spark.read.parquet(path).schema
    part_type = T.LongType()
    full = T.StructType([f for f in data_schema.fields if f.name != partition_col]
                        + [T.StructField(partition_col, part_type)]) if dirs else data_schema
    if previous is None and spark.catalog.tableExists(name):
        previous = spark.table(name).schema
    register(spark, name, path, full, partition_col if dirs else None)
    return SyncResult(False, spark.createDataFrame(schema_changes(previous, full), "column_name string, data_type string, change string"))


def count_by_partition(spark: SparkSession, name: str, partition_col: str = "process_id") -> DataFrame:
    """Rows visible through the table name, per partition."""
    return spark.table(name).groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))
