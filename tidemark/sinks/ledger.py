"""The ledger store: the four ledger tables as append-only logs of commits.

A store lives under one root folder. Each commit of a table is written once to its own folder
``<root>/<table>/commit=<n>`` and never changed; every row of a commit carries ``version = n`` and
the commit's ``written_at``. The store can start from an existing ledger (a folder of
``<table>.parquet`` files, read only), whose rows keep their own versions; commits continue above
its highest version.

Compaction writes a whole new generation ``<root>/<table>/generation=<version>-<attempt>`` holding only
current rows; readers use the newest generation that finished writing (it has a ``_SUCCESS`` marker), so
they see either the old ledger or the new one, never a part of it. Appending compacts a table by itself
every ``COMPACT_AFTER`` commits, so a read opens a bounded number of folders however many loads there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.current import LEDGER_KEYS, latest
from ..sources.tables import read_table
from . import fs

COMPACT_AFTER = 50

# Column types of the four ledger tables (every table also carries version and written_at).
LEDGER_DDL = {
    "process_status": "id bigint, source_type string, data_source string, status string, start_time timestamp, "
                      "created_by string, updated_by string",
    "table_marker": "process_id bigint, source_type string, data_source string, source_table string, "
                    "source_column string, status string, column_start string, column_end string, jobs_count bigint, "
                    "data_size bigint, db_name string, batch_id string, created_by string, updated_by string",
    "process_statistics": "id string, process_id bigint, source_type string, data_source string, source_table string, "
                          "target_table string, stage string, status string, column_start string, column_end string, "
                          "batch_limit bigint, batch_offset bigint, batch_id string, column_name string, "
                          "starting_value string, job_records_count bigint, rerun_params string, job_type string, "
                          "error string, created_by string, updated_by string",
    "file_status": "id string, source_type string, data_source string, process_id bigint, file_path string, "
                   "source_table string, stage string, batch_id string, job_id string, status string, "
                   "start_time timestamp, end_time timestamp, created_by string, updated_by string",
}


def _version(folder: str) -> int:
    return int(folder.split("=")[1].split("-")[0])


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self._schemas: dict[str, object] = {}
        self._last_version: dict[str, int] = {}

    # -- reading --------------------------------------------------------------------------------
    def _generation(self, table: str) -> str | None:
        done = [d for d in fs.list_dirs(self.spark, f"{self.root}/{table}") if d.startswith("generation=")
                and fs.exists(self.spark, f"{self.root}/{table}/{d}/_SUCCESS")]
        return max(done) if done else None

    def _new_commits(self, table: str, generation: str | None) -> list[str]:
        """Complete commits that the generation does not hold."""
        floor = -1 if generation is None else _version(generation)
        return [d for d in fs.list_dirs(self.spark, f"{self.root}/{table}") if d.startswith("commit=") and _version(d) > floor
                and fs.exists(self.spark, f"{self.root}/{table}/{d}/_SUCCESS")]

    def schema(self, table: str) -> T.StructType:
        if table not in self._schemas:
            if self.seed_dir is not None:
                self._schemas[table] = read_table(self.spark, self.seed_dir, table).schema
            else:
                ddl = LEDGER_DDL[table] + ", version bigint, written_at timestamp"
                self._schemas[table] = self.spark.createDataFrame([], ddl).schema
        return self._schemas[table]

    def read(self, table: str) -> DataFrame:
        """Every row of the table, all versions."""
        schema = self.schema(table)
        cols = [f.name for f in schema.fields]
        gen = self._generation(table)
        commits = self._new_commits(table, gen)
        # One scan over all folders, however many commits there are.
        own = [f"{self.root}/{table}/{d}" for d in [gen] * (gen is not None) + commits]
        written = self.spark.read.schema(schema).parquet(*own).select(*cols) if own else None
        if gen is None and self.seed_dir is not None:
            seed = read_table(self.spark, self.seed_dir, table).select(*cols)
            return seed if written is None else seed.unionByName(written)
        return self.spark.createDataFrame([], schema) if written is None else written

    def current(self, table: str) -> DataFrame:
        return latest(self.read(table), LEDGER_KEYS[table])

    def seed_version(self, table: str, version: int) -> None:
        """Record the highest version already read elsewhere, sparing a scan of the table."""
        self._last_version[table] = max(version, self._last_version.get(table, version))

    def next_version(self, table: str) -> int:
        """One above the highest version. The store assumes one writer per table, so after the
        first read the counter is kept here instead of scanning the table again."""
        if table not in self._last_version:
            top = self.read(table).agg(F.max("version")).first()[0]
            self._last_version[table] = int(top or 0)
        # A commit folder left by a failed write (no _SUCCESS) is never reused or read.
        taken = [int(d.split("=")[1]) for d in fs.list_dirs(self.spark, f"{self.root}/{table}")
                 if d.startswith("commit=") and d.split("=")[1].isdigit()]
        return max([self._last_version[table]] + taken) + 1

    # -- writing --------------------------------------------------------------------------------
    def rows(self, table: str, values: list[dict]) -> DataFrame:
        """A DataFrame of new ledger rows given as dicts; missing fields are NULL. ``version`` and
        ``written_at`` are set on append."""
        fields = [f for f in self.schema(table).fields if f.name not in ("version", "written_at")]
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
        # A handful of rows built on the driver: one partition, so one short task and one file per commit.
        found = self.spark.sparkContext.parallelize([tuple(v.get(f.name) for f in fields) for v in values], 1)
        return self.spark.createDataFrame(found, schema)

    def filled(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with every column of the table; those it lacks are NULL."""
        return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in self.schema(table).fields if f.name not in ("version", "written_at")])

    def append(self, table: str, rows: DataFrame) -> int:
        """Append changed rows as one commit; returns its version. Rows keep the table's columns."""
        schema = self.schema(table)
        version = self.next_version(table)
        out = rows.withColumn("version", F.lit(version).cast("bigint")) \
                  .withColumn("written_at", F.current_timestamp())
        out = out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("errorifexists").parquet(f"{self.root}/{table}/commit={version:012d}")
        self._last_version[table] = version
        if len(self._new_commits(table, self._generation(table))) >= COMPACT_AFTER:
            self._write_generation(table)
        return version

    def commit(self, table: str, version: int) -> DataFrame:
        """The rows of one commit, as written."""
        return self.spark.read.schema(self.schema(table)).parquet(f"{self.root}/{table}/commit={version:012d}")

    def compact(self, table: str) -> tuple[int, int]:
        """Rewrite the table to its current rows only, as a new generation. Returns the row counts
        before and after. Without commits since the last generation nothing is written."""
        before, after = self.read(table).count(), self.current(table).count()
        generation = self._generation(table)
        if generation is None or self._new_commits(table, generation):
            self._write_generation(table)
        return before, after

    def _write_generation(self, table: str) -> None:
        name = f"generation={self.next_version(table) - 1:012d}"
        # A generation whose write was cut short keeps its name, and is never read.
        attempts = [d for d in fs.list_dirs(self.spark, f"{self.root}/{table}") if d.startswith(name)]
        self.current(table).write.mode("errorifexists").parquet(f"{self.root}/{table}/{name}-{len(attempts):03d}")
