"""tidemark: incremental table ingestion into a Parquet lake, written as Spark DataFrame jobs.

The library selects the rows of a source table that lie past a saved watermark, cuts them into
exact, ordered batches, writes them to the lake (directly, or by way of staged CSV files in a
database export dialect), registers the result in the Spark catalog, and keeps four append-only
ledger tables (runs, markers, batch statistics and files) so that an interrupted load can be
resumed without losing or duplicating rows.

Subpackages:

* ``functions``  column expressions: cursor text, ledger vocabulary, the staged CSV dialect,
  staging paths and rerun parameters.
* ``sources``    readers: named tables, JDBC slices, staged CSV records and files.
* ``sinks``      writers: lake partitions per run, staged CSV batches, ledger appends.
* ``operators``  DataFrame -> DataFrame building blocks: deltas, exact ordered batches, ledger
  views and updates, lake audits, approximate statistics.
* ``plans``      multi-step jobs with a commit order: planning a run, direct and staged loads,
  conversion of staged files, cataloguing, recovery.
* ``streaming``  Structured Streaming jobs over staged files and ledgers.
* ``jobs``       ready-made reports and loads over a folder of tables, one function per report.
"""

__version__ = "0.1.0"
