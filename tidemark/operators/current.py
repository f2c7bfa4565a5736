"""The current state of append-only ledger tables.

Every change to a ledger row is appended as a new row with a higher ``version``; the row with the
highest version per key is current, and identical repeated rows count once. The current view is a
hash aggregate (``max_by`` per key, combined map-side), not a sort-based window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys of the four ledger tables.
LEDGER_KEYS = {
    "process_status": ("id",),
    "table_marker": ("db_name", "source_table"),
    "process_statistics": ("id",),
    "file_status": ("id",),
}


def latest(df: DataFrame, keys: tuple[str, ...] | list[str], version: str = "version") -> DataFrame:
    """One row per key: the row with the highest ``version``, every column unchanged."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(version)).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def current(df: DataFrame, table: str) -> DataFrame:
    """Current rows of one of the four ledger tables, by its key."""
    return latest(df, LEDGER_KEYS[table])
