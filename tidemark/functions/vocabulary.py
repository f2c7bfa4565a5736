"""The ledger's vocabulary of statuses and stages, and expressions that read its varying spellings.

The loader wrote the same status with different case (``pending``/``Pending``) and the same stage
under two names (``Ingest-Driver``/``Ingestion-Driver``). Every comparison in the library goes
through these expressions, so a spelling never decides a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values of every ledger table, in lower case.
PENDING, IN_PROGRESS, COMPLETED, FAILED, UNDONE = "pending", "in progress", "completed", "failed", "undone"
STATUSES = (PENDING, IN_PROGRESS, COMPLETED, FAILED, UNDONE)
# Nothing is left to do for rows in these states.
SETTLED = (COMPLETED, UNDONE)

# Stage names, as the loader's jobs are called.
INGESTION_DRIVER = "Ingestion-Driver"
INGESTION_CONTROLLER = "Ingestion-Controller"
INGESTION_WORKER = "Ingestion-Worker"
PARQUET_CONTROLLER = "Parquet-Controller"
PARQUET_WORKER = "Parquet-Worker"
PARQUET_CRAWLER = "Parquet-Crawler"
STAGES = (INGESTION_DRIVER, INGESTION_CONTROLLER, INGESTION_WORKER, PARQUET_CONTROLLER, PARQUET_WORKER, PARQUET_CRAWLER)

# Short stage names that older jobs wrote, and the stage they stand for.
STAGE_ALIASES = {"Ingest-Driver": INGESTION_DRIVER, "Ingest-Worker": INGESTION_WORKER}

# Stages whose statistics rows are export batches (as opposed to conversions).
EXPORT_STAGES = (INGESTION_DRIVER, INGESTION_WORKER)

SOURCE_TYPE = "Structured"
JOB_TYPE_WORKER = "Worker"


def status_key(c: Column | str) -> Column:
    """Status compared trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def normalized_status(c: Column | str) -> Column:
    """One of the statuses, or ``unknown``."""
    key = status_key(c)
    return F.when(key.isin(*STATUSES), key).otherwise(F.lit("unknown"))


def _stage_lookup(key: Column) -> Column:
    expr = F.lit("unknown")
    for alias, stage in STAGE_ALIASES.items():
        expr = F.when(key == alias.lower(), F.lit(stage)).otherwise(expr)
    for stage in STAGES:
        expr = F.when(key == stage.lower(), F.lit(stage)).otherwise(expr)
    return expr


def normalized_stage(c: Column | str) -> Column:
    """A known stage name (aliases resolved, case ignored), or ``unknown``."""
    return _stage_lookup(F.lower(F.trim(F.col(c) if isinstance(c, str) else c)))


def stage_alias_resolved(c: Column | str) -> Column:
    """Stage trimmed, with short names read as the full ones; other values kept as written."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    expr = t
    for alias, stage in STAGE_ALIASES.items():
        expr = F.when(t == alias, F.lit(stage)).otherwise(expr)
    return expr


def is_stage(c: Column | str, *stages: str) -> Column:
    return normalized_stage(c).isin(*stages)


def is_export_stage(c: Column | str = "stage") -> Column:
    return is_stage(c, *EXPORT_STAGES)


def has_status(c: Column | str, *statuses: str) -> Column:
    return status_key(c).isin(*statuses)
