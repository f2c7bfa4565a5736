"""Shared fixtures: one local Spark session, and the folder of test tables.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.session import local_session
from tidemark.sources.tables import LEDGER_TABLES, SOURCE_TABLES, read_table, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tidemark-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def grown(spark, sf0001) -> str:
    """The tables as they are after long use: each is a folder of several files, and user ids have five digits."""
    folder = tempfile.mkdtemp(prefix="grown-", dir="/tmp")
    for name in (*SOURCE_TABLES, *LEDGER_TABLES, "table_spec", "staged_file", "page_change"):
        rows = read_table(spark, sf0001, name)
        if name == "wiki_user":
            rows = rows.withColumn("user_id", F.col("user_id") + 10_000)
        if name == "table_marker":
            for edge in ("column_start", "column_end"):
                rows = rows.withColumn(edge, F.when(F.col("source_table") == "wiki_user", (F.col(edge).try_cast("bigint") + 10_000).cast("string"))
                                       .otherwise(F.col(edge)))
        rows.repartition(2).write.parquet(table_path(folder, name))
    return folder
