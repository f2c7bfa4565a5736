"""Which folders of a lake table are live: one small file for each state of the table, the newest one counts.

A load writes its rows to its run's folder and then publishes a state that includes it. Runs are taken back, and
small files replaced by merged ones, in the same way: new files first, then one new state. So no step rewrites what
stays, a stop at any point leaves the state before it, and no reader sees half a change. One writer per table is assumed.
"""

from __future__ import annotations

import json
import math
import uuid
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import fs
from .lake import RUN_COLUMN

STATES, MERGED, FOLDER = "_snapshots", "_merged", "folder"
ADDED, WIDENED, REMOVED, UNCHANGED = "added", "widened", "removed", "unchanged"

# Type widenings that a table follows, from narrower to wider.
WIDER = {
    ("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "smallint"),
    ("tinyint", "int"), ("tinyint", "bigint"), ("float", "double"), ("int", "double"), ("bigint", "double"),
    ("date", "timestamp"), ("date", "timestamp_ntz"),
}


class Snapshot(NamedTuple):
    """``runs`` lie in folders of their own. ``merged`` folders hold rows of several runs: those still live, or None
    while all are. ``layout`` changes whenever more than a run was added."""

    schema: T.StructType
    runs: list[int]
    merged: dict[str, dict]
    layout: str


def widened(old: T.StructType, new: T.StructType) -> T.StructType:
    """The columns of both, each at its wider type, in order of first appearance. Nothing that was held disappears."""
    fields = {f.name: f.dataType for f in old}
    for f in new:
        held = fields.get(f.name, f.dataType)
        if (held.simpleString(), f.dataType.simpleString()) in WIDER:
            held = f.dataType
        elif held != f.dataType and (f.dataType.simpleString(), held.simpleString()) not in WIDER:
            raise ValueError(f"column {f.name} is {held.simpleString()} in the table and {f.dataType.simpleString()} in the new rows")
        fields[f.name] = held
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def schema_changes(before: T.StructType | None, after: T.StructType) -> list[tuple[str, str, str]]:
    """Every column with its type and what became of it; without an earlier schema nothing has changed."""
    held = {f.name: f.dataType.simpleString() for f in before or after}
    now = {f.name: f.dataType.simpleString() for f in after}
    rows = [(name, kind, ADDED if name not in held else UNCHANGED if held[name] == kind else WIDENED) for name, kind in now.items()]
    return rows + [(name, kind, REMOVED) for name, kind in held.items() if name not in now]


def widest_schema(spark: SparkSession, path: str, folders: list[str]) -> T.StructType:
    """The columns of all folders, each at its widest type. Spark reads the file footers in tasks; only where types differ
    are the folders looked at in halves."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*(f"{path}/{d}" for d in folders)).schema
    except (PySparkException, Py4JJavaError) as failure:
        if len(folders) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(failure):
            raise
        half = len(folders) // 2
        return widened(widest_schema(spark, path, folders[:half]), widest_schema(spark, path, folders[half:]))


def newest(spark: SparkSession, path: str) -> Snapshot | None:
    states = [f for f in fs.list_files(spark, f"{path}/{STATES}") if f.endswith(".json")]
    if not states:
        return None
    state = json.loads(fs.read_text(spark, f"{path}/{STATES}/{max(states)}"))
    return Snapshot(T.StructType.fromJson(state["schema"]), state["runs"], state["merged"], state["layout"])


def _publish(spark: SparkSession, path: str, state: Snapshot) -> Snapshot:
    number = max([int(f.split(".")[0]) for f in fs.list_files(spark, f"{path}/{STATES}") if f.endswith(".json")], default=0) + 1
    text = json.dumps({**state._asdict(), "schema": json.loads(state.schema.json())})
    fs.write_whole(spark, f"{path}/{STATES}/{number:012d}.json", text)
    return state


def _new_layout() -> str:
    return uuid.uuid4().hex[:12]


def add_runs(spark: SparkSession, path: str, runs: list[int], schema: T.StructType) -> Snapshot:
    """Make written runs live. The first time, runs whose folders were there before join in. A run that is live already was
    written again and stays; a column that its rows lack or hold at a narrower type stays as it was."""
    state = newest(spark, path)
    if state is None:
        folders = [d for d in fs.list_dirs(spark, path) if d.startswith(f"{RUN_COLUMN}=")]
        earlier = [d for d in folders if int(d.split("=")[1]) not in runs]
        schema = widened(widest_schema(spark, path, earlier), schema) if earlier else schema
        return _publish(spark, path, Snapshot(schema, sorted(int(d.split("=")[1]) for d in folders), {}, _new_layout()))
    written = [r for r in runs if fs.exists(spark, f"{path}/{RUN_COLUMN}={r}")]
    merged = _without(state.merged, set(written))
    wider = widened(state.schema, schema)
    layout = state.layout if merged == state.merged and wider == state.schema else _new_layout()
    return _publish(spark, path, Snapshot(wider, sorted({*state.runs, *written}), merged, layout))


def _without(merged: dict[str, dict], gone: set[int]) -> dict[str, dict]:
    """The merged folders without some runs; a folder that keeps none is left out."""
    left = {}
    for folder, held in merged.items():
        live = [r for r in held["runs"] if r not in gone]
        if live:
            left[folder] = {"runs": live, "all": held["all"] and len(live) == len(held["runs"])}
    return left


def remove_runs(spark: SparkSession, path: str, first_run: int) -> Snapshot | None:
    """Take ``first_run`` and all later runs out of the table. Their files stay where they are and no other is touched."""
    state = newest(spark, path)
    if state is None:
        return None
    gone = {r for r in [*state.runs, *(r for held in state.merged.values() for r in held["runs"])] if r >= first_run}
    if not gone:
        return state
    return _publish(spark, path, state._replace(runs=[r for r in state.runs if r not in gone], merged=_without(state.merged, gone), layout=_new_layout()))


def rows_of(spark: SparkSession, path: str, state: Snapshot) -> DataFrame:
    """The live rows, with the run that loaded each."""
    schema = T.StructType([*state.schema, T.StructField(RUN_COLUMN, T.LongType())])
    frames = []
    if state.runs:
        frames.append(spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{RUN_COLUMN}={r}" for r in state.runs)))
    for folder, held in state.merged.items():
        rows = spark.read.schema(schema).parquet(f"{path}/{MERGED}/{FOLDER}={folder}")
        frames.append(rows if held["all"] else rows.where(F.col(RUN_COLUMN).isin(held["runs"])))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def merge_small_files(spark: SparkSession, path: str, target_bytes: int = 256 << 20) -> tuple[int, int]:
    """Merge folders whose files are on average under a quarter of ``target_bytes`` into files of about that size, ordered by
    run. Returns the number of files before and after. Where fewer files would not hold the rows, nothing is written."""
    state = newest(spark, path)
    if state is None:
        return 0, 0
    sizes = {str(r): fs.file_sizes(spark, f"{path}/{RUN_COLUMN}={r}") for r in state.runs}
    sizes |= {f: fs.file_sizes(spark, f"{path}/{MERGED}/{FOLDER}={f}") for f in state.merged}
    before = sum(map(len, sizes.values()))
    small = {f for f, own in sizes.items() if 4 * sum(own) < target_bytes * len(own)}
    old = [size for f in small for size in sizes[f]]
    files = max(1, math.ceil(sum(old) / target_bytes))
    if files >= len(old):
        return before, before
    chosen = state._replace(runs=[r for r in state.runs if str(r) in small], merged={f: held for f, held in state.merged.items() if f in small})
    rows, folder = rows_of(spark, path, chosen), _new_layout()
    # The hash deals one run's rows over several files, the same way when a task is repeated.
    rows.repartitionByRange(files, RUN_COLUMN, F.xxhash64(*state.schema.names)).write.parquet(f"{path}/{MERGED}/{FOLDER}={folder}")
    runs = sorted({*chosen.runs, *(r for held in chosen.merged.values() for r in held["runs"])})
    merged = {f: held for f, held in state.merged.items() if f not in small} | {folder: {"runs": runs, "all": True}}
    _publish(spark, path, state._replace(runs=[r for r in state.runs if str(r) not in small], merged=merged, layout=folder))
    return before, before - len(old) + len(fs.file_sizes(spark, f"{path}/{MERGED}/{FOLDER}={folder}"))
