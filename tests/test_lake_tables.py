"""Lake folders by name and by version: a load adds its own partition only, and readers of a versioned
table never see a version that is not complete."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.jobs import loads
from tidemark.plans import catalog
from tidemark.session import new_work_dir, shared_root
from tidemark.sinks import fs, ledger
from tidemark.sinks import lake as lake_sink
from tidemark.sinks import snapshots
from tidemark.sinks.ledger import LedgerStore

SCHEMA = T.StructType([T.StructField("a", T.LongType())])


def test_a_second_run_adds_its_partition_and_keeps_the_table(spark):
    path, name = new_work_dir(spark, "lake") + "/t", "runs_" + uuid.uuid4().hex[:8]
    lake_sink.write_run(spark.range(3).select(F.col("id").alias("a")), path, 1)
    files = f"{name}_runs_{snapshots.add_runs(spark, path, [1], SCHEMA).layout}"
    catalog.publish(spark, name, path, [1])
    spark.sql(f"ALTER TABLE {files} SET TBLPROPERTIES ('note' = 'kept')")
    lake_sink.write_run(spark.range(5).select(F.col("id").alias("a")), path, 2)
    snapshots.add_runs(spark, path, [2], SCHEMA)
    catalog.publish(spark, name, path, [2])
    assert {tuple(r) for r in catalog.count_by_partition(spark, name).collect()} == {(1, 3), (2, 5)}
    assert spark.sql(f"SHOW TBLPROPERTIES {files}").where("key = 'note'").count() == 1

    wider = T.StructType([SCHEMA[0], T.StructField("b", T.StringType())])
    lake_sink.write_run(spark.range(2).select(F.col("id").alias("a"), F.lit("x").alias("b")), path, 3)
    snapshots.add_runs(spark, path, [3], wider)
    catalog.publish(spark, name, path, [3])
    assert spark.table(name).where("b = 'x'").count() == 2 and spark.table(name).count() == 10
    spark.sql(f"DROP VIEW {name}")


def test_readers_pass_over_an_incomplete_version(spark):
    root = new_work_dir(spark, "versions")
    with pytest.raises(FileNotFoundError):
        lake_sink.read_newest_version(spark, root)
    lake_sink.write_version(spark.range(3), root, 1)
    lake_sink.write_version(spark.range(4), root, 2)
    # A write that never ended leaves files without the mark of success.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=000003")
    assert lake_sink.read_newest_version(spark, root).count() == 4


def test_a_cluster_without_a_shared_folder_is_refused():
    unset = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: unset)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf=unset))


def test_a_failed_refresh_records_its_whole_error(spark, sf0001, monkeypatch):
    stores, message = [], "no such folder " * 50

    def failing(*_):
        raise RuntimeError(message)

    def opened(*args):
        store = LedgerStore(spark, new_work_dir(spark, "ledger"), seed_dir=sf0001)
        store.append("file_status", store.rows("file_status", [
            dict(id="waiting", process_id=7, source_table="wiki_page", stage="Parquet-Worker", status="pending")]))
        stores.append(store)
        return store

    monkeypatch.setattr(loads.catalog, "sync_schema", failing)
    monkeypatch.setattr(loads, "_store", opened)
    with pytest.raises(RuntimeError):
        loads.catalog_refresh(spark, sf0001)
    errors = stores[0].current("process_statistics").where(F.col("error") == message)
    assert [tuple(r) for r in errors.select("process_id", "status").collect()] == [(7, "failed")]
    assert stores[0].current("file_status").where("id = 'waiting'").first()["status"] == "failed"


def _loaded(spark, name):
    return sorted(map(tuple, spark.table(name).select("a", "process_id").collect()))


def test_runs_are_undone_and_files_merged_without_touching_others(spark):
    path, name = new_work_dir(spark, "lake") + "/t", "t_" + uuid.uuid4().hex[:8]
    for run in range(1, 5):
        lake_sink.write_run(spark.range(run).select(F.col("id").alias("a")).repartition(2), path, run)
        snapshots.add_runs(spark, path, [run], SCHEMA)
        catalog.publish(spark, name, path, [run])
    rows = [(a, run) for run in range(1, 5) for a in range(run)]
    assert _loaded(spark, name) == sorted(rows)

    before, after = snapshots.merge_small_files(spark, path)
    assert after == 1 < before and _loaded(spark, name) == sorted(rows)  # the name still has the state before
    catalog.publish(spark, name, path)
    assert _loaded(spark, name) == sorted(rows)
    assert snapshots.merge_small_files(spark, path) == (1, 1)

    def files():
        return {f: fs.file_sizes(spark, f"{path}/{f}") for f in fs.list_dirs(spark, path) if f != snapshots.STATES}

    kept = files()
    snapshots.remove_runs(spark, path, 3)
    catalog.publish(spark, name, path)
    assert _loaded(spark, name) == sorted(r for r in rows if r[1] < 3)
    assert files() == kept

    lake_sink.write_run(spark.range(2).select(F.col("id").alias("a")), path, 5)
    snapshots.add_runs(spark, path, [5], SCHEMA)
    catalog.publish(spark, name, path, [5])
    assert _loaded(spark, name) == sorted([r for r in rows if r[1] < 3] + [(0, 5), (1, 5)])
    assert sorted(map(tuple, snapshots.rows_of(spark, path, snapshots.newest(spark, path)).collect())) == _loaded(spark, name)
    # A merged run that is written again takes the place of its merged rows.
    lake_sink.write_run(spark.range(9, 10).select(F.col("id").alias("a")), path, 1)
    snapshots.add_runs(spark, path, [1], SCHEMA)
    catalog.publish(spark, name, path, [1])
    assert [r for r in _loaded(spark, name) if r[1] == 1] == [(9, 1)]


def test_ledger_compacts_again_and_by_itself(spark, monkeypatch):
    monkeypatch.setattr(ledger, "COMPACT_AFTER", 4)
    store = LedgerStore(spark, new_work_dir(spark, "ledger"))

    def change(status):
        store.append("process_status", store.rows("process_status", [dict(id=1, status=status)]))

    change("pending")
    assert store.compact("process_status") == store.compact("process_status") == (1, 1)
    change("completed")
    # A compaction that was cut short leaves a folder without the mark of success.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.root}/process_status/generation={2:012d}-000")
    assert store.compact("process_status") == (2, 1)
    for k in range(9):
        change(f"state {k}")
        assert store.current("process_status").first()["status"] == f"state {k}"
        assert len(store._new_commits("process_status", store._generation("process_status"))) < 4
