"""Ledger operators on small hand-built rows."""

from __future__ import annotations

from tidemark.operators import ledger

STATS = "id string, process_id bigint, stage string, status string, error string"


def test_run_status_cases(spark):
    runs = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    stats = spark.createDataFrame([
        ("a", 1, "Ingestion-Worker", "completed", None), ("b", 1, "Ingestion-Worker", "Completed", None),
        ("c", 2, "Ingestion-Worker", "completed", None), ("d", 2, "Ingestion-Driver", "pending", None),
        ("e", 3, "Ingestion-Worker", "failed ", "x"), ("f", 3, "Ingestion-Driver", "pending", None),
        ("g", 4, "Parquet-Worker", "pending", None)], STATS)
    got = {r["process_id"]: r["status"] for r in ledger.run_status(runs, stats).collect()}
    assert got == {1: "completed", 2: "pending", 3: "failed", 4: "completed"}


def test_error_text_is_kept_then_cleared(spark):
    # Made-up failure message with quotes and a line break.
    message = 'can\'t reach "db"\nworker lost'
    cur = spark.createDataFrame([("a", 1, "Ingestion-Driver", "pending", None), ("b", 1, "Ingestion-Driver", "pending", " ")],
                                STATS)
    failed = ledger.apply_by_key(cur, spark.createDataFrame([("a", "failed", message)], "id string, status string, error string"),
                                 "id", ["status", "error"]).drop("_changed")
    row = {r["id"]: r for r in failed.collect()}
    assert row["a"]["error"] == message and row["b"]["error"] == " "
    cleared = ledger.apply_by_key(failed, spark.createDataFrame([("a", "completed", None)], "id string, status string, error string"),
                                  "id", ["status", "error"]).collect()
    row = {r["id"]: r for r in cleared}
    assert row["a"]["status"] == "completed" and row["a"]["error"] is None and row["b"]["_changed"] is False


def test_transition_touches_only_the_given_stage(spark):
    files = spark.createDataFrame([
        ("f1", "b1", "Ingestion-Worker", "pending", "w"), ("f2", "b1", "Parquet-Worker", "pending", "w"),
        ("f3", "b2", "Ingestion-Worker", "pending", "w")], "id string, batch_id string, stage string, status string, updated_by string")
    moved = ledger.transition_files(files, spark.createDataFrame([("b1",)], "batch_id string"), "Ingestion-Worker",
                                    "Parquet-Worker", "completed", "Parquet-Worker")
    got = {r["id"]: (r["stage"], r["status"], r["_changed"]) for r in moved.collect()}
    assert got == {"f1": ("Parquet-Worker", "completed", True), "f2": ("Parquet-Worker", "pending", False),
                   "f3": ("Ingestion-Worker", "pending", False)}


def test_marker_upsert_changes_only_start_end_and_size(spark):
    schema = ("db_name string, source_table string, process_id bigint, column_start string, column_end string, "
              "jobs_count bigint, data_size bigint")
    cur = spark.createDataFrame([("w", "orders", 1, "a", "b", 3, 500)], schema)
    changes = spark.createDataFrame([("w", "orders", 9, "c", "d", 7, 1000), ("w", "events", 9, "1", "2", 1, 10)], schema)
    got = {r["source_table"]: tuple(r)[2:7] for r in ledger.upsert_markers(cur, changes).collect()}
    assert got == {"orders": (1, "c", "d", 3, 1000), "events": (9, "1", "2", 1, 10)}


def test_work_list_needs_a_marker_and_a_pending_file(spark):
    files = spark.createDataFrame([
        ("p2", "b1", "t", "Ingestion-Worker", "Pending "), ("p1", "b1", "t", "Ingestion-Worker", "pending"),
        ("p1", "b1", "t", "Ingestion-Worker", "pending"), ("p3", "b9", "t", "Ingestion-Worker", "pending"),
        ("p4", "b2", "u", "Ingestion-Worker", "completed")],
        "file_path string, batch_id string, source_table string, stage string, status string")
    markers = spark.createDataFrame([("b1",), ("b2",)], "batch_id string")
    got = [(r["batch_id"], list(r["file_paths"]), r["file_count"]) for r in ledger.pending_work_list(files, markers, "Ingestion-Worker").collect()]
    assert got == [("b1", ["p1", "p2"], 2)]
