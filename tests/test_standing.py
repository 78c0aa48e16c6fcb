"""Merges that build on each other: what was merged is remembered, load by load."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from obsflow.jobs import ingest, merges
from obsflow.operators import merge as M
from obsflow.plans import merge as PM
from obsflow.plans.layers import Layers, read_analytics, read_harmonized
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

D = dt.date
HISTORY = ("load_id long, file_path string, file_size long, file_modified_at timestamp, loaded_at timestamp, "
           "rows_loaded long, errors_seen long, status string, forced boolean")
RAW = "series_id string, data_date date, value decimal(5,2), _load_id long"
STAGED = "file_path string, modified_at timestamp, size_bytes long, content string"


def _history(*loads):
    return [(i, f"f{i}", 1, at, at, 1, 0, "LOADED", False) for i, at in loads]


def test_runs_build_on_each_other(spark, tmp_path):
    # Made-up stage: a good file, one with bad lines only, and a later revision.
    files = [("stage/a.csv", dt.datetime(2024, 1, 2, 20), "A,2024-01-02,1\nA,2024-01-01,2\n"),
             ("stage/bad.csv", dt.datetime(2024, 1, 2, 21), "A,never,1\n"),
             ("stage/b.csv", dt.datetime(2024, 1, 3, 20), "A,2024-01-02,3\nA,,\nB,2024-01-03,.\n")]
    staged = spark.createDataFrame([(p, at, len(t), t) for p, at, t in files], STAGED)
    layers = Layers(str(tmp_path / "env"))
    run = lambda: rows_of_spark(ingest.run_standing_environment(spark, layers, staged, D(2024, 1, 2), D(2024, 1, 6), 0))
    assert run() == [("2024-01-02", 2, 2, 2, 2), ("2024-01-03", 1, 2, 2, 3), ("2024-01-04", 0, 0, 0, 3), ("2024-01-05", 0, 0, 0, 3)]
    assert {r[1:] for r in run()} == {(0, 0, 0, 3)}
    want = [("A", "2024-01-01", 2.0), ("A", "2024-01-02", 3.0), ("B", "2024-01-03", None)]
    columns = ["series_id", "data_date", "value"]
    assert_same_rows(rows_of_spark(read_harmonized(spark, layers), columns), want)
    assert_same_rows(rows_of_spark(read_analytics(spark, layers), columns), want)


def test_first_run_merges_what_was_pending(spark):
    folder = data_dir("sf0.001")
    first = ingest.consecutive_nightly_runs(spark, folder, D(2026, 12, 23), D(2026, 12, 24)).collect()
    pending = duck(folder).sql("SELECT count(DISTINCT (series_id, data_date)) FROM (" + merges.PENDING_SQL + ") WHERE data_date IS NOT NULL")
    assert [r.run_date for r in first] == [D(2026, 12, 23), D(2026, 12, 24)]
    assert first[0].keys_merged >= pending.fetchall()[0][0]


def test_larger_tables_have_more_buckets_to_rewrite_less(spark, monkeypatch):
    folder, opened = data_dir("sf0.001"), []
    run = lambda: rows_of_spark(ingest.consecutive_nightly_runs(spark, folder, D(2026, 12, 23), D(2026, 12, 24)))
    prepare = ingest.prepare_workspace
    monkeypatch.setattr(ingest, "prepare_workspace", lambda *a, **k: opened.append(prepare(*a, **k)) or opened[-1])
    want = run()
    monkeypatch.setattr(merges, "ROWS_PER_BUCKET", duck(folder).sql("SELECT count(*) FROM harmonized_observations").fetchall()[0][0] // 4)
    assert run() == want
    assert opened[0].series_buckets == 1 and opened[1].series_buckets > 4
    columns = ["series_id", "data_date", "value"]
    assert_same_rows(rows_of_spark(read_harmonized(spark, opened[1]), columns), rows_of_spark(read_harmonized(spark, opened[0]), columns))
    assert_same_rows(rows_of_spark(read_analytics(spark, opened[1]), columns), rows_of_spark(read_harmonized(spark, opened[0]), columns))


def test_merge_run_before_its_loads_is_not_repeated(spark, tmp_path):
    layers = Layers(str(tmp_path / "env"))
    raw = spark.createDataFrame([("A", None, None, 1), ("A", D(2024, 1, 1), None, 1)], RAW)
    history = spark.createDataFrame(_history((1, dt.datetime(2024, 1, 5))), HISTORY)
    for _ in range(2):
        PM.merge_pending(spark, layers, raw, history, dt.datetime(2024, 1, 1))
    assert read_harmonized(spark, layers).count() == 2


def test_load_in_parts_inserts_its_undated_row_once(spark, tmp_path):
    layers = Layers(str(tmp_path / "env"))
    part = spark.createDataFrame([("A", None, None, 1)], RAW)
    now = dt.datetime(2024, 1, 1)
    for _ in range(2):
        PM.run_merge(spark, layers, M.decide_changes(part, written_at=F.lit(now)), M.null_date_inserts(part, written_at=F.lit(now)))
    assert read_harmonized(spark, layers).count() == 1


def test_series_with_repeated_keys_is_left_alone(spark, tmp_path):
    folder = str(tmp_path)
    at, day = dt.datetime(2024, 1, 1), D(2024, 1, 1)
    raw = [("A", day, 1, 2), ("B", day, 1, 2), ("B", day, 1, 2), ("C", None, 1, 2), ("C", day, 1, 2), ("D", day, None, 2)]
    held = [(s, day, 9, at) for s in "ABCD"]
    number = lambda v: None if v is None else Decimal(v)
    spark.createDataFrame([(s, d, number(v), i) for s, d, v, i in raw], RAW).write.parquet(f"{folder}/raw_observations.parquet")
    spark.createDataFrame([(s, d, number(v), c) for s, d, v, c in held], "series_id string, data_date date, value decimal(5,2), created_date timestamp") \
        .write.parquet(f"{folder}/harmonized_observations.parquet")
    spark.createDataFrame(_history((2, dt.datetime(2024, 1, 2))), HISTORY).write.parquet(f"{folder}/load_history.parquet")
    merged, aborted = merges.merge_inserts_by_series(spark, folder)
    assert {r.series_id: r.value for r in merged.collect()} == {"A": 1, "B": 9, "C": 9, "D": None}
    assert {(r.series_id, r.data_date) for r in aborted.collect()} == {("B", day), ("C", None)}
