"""Ingestion jobs: fetch plan, manifest loads, the nightly run and catch-up."""

import json

import pandas as pd

from obsflow.jobs import ingest as J
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tests.test_staged import is_data, py_parse


def test_fetch_window_plan(spark):
    folder = data_dir("odd")
    df = J.fetch_window_plan(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), J.FETCH_WINDOW_SQL, df.columns))


def test_manifest_load_counts(spark):
    folder = data_dir("sf0.001")
    files = pd.read_parquet(f"{folder}/staged_files.parquet")
    hist = pd.read_parquet(f"{folder}/load_history.parquet")
    good, bad = py_parse(folder)
    todo = set()
    for path, size, mod in zip(files.file_path, files.size_bytes, files.modified_at):
        if is_data(path) and path.startswith("stage/prod/obs/"):
            h = hist[hist.file_path == path]
            if not ((h.file_size == size) & (h.file_modified_at == mod) & (h.status != "LOAD_FAILED")).any():
                todo.add(path)
    rows = J.manifest_table_load(spark, folder).collect()
    assert [(r.table_name, r.manifest_path) for r in rows] == [("raw_observations", "stage/prod/obs/manifest.json")]
    r = rows[0]
    assert r.files_loaded == len(todo)
    assert r.rows_loaded == sum(1 for g in good if g[0] in todo)
    assert r.errors_seen == sum(1 for b in bad if b[0] in todo)


def test_nightly_run_with_answers(spark):
    folder = data_dir("sf0.01")
    answers = pd.read_parquet(f"{folder}/api_responses.parquet")
    as_of = max(answers.observation_end)
    steps = dict((r.step, r.row_count) for r in J.nightly_ingest_run(spark, folder, as_of=as_of).collect())
    assert steps["answers_fetched"] > 0
    assert 0 < steps["answers_staged"] <= steps["answers_fetched"]
    before = len(pd.read_parquet(f"{folder}/harmonized_observations.parquet"))
    assert steps["harmonized_rows"] >= before


def test_catch_up_values_come_from_answers(spark):
    folder = data_dir("sf0.01")
    out = J.catch_up_backfill(spark, folder).collect()
    answers = pd.read_parquet(f"{folder}/api_responses.parquet")
    assert all(r.missed_date.weekday() < 5 for r in out)
    fetched = [r for r in out if r.fetched]
    known = set()
    for sid, body in zip(answers.series_id, answers.body):
        try:
            for o in json.loads(body)["observations"]:
                known.add((sid, o["date"]))
        except (TypeError, ValueError, KeyError):
            continue
    assert all((r.series_id, r.missed_date.isoformat()) in known for r in fetched)


def test_new_loads_follow_recorded_loads(spark, tmp_path):
    from obsflow.plans import loads as L
    from obsflow.plans.layers import Layers, read_load_history, read_raw
    from obsflow.sources import tables
    folder = data_dir("sf0.001")
    layers = Layers(str(tmp_path / "env"))
    history = tables.load_history(spark, folder)
    L.load_staged(spark, layers, tables.staged_files(spark, folder), known_history=history).rows.count()
    top = history.agg({"load_id": "max"}).collect()[0][0]
    new = read_load_history(spark, layers)
    assert new.agg({"load_id": "min"}).collect()[0][0] > top
    assert new.select("load_id").distinct().count() == new.count()
    assert read_raw(spark, layers).agg({"_load_id": "min"}).collect()[0][0] > top
    statuses = {r.status for r in new.collect()}
    assert statuses <= {"LOADED", "PARTIALLY_LOADED", "LOAD_FAILED"}
