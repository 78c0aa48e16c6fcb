"""Merges that stop half-way, loads taken back, and what a merge reads of raw."""

import contextlib
import datetime as dt
import glob
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from obsflow.jobs import merges
from obsflow.operators import merge as M
from obsflow.plans import ingest as I
from obsflow.plans import merge as PM
from obsflow.plans.layers import Layers, append_raw, read_analytics, read_harmonized, read_raw, seed_raw
from obsflow.sources import payloads as P
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tests.test_standing import HISTORY, RAW, _history

DAY = dt.date(2024, 1, 1)
NOW = dt.datetime(2024, 2, 1)


def rows(spark, *values):
    return spark.createDataFrame([(s, d, None if v is None else Decimal(v), i) for s, d, v, i in values], RAW)


def merge(spark, layers, changes, step=PM.run_merge, **more):
    return step(spark, layers, M.decide_changes(changes, written_at=F.lit(NOW)), M.null_date_inserts(changes, written_at=F.lit(NOW)), **more)


def held(spark, layers):
    return {(r.series_id, r.data_date): r.value for r in read_harmonized(spark, layers).collect()}


def test_an_open_merge_is_finished_before_a_newer_one(spark, tmp_path):
    layers = Layers(str(tmp_path / "env"))
    merge(spark, layers, rows(spark, ("A", DAY, 1, 1)), PM.stage_merge)  # stops before it writes
    merge(spark, layers, rows(spark, ("A", dt.date(2024, 1, 2), 2, 2)))
    assert PM.recover(spark, layers) == []
    assert held(spark, layers) == {("A", DAY): 1, ("A", dt.date(2024, 1, 2)): 2}
    assert read_analytics(spark, layers).count() == 2


def test_withdrawn_loads(spark, tmp_path):
    layers = Layers(str(tmp_path / "env"))
    last_year = dt.date(2023, 5, 1)
    raw = rows(spark, ("A", DAY, 1, 1), ("A", DAY, 5, 2), ("B", DAY, 1, 1), ("B", DAY, 7, 2), ("B", DAY, 8, 3),
               ("C", last_year, 4, 2), ("D", DAY, 6, 2), ("D", None, 6, 2), ("E", DAY, 2, 1))
    history = spark.createDataFrame(_history(*[(k, dt.datetime(2024, 1, k)) for k in (1, 2, 3)]), HISTORY)
    PM.merge_pending(spark, layers, raw, history, NOW)
    PM.withdraw_loads(spark, layers, raw, history, spark.createDataFrame([(2,)], "load_id long"), NOW)
    want = {("A", DAY): 1, ("B", DAY): 8, ("D", None): 6, ("E", DAY): 2}
    assert held(spark, layers) == want
    assert read_analytics(spark, layers).count() == len(want)
    PM.merge_pending(spark, layers, raw, history, NOW)
    assert held(spark, layers) == want


@pytest.mark.parametrize("job, sql", [(merges.overlapping_merge_recovery, merges.OVERLAPPING_MERGES_SQL), (merges.bad_load_rollback, merges.BAD_LOAD_ROLLBACK_SQL)])
def test_jobs_equal_their_sql(spark, job, sql):
    found = job(spark, data_dir("sf0.001"))
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(data_dir("sf0.001")), sql, found.columns))


def test_a_merge_reads_only_what_was_appended_with_its_loads(spark, tmp_path):
    layers = Layers(str(tmp_path / "env"))
    history = spark.createDataFrame(_history((1, NOW), (10_000, NOW)), HISTORY)
    seed_raw(spark, layers, rows(spark, ("A", DAY, 1, 1)), history)
    append_raw(layers, rows(spark, ("A", DAY, 2, 10_000)), history.withColumnRenamed("load_id", "_load_id"))
    loads = history.filter("load_id = 10000").select("load_id", "loaded_at")
    changes = M.changes_of(read_raw(spark, layers, loads), loads)
    assert [r._load_id for r in changes.collect()] == [10_000]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        changes.explain("formatted")
    assert {path.split("through_load=")[1].split("/")[0] for path in changes.inputFiles()} == {"1", "10000"}
    assert "through_load" in plan.getvalue().split("PartitionFilters:")[1].splitlines()[0]


def test_requests_are_sent_once_and_quotes_come_back(spark, tmp_path):
    # A made-up answer whose value holds a quote and a comma.
    layers, sent = Layers(str(tmp_path / "env")), spark.sparkContext.accumulator(0)
    body = '{"observations": [{"date": "2024-01-01", "value": "a\\"b,c"}]}'

    def answer(request):
        sent.add(1)
        return body

    def transport(windows):
        return windows.withColumns({"requested_at": F.lit(NOW), "http_status": F.lit(200), "body": F.udf(answer)("series_id")})

    catalog = spark.createDataFrame([("A", DAY, True), ("B", DAY, True)], "series_id string, backfill_start date, active boolean")
    I.nightly_run(spark, layers, catalog, transport, None, rows(spark), spark.createDataFrame([], HISTORY), DAY, NOW)
    assert sent.value == 2
    lines = [line for path in glob.glob(f"{layers.stage}/**/*.csv", recursive=True) for line in open(path).read().splitlines()[1:]]
    assert sorted(lines) == ['A,2024-01-01,"a""b,c"', 'B,2024-01-01,"a""b,c"']
