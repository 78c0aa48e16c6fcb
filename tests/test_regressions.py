"""Small built inputs for cases that once gave wrong rows."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from obsflow.functions.parsing import CSV_SPLIT_PATTERN
from obsflow.operators import quality as Q
from obsflow.operators import trends as T
from obsflow.plans import ingest as I
from obsflow.plans import loads as L
from obsflow.sources import payloads as P

RESPONSES = ("request_id long, series_id string, observation_start date, observation_end date, "
             "requested_at timestamp, http_status int, body string")


@pytest.mark.parametrize("days", [30, 400, 800])
def test_trailing_mean_of_any_length_equals_plain_window(spark, days):
    start = dt.date(2020, 1, 1)
    rows = [("A", start + dt.timedelta(days=9 * k), float(k % 17)) for k in range(160)]
    df = spark.createDataFrame(rows, "series_id string, data_date date, value double")
    w = Window.partitionBy("series_id").orderBy(F.unix_date("data_date")).rangeBetween(1 - days, 0)
    want = {(r.data_date, round(r.m, 9), r.n) for r in df.select(
        "data_date", F.avg("value").over(w).alias("m"), F.count("value").over(w).alias("n")).collect()}
    got = {(r.data_date, round(r.moving_average, 9), r.observations) for r in T.moving_average(df, days).collect()}
    assert got == want


def test_every_pair_of_request_and_answer_has_its_own_id(spark):
    # Made-up answers that all share one time.
    at, day = dt.datetime(2024, 1, 2, 23, 30), dt.date(2024, 1, 2)
    logged = spark.createDataFrame([(k, f"S{k % 40}", day, day, at, 200, "{}") for k in range(3000)], RESPONSES)
    windows = spark.createDataFrame([(f"S{k}", day, day) for k in range(40)], "series_id string, observation_start date, observation_end date")
    answers = I.logged_transport(logged)(I.with_request_ids(windows))
    assert answers.select("request_id").distinct().count() == answers.count() == 3000


def test_trimmed_answers_hold_only_the_requested_dates(spark):
    # Made-up answers: one for a whole month and one that was cut off.
    first, last, at = dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.datetime(2024, 2, 1)
    month = json.dumps({"observations": [{"date": f"2024-01-{k:02}", "value": f"{k}"} for k in range(1, 32)]})
    logged = spark.createDataFrame([(1, "A", first, last, at, 200, month), (2, "A", first, last, at, 200, month[:90])], RESPONSES)
    days = spark.createDataFrame([("A", first + dt.timedelta(k), first + dt.timedelta(k)) for k in range(3)], "series_id string, observation_start date, observation_end date")
    whole, trimmed = (I.logged_transport(logged, trimmed=t)(I.with_request_ids(days)) for t in (False, True))
    assert sorted(map(tuple, I.answers_in_window(whole).collect()), key=str) == sorted(map(tuple, I.answers_in_window(trimmed).collect()), key=str)
    bodies = [r.body for r in trimmed.collect()]
    assert sorted(b for b in bodies if b != month[:90]) == [f'{{"observations":[{{"date":"2024-01-0{k}","value":"{k}"}}]}}' for k in (1, 2, 3)]
    assert len(bodies) == 6


def test_staged_values_keep_their_white_space(spark, tmp_path):
    body = '{"observations": [{"date": "2024-01-02", "value": " 0.5 "}]}'
    day = dt.date(2024, 1, 2)
    responses = spark.createDataFrame([(1, "A", day, day, dt.datetime(2024, 1, 2), 200, body)], RESPONSES)
    P.stage_payloads(responses, str(tmp_path / "stage"))
    [path] = glob.glob(f"{tmp_path}/stage/request_id=1/*.csv")
    assert open(path).read().splitlines()[1] == "A,2024-01-02, 0.5 "


def test_line_of_many_quotes_is_split(spark):
    # A made-up damaged line.
    df = spark.createDataFrame([('a,"' + '"' * 10_000 + ',b",c',)], "line string")
    assert df.select(F.size(F.split("line", CSV_SPLIT_PATTERN))).first()[0] >= 1


def test_newer_file_gets_the_higher_load_id(spark, tmp_path):
    text = "series_id,date,value\nA,2024-01-02,1\n"
    files = spark.createDataFrame([("stage/z/old.csv", dt.datetime(2024, 1, 1), 10, text), ("file:/a/new.csv", dt.datetime(2024, 1, 2), 10, text)],
                                  "file_path string, modified_at timestamp, size_bytes long, content string")
    ids = {r.file_path: r._load_id for r in L.assign_load_ids(spark, files, 5, str(tmp_path / "ids")).collect()}
    assert 5 <= ids["stage/z/old.csv"] < ids["file:/a/new.csv"]


def test_empty_span_misses_no_weekday(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 5))], "series_id string, data_date date")
    assert Q.missing_weekdays(df, "2024-01-10", "2024-01-01").count() == 0
