"""A live run on a standing environment."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from obsflow.jobs import ingest as J
from obsflow.plans import ingest as I
from obsflow.plans.layers import Layers, read_analytics, read_harmonized, read_load_history, read_raw
from obsflow.sources.http import ANSWER_SCHEMA
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

DAY = dt.date(2024, 1, 3)
CATALOG = "series_id string, active boolean, backfill_start date"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_run_matches_sql(spark, scale):
    folder = data_dir(scale)
    found = J.live_standing_run(spark, folder)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(folder), J.LIVE_RUN_SQL, found.columns))


def _answer(*observations):
    elements = ",".join(f'{{"date":"{day}","value":"{value}"}}' for day, value in observations)
    return f'{{"observations":[{elements}]}}'


def _source(spark, sent):
    """A made-up source: A answers at once, B at the third attempt, C never; each call is noted in ``sent``."""
    bodies = {("A", 1): _answer(("2024-01-02", "1.005"), ("2024-01-03", "."), ("2024-01-04", "5"), ("never", "1")),
              ("B", 1): "Too many requests", ("B", 2): _answer(), ("B", 3): _answer(("2024-01-03", "2"), ("2024-01-03", "3"))}

    def fetch(requests):
        rows = requests.collect()
        sent.extend((r.series_id, r.attempt) for r in rows)
        at = dt.datetime(2024, 1, 3, 23)
        return spark.createDataFrame([(r.request_id, r.series_id, r.observation_start, r.observation_end, at, 200, bodies.get((r.series_id, r.attempt)))
                                      for r in rows], ANSWER_SCHEMA)
    return fetch


def test_failed_requests_are_sent_again_and_answered_ones_are_not(spark, tmp_path):
    layers, sent = Layers(str(tmp_path / "env")), []
    catalog = spark.createDataFrame([(s, s != "D", dt.date(2024, 1, 1)) for s in "ABCD"], CATALOG)
    run = lambda attempts: rows_of_spark(I.live_run(spark, layers, catalog, _source(spark, sent), DAY, dt.datetime(2024, 1, 3, 23, 30), attempts))
    a = ("A", 1, 1, 2, 2, "2024-01-03", None)
    assert_same_rows(run(2), [a, ("B", 2, 0, 0, 0, None, None), ("C", 2, 0, 0, 0, None, None)])
    want = [a, ("B", 3, 1, 2, 1, "2024-01-03", 3.0), ("C", 4, 0, 0, 0, None, None)]
    for _ in range(2):  # goes on where the first run stopped, and then changes nothing
        assert_same_rows(run(4), want)
    assert sorted(sent) == [("A", 1), ("B", 1), ("B", 2), ("B", 3), ("C", 1), ("C", 2), ("C", 3), ("C", 4)]
    assert read_raw(spark, layers).count() == 4 and read_load_history(spark, layers).count() == 2
    values = [("A", DAY - dt.timedelta(days=1), Decimal("1.01")), ("A", DAY, None), ("B", DAY, Decimal("3.00"))]
    for table in (read_harmonized, read_analytics):
        assert sorted(tuple(r) for r in table(spark, layers).select("series_id", "data_date", "value").collect()) == values


def test_answers_are_staged_in_few_files(spark, tmp_path):
    """As many made-up series as answers; one of them holds no valid element."""
    layers, names = Layers(str(tmp_path / "env")), [f"S{k}" for k in range(60)]
    catalog = spark.createDataFrame([(s, True, DAY) for s in names], CATALOG)

    def fetch(requests):
        body = F.when(F.col("series_id") == "S7", _answer(("never", "1"))).otherwise(_answer((DAY, "1"), (DAY, "4.5")))
        return requests.filter("attempt = 1").select("request_id", "series_id", "observation_start", "observation_end", F.lit(dt.datetime(2024, 1, 3, 23)).alias("requested_at"),
                                                     F.lit(200).alias("http_status"), body.alias("body"))
    found = I.live_run(spark, layers, catalog, fetch, DAY, dt.datetime(2024, 1, 3, 23, 30))
    assert_same_rows(rows_of_spark(found), [(s, 1, 1, 0, 0, None, None) if s == "S7" else (s, 1, 1, 2, 1, "2024-01-03", 4.5) for s in names])
    assert len(list((tmp_path / "env").rglob("stage/**/*.csv"))) < 10


def test_without_active_series_nothing_is_sent(spark, tmp_path):
    sent = []
    assert I.live_run(spark, Layers(str(tmp_path / "env")), spark.createDataFrame([], CATALOG), _source(spark, sent), DAY, dt.datetime(2024, 1, 4)).count() == 0
    assert not sent
