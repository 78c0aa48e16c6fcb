"""The source followed as a stream of days, with stops and restarts."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from obsflow.plans.ingest import logged_transport
from obsflow.streaming import polled_days as PD
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_restarts_fetch_no_day_twice_and_miss_none(spark, tmp_path):
    # Made-up answers for the test: one for each day, and a later one that revises two days.
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    body = lambda days, value: json.dumps({"observations": [{"date": str(d), "value": value} for d in days]})
    at = dt.datetime(2024, 2, 1)
    rows = [(k, "A", day(k), day(k), at, 200, body([day(k)], f"{k}.5")) for k in range(10)]
    rows += [(99, "A", day(3), day(4), at + dt.timedelta(hours=1), 200, body([day(3), day(4), day(5)], "."))]
    answers = spark.createDataFrame(rows, "request_id long, series_id string, observation_start date, observation_end date, requested_at timestamp, http_status int, body string")
    series, root, sent, failing = spark.createDataFrame([("A",), ("B",)], "series_id string"), str(tmp_path / "stream"), [], []
    logged = logged_transport(answers)

    def transport(requests):
        sent.append(tuple(requests.select("observation_start", "observation_end").first()))
        return logged(requests)

    real = PD.latest_observations

    def stopping(answers):
        if failing:
            failing.pop()
            raise RuntimeError("stopped before the rows were stored")
        return real(answers)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(PD, "latest_observations", stopping)
        assert PD.poll_days(spark, root, series, transport, day(0), day(3)) == 1
        failing.append(True)
        with pytest.raises(Exception, match="stopped before"):
            PD.poll_days(spark, root, series, transport, day(0), day(6))
        PD.poll_days(spark, root, series, transport, day(0), day(9))
        assert PD.poll_days(spark, root, series, transport, day(0), day(9)) == 0
        assert PD.poll_days(spark, root, series, transport, day(0), day(2)) == 0
    assert sent == [(day(0), day(3)), (day(4), day(6)), (day(7), day(9))]
    found = {r.data_date: r.value for r in PD.read_days(spark, root).collect()}
    assert found == {day(k): None if k in (3, 4) else Decimal(f"{k}.5") for k in range(10)}
