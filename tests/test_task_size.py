"""Larger tables are dealt out to more tasks, so that none needs more memory."""

import datetime as dt

import pytest

from obsflow.operators import analytics as A
from obsflow.operators import ordered
from obsflow.operators import quality as Q
from obsflow.operators import trends as T
from obsflow.plans import exports as E


@pytest.mark.parametrize("operator", [Q.raw_revision_summary, T.volatility_profile, A.historical_context, T.moving_average, E.bundles])
def test_parts_grow_with_the_rows(spark, monkeypatch, operator):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    rows = [(f"S{k % 50}", dt.date(2024, 1, 1) + dt.timedelta(k // 50), k % 7, k) for k in range(400)]
    df = spark.createDataFrame(rows, "series_id string, data_date date, value int, _load_id long").selectExpr("series_id", "data_date", "cast(value as decimal(5,2)) value", "_load_id")
    assert operator(df).rdd.getNumPartitions() == 41
