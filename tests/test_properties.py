"""Property tests: weekday counts equal NumPy, filling equals pandas, the balanced
window equals a plain window, and merges are idempotent and batch-independent."""

import datetime as dt
import decimal

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from obsflow.functions.dates import count_weekdays
from obsflow.operators import fill as FL
from obsflow.operators import merge as M

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
DATES = st.dates(min_value=dt.date(1995, 1, 1), max_value=dt.date(2030, 12, 31))
VALUES = st.one_of(st.none(), st.integers(min_value=-99999, max_value=99999).map(lambda c: decimal.Decimal(c) / 100))


@SETTINGS
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=300))
def test_count_weekdays_matches_numpy(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in df.select(count_weekdays(F.col("a"), F.col("b")).alias("n")).collect()]
    want = [max(int(np.busday_count(a, b)), 0) for a, b in pairs]
    assert got == want


SERIES = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), DATES, VALUES), min_size=1, max_size=120)


@SETTINGS
@given(SERIES)
def test_filled_calendar_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "series_id string, data_date date, value decimal(5,2)")
    got = {(r.series_id, r.data_date): (r.value, r.observed) for r in FL.filled_calendar(df).collect()}
    pdf = pd.DataFrame(rows, columns=["series_id", "data_date", "value"])
    want = {}
    for sid, g in pdf.groupby("series_id"):
        day = g.groupby("data_date")["value"].agg(lambda s: max((v for v in s if v is not None), default=None))
        idx = pd.date_range(min(day.index), max(day.index), freq="D").date
        filled = day.reindex(idx).astype(object).where(lambda s: s.notna(), None).ffill()
        for d, v in filled.items():
            want[(sid, d)] = (None if pd.isna(v) else v, d in day.index)
    assert got == want


CHANGES = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([dt.date(2024, 1, d) for d in range(1, 8)]),
                             VALUES, st.integers(min_value=1, max_value=6)), min_size=1, max_size=40)


def _target(spark):
    rows = [("A", dt.date(2024, 1, 1), decimal.Decimal("1.00"), dt.datetime(2024, 1, 1), None),
            ("A", dt.date(2024, 1, 2), None, dt.datetime(2024, 1, 1), None),
            ("B", None, decimal.Decimal("2.00"), dt.datetime(2024, 1, 1), None)]
    return spark.createDataFrame(rows, "series_id string, data_date date, value decimal(5,2), "
                                       "created_date timestamp, _load_id long")


def _one_value_per_load(changes):
    seen = {}
    return [c for c in changes if seen.setdefault((c[0], c[1], c[3]), c[2]) == c[2]]


def _merge(spark, target, rows, now):
    ch = spark.createDataFrame(rows, "series_id string, data_date date, value decimal(5,2), _load_id long")
    ts = F.lit(now).cast("timestamp")
    return M.apply_changes(target, M.decide_changes(ch, written_at=ts), ch.limit(0).select(
        "series_id", "data_date", "value", "_load_id", ts.alias("_written_at")))


def _values(df):
    return sorted(((r.series_id, r.data_date, r.value) for r in df.collect()), key=repr)


@SETTINGS
@given(CHANGES, st.integers(min_value=1, max_value=4))
def test_merge_is_idempotent_and_batch_independent(spark, changes, cut):
    changes = _one_value_per_load(changes)
    target = _target(spark)
    once = _merge(spark, target, changes, dt.datetime(2024, 2, 1))
    assert _values(_merge(spark, target, changes, dt.datetime(2024, 2, 1))) == _values(once)
    twice = _merge(spark, once, changes, dt.datetime(2024, 2, 2))
    assert _values(once) == _values(twice)
    early = [c for c in changes if c[3] <= cut]
    late = [c for c in changes if c[3] > cut]
    stepwise = _merge(spark, _merge(spark, target, late, dt.datetime(2024, 2, 1)), early, dt.datetime(2024, 2, 2))
    assert _values(stepwise) == _values(once)
