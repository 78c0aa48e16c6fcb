"""A small built series holding the edge cases: first row, negative divisor, rise to
zero, holiday after zero, the classic 6.45 % pair, a missing Monday, an all-NULL month
and a week crossing the year end.  The rows are made up for the test."""

import datetime as dt
import decimal

import pytest

from obsflow.operators import analytics as A
from obsflow.operators import fill as FL
from obsflow.operators import quality as Q

D = decimal.Decimal
ROWS = [
    ("S", dt.date(2023, 12, 27), "-0.03"), ("S", dt.date(2023, 12, 28), "-0.05"),
    ("S", dt.date(2023, 12, 29), "0.00"), ("S", dt.date(2024, 1, 1), None),
    ("S", dt.date(2024, 1, 2), "0.10"), ("S", dt.date(2024, 1, 3), "0.12"),
    ("S", dt.date(2024, 1, 4), None), ("S", dt.date(2024, 1, 5), "0.31"),
    ("S", dt.date(2024, 1, 9), "0.33"), ("S", dt.date(2024, 2, 1), None),
]


@pytest.fixture(scope="module")
def series(spark):
    rows = [(s, d, None if v is None else D(v), dt.datetime(2024, 2, 2)) for s, d, v in ROWS]
    return spark.createDataFrame(rows, "series_id string, data_date date, value decimal(5,2), "
                                       "created_date timestamp")


def test_day_over_day(series):
    got = [(r.date, r.previous_day_value, r.percent_difference)
           for r in A.current_vs_previous(series).orderBy("date").collect()]
    assert [(str(p), lab) for _, p, lab in got] == [
        ("0.00", "100 %"), ("-0.03", "66.66 %"), ("-0.05", "-100 %"), ("0.00", "100 %"),
        ("0.00", "100 %"), ("0.10", "20 %"), ("0.12", None), ("0.00", "100 %"),
        ("0.31", "6.45 %"), ("0.33", None)]


def test_yearly_monthly_weekly(series):
    y = sorted((r.year, str(r.average_value)) for r in A.yearly_average(series).collect())
    assert y == [(2023, "-0.02"), (2024, "0.21")]
    m = sorted((r.year, r.month, str(r.average_value)) for r in A.monthly_average(series).collect())
    assert m == [(2023, "Dec", "-0.02"), (2024, "Feb", "None"), (2024, "Jan", "0.21")]
    w = sorted((r.week_start, r.week_end, str(r.avg_percentage)) for r in A.weekly_average(series).collect())
    assert w == [(dt.date(2023, 12, 25), dt.date(2023, 12, 29), "-0.026667"),
                 (dt.date(2024, 1, 1), dt.date(2024, 1, 5), "0.176667"),
                 (dt.date(2024, 1, 8), dt.date(2024, 1, 9), "0.330000"),
                 (dt.date(2024, 1, 29), dt.date(2024, 2, 1), "None")]


def test_recent_profile(series):
    r = A.recent_profile(series, dt.date(2024, 2, 1), 30).collect()[0]
    assert (str(r.min_value), str(r.max_value)) == ("0.10", "0.33")
    assert abs(r.avg_value - 0.215) < 1e-12 and abs(r.stddev_value - 0.121792) < 1e-6


def test_gaps_fill_and_completeness(series):
    gaps = sorted((r.data_date, r.prev_date, r.gap_days) for r in Q.date_gaps(series).collect())
    assert gaps == [(dt.date(2024, 1, 9), dt.date(2024, 1, 5), 4), (dt.date(2024, 2, 1), dt.date(2024, 1, 9), 23)]
    filled = {r.data_date: r.value for r in FL.filled_calendar(series).collect()}
    assert len(filled) == 37
    assert [str(filled[dt.date(2023, 12, d)]) for d in (30, 31)] == ["0.00", "0.00"]
    assert str(filled[dt.date(2024, 1, 1)]) == "0.00" and str(filled[dt.date(2024, 1, 4)]) == "0.12"
    assert [str(filled[dt.date(2024, 1, d)]) for d in (6, 7, 8)] == ["0.31"] * 3
    c = Q.weekday_completeness(series, dt.date(2023, 12, 27), dt.date(2024, 1, 10)).collect()[0]
    assert (c.actual_rows, c.expected_weekdays, c.missing_weekdays, c.complete) == (9, 10, 1, False)
    missing = [r.missing_date for r in Q.missing_weekdays(series, dt.date(2023, 12, 27), dt.date(2024, 1, 10)).collect()]
    assert missing == [dt.date(2024, 1, 8)]


def test_percent_pairs_and_float(series):
    pairs = sorted((r.data_date, round(r.pct, 6)) for r in A.percent_change_pairs(series).collect())
    assert pairs[0] == (dt.date(2023, 12, 28), round((-0.05 + 0.03) / -0.03 * 100, 6))
    assert dt.date(2024, 1, 2) not in [p[0] for p in pairs]
    fl = {r.date: r.pct for r in A.percent_change_float_view(series).collect()}
    assert fl[dt.date(2024, 1, 3)] in (19.99, 20.0)
    assert fl[dt.date(2024, 1, 1)] == 100.0 and fl[dt.date(2024, 1, 4)] is None


def test_year_boundary_carry(spark):
    # Made-up rows: a long series whose previous row sits in an earlier year, with a
    # gap of more than a year, checked against a plain window over the whole series.
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = [("K", dt.date(2000, 1, 3) + dt.timedelta(days=i), D(i % 7) - D("3.00") if i % 5 else None)
            for i in range(0, 2000, 3) if not 400 < i < 900]
    df = spark.createDataFrame(rows, "series_id string, data_date date, value decimal(5,2)")
    got = {(r.data_date, r.previous_value) for r in A.previous_value(df, fill=None).collect()}
    w = Window.partitionBy("series_id").orderBy("data_date")
    want = {(r.data_date, r.p) for r in df.select("data_date", F.lag("value").over(w).alias("p")).collect()}
    assert got == want
