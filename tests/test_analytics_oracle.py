"""Analytics jobs against their reference SQL on the project tables."""

import pytest

from obsflow.jobs import analytics as J
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (J.current_vs_previous, J.DAY_OVER_DAY_SQL),
    (J.previous_value_unfilled, J.PREVIOUS_VALUE_SQL),
    (J.yearly_average, J.YEARLY_AVERAGE_SQL),
    (J.monthly_average, J.MONTHLY_AVERAGE_SQL),
    (J.monthly_drill_down, J.MONTHLY_DRILL_DOWN_SQL),
    (J.weekly_average, J.WEEKLY_AVERAGE_SQL),
    (J.recent_profile, J.RECENT_PROFILE_SQL),
    (J.percent_change_strict, J.PERCENT_CHANGE_PAIRS_SQL),
    (J.percent_change_float, J.PERCENT_CHANGE_FLOAT_SQL),
    (J.distinct_years, J.DISTINCT_YEARS_SQL),
    (J.date_bounds, J.DATE_BOUNDS_SQL),
    (J.dashboard_filled_series, J.FILLED_CALENDAR_SQL),
    (J.latest_n_filled, J.LATEST_FILLED_SQL),
    (J.year_ago_change, J.YEAR_AGO_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))


def test_float_percent_within_a_cent(spark):
    folder = data_dir("sf0.001")
    import collections
    rows = rows_of_spark(J.current_vs_previous(spark, folder))
    seen = collections.Counter((r[0], r[1]) for r in rows)
    exact = {(r[0], r[1]): r[4] for r in rows}
    for sid, date, pct in rows_of_spark(J.percent_change_float(spark, folder)):
        if seen[(sid, date)] > 1:
            continue
        label = exact[(sid, date)]
        if label is None:
            assert pct is None
        else:
            assert abs(float(label[:-2]) - pct) <= 0.0100001
