"""Trend jobs against reference SQL and a pandas correlation."""

import pandas as pd
import pytest

from obsflow.jobs import trends as J
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("job,sql", [(J.moving_average, J.MOVING_AVERAGE_SQL),
                                     (J.volatility_profile, J.VOLATILITY_SQL),
                                     (J.recession_indicator, J.RECESSION_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))


def test_correlation_matches_pandas(spark):
    folder = data_dir("odd")
    h = pd.read_parquet(f"{folder}/harmonized_observations.parquet")
    h = h[h.data_date.notna() & h.value.notna()]
    h["value"] = h.value.astype(float)
    daily = h.groupby(["series_id", "data_date"]).value.mean().unstack(0)
    got = {r.series_id: (r.benchmark, r.common_dates, r.correlation)
           for r in J.series_correlation(spark, folder).collect()}
    assert got
    for sid, (bench, n, corr) in got.items():
        pair = daily[[sid, bench]].dropna()
        assert len(pair) == n
        expected = pair[sid].corr(pair[bench])
        assert (pd.isna(expected) and corr is None) or abs(expected - corr) < 1e-9
