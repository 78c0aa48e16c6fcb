"""Monitoring jobs and the view of a series' history against their reference SQL."""

import pytest

from obsflow.jobs import analytics, monitoring
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (analytics.historical_context, analytics.HISTORICAL_CONTEXT_SQL),
    (monitoring.delivery_timeliness, monitoring.DELIVERY_TIMELINESS_SQL),
    (monitoring.run_health_report, monitoring.RUN_HEALTH_SQL),
    (monitoring.layer_reconciliation, monitoring.LAYER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))
