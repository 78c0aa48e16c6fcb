"""Physical plans: JVM-only expressions, no single-partition shuffles, pruned scans."""

import pytest

from obsflow.jobs import analytics, quality, staging, trends
from tests.helpers import data_dir

JOBS = [analytics.current_vs_previous, analytics.yearly_average, analytics.monthly_average,
        analytics.weekly_average, analytics.dashboard_filled_series, analytics.latest_n_filled,
        analytics.percent_change_strict, quality.date_gaps, quality.missing_weekdays,
        quality.series_quality_report, quality.raw_revision_summary, staging.payload_flatten,
        staging.observation_source_scan, staging.stage_pattern_scan, trends.moving_average,
        trends.volatility_profile, trends.recession_indicator]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "SinglePartition"):
        assert marker not in plan, marker


def test_yearly_scan_is_pruned_and_filtered(spark):
    plan = _plan(analytics.yearly_average(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<series_id:string,data_date:date,value:decimal(5,2)>" in plan
    assert "IsNotNull(data_date)" in plan


def test_aggregations_are_hash_based(spark):
    for job in (analytics.yearly_average, quality.raw_revision_summary, analytics.weekly_average):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "SortAggregate" not in plan


def test_drill_down_filters_dates_in_the_scan(spark):
    plan = _plan(analytics.monthly_drill_down(spark, data_dir("sf0.001"), 2024))
    assert "GreaterThanOrEqual(data_date,2024-01-01)" in plan


@pytest.mark.parametrize("job", [analytics.current_vs_previous, quality.date_gaps, quality.raw_revision_summary],
                         ids=lambda j: j.__name__)
def test_order_dependent_views_scan_and_shuffle_once(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001"))).split("== Initial Plan ==")[-1]
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1
