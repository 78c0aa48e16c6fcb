"""Stored averages and day-over-day rows that merges keep current."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsflow.jobs import merges as J
from obsflow.operators import analytics as A
from obsflow.plans import derived
from obsflow.plans import merge as PM
from obsflow.plans.layers import Layers, read_harmonized
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tests.test_merge_order import merge, rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(J.restated_averages, J.RESTATED_AVERAGES_SQL), (J.day_over_day_table_refresh, J.DAY_OVER_DAY_REFRESH_SQL)], ids=["averages", "days"])
def test_derived_tables_match_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    found = job(spark, folder)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(folder), sql, found.columns))


def test_tables_stay_equal_to_the_views_over_merges_and_crashes(spark, tmp_path):
    layers, day = Layers(str(tmp_path / "env")), dt.date
    merge(spark, layers, rows(spark, ("A", day(2020, 12, 31), 2, 1), ("A", day(2024, 1, 3), 4, 1), ("B", day(2024, 1, 3), None, 1)))
    derived.seed_day_over_day(spark, layers, read_harmonized(spark, layers))

    def check():
        state = read_harmonized(spark, layers)
        assert_same_rows(rows_of_spark(derived.read_day_over_day(spark, layers)), rows_of_spark(A.current_vs_previous(state)))
        yearly = A.yearly_average(state).withColumn("month", F.lit(None).cast("string"))
        averages = derived.read_averages(spark, layers)
        assert_same_rows(rows_of_spark(averages), rows_of_spark(A.monthly_average(state).unionByName(yearly), averages.columns))

    # A revision whose next row is years later, a new series, a value that becomes NULL.
    merge(spark, layers, rows(spark, ("A", day(2020, 12, 31), 3, 2), ("C", day(2022, 5, 1), 1, 2), ("A", None, 1, 2)), batch_id="second")
    check()
    restated = {(r.series_id, r.year, r.month): (r.is_new, r.old_average, r.new_average) for r in derived.read_restated(spark, layers, "second").collect()}
    assert restated == {("A", 2020, "Dec"): (False, 2, 3), ("A", 2020, None): (False, 2, 3), ("C", 2022, "May"): (True, None, 1), ("C", 2022, None): (True, None, 1)}
    # A row between two others, staged by a merge that stops before it writes.
    merge(spark, layers, rows(spark, ("A", day(2022, 6, 1), 5, 3), ("B", day(2024, 1, 4), 7, 3), ("A", day(2024, 1, 3), None, 3)), PM.stage_merge)
    assert len(PM.recover(spark, layers)) == 1
    check()
