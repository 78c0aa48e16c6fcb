"""Past states of the data: which value was known when."""

import datetime as dt
from decimal import Decimal

import pytest

from obsflow.jobs import vintages as J
from obsflow.operators import vintages as V
from obsflow.plans.layers import Layers, read_vintages, write_vintages
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

DAY = dt.date(2024, 1, 30)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(J.vintage_history, J.VINTAGE_SQL), (J.point_in_time_panel, J.MONTH_END_PANEL_SQL)],
                         ids=["vintage_history", "point_in_time_panel"])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    found = job(spark, folder)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(folder), sql, found.columns))


def _history(spark, deliveries):
    """The vintages of one series from ``(load, loaded_at, date, value)``; a load without a time has no history row."""
    raw = [("A", day, None if v is None else Decimal(v), load) for load, _, day, v in deliveries]
    loads = {(load, at) for load, at, _, _ in deliveries if at}
    return V.vintages(spark.createDataFrame(raw, "series_id string, data_date date, value decimal(5,2), _load_id long"),
                      spark.createDataFrame(sorted(loads), "load_id long, loaded_at timestamp"))


def test_a_returning_value_starts_a_span_and_a_late_older_load_does_not(spark):
    at = [dt.datetime(2024, 2, d) for d in range(1, 9)]
    history = _history(spark, [(1, at[0], DAY, "0.10"), (2, at[1], DAY, "0.10"), (2, at[1], DAY, "0.10"), (4, at[2], DAY, "0.12"),
                               (3, at[3], DAY, "9"), (5, at[4], DAY, "0.10"), (6, at[5], DAY, None), (7, at[6], DAY, None),
                               (8, at[7], DAY, "1"), (9, at[7], DAY, "2"), (9, at[7], DAY, None), (10, None, DAY, "5"), (9, at[7], None, "5")])
    spans = [(r.version, None if r.value is None else float(r.value), r.valid_from, r.valid_to) for r in history.orderBy("version").collect()]
    assert spans == [(1, 0.1, at[0], at[2]), (2, 0.12, at[2], at[4]), (3, 0.1, at[4], at[5]), (4, None, at[5], at[7]), (5, 2.0, at[7], None)]


def test_stored_history_answers_for_a_moment(spark, tmp_path):
    layers = Layers(str(tmp_path))
    write_vintages(layers, _history(spark, [(1, dt.datetime(2024, 2, 1), DAY, "1"), (2, dt.datetime(2025, 2, 1), DAY, "2")]))
    known = lambda *day: [float(r.value) for r in read_vintages(spark, layers, dt.datetime(*day)).collect()]
    assert [known(2024, 1, 31), known(2024, 2, 1), known(2025, 1, 31), known(2025, 2, 1)] == [[], [1.0], [1.0], [2.0]]


def test_panel_counts_what_was_known_when_the_month_ended(spark):
    midnight = dt.datetime(2024, 2, 1)
    history = _history(spark, [(1, dt.datetime(2024, 1, 30, 12), DAY, "1"), (2, midnight, DAY, "2"), (3, dt.datetime(2024, 2, 2), dt.date(2024, 1, 31), None),
                               (4, dt.datetime(2024, 4, 5), DAY, None), (5, dt.datetime(2024, 4, 6), dt.date(2024, 1, 2), "7")])
    panel = rows_of_spark(V.month_end_panel(history, "2023-12", "2024-04"))
    assert_same_rows(panel, [("2024-01-31", "A", "2024-01-30", 1.0, 1, None), ("2024-02-29", "A", "2024-01-30", 2.0, 30, None),
                             ("2024-03-31", "A", "2024-01-30", 2.0, 61, None), ("2024-04-30", "A", "2024-01-02", 7.0, 119, 7.0)])
