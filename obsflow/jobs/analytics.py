"""Analytics jobs over the harmonized table: the published views and dashboard reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import analytics as A
from obsflow.operators import fill as FL
from obsflow.session import apply_job_conf
from obsflow.sources.tables import harmonized


def _harmonized(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return harmonized(spark, folder)


def current_vs_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day view of every series, published as ``curr_vs_prev_analytics``."""
    out = A.current_vs_previous(_harmonized(spark, folder))
    out.createOrReplaceTempView("curr_vs_prev_analytics")
    return out


def previous_value_unfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation with the preceding row's value, NULL where there is none."""
    d = A.previous_value(_harmonized(spark, folder), fill=None)
    return d.select("series_id", "data_date", "value", "previous_value")


def year_ago_change(spark: SparkSession, folder: str, max_age: int = 7) -> DataFrame:
    """Each observation against the value one year earlier."""
    apply_job_conf(spark)
    return A.year_ago_change(harmonized(spark, folder), max_age)


def yearly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly view, published as ``year_wise_analytics``."""
    out = A.yearly_average(_harmonized(spark, folder))
    out.createOrReplaceTempView("year_wise_analytics")
    return out


def monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly view, published as ``month_wise_analytics``."""
    out = A.monthly_average(_harmonized(spark, folder))
    out.createOrReplaceTempView("month_wise_analytics")
    return out


def weekly_average(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly view: per Monday-based week, the last date present and the mean value rounded to six decimals."""
    return A.weekly_average(_harmonized(spark, folder))


def recent_profile(spark: SparkSession, folder: str, as_of=dt.date(2026, 12, 31), days: int = 30) -> DataFrame:
    """Minimum, maximum, mean and sample standard deviation of each series over the last ``days`` days up to ``as_of``."""
    return A.recent_profile(_harmonized(spark, folder), as_of, days)


def percent_change_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Untruncated percent change over consecutive observation pairs, initial value first."""
    return A.percent_change_pairs(_harmonized(spark, folder))


def percent_change_float(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day percent change in floating point, truncated to two decimals."""
    return A.percent_change_float_view(_harmonized(spark, folder))


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    """The years each series has observations for, to drive a drill-down by year."""
    return A.distinct_years(_harmonized(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last observation date of each series."""
    return A.date_bounds(_harmonized(spark, folder))


def monthly_drill_down(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Monthly averages of one year, as the dashboard's drill-down shows them."""
    h = _harmonized(spark, folder)
    # A range of dates, unlike their year, is a filter that the scan can apply.
    return A.monthly_average(h.filter(F.col("data_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))))


def dashboard_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day of every series, forward-filled."""
    return FL.filled_calendar(_harmonized(spark, folder))


def latest_n_filled(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The last ``n`` days of each series' filled calendar."""
    return FL.latest_filled(_harmonized(spark, folder), n).select("series_id", "data_date", "value")


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the harmonized table, unchanged, as a quick look."""
    return A.preview(_harmonized(spark, folder), n)


def historical_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' latest value against the distribution of its whole history."""
    return A.historical_context(_harmonized(spark, folder))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over tables
# registered under their own names.  Tests compare the jobs with these statements.
# Exact decimals are computed on whole cents; ``//`` truncates toward zero.

YEAR_AGO_SQL = """
WITH v AS (SELECT series_id, data_date, max(value) AS value, (data_date - INTERVAL 1 YEAR)::DATE AS target
           FROM harmonized_observations WHERE data_date IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT a.series_id, a.data_date, a.value, b.data_date AS year_ago_date, b.value AS year_ago_value,
                 (a.value * 100)::BIGINT AS vc, (b.value * 100)::BIGINT AS pc
          FROM v a ASOF JOIN v b ON a.series_id = b.series_id AND a.target >= b.data_date
          WHERE a.target - b.data_date <= 7)
SELECT series_id, data_date, value, year_ago_date, year_ago_value, (value - year_ago_value)::DECIMAL(6,2) AS change,
       CASE WHEN pc = 0 THEN '100 %'
            ELSE rtrim(rtrim(((((vc - pc) * 10000) // pc) * 0.01)::VARCHAR, '0'), '.') || ' %' END AS percent_difference
FROM pairs
"""

DAY_OVER_DAY_SQL = """
WITH ordered AS (
  SELECT series_id, data_date, value,
         lag(value) OVER (PARTITION BY series_id
                          ORDER BY data_date, value ASC NULLS FIRST, created_date) AS lagged
  FROM harmonized_observations WHERE data_date IS NOT NULL),
cents AS (
  SELECT series_id, data_date, value, coalesce(lagged, 0)::DECIMAL(5,2) AS prev,
         (value * 100)::BIGINT AS vc, (coalesce(lagged, 0) * 100)::BIGINT AS pc
  FROM ordered)
SELECT series_id, data_date AS date, value AS current_value, prev AS previous_day_value,
       CASE WHEN pc = 0 THEN '100 %'
            WHEN vc IS NULL THEN NULL
            ELSE rtrim(rtrim(((((vc - pc) * 10000) // pc) * 0.01)::VARCHAR, '0'), '.') || ' %'
       END AS percent_difference
FROM cents
"""

PREVIOUS_VALUE_SQL = """
SELECT series_id, data_date, value,
       lag(value) OVER (PARTITION BY series_id
                        ORDER BY data_date, value ASC NULLS FIRST, created_date) AS previous_value
FROM harmonized_observations WHERE data_date IS NOT NULL
"""

YEARLY_AVERAGE_SQL = """
SELECT series_id, year(data_date)::INT AS year,
       ((((sum(value) * 100)::BIGINT) // nullif(count(value), 0)) * 0.01)::DECIMAL(5,2) AS average_value
FROM harmonized_observations WHERE data_date IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_AVERAGE_SQL = """
SELECT series_id, year(data_date)::INT AS year, strftime(min(data_date), '%b') AS month,
       ((((sum(value) * 100)::BIGINT) // nullif(count(value), 0)) * 0.01)::DECIMAL(5,2) AS average_value
FROM harmonized_observations WHERE data_date IS NOT NULL
GROUP BY series_id, year(data_date), month(data_date)
"""

MONTHLY_DRILL_DOWN_SQL = """
SELECT * FROM (""" + MONTHLY_AVERAGE_SQL + """) WHERE year = 2024
"""

WEEKLY_AVERAGE_SQL = """
WITH g AS (
  SELECT series_id, date_trunc('week', data_date)::DATE AS week_start, max(data_date) AS week_end,
         (sum(value) * 100)::BIGINT AS s, count(value) AS n
  FROM harmonized_observations WHERE data_date IS NOT NULL GROUP BY 1, 2)
SELECT series_id, week_start, week_end,
       CASE WHEN n = 0 THEN NULL
            ELSE ((sign(s) * ((abs(s) * 10000 * 2 + n) // (2 * n))) * 0.000001)::DECIMAL(9,6)
       END AS avg_percentage
FROM g
"""

RECENT_PROFILE_SQL = """
SELECT series_id, min(value) AS min_value, max(value) AS max_value,
       avg(value::DOUBLE) AS avg_value, stddev_samp(value::DOUBLE) AS stddev_value
FROM harmonized_observations WHERE data_date >= DATE '2026-12-31' - INTERVAL 30 DAY
GROUP BY 1
"""

PERCENT_CHANGE_PAIRS_SQL = """
WITH p AS (""" + PREVIOUS_VALUE_SQL + """)
SELECT series_id, data_date, previous_value AS initial_value, value AS final_value,
       (value::DOUBLE - previous_value::DOUBLE) / previous_value::DOUBLE * 100 AS pct
FROM p WHERE previous_value IS NOT NULL AND value IS NOT NULL AND previous_value <> 0
"""

# The double is truncated as Spark does it: through its 15-decimal form.
PERCENT_CHANGE_FLOAT_SQL = """
WITH p AS (""" + PREVIOUS_VALUE_SQL + """), q AS (
  SELECT series_id, data_date, value, coalesce(previous_value, 0) AS prev,
         (value::VARCHAR::DOUBLE - coalesce(previous_value, 0)::VARCHAR::DOUBLE)
         / coalesce(previous_value, 0)::VARCHAR::DOUBLE * 100 AS r
  FROM p)
SELECT series_id, data_date AS date,
       CASE WHEN prev = 0 THEN 100.0
            WHEN value IS NULL THEN NULL
            WHEN r >= 0 THEN (floor(round(r::VARCHAR::DECIMAL(38,18), 15) * 100) / 100)::DOUBLE
            ELSE (ceil(round(r::VARCHAR::DECIMAL(38,18), 15) * 100) / 100)::DOUBLE END AS pct
FROM q
"""

DISTINCT_YEARS_SQL = """
SELECT DISTINCT series_id, year(data_date)::INT AS year
FROM harmonized_observations WHERE data_date IS NOT NULL
"""

DATE_BOUNDS_SQL = """
SELECT series_id, min(data_date) AS first_date, max(data_date) AS last_date
FROM harmonized_observations WHERE data_date IS NOT NULL GROUP BY 1
"""

FILLED_CALENDAR_SQL = """
WITH d AS (
  SELECT series_id, data_date, max(value) AS v
  FROM harmonized_observations WHERE data_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT series_id, min(data_date) AS lo, max(data_date) AS hi FROM d GROUP BY 1),
cal AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS data_date FROM b),
j AS (
  SELECT c.series_id, c.data_date, d.v, d.data_date IS NOT NULL AS observed
  FROM cal c LEFT JOIN d ON c.series_id = d.series_id AND c.data_date = d.data_date)
SELECT series_id, data_date,
       last_value(v IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY data_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(5,2) AS value,
       observed
FROM j
"""

LATEST_FILLED_SQL = """
SELECT series_id, data_date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY data_date DESC) AS r
  FROM (""" + FILLED_CALENDAR_SQL + """)) WHERE r <= 10
"""

HISTORICAL_CONTEXT_SQL = """
WITH d AS (SELECT series_id, data_date, max(value) AS value FROM harmonized_observations
           WHERE data_date IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
s AS (SELECT series_id, count(*) AS observations, min(value) AS min_value, quantile_disc(value, 0.25) AS lower_quartile,
             quantile_disc(value, 0.5) AS median, quantile_disc(value, 0.75) AS upper_quartile, max(value) AS max_value,
             max(data_date) AS latest_date, arg_max(value, data_date) AS latest_value
      FROM d GROUP BY 1)
SELECT s.*, (SELECT count(*) FROM d WHERE d.series_id = s.series_id AND d.value <= s.latest_value) / s.observations AS percentile
FROM s
"""
