"""Trend jobs over the harmonized table for the dashboard's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import trends as T
from obsflow.session import apply_job_conf
from obsflow.sources import tables


def moving_average(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-day moving average of each series per observation date."""
    apply_job_conf(spark)
    return T.moving_average(tables.harmonized(spark, folder), days)


def volatility_profile(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-day standard deviation of day-over-day changes per series and date."""
    apply_job_conf(spark)
    return T.volatility_profile(tables.harmonized(spark, folder), days)


def recession_indicator(spark: SparkSession, folder: str, min_observations: int = 20) -> DataFrame:
    """Periods in which a series stays below zero, flagged when long enough to signal."""
    apply_job_conf(spark)
    return T.inversion_periods(tables.harmonized(spark, folder), min_observations)


def series_correlation(spark: SparkSession, folder: str, benchmark: str | None = None) -> DataFrame:
    """Correlation of each series with a benchmark series: by default the series with
    the most observation dates."""
    apply_job_conf(spark)
    h = tables.harmonized(spark, folder)
    if benchmark is None:
        top = (h.filter(F.col("data_date").isNotNull()).groupBy("series_id")
               .agg(F.count_distinct("data_date").alias("n"))
               .orderBy(F.desc("n"), "series_id").limit(1).collect())
        benchmark = top[0]["series_id"] if top else ""
    return T.correlation_with(h, benchmark)


MOVING_AVERAGE_SQL = """
WITH d AS (SELECT series_id, data_date, avg(value::DOUBLE) AS value FROM harmonized_observations
           WHERE data_date IS NOT NULL GROUP BY 1, 2)
SELECT series_id, data_date, value,
       avg(value) OVER w AS moving_average, count(value) OVER w AS observations
FROM d WINDOW w AS (PARTITION BY series_id ORDER BY data_date
                    RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""

VOLATILITY_SQL = """
WITH d AS (SELECT series_id, data_date, avg(value::DOUBLE) AS value FROM harmonized_observations
           WHERE data_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT series_id, data_date, value - lag(value) OVER (PARTITION BY series_id ORDER BY data_date) AS change
      FROM d)
SELECT series_id, data_date, change, stddev_samp(change) OVER w AS volatility,
       min(change) OVER w AS min_change, max(change) OVER w AS max_change, count(change) OVER w AS changes
FROM c WINDOW w AS (PARTITION BY series_id ORDER BY data_date
                    RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""

RECESSION_SQL = """
WITH d AS (SELECT series_id, data_date, avg(value::DOUBLE) AS value FROM harmonized_observations
           WHERE data_date IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, value < 0 AS below,
             row_number() OVER (PARTITION BY series_id ORDER BY data_date)
             - row_number() OVER (PARTITION BY series_id, value < 0 ORDER BY data_date) AS grp FROM d)
SELECT series_id, min(data_date) AS start_date, max(data_date) AS end_date, count(*) AS observations,
       min(value) AS min_value, avg(value) AS mean_value, count(*) >= 20 AS signal
FROM f WHERE below GROUP BY series_id, grp
"""
