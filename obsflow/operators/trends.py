"""Trend profiles for display: trailing moving averages, rolling volatility, yield-curve
style inversion periods and correlation with a benchmark series.

Trailing windows over calendar days are computed in (series, year) partitions.  A row is
copied, as a *halo* row, into every later year that a trailing window holding it can reach,
so every frame is complete inside one partition; halo rows produce no output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS
from obsflow.operators.ordered import spread, with_neighbours


def _with_halo(df: DataFrame, days: int, date_col: str = "data_date") -> DataFrame:
    """Each row in its own year's segment and, as a halo row, in the segment of each later
    year within ``days - 1`` days."""
    year = F.year(date_col)
    reached = F.sequence(year, F.year(F.date_add(date_col, days - 1)))
    return df.withColumn("_seg", F.explode(reached)).withColumn("_halo", F.col("_seg") != year)


def _daily(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One value per series and date: the mean of that date's non-NULL values."""
    return (spread(df, *keys).filter(F.col("data_date").isNotNull())
            .groupBy(*keys, "data_date").agg(F.avg(F.col("value").cast("double")).alias("value")))


def moving_average(df: DataFrame, days: int = 30, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per observation date, the mean of the values dated in the trailing ``days``
    calendar days (this day included) and how many observations it averages."""
    d = _with_halo(_daily(df, keys), days).withColumn("_day", F.unix_date("data_date"))
    w = (Window.partitionBy(*keys, "_seg").orderBy("_day").rangeBetween(-(days - 1), 0))
    out = d.select(*keys, "data_date", "value", "_halo",
                   F.avg("value").over(w).alias("moving_average"),
                   F.count("value").over(w).alias("observations"))
    return out.filter(~F.col("_halo")).drop("_halo")


def volatility_profile(df: DataFrame, days: int = 30, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per observation date, the sample standard deviation of day-over-day changes
    over the trailing ``days`` calendar days, with its range of changes."""
    daily = _daily(df, keys)
    nb = with_neighbours(daily, keys, [F.col("data_date").asc()], prev=["value"])
    changes = nb.select(*keys, "data_date", (F.col("value") - F.col("prev_value")).alias("change"))
    d = _with_halo(changes, days).withColumn("_day", F.unix_date("data_date"))
    w = Window.partitionBy(*keys, "_seg").orderBy("_day").rangeBetween(-(days - 1), 0)
    out = d.select(*keys, "data_date", "change", "_halo",
                   F.stddev_samp("change").over(w).alias("volatility"),
                   F.min("change").over(w).alias("min_change"),
                   F.max("change").over(w).alias("max_change"),
                   F.count("change").over(w).alias("changes"))
    return out.filter(~F.col("_halo")).drop("_halo")


def inversion_periods(df: DataFrame, min_observations: int = 20, threshold: float = 0.0,
                      keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Periods in which a series stays below ``threshold`` (a spread turning negative,
    the classic recession signal of an inverted yield curve).

    A period is a run of consecutive observations below the threshold; NULL values
    (holidays) neither break nor extend a run.  One row per run: start and end date,
    observations, minimum and mean value, and ``signal`` when the run lasts at least
    ``min_observations`` observations.
    """
    daily = _daily(df, keys).filter(F.col("value").isNotNull())
    below = F.col("value") < F.lit(threshold)
    nb = with_neighbours(daily.withColumn("_below", below), keys, [F.col("data_date").asc()],
                         prev=["_below"])
    starts = nb.withColumn("_start", F.when(F.col("_below") & ~F.coalesce(F.col("prev__below"), F.lit(False)),
                                            F.col("data_date")))
    runs = with_neighbours(starts.drop("prev__below"), keys, [F.col("data_date").asc()],
                           ffill=["_start"])
    periods = (runs.filter(F.col("_below"))
               .groupBy(*keys, F.col("ffill__start").alias("start_date"))
               .agg(F.max("data_date").alias("end_date"), F.count(F.lit(1)).alias("observations"),
                    F.min("value").alias("min_value"), F.avg("value").alias("mean_value")))
    return periods.withColumn("signal", F.col("observations") >= min_observations)


def correlation_with(df: DataFrame, benchmark: str, min_common: int = 2,
                     keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pearson correlation of every series with one benchmark series over their common
    dates.  Each series meets the benchmark once per date (an equi-join on the date),
    so the work is linear in the data; no series pairs are enumerated."""
    daily = _daily(df, keys).filter(F.col("value").isNotNull())
    bench = (daily.filter(F.col(keys[0]) == benchmark)
             .select("data_date", F.col("value").alias("_bench")))
    j = daily.filter(F.col(keys[0]) != benchmark).join(bench, "data_date", "inner")
    g = j.groupBy(*keys).agg(F.count(F.lit(1)).alias("common_dates"),
                             F.corr("value", "_bench").alias("correlation"),
                             F.min("data_date").alias("first_common"), F.max("data_date").alias("last_common"))
    return (g.filter(F.col("common_dates") >= min_common)
            .select(*keys, F.lit(benchmark).alias("benchmark"), "common_dates", "first_common",
                    "last_common", "correlation"))
