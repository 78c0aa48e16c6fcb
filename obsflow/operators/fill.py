"""Calendar densification and forward filling, as the dashboard draws a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS
from obsflow.operators.ordered import with_neighbours


def filled_calendar(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                    date_col: str = "data_date", value_col: str = "value") -> DataFrame:
    """One row per calendar day from each series' first to last date, weekends included.

    ``value`` is the last non-NULL value on or before the day in series order (date,
    then value ascending with NULL first), so weekends, missing days and holidays carry
    the last earlier value and days before the first value stay NULL.  ``observed`` is
    true on days the series has a row.

    Filling happens before densifying: each distinct date is filled once, then expanded
    up to the day before the next date.  No calendar table and no join are needed.
    """
    days = (df.filter(F.col(date_col).isNotNull())
            .groupBy(*keys, F.col(date_col).alias("_day"))
            # The last non-NULL value of a day in ascending value order is its greatest.
            .agg(F.max(value_col).alias("_day_value")))
    nb = with_neighbours(days, keys, [F.col("_day").asc()],
                         nxt=["_day"], ffill=["_day_value"])
    until = F.coalesce(F.date_sub(F.col("next__day"), 1), F.col("_day"))
    out = nb.select(*keys, F.col("_day"), F.col("ffill__day_value").alias(value_col),
                    F.explode(F.sequence(F.col("_day"), until)).alias(date_col))
    return out.select(*keys, date_col, value_col,
                      (F.col(date_col) == F.col("_day")).alias("observed"))


def latest_filled(df: DataFrame, n: int = 10, keys: Sequence[str] = SERIES_KEYS,
                  date_col: str = "data_date", value_col: str = "value") -> DataFrame:
    """The last ``n`` days of each series' filled calendar, without filling the days before.

    All earlier rows of a series are first reduced to one, on the day before these ``n``,
    that holds their last non-NULL value.
    """
    dated = df.filter(F.col(date_col).isNotNull()).select(*keys, date_col, value_col)
    tail = dated.groupBy(*keys).agg(F.date_sub(F.max(date_col), n).alias("_before"))
    # Later dates rank higher, and greater values within a date; NULL values have no rank.
    rank = F.unix_date(date_col).cast("decimal(12,2)") * 10_000 + F.col(value_col)
    recent = (dated.join(tail, list(keys))
              .groupBy(*keys, "_before", F.greatest(date_col, "_before").alias(date_col))
              .agg(F.max_by(value_col, rank).alias(value_col)))
    filled = filled_calendar(recent, [*keys, "_before"], date_col, value_col)
    return filled.filter(F.col(date_col) > F.col("_before")).drop("_before")
