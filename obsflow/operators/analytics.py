"""The analytics views: day-over-day change, yearly, monthly and weekly means, recent
profile, and the listing helpers the dashboard uses.

Inputs are observation DataFrames with the key columns, ``data_date`` and ``value``
(DECIMAL(5,2)); ``created_date`` is used as the last tie-break of the row order when
present.  Rows with a NULL date are not observations and are dropped first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS
from obsflow.functions.dates import as_date_lit, month_abbrev, week_start
from obsflow.functions.numeric import (
    VALUE_TYPE, percent_change, percent_change_float, percent_change_strict, percent_label,
    rounded_mean, truncated_mean,
)
from obsflow.operators.ordered import observation_order, spread, with_neighbours


def dated(df: DataFrame, date_col: str = "data_date") -> DataFrame:
    """Observations only: rows with a non-NULL date."""
    return df.filter(F.col(date_col).isNotNull())


def _order(df: DataFrame) -> list[Column]:
    return observation_order(created_col="created_date" if "created_date" in df.columns else None)


def previous_value(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, fill=0,
                   out_col: str = "previous_value") -> DataFrame:
    """Each observation with the preceding row's value (``LAG(value)`` in series order).

    The previous row is the previous row present, so Friday precedes Monday.  With
    ``fill`` set, a missing or NULL predecessor becomes ``fill`` (``NVL(LAG(value), 0)``);
    with ``fill=None`` it stays NULL.
    """
    d = dated(df)
    out = with_neighbours(d, keys, _order(d), prev=["value"])
    prev = F.col("prev_value")
    if fill is not None:
        prev = F.coalesce(prev, F.lit(fill))
    return out.withColumn(out_col, prev.cast(VALUE_TYPE)).drop("prev_value")


def current_vs_previous(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, more: Sequence[str] = ()) -> DataFrame:
    """Day-over-day view: ``date, current_value, previous_day_value, percent_difference``.

    ``previous_day_value`` is the preceding row's value, 0.00 when there is none or it
    is NULL.  ``percent_difference`` is the exact percent change truncated to two
    decimals as a label (``6.45 %``), ``100 %`` when the previous value is 0.  Columns named
    in ``more`` are kept.
    """
    d = previous_value(df, keys, fill=0, out_col="previous_day_value")
    return d.select(
        *keys,
        F.col("data_date").alias("date"),
        F.col("value").alias("current_value"),
        F.col("previous_day_value"),
        percent_label(percent_change("value", "previous_day_value")).alias("percent_difference"),
        *more,
    )


def year_ago_change(df: DataFrame, max_age: int = 7, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each observation with the value one year earlier, its change and percent change.

    The earlier value is the last one on or before the same calendar day (28 February for the
    29th), up to ``max_age`` days old; observations without one are left out.  NULL values do
    not count, and of several values for a date the greatest does.  Observations and the days
    that are looked up share one order, so each series is sorted once and never joined.
    """
    values = dated(df).filter("value is not null").groupBy(*keys, "data_date").agg(F.max("value").alias("value"))
    target = F.add_months("data_date", -12)
    places = F.explode(F.array(F.struct(F.col("data_date").alias("day"), F.lit(False).alias("looks_up")), F.struct(target.alias("day"), F.lit(True).alias("looks_up"))))
    placed = values.select(*keys, "data_date", "value", places.alias("at")).select(*keys, "data_date", "value", "at.*")
    placed = placed.withColumn("held", F.when(~F.col("looks_up"), F.struct("data_date", "value")))
    found = with_neighbours(placed, keys, [F.col("day"), F.col("looks_up")], ffill=["held"])
    found = found.filter(F.col("looks_up") & (F.date_diff("day", "ffill_held.data_date") <= max_age))
    earlier = F.col("ffill_held.value")
    return found.select(*keys, "data_date", "value", F.col("ffill_held.data_date").alias("year_ago_date"), earlier.alias("year_ago_value"),
                        (F.col("value") - earlier).cast("decimal(6,2)").alias("change"), percent_label(percent_change(F.col("value"), earlier)).alias("percent_difference"))


def percent_change_float_view(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Day-over-day change computed in floating point then truncated: ``date, pct``."""
    d = previous_value(df, keys, fill=0, out_col="prev")
    return d.select(*keys, F.col("data_date").alias("date"),
                    percent_change_float("value", "prev").alias("pct"))


def percent_change_pairs(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Consecutive observation pairs with the untruncated change from the earlier
    (initial) to the later (final) value.  Pairs with a NULL value or a zero initial
    value are excluded, since the strict function rejects them."""
    d = previous_value(df, keys, fill=None, out_col="initial_value")
    pairs = d.filter(F.col("initial_value").isNotNull() & F.col("value").isNotNull()
                     & (F.col("initial_value") != 0))
    return pairs.select(*keys, "data_date", "initial_value",
                        F.col("value").alias("final_value"),
                        percent_change_strict("initial_value", "value").alias("pct"))


def yearly_average(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Yearly view: truncated exact mean of the non-NULL values per series and year."""
    return (dated(df)
            .groupBy(*keys, F.year("data_date").alias("year"))
            .agg(truncated_mean("value").alias("average_value")))


def monthly_average(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                    full_names: bool = False) -> DataFrame:
    """Monthly view: truncated exact mean per series, year and month; the month is
    shown as ``Jan`` .. ``Dec`` (``January`` with ``full_names``) and its number is not
    output."""
    g = monthly_average_numbered(df, keys)
    if full_names:
        g = g.withColumn("month", F.date_format(F.make_date("year", "month_no", F.lit(1)), "MMMM"))
    return g.select(*keys, "year", "month", "average_value")


def monthly_average_numbered(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Monthly view keeping the month number (``month_no``) for ordering."""
    g = (dated(df)
         .groupBy(*keys, F.year("data_date").alias("year"), F.month("data_date").alias("month_no"))
         .agg(truncated_mean("value").alias("average_value")))
    month = month_abbrev(F.make_date("year", "month_no", F.lit(1)))
    return g.select(*keys, "year", "month_no", month.alias("month"), "average_value")


def weekly_average(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Weekly view: per Monday-based week, the last date present (even if its value is
    NULL) and the untruncated mean rounded half up to six decimals.  A week crossing a
    year end is one week."""
    return (dated(df)
            .groupBy(*keys, week_start("data_date").alias("week_start"))
            .agg(F.max("data_date").alias("week_end"),
                 rounded_mean("value").alias("avg_percentage")))


def recent_profile(df: DataFrame, as_of, days: int = 30,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Minimum, maximum, mean and sample standard deviation of values dated on or after
    ``as_of - days`` (no upper bound)."""
    since = F.date_sub(as_of_date(as_of), days)
    v = F.col("value")
    return (df.filter(F.col("data_date") >= since)
            .groupBy(*keys)
            .agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.avg(v.cast("double")).alias("avg_value"),
                 F.stddev_samp(v.cast("double")).alias("stddev_value")))


def as_of_date(as_of) -> Column:
    return as_date_lit(as_of)


def distinct_years(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The years each series has observations for."""
    return dated(df).select(*keys, F.year("data_date").alias("year")).distinct()


def date_bounds(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """First and last observation date per series."""
    return (dated(df).groupBy(*keys)
            .agg(F.min("data_date").alias("first_date"), F.max("data_date").alias("last_date")))


def drill_down(monthly: DataFrame, year: int) -> DataFrame:
    """Monthly averages of one chosen year."""
    return monthly.filter(F.col("year") == F.lit(year))


def row_count(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """All rows per series (``COUNT(*)``): NULL values, NULL dates and repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, unchanged."""
    return df.limit(n)


def historical_context(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series' latest value against its whole history: extremes, quartiles that are values
    of the series, and the share of its dates with a value up to the latest one.

    Dates are counted per value first, so the running counts cover a series' distinct values
    and not its dates.  Of several values on one date the greatest counts.
    """
    per_date = (spread(df, *keys).filter(F.col("data_date").isNotNull() & F.col("value").isNotNull())
                .groupBy(*keys, "data_date").agg(F.max("value").alias("value")))
    per_value = per_date.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"), F.max("data_date").alias("_last"))
    series = Window.partitionBy(*keys)
    ranked = per_value.select(*keys, "value", "_last", F.sum("_n").over(series).alias("_all"),
                              F.sum("_n").over(series.orderBy("value")).alias("_up_to"))

    def quartile(k: int):
        return F.min(F.when(F.col("_up_to") * 4 >= F.col("_all") * k, F.col("value")))

    return ranked.groupBy(*keys).agg(
        F.max("_all").alias("observations"), F.min("value").alias("min_value"),
        quartile(1).alias("lower_quartile"), quartile(2).alias("median"), quartile(3).alias("upper_quartile"),
        F.max("value").alias("max_value"), F.max("_last").alias("latest_date"),
        F.max_by("value", "_last").alias("latest_value"),
        (F.max_by("_up_to", "_last") / F.max("_all")).alias("percentile"))
