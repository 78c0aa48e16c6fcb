"""What was known when: the values of each observation over time, as raw loads revised them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS


def vintages(raw: DataFrame, load_history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row for each observation and unbroken span of time with the same known value:
    ``version`` (from 1), ``value``, ``valid_from`` and ``valid_to`` (NULL for the last).

    The highest load recorded so far gives the known value, NULL included, and of several
    values in it the greatest.  A load recorded after a higher one changes nothing.  Rows
    without a date or a recorded load are left out.

    Repeated rows are reduced to one for each load before they are shuffled, and all windows
    share one shuffle by observation, which holds at most its distinct loads.
    """
    pair = [*keys, "data_date"]
    loads = load_history.select(F.col("load_id").alias("_load_id"), F.col("loaded_at").alias("valid_from"))
    delivered = (raw.filter("data_date is not null").groupBy(*pair, "_load_id").agg(F.max("value").alias("value"))
                 .join(loads, "_load_id"))
    in_time = Window.partitionBy(*pair).orderBy("valid_from", F.desc("_load_id"))
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    deciding = (delivered.withColumn("_highest", F.max("_load_id").over(before))
                .filter("_highest is null or _load_id > _highest"))
    changed = (deciding.withColumn("_first", F.row_number().over(in_time) == 1).withColumn("_known", F.lag("value").over(in_time))
               .filter(F.col("_first") | ~F.col("value").eqNullSafe(F.col("_known"))))
    return changed.select(*pair, F.row_number().over(in_time).alias("version"), "value", "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"))


def known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The rows of a vintage history that held at one moment: one for each observation delivered by then."""
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def _month_number(day) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_end_panel(history: DataFrame, first_month: str, last_month: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series' latest non-NULL value at every month end from ``first_month`` to ``last_month``
    (``yyyy-MM``), as known when that day ended, with its age and the value known today.

    A span of a vintage history holds for a range of month ends.  Only the latest date of each
    series and range can win, so spans are reduced to those before they are laid out by month:
    what is laid out depends on the number of months, not on that of observations.
    """
    first, last = (_month_number(F.to_date(F.lit(f"{month}-01"))) for month in (first_month, last_month))
    newest = Window.partitionBy(*keys, "data_date").orderBy("version").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = (history.withColumn("current_value", F.last("value").over(newest)).filter("value is not null")
             .withColumn("_from", F.greatest(_month_number("data_date"), _month_number("valid_from"), first))
             # A load of the first instant of a month comes after the month end before it.
             .withColumn("_to", F.least(F.coalesce(_month_number("valid_to") - 1, last), last))
             .filter("_from <= _to"))
    latest = [F.max_by(c, "data_date").alias(c) for c in ("value", "current_value")] + [F.max("data_date").alias("data_date")]
    ranges = spans.groupBy(*keys, "_from", "_to").agg(*latest)
    months = ranges.withColumn("_month", F.explode(F.sequence("_from", "_to"))).groupBy(*keys, "_month").agg(*latest)
    month_end = F.last_day(F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)))
    return (months.withColumn("month_end", month_end)
            .select("month_end", *keys, "data_date", "value", F.date_diff("month_end", "data_date").alias("age_days"), "current_value"))
