"""Data-quality checks returned as DataFrames of findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS
from obsflow.functions.dates import as_date_lit, count_weekdays, is_weekday
from obsflow.operators.ordered import spread, with_neighbours


def _distinct_dates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(F.col("data_date").isNotNull()).select(*keys, "data_date").distinct()


def date_gaps(df: DataFrame, max_days: int = 3, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Dates more than ``max_days`` after the series' previous distinct date:
    ``data_date, prev_date, gap_days``.  Friday to Monday (3 days) is not a gap.

    Repeated dates need no separate deduplication: in date order, the first row of a
    date has the previous distinct date as its predecessor, and later rows of the same
    date have a gap of 0.
    """
    rows = df.filter(F.col("data_date").isNotNull()).select(*keys, "data_date")
    nb = with_neighbours(rows, keys, [F.col("data_date").asc()], prev=["data_date"])
    gap = F.datediff("data_date", "prev_data_date")
    return (nb.filter(gap > max_days)
            .select(*keys, "data_date", F.col("prev_data_date").alias("prev_date"),
                    gap.cast("int").alias("gap_days")))


def weekday_completeness(df: DataFrame, start, as_of, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows held in ``[start, as_of)`` against the weekdays in that span.

    ``missing_weekdays`` counts span weekdays without any row; a duplicate can hide a
    gap in ``actual_rows`` but not there.
    """
    s, e = as_date_lit(start), as_date_lit(as_of)
    in_span = (F.col("data_date") >= s) & (F.col("data_date") < e)
    expected = count_weekdays(s, e)
    g = df.groupBy(*keys).agg(
        F.count(F.when(in_span, 1)).alias("actual_rows"),
        F.count_distinct(F.when(in_span & is_weekday("data_date"), F.col("data_date"))).alias("_present"))
    return g.select(*keys, "actual_rows", expected.alias("expected_weekdays"),
                    (expected - F.col("_present")).alias("missing_weekdays"),
                    (F.col("actual_rows") == expected).alias("complete"))


def missing_weekdays(df: DataFrame, start, as_of, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every weekday in ``[start, as_of)`` on which a series has no row at all.

    Only the gaps between consecutive present dates are expanded, so the work grows
    with the number of missing days, not with series times calendar.  Two boundary
    rows per series (the day before ``start`` and ``as_of``) close the outer gaps.
    """
    s, e = as_date_lit(start), as_date_lit(as_of)
    series = df.select(*keys).distinct()
    series = series.filter(s < e)
    present = (df.filter((F.col("data_date") >= s) & (F.col("data_date") < e))
               .select(*keys, "data_date"))
    bounds = (series.select(*keys, F.date_sub(s, 1).alias("data_date"))
              .unionByName(series.select(*keys, e.alias("data_date"))))
    dates = present.unionByName(bounds).distinct()
    nb = with_neighbours(dates, keys, [F.col("data_date").asc()],
                         prev=["data_date"])
    gaps = nb.filter(F.datediff("data_date", "prev_data_date") > 1)
    days = gaps.select(*keys, F.explode(F.sequence(F.date_add("prev_data_date", 1),
                                                   F.date_sub("data_date", 1))).alias("missing_date"))
    return days.filter(is_weekday("missing_date"))


def duplicate_dates(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Dates a series holds more than once (all NULL dates of a series form one group)."""
    return (df.groupBy(*keys, "data_date").agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def series_quality_report(df: DataFrame, max_gap_days: int = 3,
                          keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One line per series: rows, NULL values and dates, repeated dates, first and last
    date, long gaps and missing weekdays inside its span."""
    day = (df.groupBy(*keys, "data_date")
           .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_null")))
    dated = F.col("data_date").isNotNull()
    summary = day.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.sum("n_null").alias("null_values"),
        F.coalesce(F.sum(F.when(~dated, F.col("n"))), F.lit(0)).alias("null_dates"),
        F.count(F.when(dated & (F.col("n") > 1), 1)).alias("repeated_dates"),
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"),
        F.count(F.when(dated & is_weekday("data_date"), 1)).alias("_weekday_dates"))
    gaps = (date_gaps(day.filter(dated), max_gap_days, keys)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("long_gaps")))
    span_weekdays = count_weekdays(F.col("first_date"), F.date_add("last_date", 1))
    return (summary.join(gaps, on=list(keys), how="left")
            .select(*keys, F.col("rows").cast("long").alias("rows"),
                    F.col("null_values").cast("long").alias("null_values"),
                    F.col("null_dates").cast("long").alias("null_dates"),
                    "repeated_dates", "first_date", "last_date",
                    F.coalesce("long_gaps", F.lit(0)).cast("long").alias("long_gaps"),
                    F.coalesce(span_weekdays - F.col("_weekday_dates"), F.lit(0)).cast("long")
                    .alias("missing_weekdays")))


def load_history_reconcile(load_history: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows each load reports against the rows present in raw under its load id."""
    counts = raw.groupBy(F.col("_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("rows_in_raw"))
    hist = load_history.select("load_id", "status", "rows_loaded")
    j = hist.join(counts, on="load_id", how="full_outer")
    rows_in_raw = F.coalesce("rows_in_raw", F.lit(0)).cast("long")
    return j.select("load_id", "status", "rows_loaded", rows_in_raw.alias("rows_in_raw"),
                    F.coalesce(F.col("rows_loaded") == rows_in_raw, F.lit(False)).alias("matches"))


def raw_revision_summary(raw: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series and date: deliveries, loads, distinct values (NULL counts as one),
    whether it was revised, and the first and latest value.  When one load holds
    several values for a date, its greatest non-NULL value is taken.

    Raw is read once and shuffled once, by (series, date): every later step groups by a
    superset of those columns and runs inside that partitioning.  A (series, date) holds
    at most one row per delivery, so no task gets a hot series.
    """
    day = [*keys, "data_date"]
    counted = (spread(raw, *day).filter(F.col("data_date").isNotNull())
               .groupBy(*day, "value", "_load_id").agg(F.count(F.lit(1)).alias("_n")))
    # Each value counts as new in the first load that holds it.
    by_load = Window.partitionBy(*day, "value").orderBy("_load_id")
    per_load = (counted.withColumn("_new", (F.row_number().over(by_load) == 1).cast("long"))
                .groupBy(*day, "_load_id")
                .agg(F.sum("_n").alias("_n"), F.sum("_new").alias("_new"), F.max("value").alias("_top")))
    return per_load.groupBy(*day).agg(
        F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("loads"), F.sum("_new").alias("distinct_values"),
        (F.sum("_new") > 1).alias("revised"),
        F.min_by("_top", "_load_id").alias("first_value"), F.max_by("_top", "_load_id").alias("latest_value"))


def stale_file_reloads(load_history: DataFrame, raw: DataFrame) -> DataFrame:
    """Loads that appended a file unchanged (same path, size and modification time)
    that an earlier successful or partial load had already appended."""
    ok = load_history.filter(F.col("status") != "LOAD_FAILED")
    ident = ["file_path", "file_size", "file_modified_at"]
    first = ok.groupBy(*ident).agg(F.min("load_id").alias("first_load_id"))
    repeats = (ok.join(first, on=ident, how="inner")
               .filter(F.col("load_id") > F.col("first_load_id")))
    counts = raw.groupBy(F.col("_load_id").alias("load_id")).agg(F.count(F.lit(1)).alias("rows_in_raw"))
    return (repeats.join(counts, on="load_id", how="left")
            .select("load_id", "file_path", "first_load_id", "forced",
                    F.coalesce("rows_in_raw", F.lit(0)).cast("long").alias("rows_in_raw")))
