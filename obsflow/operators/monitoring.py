"""Checks of the ingestion itself: are deliveries on time, did the runs work, and do the
stored layers agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS
from obsflow.functions.dates import as_date_lit, count_weekdays, is_weekday
from obsflow.operators import merge as M
from obsflow.sources import payloads as P


def delivery_timeliness(raw: DataFrame, load_history: DataFrame, as_of, max_delay: int = 1,
                        keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series, how many weekdays its dates took to reach raw, and how far it lags.

    A date is delivered by the earliest load that holds it.  Dates before the series' first
    delivery are history loaded at once and are not judged.
    """
    loads = load_history.select(F.col("load_id").alias("_load_id"), "loaded_at")
    per_date = (raw.filter(F.col("data_date").isNotNull()).join(loads, "_load_id")
                .groupBy(*keys, "data_date").agg(F.to_date(F.min("loaded_at")).alias("delivery")))
    judged = per_date.withColumn("first_delivery", F.min("delivery").over(Window.partitionBy(*keys)))
    delay = F.when(F.col("data_date") >= F.col("first_delivery"),
                   count_weekdays(F.date_add("data_date", 1), F.date_add("delivery", 1)))
    return (judged.withColumn("delay", delay).groupBy(*keys)
            .agg(F.min("first_delivery").alias("first_delivery"), F.count("delay").alias("dates"),
                 F.count_if(F.col("delay") > max_delay).alias("late_dates"),
                 F.max("delay").cast("int").alias("longest_delay"), F.max("data_date").alias("last_date"))
            .withColumn("weekdays_behind", count_weekdays(F.date_add("last_date", 1), as_date_lit(as_of))))


RUN_COUNTS = ("requests", "failed_requests", "loads", "failed_loads", "partial_loads", "rows_loaded", "errors_seen")


def run_health(answer_logs: Sequence[DataFrame], load_history: DataFrame) -> DataFrame:
    """Per run day, the fetches and loads that ran and failed.

    Weekdays without any activity, on which a run was skipped, have 0 in every count.  An
    answer logged twice in one log counts once.
    """
    def counts(**given):
        return [given.get(name, F.lit(0)).cast("long").alias(name) for name in RUN_COUNTS]

    activity = load_history.select(
        F.to_date("loaded_at").alias("run_date"),
        *counts(loads=F.lit(1), failed_loads=(F.col("status") == "LOAD_FAILED").cast("int"),
                partial_loads=(F.col("status") == "PARTIALLY_LOADED").cast("int"),
                rows_loaded=F.col("rows_loaded"), errors_seen=F.col("errors_seen")))
    for log in answer_logs:
        # Bodies are judged before copies are removed, so they are never shuffled.
        judged = log.select("request_id", F.to_date("requested_at").alias("run_date"),
                            (~P.has_observations("body")).cast("int").alias("failed"))
        activity = activity.unionByName(P.distinct_responses(judged).select(
            "run_date", *counts(requests=F.lit(1), failed_requests=F.col("failed"))))
    per_day = activity.groupBy("run_date").agg(*[F.sum(name).alias(name) for name in RUN_COUNTS])
    span = per_day.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    weekdays = (span.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("run_date"))
                .filter(is_weekday("run_date")).select("run_date", *counts()))
    return (per_day.unionByName(weekdays).groupBy("run_date")
            .agg(*[F.sum(name).alias(name) for name in RUN_COUNTS]))


def layer_reconciliation(raw: DataFrame, load_history: DataFrame, harmonized: DataFrame,
                         keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series and dates where harmonized differs from what the merged loads say.

    The highest merged load decides the expected value; of several values in it the greatest
    counts.  A pair is right only if harmonized holds it once with that value.
    """
    on = [*keys, "data_date"]
    merged = M.merged_loads(load_history, harmonized).select(F.col("load_id").alias("_load_id"))
    expected = (M.decide_changes(raw.join(merged, "_load_id", "left_semi"), keys, F.lit(None).cast("timestamp"), "greatest")
                .select(*on, F.col("value").alias("expected_value"), F.lit(True).alias("in_raw")))
    held = (harmonized.filter(F.col("data_date").isNotNull())
            .select(*on, "value", F.lit(True).alias("_held")))
    matches = F.col("_held") & F.col("in_raw") & F.col("value").eqNullSafe(F.col("expected_value"))
    return (expected.join(held, on, "full_outer").groupBy(*on)
            .agg(F.coalesce(F.first("in_raw"), F.lit(False)).alias("in_raw"),
                 F.first("expected_value").alias("expected_value"),
                 F.count("_held").alias("harmonized_rows"), F.count_if(matches).alias("matching_rows"))
            .filter(~(F.col("in_raw") & (F.col("harmonized_rows") == 1) & (F.col("matching_rows") == 1))))
