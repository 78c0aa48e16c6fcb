"""Set up a new environment in one call: tables, a backfill of all its series, and views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import as_date_lit, as_timestamp_lit
from obsflow.jobs.exports import publish_views
from obsflow.jobs.merges import DEFAULT_NOW
from obsflow.jobs.streams import POLLED_DAYS_SQL
from obsflow.plans import ingest as I
from obsflow.plans import loads as L
from obsflow.plans import merge as PM
from obsflow.plans.layers import Layers, read_harmonized, read_load_history, register_catalog, seed_analytics, seed_harmonized
from obsflow.session import apply_job_conf, new_workspace
from obsflow.sources import payloads as P
from obsflow.sources import tables


def backfill(spark: SparkSession, layers: Layers, series: DataFrame, transport: I.Transport, as_of: dt.date, now: dt.datetime) -> None:
    """Fetch each of the ``series`` (``series_id, backfill_start``) up to ``as_of``, stage the answers,
    load them into raw and merge them: the latest answer that has a date gives its value, and in
    an answer that repeats it the last element."""
    windows = I.with_request_ids(series.select("series_id", F.col("backfill_start").alias("observation_start"), as_date_lit(as_of).alias("observation_end")).distinct())
    transport(windows).write.parquet(f"{layers.work}/backfill_answers")
    answers = I.answers_in_window(P.valid_elements(spark.read.parquet(f"{layers.work}/backfill_answers")))
    stage_dir = f"{layers.stage}/obs/backfill"
    if not P.stage_payloads(answers, stage_dir).filter("status = 1").limit(1).count():
        return
    rows = L.load_staged(spark, layers, I.fetched_listing(spark, stage_dir), now, forced=False, stage_dir=stage_dir).rows
    loads = read_load_history(spark, layers).select("load_id", "file_path")
    last = F.struct("load_id", "line_number")
    decided = (rows.join(loads, "file_path").groupBy("series_id", "data_date")
               .agg(F.max_by("value", last).alias("value"), F.max("load_id").alias("_load_id")).withColumn("_written_at", as_timestamp_lit(now)))
    PM.run_merge(spark, layers, decided, decided.limit(0), loads=loads)


def environment_bootstrap(spark: SparkSession, folder: str, env: str = "PROD", as_of: dt.date = dt.date(2027, 1, 1), now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Create the tables of a new environment, backfill its active series from the logged answers,
    publish its views, and return its harmonized table."""
    apply_job_conf(spark)
    layers = Layers(new_workspace(spark, "bootstrap"), env.lower())
    seed_harmonized(spark, layers, spark.createDataFrame([], tables.HARMONIZED_SCHEMA))
    seed_analytics(spark, layers)
    series = tables.series_catalog(spark, folder).filter(F.col("active") & (F.upper("env") == env.upper()))
    backfill(spark, layers, series, I.logged_transport(tables.api_responses(spark, folder)), as_of, now)
    PM.seed_weekly(spark, layers)
    register_catalog(spark, layers, replace=True)
    publish_views(spark, layers.analytics, env)
    return read_harmonized(spark, layers)


BOOTSTRAP_SQL = "SELECT *, TIMESTAMPTZ '2027-01-02 00:00:00+00' AS created_date FROM (" + (
    POLLED_DAYS_SQL.replace("UNION ALL SELECT * FROM run_day_responses", "").replace("DATE '2020-02-23'", "DATE '1900-01-01'")
    .replace("WHERE active AND", "WHERE active AND upper(env) = 'PROD' AND data_date >= backfill_start AND")) + ")"
