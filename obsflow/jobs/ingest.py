"""Scheduled ingestion jobs: fetch planning, the nightly run, catch-up of missed days
and manifest-driven loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.jobs.exports import publish_views
from obsflow.jobs.merges import PENDING_SQL, buckets_for_repeated_merges, merge_sql, prepare_workspace
from obsflow.plans import ingest as I
from obsflow.plans import loads as L
from obsflow.plans import merge as PM
from obsflow.plans.layers import Layers, read_harmonized_stored, read_load_history, read_raw, seed_raw
from obsflow.session import apply_job_conf, new_workspace
from obsflow.sources import payloads as P
from obsflow.sources import staged as S
from obsflow.sources import tables

DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_RUN_AT = dt.datetime(2027, 1, 1, 23, 30, 0)
RUN_TIME = dt.time(23, 30, tzinfo=dt.timezone.utc)
RUN_SCHEMA = ("run_date DATE, files_loaded BIGINT, rows_loaded BIGINT, keys_merged BIGINT, "
              "harmonized_rows BIGINT")


def fetch_window_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fetch window of each active catalog series for the run day."""
    apply_job_conf(spark)
    return I.fetch_windows(tables.series_catalog(spark, folder), tables.harmonized(spark, folder), as_of)


def nightly_ingest_run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                       run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """One scheduled run for all catalog series, answered from the logged answers, over
    a copy of harmonized: plan, fetch, stage, load (files not loaded before), merge and
    refresh analytics.  Returns one row per step with its count."""
    layers = prepare_workspace(spark, folder, "nightly")
    return I.nightly_run(spark, layers, tables.series_catalog(spark, folder),
                         I.logged_transport(tables.api_responses(spark, folder)),
                         tables.staged_files(spark, folder), tables.raw(spark, folder),
                         tables.load_history(spark, folder), as_of, run_at)


def catch_up_backfill(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                      run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Fetch, load and merge each weekday missed since every active series' last stored
    date.  Returns one row per missed weekday: whether an answer held it and the value
    harmonized holds for it afterwards."""
    layers = prepare_workspace(spark, folder, "catch-up")
    harmonized = read_harmonized_stored(spark, layers)
    missed = I.missed_weekdays(harmonized, tables.series_catalog(spark, folder), as_of)
    missed.write.parquet(f"{layers.work}/missed")
    missed = spark.read.parquet(f"{layers.work}/missed")
    requests = I.with_request_ids(missed.select("series_id", F.col("missed_date").alias("observation_start"),
                                                F.col("missed_date").alias("observation_end")))
    answers = I.answers_in_window(I.logged_transport(tables.api_responses(spark, folder), trimmed=True)(requests))
    answers.write.parquet(f"{layers.work}/answers")
    answers = spark.read.parquet(f"{layers.work}/answers")
    stage_dir = f"{layers.stage}/obs/catch_up"
    status = P.stage_payloads(answers, stage_dir)
    if status.filter("status = 1").limit(1).count():
        L.load_staged(spark, layers, I.fetched_listing(spark, stage_dir), run_at, forced=False,
                      known_history=tables.load_history(spark, folder), stage_dir=stage_dir)
    raw = tables.raw(spark, folder).unionByName(read_raw(spark, layers))
    history = tables.load_history(spark, folder).unionByName(read_load_history(spark, layers))
    PM.merge_pending(spark, layers, raw, history, run_at + dt.timedelta(minutes=1), conflicts="greatest")
    new_rows = read_raw(spark, layers).groupBy("series_id", "data_date").agg(F.lit(True).alias("fetched"))
    after = (read_harmonized_stored(spark, layers).filter(F.col("data_date").isNotNull())
             .groupBy("series_id", "data_date").agg(F.max("value").alias("value")))
    return (missed.withColumnRenamed("missed_date", "data_date")
            .join(new_rows, ["series_id", "data_date"], "left")
            .join(after, ["series_id", "data_date"], "left")
            .select("series_id", F.col("data_date").alias("missed_date"),
                    F.coalesce("fetched", F.lit(False)).alias("fetched"), "value"))


def run_standing_environment(spark: SparkSession, layers: Layers, staged: DataFrame, first_run: dt.date,
                             last_run: dt.date, tried_after: int | None = None) -> DataFrame:
    """Load and merge for each weekday of ``[first_run, last_run]`` in turn, at 23:30, on an
    existing environment; one row per run with its counts."""
    days = [first_run + dt.timedelta(days=k) for k in range((last_run - first_run).days + 1)]
    runs = [(day, I.load_and_merge(spark, layers, staged, dt.datetime.combine(day, RUN_TIME), tried_after))
            for day in days if day.weekday() < 5]
    return spark.createDataFrame([(day, *counts.values()) for day, counts in runs], RUN_SCHEMA)


def consecutive_nightly_runs(spark: SparkSession, folder: str, first_run: dt.date = dt.date(2026, 12, 23),
                             last_run: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Set up one environment from the folder's tables and run the nightly load and merge on it
    for several days, each run building on the one before."""
    layers = prepare_workspace(spark, folder, "standing", series_buckets=buckets_for_repeated_merges(spark, folder))
    history = tables.load_history(spark, folder)
    seed_raw(spark, layers, tables.raw(spark, folder), history)
    return run_standing_environment(spark, layers, tables.staged_files(spark, folder), first_run, last_run,
                                    tried_after=L.next_load_id(history) - 1)


def live_standing_run(spark: SparkSession, folder: str, run_day: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Set up one environment from the folder's tables, run one day on it as a live source would answer,
    failures included, and publish its views.  Returns one row per active series."""
    layers = prepare_workspace(spark, folder, "live")
    seed_raw(spark, layers, tables.raw(spark, folder), tables.load_history(spark, folder))
    report = I.live_run(spark, layers, tables.series_catalog(spark, folder), I.replayed_transport(tables.run_day_responses(spark, folder)),
                        run_day, dt.datetime.combine(run_day, RUN_TIME))
    publish_views(spark, layers.analytics, layers.env)
    return report


MANIFEST_SCHEMA = "tables ARRAY<STRING>, format STRING, header BOOLEAN"


def manifest_table_load(spark: SparkSession, folder: str, loaded_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Load each table named in a stage manifest (``manifest.json``) from the CSV data
    files under the manifest's folder, skipping files already loaded unchanged, and
    report one status per table.  Only observation tables (``raw_observations``) have
    a known layout; other names are reported as unsupported."""
    apply_job_conf(spark)
    staged, history = tables.staged_files(spark, folder), tables.load_history(spark, folder)
    layers = Layers(new_workspace(spark, "manifest"))
    manifests = (staged.filter(F.col("file_path").endswith("/manifest.json"))
                 .select(F.regexp_extract("file_path", r"^(.*/)manifest[.]json$", 1).alias("dir"),
                         F.col("file_path").alias("manifest_path"),
                         F.from_json("content", MANIFEST_SCHEMA).alias("m")))
    entries = manifests.select("dir", "manifest_path", F.explode("m.tables").alias("table_name"),
                               F.col("m.format").alias("format"))
    # Each data file meets the manifests of its ancestor folders by an equi-join on the
    # folder path; a path has only a handful of ancestors.
    parts = F.split("file_path", "/")
    files = (S.data_files(staged)
             .select("file_path", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("_depth"))
             .select("file_path", F.concat(F.array_join(F.slice(parts, 1, F.col("_depth")), "/"), F.lit("/"))
                     .alias("dir")))
    matched = files.join(entries, "dir", "inner")
    matched.write.parquet(f"{layers.work}/manifest_files")
    matched = spark.read.parquet(f"{layers.work}/manifest_files")
    supported = matched.filter((F.col("table_name") == "raw_observations") & (F.lower("format") == "csv"))
    todo_paths = supported.select("file_path").distinct()
    plan = L.files_to_load(staged.join(todo_paths, "file_path", "left_semi"), history)
    todo = staged.join(plan.filter("to_load").select("file_path"), "file_path", "left_semi")
    if todo.limit(1).count():
        L.load_staged(spark, layers, todo, loaded_at, forced=False, known_history=history)
    loads = read_load_history(spark, layers).select("file_path", "rows_loaded", "errors_seen")
    per_table = (matched.join(loads, "file_path", "left")
                 .groupBy("manifest_path", "table_name", "format")
                 .agg(F.count_distinct("file_path").alias("files"),
                      F.count("rows_loaded").alias("files_loaded"),
                      F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
                      F.coalesce(F.sum("errors_seen"), F.lit(0)).cast("long").alias("errors_seen")))
    ok_table = (F.col("table_name") == "raw_observations") & (F.lower("format") == "csv")
    status = (F.when(~ok_table, F.lit("UNSUPPORTED"))
              .when(F.col("files_loaded") == 0, F.lit("UP_TO_DATE"))
              .when(F.col("errors_seen") == 0, F.lit("LOADED"))
              .when(F.col("rows_loaded") > 0, F.lit("PARTIALLY_LOADED"))
              .otherwise(F.lit("LOAD_FAILED")))
    all_entries = entries.join(per_table, ["manifest_path", "table_name", "format"], "left")
    return all_entries.select("table_name", "manifest_path",
                              F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                              F.coalesce("files_loaded", F.lit(0)).cast("long").alias("files_loaded"),
                              F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
                              F.coalesce("errors_seen", F.lit(0)).cast("long").alias("errors_seen"),
                              F.when(F.col("files").isNull(), F.lit("NO_FILES")).otherwise(status).alias("status"))


FETCH_WINDOW_SQL = """
WITH s AS (SELECT DISTINCT series_id FROM harmonized_observations)
SELECT c.series_id,
       CASE WHEN s.series_id IS NULL THEN c.backfill_start ELSE DATE '2027-01-01' END AS observation_start,
       DATE '2027-01-01' AS observation_end
FROM series_catalog c LEFT JOIN s ON s.series_id = c.series_id WHERE c.active
"""

LIVE_RUN_SQL = "WITH w AS (" + FETCH_WINDOW_SQL + """),
a AS (SELECT DISTINCT ON (request_id) r.*, CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.observations') AS JSON[]) AS obs
      FROM run_day_responses r JOIN w USING (series_id, observation_start, observation_end)),
n AS (SELECT *, coalesce(len(obs) > 0, false) AS good, row_number() OVER (PARTITION BY series_id ORDER BY requested_at, request_id) AS attempt FROM a),
f AS (SELECT series_id, min(attempt) FILTER (good) AS used, coalesce(used, count(*)) AS attempts FROM n GROUP BY 1),
e AS (SELECT series_id, observation_start, observation_end, unnest(obs) AS o FROM n JOIN f USING (series_id) WHERE attempt = used),
t AS (SELECT series_id, try_cast(o ->> 'date' AS DATE) AS data_date, trim(o ->> 'value') AS v,
             CASE WHEN regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN round(try_cast(v AS DECIMAL(30, 10)), 2) END AS number
      FROM e WHERE regexp_full_match(o ->> 'date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND data_date BETWEEN observation_start AND observation_end),
fetched AS (SELECT series_id, data_date, CAST(number AS DECIMAL(5, 2)) AS value FROM t WHERE v = '.' OR abs(number) <= 999.99),
h AS (""" + merge_sql("SELECT series_id, data_date, value, _load_id, loaded_at FROM (" + PENDING_SQL + """) UNION ALL
      SELECT *, 9223372036854775807, NULL FROM fetched""") + """),
l AS (SELECT series_id, count(*) AS harmonized_rows, max(data_date) AS latest_date FROM h GROUP BY 1)
SELECT w.series_id, coalesce(attempts, 0) AS attempts, (used IS NOT NULL)::INT AS status,
       (SELECT count(*) FROM fetched WHERE fetched.series_id = w.series_id) AS rows_loaded, coalesce(harmonized_rows, 0) AS harmonized_rows, latest_date,
       (SELECT max(value) FROM h WHERE h.series_id = w.series_id AND h.data_date = latest_date) AS latest_value
FROM w LEFT JOIN f USING (series_id) LEFT JOIN l USING (series_id)
"""
