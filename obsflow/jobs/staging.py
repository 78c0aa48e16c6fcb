"""Extraction and loading jobs: logged API answers to staged files, staged files to
raw, and checks of the stage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import as_date_lit, is_weekday
from obsflow.plans import loads as L
from obsflow.plans.layers import Layers
from obsflow.session import apply_job_conf, new_workspace
from obsflow.sources import payloads as P
from obsflow.sources import staged as S
from obsflow.sources import tables

# Time stamped on loads made by these jobs.
DEFAULT_LOADED_AT = dt.datetime(2027, 1, 2, 0, 0, 0)


def payload_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One string row per observation element of every parsable logged answer."""
    apply_job_conf(spark)
    return P.flatten_observations(tables.api_responses(spark, folder))


def payload_extract_to_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one CSV file per logged answer with observations; status per request."""
    apply_job_conf(spark)
    layers = Layers(new_workspace(spark, "extract"))
    return P.stage_payloads(tables.api_responses(spark, folder), f"{layers.stage}/obs")


def observation_source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations of each logged request within its inclusive date range."""
    apply_job_conf(spark)
    return P.observation_scan(tables.api_responses(spark, folder))


def extract_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: requests, how many staged data, how many failed, last success."""
    apply_job_conf(spark)
    return P.extract_status_summary(tables.api_responses(spark, folder))


def load_stage(spark: SparkSession, folder: str, strict: bool = False) -> L.LoadResult:
    """Load every staged data file into raw; return the appended rows and the rejected lines."""
    apply_job_conf(spark)
    layers = Layers(new_workspace(spark, "strict-load" if strict else "tolerant-load"))
    return L.load_staged(spark, layers, tables.staged_files(spark, folder), DEFAULT_LOADED_AT,
                         strict=strict, known_history=tables.load_history(spark, folder))


def staged_csv_tolerant_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid lines of every staged data file to raw; bad lines are skipped
    and quarantined.  Returns the rows appended."""
    return load_stage(spark, folder).rows


def staged_csv_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every staged data file all or nothing: a bad line fails its file, not the others."""
    return load_stage(spark, folder, strict=True).rows


def staged_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The lines a load must reject, written to a quarantine folder and returned."""
    apply_job_conf(spark)
    layers = Layers(new_workspace(spark, "rejects"))
    rejects = S.rejected_lines(S.parsed_lines(tables.staged_files(spark, folder)))
    rejects.write.mode("overwrite").parquet(layers.quarantine)
    return spark.read.parquet(layers.quarantine)


def staged_csv_load_once(spark: SparkSession, folder: str) -> DataFrame:
    """Decide which staged files still need loading, then load only those."""
    apply_job_conf(spark)
    staged, history = tables.staged_files(spark, folder), tables.load_history(spark, folder)
    plan = L.files_to_load(staged, history)
    layers = Layers(new_workspace(spark, "load-once"))
    plan.write.parquet(f"{layers.work}/plan")
    plan = spark.read.parquet(f"{layers.work}/plan")
    todo = staged.join(plan.filter("to_load").select("file_path"), on="file_path", how="left_semi")
    L.load_staged(spark, layers, todo, DEFAULT_LOADED_AT, forced=False, known_history=history)
    return plan


def stage_pattern_scan(spark: SparkSession, folder: str, pattern: str = S.RUN_FILE_PATTERN) -> DataFrame:
    """Raw string fields of the lines of staged files whose path matches ``pattern``."""
    apply_job_conf(spark)
    return S.raw_fields(tables.staged_files(spark, folder), pattern)


def staged_csv_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ``date`` and ``value`` columns of every staged data file, picked by header name."""
    apply_job_conf(spark)
    return S.columns_by_header(tables.staged_files(spark, folder))


def staged_run_check(spark: SparkSession, folder: str, first_run=dt.date(2026, 11, 30),
                     last_run=dt.date(2027, 1, 1)) -> DataFrame:
    """Per expected run date (weekdays in ``[first_run, last_run]``): staged daily files,
    their data lines, header-only files, and whether the run left any file."""
    apply_job_conf(spark)
    summary = (S.run_file_summary(tables.staged_files(spark, folder))
               .groupBy("run_date").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("data_lines").alias("data_lines"),
                                        F.count(F.when(F.col("data_lines") == 0, 1)).alias("header_only_files")))
    runs = (spark.range(1).select(F.explode(F.sequence(as_date_lit(first_run), as_date_lit(last_run)))
                                  .alias("run_date"))
            .filter(is_weekday("run_date")))
    j = runs.join(summary, on="run_date", how="left")
    files = F.coalesce("files", F.lit(0)).cast("long")
    return j.select("run_date", files.alias("files"),
                    F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
                    F.coalesce("header_only_files", F.lit(0)).cast("long").alias("header_only_files"),
                    (files > 0).alias("present"))


# Reference SQL (DuckDB dialect) for the payload jobs.

_PAYLOAD_ELEMENTS = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM api_responses),
j AS (SELECT request_id, series_id, observation_start, observation_end,
             json_extract(body, '$.observations[*]') AS arr
      FROM d WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.observations') = 'ARRAY'),
e AS (SELECT request_id, series_id, observation_start, observation_end,
             unnest(generate_series(0, len(arr) - 1)) AS position, unnest(arr) AS elem FROM j)
"""

PAYLOAD_FLATTEN_SQL = _PAYLOAD_ELEMENTS + """
SELECT request_id, series_id, position::INT AS position,
       json_extract_string(elem, '$.date') AS obs_date, json_extract_string(elem, '$.value') AS obs_value
FROM e
"""

EXTRACT_STATUS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM api_responses),
n AS (SELECT request_id, series_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.observations') = 'ARRAY'
                  THEN json_array_length(body, '$.observations') ELSE 0 END AS n
      FROM d)
SELECT request_id, series_id, CASE WHEN n > 0 THEN 1 ELSE 0 END AS status, n AS staged_rows FROM n
"""

EXTRACT_STATUS_SUMMARY_SQL = """
WITH s AS (""" + EXTRACT_STATUS_SQL + """), d AS (SELECT DISTINCT ON (request_id) * FROM api_responses)
SELECT s.series_id, count(*) AS requests, count(*) FILTER (WHERE status = 1) AS succeeded,
       count(*) FILTER (WHERE status = 0) AS failed,
       max(d.requested_at) FILTER (WHERE status = 1) AS last_success_at
FROM s JOIN d USING (request_id) GROUP BY 1
"""

OBSERVATION_SCAN_SQL = _PAYLOAD_ELEMENTS + """,
t AS (SELECT request_id, position::INT AS position, series_id, observation_start, observation_end,
             json_extract_string(elem, '$.date') AS ds, trim(json_extract_string(elem, '$.value')) AS vs FROM e),
p AS (SELECT *, CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ds, '%Y-%m-%d')::DATE END AS data_date,
             CASE WHEN vs <> '.' AND regexp_full_match(vs, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN round(vs::DECIMAL(38,18), 2) END AS num
      FROM t)
SELECT request_id, position, series_id, data_date, num::DECIMAL(5,2) AS value FROM p
WHERE data_date IS NOT NULL AND data_date BETWEEN observation_start AND observation_end
  AND (vs = '.' OR abs(num) <= 999.99)
"""
