"""Logged API answers: parse, flatten, stage and summarise observation payloads.

A good body is a JSON object with an ``observations`` array of objects holding the
strings ``date`` and ``value`` (``.`` for missing).  Bodies that are NULL, plain text,
cut off, error objects or that lack the array yield no observations.  Parsing is
``from_json`` on the JVM, so large first-fetch bodies stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.parsing import parse_iso_date, parse_value

OBSERVATION_FIELDS = ("realtime_start", "realtime_end", "date", "value")
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("observations", T.ArrayType(T.StructType(
        [T.StructField(f, T.StringType()) for f in OBSERVATION_FIELDS]))),
])


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Logged answers with copies removed: rows equal in ``request_id`` are copies."""
    return responses.dropDuplicates(["request_id"])


def observations_array(body) -> Column:
    """The ``observations`` array of a body, NULL unless the body is a JSON object
    holding such an array."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, PAYLOAD_SCHEMA).getField("observations")


def has_observations(body) -> Column:
    """True when the body holds a non-empty ``observations`` array."""
    return F.coalesce(F.size(observations_array(body)) > 0, F.lit(False))


def flatten_observations(responses: DataFrame) -> DataFrame:
    """One string row per array element: ``request_id, series_id, position, obs_date,
    obs_value``; the realtime fields and other top-level members are dropped."""
    parsed = distinct_responses(responses).select(
        "request_id", "series_id", observations_array("body").alias("obs"))
    exploded = parsed.select("request_id", "series_id", F.posexplode("obs").alias("position", "o"))
    return exploded.select("request_id", "series_id", F.col("position").cast("int").alias("position"),
                           F.col("o.date").alias("obs_date"), F.col("o.value").alias("obs_value"))


def extract_status(responses: DataFrame) -> DataFrame:
    """Per request: status 1 when observations can be staged, else 0, and the number
    of elements staged."""
    d = distinct_responses(responses).select(
        "request_id", "series_id", F.size(observations_array("body")).alias("n"))
    ok = F.coalesce(F.col("n") > 0, F.lit(False))
    return d.select("request_id", "series_id", F.when(ok, 1).otherwise(0).alias("status"),
                    F.when(ok, F.col("n")).otherwise(0).cast("long").alias("staged_rows"))


def typed_observations(flat: DataFrame) -> DataFrame:
    """Typed rows from flattened elements; elements with an invalid date or value are
    dropped.  ``.`` gives a NULL value; numbers are rounded half up to two places."""
    value, ok = parse_value("obs_value", null_tokens=(".",))
    return (flat.select("*", parse_iso_date("obs_date").alias("data_date"),
                        value.alias("value"), ok.alias("_ok"))
            .filter(F.col("data_date").isNotNull() & F.col("_ok"))
            .drop("_ok"))


def valid_elements(answers: DataFrame) -> DataFrame:
    """The answers with only those elements that :func:`typed_observations` accepts, as received."""
    obs = observations_array("body")
    kept = F.filter(obs, lambda o: parse_iso_date(o.getField("date")).isNotNull() & parse_value(o.getField("value"), null_tokens=(".",))[1])
    return answers.withColumn("body", F.when(obs.isNotNull(), F.to_json(F.struct(kept.alias("observations")))))


def observation_scan(responses: DataFrame) -> DataFrame:
    """Observations of each request within its inclusive ``[observation_start,
    observation_end]`` range, as typed rows keyed by ``(request_id, position)``."""
    ranges = distinct_responses(responses).select(
        "request_id", "series_id", "observation_start", "observation_end",
        observations_array("body").alias("obs"))
    exploded = ranges.select("request_id", "series_id", "observation_start", "observation_end",
                             F.posexplode("obs").alias("position", "o"))
    flat = exploded.select("request_id", "series_id", "observation_start", "observation_end",
                           F.col("position").cast("int").alias("position"),
                           F.col("o.date").alias("obs_date"), F.col("o.value").alias("obs_value"))
    typed = typed_observations(flat)
    return (typed.filter(F.col("data_date").between(F.col("observation_start"), F.col("observation_end")))
            .select("request_id", "position", "series_id", "data_date", "value"))


def extract_status_summary(responses: DataFrame) -> DataFrame:
    """Per series: requests, how many staged data, how many failed, and the time of
    the last successful request."""
    d = distinct_responses(responses).select(
        "series_id", "requested_at", has_observations("body").alias("ok"))
    return d.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("ok"), 1)).alias("succeeded"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        F.max(F.when(F.col("ok"), F.col("requested_at"))).alias("last_success_at"))


# Staged files are small and slow to create, so they are dealt out by number, not by size.
FILES_PER_TASK = 50
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "", "nullValue": ""}


def stage_payloads(responses: DataFrame, stage_path: str) -> DataFrame:
    """Write one CSV file per request with observations under ``stage_path``
    (``request_id=<id>/part-*.csv``, header ``series_id,date,value``, values exactly as
    received) and return the status of every request.

    Rows are clustered by request and kept in array order, so each request's file is
    written by one task in element order; requests without observations stage nothing.
    """
    (_rows_to_stage(responses, responses.count() // FILES_PER_TASK + 1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("request_id")
     .options(**CSV_OPTIONS).csv(stage_path))
    return extract_status(responses)


def stage_together(responses: DataFrame, stage_path: str) -> None:
    """Replace the folder ``stage_path`` by CSV files like those of :func:`stage_payloads`, but each
    with the observations of many requests: their number follows the rows, not the requests."""
    _rows_to_stage(responses).drop("request_id").write.mode("overwrite").options(**CSV_OPTIONS).csv(stage_path)


def _rows_to_stage(responses: DataFrame, *tasks: int) -> DataFrame:
    """The observations as received, those of a request together and in array order."""
    return (flatten_observations(responses).repartition(*tasks, "request_id")
            .sortWithinPartitions("request_id", "position")
            .select("request_id", "series_id", F.col("obs_date").alias("date"), F.col("obs_value").alias("value")))
