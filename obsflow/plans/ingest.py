"""The nightly run: choose fetch windows, fetch and stage payloads, load staged files
into raw, merge pending changes into harmonized and refresh analytics.

Fetching goes through a *transport*: a function from a DataFrame of requests
``(request_id, series_id, observation_start, observation_end)`` to a DataFrame of
answers shaped like the logged API answers.  :func:`logged_transport` answers from a
table of logged answers; :mod:`obsflow.sources.http` fetches live on the executors.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow import fs
from obsflow.functions.dates import as_date_lit, date_range, is_weekday
from obsflow.operators import merge as M
from obsflow.plans import loads as L
from obsflow.plans import merge as PM
from obsflow.plans.layers import Layers, read_harmonized_stored, read_load_history, read_raw
from obsflow.sources import payloads as P

Transport = Callable[[DataFrame], DataFrame]
TIME_DIGITS = 20


def fetch_windows(catalog: DataFrame, harmonized: DataFrame, as_of, catch_up: bool = False) -> DataFrame:
    """Fetch window of each active series: from its configured backfill start when it
    has no stored row at all, otherwise the run day only.  With ``catch_up`` a series
    with rows starts the day after its last stored date instead (capped at the run day),
    so missed days are recovered."""
    day = as_date_lit(as_of)
    stored = harmonized.groupBy("series_id").agg(F.max("data_date").alias("_last"),
                                                 F.lit(True).alias("_has"))
    j = catalog.filter(F.col("active")).select("series_id", "backfill_start").join(stored, "series_id", "left")
    if catch_up:
        later = F.least(F.coalesce(F.date_add("_last", 1), day), day)
    else:
        later = day
    start = F.when(F.col("_has").isNull(), F.col("backfill_start")).otherwise(later)
    return j.select("series_id", start.alias("observation_start"), day.alias("observation_end"))


def with_request_ids(windows: DataFrame) -> DataFrame:
    """A request id per (series, window), made of all three parts so that none collide."""
    return windows.withColumn("request_id", F.concat_ws("_", "series_id", "observation_start", "observation_end"))


def logged_transport(logged: DataFrame, trimmed: bool = False) -> Transport:
    """Answer requests from logged answers: every logged answer of the same series whose range
    overlaps the request, for the dates that both ask for.  Ids rise with the answers' times.

    With ``trimmed`` a body holds the observations of those dates only.  An answer that covers
    years is then parsed once and never copied for each of many requests."""
    answers = P.distinct_responses(logged).select(
        F.col("request_id").cast("string").alias("_answer"), "series_id", F.col("observation_start").alias("_s"), F.col("observation_end").alias("_e"),
        "requested_at", "http_status", "body")

    def fetch(requests: DataFrame) -> DataFrame:
        found = answers.drop("body") if trimmed else answers
        j = requests.join(found, on="series_id", how="inner").filter(
            (F.col("_s") <= F.col("observation_end")) & (F.col("_e") >= F.col("observation_start")))
        # One staged file per request and logged answer.  The id starts with the answer's
        # time, which :func:`fetched_listing` reads back, and names both.
        time = F.lpad(F.unix_micros("requested_at").cast("string"), TIME_DIGITS, "0")
        rid = F.concat_ws("-", time, "request_id", F.lpad("_answer", TIME_DIGITS, "0"))
        asked = [rid.alias("request_id"), F.greatest("observation_start", "_s").alias("observation_start"), F.least("observation_end", "_e").alias("observation_end")]
        if not trimmed:
            return j.select(asked[0], "series_id", *asked[1:], "requested_at", "http_status", "body")
        windows = j.groupBy("_answer").agg(F.collect_list(F.struct(*asked)).alias("_windows"))
        parsed = answers.join(windows, "_answer").withColumn("_obs", P.observations_array("body"))
        parts = F.transform("_windows", lambda w: w.withField("body", F.to_json(F.struct(
            _dated_between(F.col("_obs"), w["observation_start"], w["observation_end"]).alias("observations")))))
        unread = F.when(F.col("_obs").isNull(), F.col("body")).alias("_unread")
        return (parsed.select("series_id", "requested_at", "http_status", unread, F.explode(parts).alias("_part"))
                .select("_part.request_id", "series_id", "_part.observation_start", "_part.observation_end", "requested_at", "http_status",
                        F.when(F.col("_unread").isNull(), F.col("_part.body")).otherwise(F.col("_unread")).alias("body")))
    return fetch


def _dated_between(observations: Column, start: Column, end: Column) -> Column:
    """The elements of an ``observations`` array that are dated in a window."""
    return F.filter(observations, lambda o: (o.getField("date") >= start.cast("string")) & (o.getField("date") <= end.cast("string")))


def replayed_transport(logged: DataFrame) -> Transport:
    """Answer each further ``attempt`` at a request with the next logged answer for exactly its series
    and window, in the order they were given; there is none after the last."""
    window = ["series_id", "observation_start", "observation_end"]
    in_turn = Window.partitionBy(*window).orderBy("requested_at", "request_id")
    answers = P.distinct_responses(logged).withColumn("attempt", F.row_number().over(in_turn)).drop("request_id")
    return lambda requests: requests.join(answers, [*window, "attempt"]).select("request_id", *window, "requested_at", "http_status", "body")


def fetch_until_answered(spark: SparkSession, requests: DataFrame, transport: Transport, path: str,
                         max_attempts: int | None = None, pause: float = 0.0) -> DataFrame:
    """Send the requests, and again those whose answer holds no observations, until all are answered,
    no answer comes any more or ``max_attempts`` are made, ``pause`` seconds apart.

    Returns all answers received, with their ``attempt`` and whether they hold observations
    (``answered``).  Each attempt's answers are saved below ``path`` before they are used; a
    run that stopped goes on after the last attempt it saved.
    """
    attempt, saved = 0, requests.limit(0)
    while max_attempts is None or attempt < max_attempts:
        waiting = requests.join(saved, "request_id", "left_anti")
        if waiting.isEmpty():
            break
        attempt += 1
        folder = f"{path}/attempt={attempt}"
        if not fs.exists(spark, f"{folder}/_SUCCESS"):
            if attempt > 1:
                time.sleep(pause)
            (transport(waiting.withColumn("attempt", F.lit(attempt))).withColumn("answered", P.has_observations("body"))
             .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder))
        if spark.read.parquet(folder).isEmpty():
            break
        saved = spark.read.parquet(path).filter("answered").select("request_id")
    return spark.read.parquet(path) if attempt else transport(requests.limit(0).withColumn("attempt", F.lit(0))).withColumns(
        {"answered": F.lit(False), "attempt": F.lit(0)})


def stage_listing(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """The stage as a listing table ``(file_path, modified_at, size_bytes, content)``,
    read with Spark's binary-file source.  With ``pattern`` only files whose path below
    ``path`` matches it (anchored) are kept; the filter on the path is applied before
    any content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(path))
    if pattern is not None:
        root = path.rstrip("/") + "/"
        rel = F.regexp_extract("path", "^(?:file:)?" + re.escape(root.removeprefix("file:")) + "(.*)$", 1)
        files = files.filter(rel.rlike(f"^(?:{pattern})$"))
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"),
                        F.col("length").alias("size_bytes"), F.col("content").cast("string").alias("content"))


def fetched_listing(spark: SparkSession, path: str) -> DataFrame:
    """The listing of staged answers, each file as old as its answer: files of one run are
    written in any order, and later answers must win.  Their content is left to the load, which reads large
    files in splits."""
    micros = F.regexp_extract("file_path", f"request_id=([0-9]{{{TIME_DIGITS}}})-", 1)
    return stage_listing(spark, path).withColumn("content", F.lit(None).cast("string")).withColumn(
        "modified_at", F.when(micros != "", F.timestamp_micros(micros.try_cast("long"))).otherwise(F.col("modified_at")))


def answers_in_window(answers: DataFrame) -> DataFrame:
    """Keep only the elements of each answer that fall in the requested window, so a
    staged file holds what the request asked for."""
    obs = P.observations_array("body")
    kept = _dated_between(obs, F.col("observation_start"), F.col("observation_end"))
    return answers.withColumn("body", F.when(obs.isNotNull(), F.to_json(F.struct(kept.alias("observations")))))


def nightly_run(spark: SparkSession, layers: Layers, catalog: DataFrame, transport: Transport,
                staged_before: DataFrame | None, raw_before: DataFrame, history_before: DataFrame,
                as_of, run_at: dt.datetime, catch_up: bool = False) -> DataFrame:
    """One run over all catalog series; returns one row per step with its count."""
    harmonized = read_harmonized_stored(spark, layers)
    windows = with_request_ids(fetch_windows(catalog, harmonized, as_of, catch_up))
    windows.write.mode("overwrite").parquet(f"{layers.work}/windows")
    windows = spark.read.parquet(f"{layers.work}/windows")

    # Each request is sent once: what is staged and what is reported come from the same answers.
    transport(windows).write.mode("overwrite").parquet(f"{layers.work}/answers")
    answers = answers_in_window(spark.read.parquet(f"{layers.work}/answers"))
    stage_dir = f"{layers.stage}/obs/run_date={dt.date.fromisoformat(str(as_of)[:10]).isoformat()}"
    status = P.stage_payloads(answers, stage_dir)
    status.write.mode("overwrite").parquet(f"{layers.work}/extract_status")
    status = spark.read.parquet(f"{layers.work}/extract_status")

    staged_now = status.filter("status = 1").limit(1).count() > 0
    listing = fetched_listing(spark, stage_dir) if staged_now else None
    if staged_before is not None:
        listing = staged_before if listing is None else staged_before.unionByName(listing)
    history = history_before.unionByName(read_load_history(spark, layers))
    loaded = 0
    if listing is not None:
        plan = L.files_to_load(listing, history)
        todo = listing.join(plan.filter("to_load").select("file_path"), "file_path", "left_semi")
        loaded = L.load_staged(spark, layers, todo, run_at, forced=False, known_history=history_before, stage_dir=stage_dir if staged_now else None).rows.count()

    raw = raw_before.unionByName(read_raw(spark, layers))
    history = history_before.unionByName(read_load_history(spark, layers))
    # An unattended run does not stop on a load holding two values for one key: the
    # greatest value is merged and the keys are counted for follow-up.
    conflicts = M.conflicting_keys(M.changes_of(raw, PM.pending_loads(spark, layers, history))).count()
    years = PM.merge_pending(spark, layers, raw, history, run_at + dt.timedelta(minutes=1), conflicts="greatest")
    steps = [
        ("series_planned", windows.count()),
        ("answers_fetched", status.count()),
        ("answers_staged", status.filter("status = 1").count()),
        ("rows_loaded", loaded),
        ("conflicting_keys", conflicts),
        ("years_rewritten", len(years)),
        ("harmonized_rows", read_harmonized_stored(spark, layers).count()),
    ]
    return spark.createDataFrame(steps, "step STRING, row_count BIGINT")


def load_and_merge(spark: SparkSession, layers: Layers, staged: DataFrame, run_at: dt.datetime,
                   tried_after: int | None = None) -> dict[str, int]:
    """One run on a standing environment: load the files staged by ``run_at`` that its load
    history lacks, then merge every raw row not merged yet.  A run that finds neither writes
    nothing.  Of several values for one key in a load the greatest is merged."""
    PM.recover(spark, layers)
    present = staged.filter(F.col("modified_at") <= F.lit(run_at))
    plan = L.files_to_load(present, read_load_history(spark, layers), tried_after).filter("to_load")
    todo = present.join(plan.select("file_path"), "file_path", "left_semi")
    files = todo.count()
    rows = L.load_staged(spark, layers, todo, run_at, forced=False).rows.count() if files else 0
    history = read_load_history(spark, layers)
    loads = PM.pending_loads(spark, layers, history)
    raw = read_raw(spark, layers, loads)
    waiting = M.changes_of(raw, loads).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("series_id", "data_date").alias("keys")).first()
    if waiting["rows"]:
        PM.merge_pending(spark, layers, raw, history, run_at, conflicts="greatest")
    return {"files_loaded": files, "rows_loaded": rows, "keys_merged": waiting["keys"],
            "harmonized_rows": read_harmonized_stored(spark, layers).count()}


def live_run(spark: SparkSession, layers: Layers, catalog: DataFrame, transport: Transport, run_day: dt.date, run_at: dt.datetime,
             max_attempts: int | None = None, pause: float = 0.0) -> DataFrame:
    """Fetch every active series' window for ``run_day`` into a standing environment, asking again
    after failures, stage and load the answers, and merge all that is pending.

    One row per active series: ``attempts`` (answers received), ``status`` (1 if one held
    observations), ``rows_loaded``, and its ``harmonized_rows``, ``latest_date`` and greatest
    ``latest_value`` on it afterwards.  A run that stopped can be started again for its day: it
    keeps its windows and the answers it has, and loads no answer twice.
    """
    PM.recover(spark, layers)
    PM.pending_loads(spark, layers, read_load_history(spark, layers))  # settles what was merged before this run loads
    work = f"{layers.work}/live/{run_day.isoformat()}"
    if not fs.exists(spark, f"{work}/windows/_SUCCESS"):
        windows = with_request_ids(fetch_windows(catalog, read_harmonized_stored(spark, layers), run_day))
        windows.write.mode("overwrite").parquet(f"{work}/windows")
    windows = spark.read.parquet(f"{work}/windows")
    answers = fetch_until_answered(spark, windows, transport, f"{work}/answers", max_attempts, pause)

    # Staged files get new names when written again, so each answer is staged once.  A series has one used
    # answer at most, so their order does not matter and a file can hold many.
    staged_attempts = max([int(name) for name in fs.list_names(spark, f"{work}/staged")], default=0)
    used = answers.filter("answered")
    stage_dir = f"{layers.stage}/obs/run_date={run_day.isoformat()}"
    last_attempt = used.agg(F.max("attempt")).first()[0] or 0
    if last_attempt > staged_attempts:
        P.stage_together(answers_in_window(P.valid_elements(used.filter(F.col("attempt") > staged_attempts))), f"{stage_dir}/after_attempt={staged_attempts}")
        fs.write_text(spark, f"{work}/staged/{last_attempt}", "")
    loaded = spark.createDataFrame([], "series_id STRING, rows_loaded BIGINT")
    if last_attempt:
        listing = fetched_listing(spark, stage_dir)
        plan = L.files_to_load(listing, read_load_history(spark, layers)).filter("to_load")
        todo = listing.join(plan.select("file_path"), "file_path", "left_semi")
        if not todo.isEmpty():
            L.load_staged(spark, layers, todo, run_at, forced=False, stage_dir=stage_dir)
        loads = read_load_history(spark, layers).join(listing.select("file_path"), "file_path", "left_semi").select("load_id", "loaded_at")
        loaded = M.changes_of(read_raw(spark, layers, loads), loads).groupBy("series_id").agg(F.count(F.lit(1)).alias("rows_loaded"))

    history = read_load_history(spark, layers)
    PM.merge_pending(spark, layers, read_raw(spark, layers, PM.pending_loads(spark, layers, history)), history, run_at, conflicts="greatest")
    # Values lie within +-999.99, so this number orders rows by date and then by value, NULL first.
    by_date_and_value = F.unix_date("data_date") * F.lit(10_000.0) + F.coalesce(F.col("value").cast("double"), F.lit(-1_000.0))
    held = read_harmonized_stored(spark, layers).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("harmonized_rows"), F.max("data_date").alias("latest_date"), F.max_by("value", by_date_and_value).alias("latest_value"))
    received = answers.groupBy("series_id").agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("answered").cast("int")).alias("status"))
    report = windows.select("series_id")
    for part in (received, loaded, held):
        report = report.join(part, "series_id", "left")
    return (report.fillna(0, ["attempts", "status", "rows_loaded", "harmonized_rows"])
            .select("series_id", "attempts", "status", "rows_loaded", "harmonized_rows", "latest_date", "latest_value"))


def missed_weekdays(harmonized: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Per active series with stored rows, each weekday after its last stored date up
    to the run day: one row per day to fetch."""
    day = as_date_lit(as_of)
    last = (harmonized.filter(F.col("data_date").isNotNull()).groupBy("series_id")
            .agg(F.max("data_date").alias("_last")))
    active = catalog.filter(F.col("active")).select("series_id")
    days = (active.join(last, "series_id", "inner")
            .select("series_id", F.explode(date_range(F.date_add("_last", 1), day)).alias("missed_date"))
            .filter(is_weekday("missed_date")))
    return days
