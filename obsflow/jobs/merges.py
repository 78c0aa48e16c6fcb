"""Merge jobs: upserts of pending raw changes into harmonized, with the analytics and
weekly tables refreshed in the same run, crash recovery and the merge backlog.

Jobs that write work on a copy of the tables in a new folder under the session's
checkpoint root (``spark.checkpoint.dir``), so the table folder they read is never
modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import fs
from obsflow.functions.dates import as_timestamp_lit
from obsflow.jobs.analytics import DAY_OVER_DAY_SQL, MONTHLY_AVERAGE_SQL, WEEKLY_AVERAGE_SQL, YEARLY_AVERAGE_SQL
from obsflow.operators import merge as M
from obsflow.plans import derived
from obsflow.plans import merge as PM
from obsflow.plans.loads import PARTIAL
from obsflow.plans.layers import (
    Layers, open_layers, read_analytics, read_harmonized, read_harmonized_stored, seed_analytics, seed_harmonized,
)
from obsflow.session import apply_job_conf, new_workspace
from obsflow.sources import tables

# Default run time of a merge: just after the last nightly run of the tables.
DEFAULT_NOW = dt.datetime(2027, 1, 2, 0, 0, 0)
SECOND_NOW = DEFAULT_NOW + dt.timedelta(days=1)


# Series buckets of the year partitions written by these jobs (1: by year only).
SERIES_BUCKETS = 1
# Environments that are merged into again and again: stored rows for each bucket, and the most buckets of a year.
ROWS_PER_BUCKET, MOST_BUCKETS = 500_000, 256


def buckets_for_repeated_merges(spark: SparkSession, folder: str) -> int:
    """Series buckets for an environment that sees several merges.  Each revises few series of past
    years, so the more buckets a large table has, the less of those years a merge rewrites."""
    if not fs.exists(spark, tables.table_path(folder, "harmonized_observations")):
        return 1
    return min(tables.harmonized(spark, folder).count() // ROWS_PER_BUCKET + 1, MOST_BUCKETS)


def prepare_workspace(spark: SparkSession, folder: str, name: str, weekly: bool = False,
                      empty: bool = False, series_buckets: int | None = None) -> Layers:
    """A new environment whose harmonized table starts as the folder's harmonized table
    (or empty, also where the folder has none), with the analytics table written from it."""
    apply_job_conf(spark)
    layers = Layers(new_workspace(spark, name), series_buckets=series_buckets or SERIES_BUCKETS)
    if empty or not fs.exists(spark, tables.table_path(folder, "harmonized_observations")):
        source = spark.createDataFrame([], tables.HARMONIZED_SCHEMA)
    else:
        source = tables.harmonized(spark, folder)
    seed_harmonized(spark, layers, source)
    seed_analytics(spark, layers)
    if weekly:
        PM.seed_weekly(spark, layers)
    return layers


def raw_to_harmonized_merge(spark: SparkSession, folder: str, now=DEFAULT_NOW,
                            series_buckets: int | None = None) -> DataFrame:
    """Merge the raw rows loaded since the last merge into harmonized; return the whole
    harmonized table after the merge."""
    layers = prepare_workspace(spark, folder, "merge", series_buckets=series_buckets)
    PM.merge_pending(spark, layers, tables.raw(spark, folder), tables.load_history(spark, folder), now)
    return read_harmonized(spark, layers)


def analytics_table_refresh(spark: SparkSession, folder: str, now=DEFAULT_NOW,
                            series_buckets: int | None = None) -> DataFrame:
    """Merge, then return the analytics table refreshed in the same run."""
    layers = prepare_workspace(spark, folder, "analytics-refresh", series_buckets=series_buckets)
    PM.merge_pending(spark, layers, tables.raw(spark, folder), tables.load_history(spark, folder), now)
    return read_analytics(spark, layers).drop(*layers.partition_cols)


def weekly_table_refresh(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Merge, then return the stored weekly table with the changed weeks recomputed."""
    layers = prepare_workspace(spark, folder, "weekly-refresh", weekly=True)
    PM.merge_pending(spark, layers, tables.raw(spark, folder), tables.load_history(spark, folder), now,
                     weekly=True)
    return PM.read_weekly(spark, layers)


def full_backfill_merge(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Rebuild harmonized from the whole raw table into an empty target."""
    layers = prepare_workspace(spark, folder, "backfill", empty=True)
    raw = tables.raw(spark, folder)
    ts = as_timestamp_lit(now)
    decided = M.decide_changes(raw, written_at=ts)
    inserts = M.null_date_inserts(raw, written_at=ts)
    PM.run_merge(spark, layers, decided, inserts)
    return read_harmonized(spark, layers)


def merge_inserts_by_series(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """Upsert pending inserts series by series without deduplicating them.

    Returns the whole harmonized table afterwards, and the series that were left as they were
    because a date repeats or is NULL among their changes, each with such a date.
    """
    layers = prepare_workspace(spark, folder, "legacy-merge")
    loads = PM.pending_loads(spark, layers, tables.load_history(spark, folder))
    accepted, aborted = M.split_by_repeated_keys(M.changes_of(tables.raw(spark, folder), loads))
    aborted.write.parquet(f"{layers.work}/aborted_series")
    decided = accepted.withColumn("_written_at", as_timestamp_lit(now))
    PM.run_merge(spark, layers, decided, decided.limit(0))
    return read_harmonized(spark, layers), spark.read.parquet(f"{layers.work}/aborted_series")


def legacy_insert_merge(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Upsert pending inserts without deduplication, each series on its own: one whose changes
    repeat a date or have none stays as it was, and the others are merged."""
    return merge_inserts_by_series(spark, folder, now)[0]


def per_load_merge_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending loads one after another in load order, each at its load time.

    Applying loads in order is equivalent to one merge in which every key takes the
    value and load time of the highest load touching it, so it runs as one job; a load
    holding two values for one key still fails it.
    """
    layers = prepare_workspace(spark, folder, "replay")
    target = read_harmonized_stored(spark, layers)
    pending = M.pending_changes(tables.raw(spark, folder), tables.load_history(spark, folder), target)
    decided = M.decide_changes(pending, conflicts="any")
    inserts = M.null_date_inserts(pending, per_load=True)
    PM.run_merge(spark, layers, decided, inserts)
    return read_harmonized(spark, layers)


def interrupted_merge_recovery(spark: SparkSession, folder: str, now=DEFAULT_NOW,
                               crash_after_years: int = 1, series_buckets: int | None = None) -> DataFrame:
    """Run a merge that crashes part-way through its overwrite, then recover and run
    the merge again; the result equals one uninterrupted merge."""
    layers = prepare_workspace(spark, folder, "recovery", series_buckets=series_buckets)
    raw, history = tables.raw(spark, folder), tables.load_history(spark, folder)
    loads = PM.pending_loads(spark, layers, history)
    pending = M.changes_of(raw, loads)
    ts = as_timestamp_lit(now)
    staging, years = PM.stage_merge(spark, layers, M.decide_changes(pending, written_at=ts),
                                    M.null_date_inserts(pending, written_at=ts), loads=loads)
    PM.replace_partitions(layers, PM.staged_part(spark, layers, staging, years[:crash_after_years]))
    PM.recover(spark, layers)
    PM.merge_pending(spark, layers, raw, history, now)
    return read_harmonized(spark, layers)


def overlapping_merge_recovery(spark: SparkSession, folder: str, split_load: int | None = None, first_now=DEFAULT_NOW,
                               second_now=SECOND_NOW, crash_after_years: int = 1) -> DataFrame:
    """A merge of the pending loads up to ``split_load`` (by default the middle one) stops after
    it has overwritten some years; the next merge finishes it before it merges the other loads.
    The result equals both merges in turn."""
    layers = prepare_workspace(spark, folder, "overlapping-merges")
    raw, history = tables.raw(spark, folder), tables.load_history(spark, folder)
    loads = PM.pending_loads(spark, layers, history)
    pending = M.changes_of(raw, loads)
    if split_load is None:
        middle = F.expr("percentile_disc(0.5) within group (order by _load_id)").cast("long")
        split_load = pending.select("_load_id").distinct().agg(middle).first()[0]
    early, ts = pending.filter(F.col("_load_id") <= split_load), as_timestamp_lit(first_now)
    staging, years = PM.stage_merge(spark, layers, M.decide_changes(early, written_at=ts, conflicts="greatest"), M.null_date_inserts(early, written_at=ts),
                                    loads=loads.filter(F.col("load_id") <= split_load), conflicts="greatest")
    if years:
        PM.replace_partitions(layers, PM.staged_part(spark, layers, staging, years[:crash_after_years]))
    PM.merge_pending(spark, layers, raw, history, second_now, conflicts="greatest")
    return read_harmonized(spark, layers)


def bad_load_rollback(spark: SparkSession, folder: str, withdrawn: DataFrame | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Take back merged loads (``load_id``; by default those loaded only in part) and return the
    harmonized table, with the dates that they decided at their last good value."""
    layers = prepare_workspace(spark, folder, "rollback")
    history = tables.load_history(spark, folder)
    if withdrawn is None:
        withdrawn = history.filter(F.col("status") == PARTIAL)
    PM.withdraw_loads(spark, layers, tables.raw(spark, folder), history, withdrawn, now)
    return read_harmonized(spark, layers)


def restated_averages(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Keep the stored monthly and yearly averages current in a merge of the pending loads, and
    return every average that it added or changed."""
    layers = prepare_workspace(spark, folder, "averages")
    derived.seed_averages(spark, layers, read_harmonized_stored(spark, layers))
    PM.merge_pending(spark, layers, tables.raw(spark, folder), tables.load_history(spark, folder), now, batch_id="nightly", conflicts="greatest")
    return derived.read_restated(spark, layers, "nightly")


def day_over_day_table_refresh(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Merge the pending loads, then return the stored day-over-day table, in which only changed
    observations and the ones that follow them were computed again."""
    layers = prepare_workspace(spark, folder, "day-over-day")
    derived.seed_day_over_day(spark, layers, read_harmonized_stored(spark, layers))
    PM.merge_pending(spark, layers, tables.raw(spark, folder), tables.load_history(spark, folder), now, conflicts="greatest")
    return derived.read_day_over_day(spark, layers)


def update_table(spark: SparkSession, target_name: str, source_name: str, now=DEFAULT_NOW) -> DataFrame:
    """Merge the change table ``source_name`` into the harmonized table ``target_name``
    (both resolved in the catalog) and return one row with status 1 once the write has
    committed.  Any error, an unknown name included, raises and leaves the target as it
    was."""
    location = table_location(spark, target_name)
    changes = spark.table(source_name)
    root, env = location.rsplit("/", 2)[0], location.rsplit("/", 2)[1]
    layers = open_layers(spark, root, env)
    if layers.harmonized.rstrip("/") != location.rstrip("/"):
        raise ValueError(f"{target_name} is not a harmonized table of an obsflow environment")
    ts = as_timestamp_lit(now)
    PM.run_merge(spark, layers, M.decide_changes(changes, written_at=ts),
                 M.null_date_inserts(changes, written_at=ts))
    spark.sql(f"ALTER TABLE {target_name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {target_name}")
    return spark.createDataFrame([(1,)], "status INT")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            loc = r["data_type"]
            return loc[len("file:"):] if loc.startswith("file:") else loc
    raise ValueError(f"table {name} has no location")


def update_table_procedure(spark: SparkSession, folder: str, target_name: str | None = None,
                           source_name: str | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Register the harmonized table and the pending changes under names, then call
    :func:`update_table` with those names (or the given ones)."""
    layers = prepare_workspace(spark, folder, "procedure")
    db = "obsflow_" + layers.root.rstrip("/").split("/")[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"CREATE TABLE {db}.harmonized_observations USING parquet LOCATION '{layers.harmonized}'")
    spark.sql(f"ALTER TABLE {db}.harmonized_observations RECOVER PARTITIONS")
    target = read_harmonized_stored(spark, layers)
    pending = M.pending_changes(tables.raw(spark, folder), tables.load_history(spark, folder), target)
    pending.write.parquet(f"{layers.work}/pending_changes")
    spark.sql(f"CREATE TABLE {db}.pending_changes USING parquet LOCATION '{layers.work}/pending_changes'")
    return update_table(spark, target_name or f"{db}.harmonized_observations",
                        source_name or f"{db}.pending_changes", now)


def change_rows_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The pending raw changes reduced to distinct insert actions."""
    apply_job_conf(spark)
    h = tables.harmonized(spark, folder)
    pending = M.pending_changes(tables.raw(spark, folder), tables.load_history(spark, folder), h)
    return M.distinct_changes(pending)


def pending_changes_by_series(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """The merge backlog per series: rows and loads waiting, the dates they touch, and
    rows dated more than ``late_days`` before their load."""
    apply_job_conf(spark)
    h = tables.harmonized(spark, folder)
    p = M.pending_changes(tables.raw(spark, folder), tables.load_history(spark, folder), h)
    late = F.col("data_date") < F.date_sub(F.to_date("loaded_at"), late_days)
    return p.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.count_distinct("_load_id").alias("pending_loads"),
        F.min("data_date").alias("oldest_date"),
        F.max("data_date").alias("newest_date"),
        F.count(F.when(late, 1)).alias("late_rows"))


def merge_if_pending(spark: SparkSession, folder: str, last_merged: int | None = None,
                     now=DEFAULT_NOW, run_merge: bool = True) -> DataFrame:
    """Check, without consuming anything, whether raw holds rows of loads above the
    last merged load; run the merge only then.  Returns ``has_data, pending_rows,
    pending_loads`` as seen by the check."""
    apply_job_conf(spark)
    raw, history = tables.raw(spark, folder), tables.load_history(spark, folder)
    h = tables.harmonized(spark, folder)
    bound = F.lit(last_merged).cast("long") if last_merged is not None else M.last_merged_load(history, h)
    waiting = raw.filter(bound.isNull() | (F.col("_load_id") > bound))
    check = waiting.agg(
        (F.count(F.lit(1)) > 0).alias("has_data"),
        F.count(F.lit(1)).alias("pending_rows"),
        F.count_distinct("_load_id").alias("pending_loads"))
    row = check.collect()[0]
    if run_merge and row["has_data"]:
        layers = prepare_workspace(spark, folder, "merge-if-pending")
        if last_merged is not None:
            PM.record_merged(spark, layers, history.filter(F.col("load_id") <= bound))
        PM.merge_pending(spark, layers, raw, history, now)
    return spark.createDataFrame([tuple(row)], check.schema)


# Reference SQL (DuckDB dialect) for the merge jobs, with the default run time.

PENDING_SQL = """
WITH wm AS (SELECT max(created_date) AS m FROM harmonized_observations),
loads AS (SELECT load_id, loaded_at FROM load_history WHERE loaded_at > (SELECT m FROM wm))
SELECT r.*, l.loaded_at FROM raw_observations r JOIN loads l ON r._load_id = l.load_id
"""

_MERGE_BODY = """
p AS (SELECT DISTINCT series_id, data_date, value, _load_id, loaded_at FROM ({changes})),
top AS (SELECT series_id, data_date, max(_load_id) AS lid FROM p WHERE data_date IS NOT NULL GROUP BY 1, 2),
dec AS (SELECT p.series_id, p.data_date, max(p.value) AS value, max(p.loaded_at) AS loaded_at
        FROM p JOIN top t ON p.series_id = t.series_id AND p.data_date = t.data_date AND p._load_id = t.lid
        GROUP BY 1, 2),
upd AS (SELECT h.series_id, h.data_date,
               CASE WHEN d.series_id IS NOT NULL THEN d.value ELSE h.value END AS value,
               CASE WHEN d.series_id IS NOT NULL THEN {written} ELSE h.created_date END AS created_date
        FROM {target} h LEFT JOIN dec d ON h.series_id = d.series_id AND h.data_date = d.data_date),
ins AS (SELECT d.series_id, d.data_date, d.value, {written} AS created_date FROM dec d
        WHERE NOT EXISTS (SELECT 1 FROM {target} h
                          WHERE h.series_id = d.series_id AND h.data_date = d.data_date)),
nul AS (SELECT DISTINCT series_id, NULL::DATE AS data_date, value, {null_written} AS created_date
        FROM p WHERE data_date IS NULL)
SELECT * FROM upd UNION ALL SELECT * FROM ins UNION ALL SELECT * FROM nul
"""

_NOW_SQL = "TIMESTAMPTZ '2027-01-02 00:00:00+00'"


def merge_sql(changes: str) -> str:
    """SQL of harmonized after one merge of the given changes."""
    return "WITH " + _MERGE_BODY.format(changes=changes, written=_NOW_SQL, null_written=_NOW_SQL, target="harmonized_observations")


MERGE_SQL = merge_sql(PENDING_SQL)

ANALYTICS_REFRESH_SQL = "SELECT series_id, data_date, value FROM (" + MERGE_SQL + ")"

FULL_BACKFILL_SQL = "WITH empty_target AS (SELECT * FROM harmonized_observations WHERE false), " + \
    _MERGE_BODY.format(changes="SELECT *, NULL::TIMESTAMPTZ AS loaded_at FROM raw_observations",
                       written=_NOW_SQL, null_written=_NOW_SQL, target="empty_target")

PER_LOAD_REPLAY_SQL = "WITH " + _MERGE_BODY.replace(
    "nul AS (SELECT DISTINCT series_id, NULL::DATE AS data_date, value, {null_written} AS created_date\n"
    "        FROM p WHERE data_date IS NULL)",
    "nul AS (SELECT series_id, NULL::DATE AS data_date, value, loaded_at AS created_date\n"
    "        FROM (SELECT DISTINCT series_id, value, _load_id, loaded_at FROM p WHERE data_date IS NULL))"
).format(changes=PENDING_SQL, written="d.loaded_at", target="harmonized_observations")

_SPLIT_LOAD = "(SELECT quantile_disc(_load_id, 0.5) FROM (SELECT DISTINCT _load_id FROM (" + PENDING_SQL + ")))"

OVERLAPPING_MERGES_SQL = "WITH first_merge AS (WITH " + _MERGE_BODY.format(
    changes=f"SELECT * FROM ({PENDING_SQL}) WHERE _load_id <= {_SPLIT_LOAD}", written=_NOW_SQL, null_written=_NOW_SQL,
    target="harmonized_observations") + "), " + _MERGE_BODY.format(
    changes=f"SELECT * FROM ({PENDING_SQL}) WHERE _load_id > {_SPLIT_LOAD}", written="TIMESTAMPTZ '2027-01-03 00:00:00+00'",
    null_written="TIMESTAMPTZ '2027-01-03 00:00:00+00'", target="first_merge")

BAD_LOAD_ROLLBACK_SQL = """
WITH merged AS (SELECT load_id, status = 'PARTIALLY_LOADED' AS bad FROM load_history
                WHERE loaded_at <= (SELECT max(created_date) FROM harmonized_observations)),
r AS (SELECT series_id, data_date, value, _load_id, bad FROM raw_observations JOIN merged ON _load_id = load_id
      WHERE data_date IS NOT NULL),
top AS (SELECT series_id, data_date, arg_max(bad, _load_id) AS bad, max(_load_id) FILTER (NOT bad) AS good FROM r GROUP BY 1, 2),
fix AS (SELECT t.series_id, t.data_date, t.good, max(r.value) AS value FROM top t
        LEFT JOIN r ON r.series_id = t.series_id AND r.data_date = t.data_date AND r._load_id = t.good
        WHERE t.bad GROUP BY 1, 2, 3)
SELECT h.series_id, h.data_date, CASE WHEN f.series_id IS NULL THEN h.value ELSE f.value END AS value,
       CASE WHEN f.series_id IS NULL THEN h.created_date ELSE """ + _NOW_SQL + """ END AS created_date
FROM harmonized_observations h LEFT JOIN fix f ON f.series_id = h.series_id AND f.data_date = h.data_date
WHERE f.series_id IS NULL OR f.good IS NOT NULL
"""

CHANGE_ROWS_DISTINCT_SQL = """
SELECT DISTINCT series_id, data_date, value, 'INSERT' AS _action FROM (""" + PENDING_SQL + """)
"""

PENDING_BY_SERIES_SQL = """
SELECT series_id, count(*) AS pending_rows, count(DISTINCT _load_id) AS pending_loads,
       min(data_date) AS oldest_date, max(data_date) AS newest_date,
       count(*) FILTER (WHERE data_date < (loaded_at AT TIME ZONE 'UTC')::DATE - 7) AS late_rows
FROM (""" + PENDING_SQL + """) GROUP BY 1
"""

MERGE_IF_PENDING_SQL = """
WITH b AS (SELECT max(load_id) AS lid FROM load_history
           WHERE loaded_at <= (SELECT max(created_date) FROM harmonized_observations)),
w AS (SELECT * FROM raw_observations WHERE (SELECT lid FROM b) IS NULL OR _load_id > (SELECT lid FROM b))
SELECT count(*) > 0 AS has_data, count(*) AS pending_rows, count(DISTINCT _load_id) AS pending_loads FROM w
"""


WEEKLY_REFRESH_SQL = WEEKLY_AVERAGE_SQL.replace(
    "FROM harmonized_observations", "FROM (" + MERGE_SQL + ") AS merged")

DAY_OVER_DAY_REFRESH_SQL = DAY_OVER_DAY_SQL.replace("FROM harmonized_observations", "FROM (" + MERGE_SQL + ") AS merged")

_AVERAGES_SQL = f"SELECT * FROM ({MONTHLY_AVERAGE_SQL}) UNION ALL BY NAME SELECT * FROM ({YEARLY_AVERAGE_SQL})"

RESTATED_AVERAGES_SQL = f"""
WITH old AS ({_AVERAGES_SQL}),
merged AS ({MERGE_SQL}),
new AS ({_AVERAGES_SQL.replace("FROM harmonized_observations", "FROM merged")})
SELECT n.series_id, n.year, n.month, o.series_id IS NULL AS is_new, o.average_value AS old_average, n.average_value AS new_average
FROM new n LEFT JOIN old o ON o.series_id = n.series_id AND o.year = n.year AND o.month IS NOT DISTINCT FROM n.month
WHERE o.series_id IS NULL OR o.average_value IS DISTINCT FROM n.average_value
"""

UPDATE_TABLE_STATUS_SQL = "SELECT 1 AS status"
