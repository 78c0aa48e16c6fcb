"""Crash-safe merges into the year-partitioned harmonized table.

A merge runs in three steps:

1. **Stage.**  The decided changes are applied to the target rows of the affected
   years only (partition pruning), and the merged partitions are written to a staging
   folder of the batch.  A ``_READY`` marker is written when staging is complete.
2. **Commit.**  The staged partitions replace the target's partitions by dynamic
   partition overwrite; the analytics table (and the weekly table, when kept) are
   refreshed from the same staged copy in the same run.  A commit marker is written.
3. **Clean.**  The staging folder, made by this batch, is removed.

A crash before ``_READY`` leaves the target untouched, so the merge is simply run
again.  A crash after it is repaired by :func:`recover`, which replays step 2 from the
staged copy; every affected partition is rewritten whole, so none is left empty or
half written.

Merges are numbered in the order they begin, and none is staged while an older one is
open: it is finished first, so a late replay never undoes a newer merge.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import SERIES_KEYS, fs
from obsflow.operators import analytics as A
from obsflow.operators import merge as M
from obsflow.functions.dates import as_timestamp_lit
from obsflow.plans.derived import commit_derived, stage_derived
from obsflow.plans.layers import Layers, by_partition, read_analytics, read_harmonized_stored, read_parquet_or_empty, with_partitions

READY = "_READY"


def _partition_filter(cols: list[str], parts) -> "F.Column":
    """True on rows of the listed partitions (NULL-aware), for partition pruning.  Buckets are
    listed by year, so that the condition stays short for a table of many partitions."""
    if len(cols) == 1:
        values = [p[0] for p in parts]
        known = [v for v in values if v is not None]
        cond = F.col(cols[0]).isin(known) if known else F.lit(False)
        return cond | F.col(cols[0]).isNull() if any(v is None for v in values) else cond
    inner: dict = {}
    for first, *rest in parts:
        inner.setdefault(first, []).append(rest)
    cond = F.lit(False)
    for v, rest in inner.items():
        cond = cond | ((F.col(cols[0]).isNull() if v is None else F.col(cols[0]) == v) & _partition_filter(cols[1:], rest))
    return cond


def stage_merge(spark: SparkSession, layers: Layers, decided: DataFrame, inserts: DataFrame,
                batch_id: str | None = None, weekly: bool = False,
                loads: DataFrame | None = None, conflicts: str = "top") -> tuple[str, list]:
    """Step 1: write the merged partitions holding changes to staging, with the ids of the
    ``loads`` they come from.  Merges that are still open are finished before.

    Returns the staging folder and the affected partitions.  The decided changes are
    first written to the staging folder, which cuts their lineage and lets the affected
    partitions be listed from a small, bounded result (at most one value per calendar
    year and series bucket).
    """
    recover(spark, layers)
    batch_id = batch_id or uuid.uuid4().hex
    staging = f"{layers.merge_staging}/{batch_id}"
    cols = layers.partition_cols
    changes = with_partitions(decided.unionByName(inserts), layers)
    changes.write.mode("overwrite").parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    parts = [tuple(r) for r in changes.select(*cols).distinct().collect()]
    if not parts:
        return staging, []
    target = read_harmonized_stored(spark, layers).filter(_partition_filter(cols, parts))
    keyed = changes.filter(F.col("data_date").isNotNull()).drop(*cols)
    new_null = changes.filter(F.col("data_date").isNull()).drop(*cols)
    merged = with_partitions(M.apply_changes(target.drop(*cols), keyed, new_null, conflicts=conflicts), layers)
    _stage_rows(merged, cols, staging)
    if weekly:
        _stage_weekly(spark, layers, staging, keyed)
    _stage_derived(spark, layers, staging, keyed, parts)
    if loads is not None:
        loads.select("load_id").write.mode("overwrite").parquet(f"{staging}/loads")
    _mark_ready(spark, layers, staging, parts=parts, weekly=weekly)
    return staging, parts


def _stage_derived(spark: SparkSession, layers: Layers, staging: str, keys: DataFrame, parts: list) -> None:
    stored, rewritten = read_harmonized_stored(spark, layers), _partition_filter(layers.partition_cols, parts)
    after = read_harmonized_stored(spark, layers, f"{staging}/data")
    stage_derived(spark, layers, staging, keys, stored.filter(rewritten), after, stored.filter(~F.coalesce(rewritten, F.lit(False))))


def _stage_rows(rows: DataFrame, cols: list[str], staging: str) -> None:
    (by_partition(rows, *cols).write.mode("overwrite")
     .partitionBy(*cols).parquet(f"{staging}/data"))


def _mark_ready(spark: SparkSession, layers: Layers, staging: str, **content) -> None:
    """Complete the staging of a merge, numbered after all merges before it."""
    order = len(fs.list_names(spark, layers.merge_commits)) + 1
    fs.write_text(spark, f"{staging}/{READY}", json.dumps({**content, "order": order}))


def _stage_weekly(spark: SparkSession, layers: Layers, staging: str, keyed: DataFrame) -> None:
    """Recompute the weeks that received changes from the merged rows and stage the
    weekly partitions (by year of the week start) that hold them."""
    weeks = keyed.select(*SERIES_KEYS, F.trunc("data_date", "week").alias("week_start")).distinct()
    weeks.write.mode("overwrite").parquet(f"{staging}/weeks")
    weeks = spark.read.parquet(f"{staging}/weeks")
    staged = read_harmonized_stored(spark, layers, f"{staging}/data")
    # Only the years a changed week touches are read (a week spans at most two years);
    # the list is bounded by the calendar.
    touched = weeks.select(F.explode(F.array(F.year("week_start"), F.year(F.date_add("week_start", 6))))
                           .alias("y")).distinct()
    years = [r["y"] for r in touched.collect()]
    current = read_harmonized_stored(spark, layers).filter(F.col("year").isin(years))
    # A week may reach into a year that the merge did not rewrite; take untouched years
    # from the current table and rewritten ones from the staged copy.
    cols = layers.partition_cols
    staged_parts = staged.select(*[F.col(c).alias(f"_p_{c}") for c in cols]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in cols]
    untouched = current.join(staged_parts, cond, "left_anti")
    rows = untouched.unionByName(staged)
    rows = rows.withColumn("week_start", F.trunc("data_date", "week")).join(
        weeks, on=[*SERIES_KEYS, "week_start"], how="left_semi")
    recomputed = A.weekly_average(rows.drop("week_start"))
    wyears = recomputed.select(F.year("week_start").alias("wyear")).distinct()
    existing = _read_weekly(spark, layers).join(wyears, on="wyear", how="left_semi")
    kept = existing.join(weeks, on=[*SERIES_KEYS, "week_start"], how="left_anti")
    out = kept.unionByName(recomputed.withColumn("wyear", F.year("week_start")))
    out.repartitionByRange("wyear", *SERIES_KEYS).write.mode("overwrite").partitionBy("wyear").parquet(f"{staging}/weekly")


WEEKLY_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("week_end", T.DateType()), T.StructField("avg_percentage", T.DecimalType(9, 6)),
    T.StructField("wyear", T.IntegerType()),
])


def _read_weekly(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_parquet_or_empty(spark, layers.weekly, WEEKLY_SCHEMA)


def read_weekly(spark: SparkSession, layers: Layers) -> DataFrame:
    return _read_weekly(spark, layers).drop("wyear")


def seed_weekly(spark: SparkSession, layers: Layers) -> None:
    """Write the weekly table from the whole stored harmonized table."""
    w = A.weekly_average(read_harmonized_stored(spark, layers)).withColumn("wyear", F.year("week_start"))
    (w.repartitionByRange("wyear", *SERIES_KEYS).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("wyear").parquet(layers.weekly))


def replace_partitions(layers: Layers, staged: DataFrame) -> None:
    """Overwrite the harmonized partitions that ``staged`` holds rows of."""
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*layers.partition_cols).parquet(layers.harmonized))


def staged_part(spark: SparkSession, layers: Layers, staging: str, parts: list) -> DataFrame:
    """The staged rows of some partitions."""
    return read_harmonized_stored(spark, layers, f"{staging}/data").filter(_partition_filter(layers.partition_cols, parts))


def _empty_partitions(spark: SparkSession, layers: Layers, parts: list) -> None:
    """Leave partitions without rows, which an overwrite by partitions would not touch."""
    for part in parts:
        folder = "/".join(f"{c}={v}" for c, v in zip(layers.partition_cols, part))
        for table, rows in ((layers.harmonized, read_harmonized_stored(spark, layers)), (layers.analytics, read_analytics(spark, layers))):
            none = spark.createDataFrame([], rows.drop(*layers.partition_cols).schema)
            none.write.mode("overwrite").parquet(f"{table}/{folder}")


def commit_staged(spark: SparkSession, layers: Layers, staging: str) -> None:
    """Step 2: replace the affected partitions from the staged copy and refresh the
    analytics (and weekly) tables from it, then record the commit."""
    marker = json.loads(fs.read_text(spark, f"{staging}/{READY}") or "{}")
    if fs.exists(spark, f"{staging}/data"):
        staged = read_harmonized_stored(spark, layers, f"{staging}/data")
        cols = layers.partition_cols
        replace_partitions(layers, staged)
        (staged.select("series_id", "data_date", "value", *cols)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*cols).parquet(layers.analytics))
    if marker.get("weekly") and fs.exists(spark, f"{staging}/weekly"):
        (spark.read.parquet(f"{staging}/weekly").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("wyear").parquet(layers.weekly))
    commit_derived(spark, layers, staging)
    _empty_partitions(spark, layers, marker.get("emptied", []))
    if fs.exists(spark, f"{staging}/withdrawn"):
        spark.read.parquet(f"{staging}/withdrawn").write.mode("append").parquet(layers.withdrawn_loads)
    if fs.exists(spark, f"{staging}/loads"):
        # A replay may record a load twice, which changes nothing.
        spark.read.parquet(f"{staging}/loads").write.mode("append").parquet(layers.merged_loads)
    batch = staging.rstrip("/").split("/")[-1]
    fs.write_text(spark, f"{layers.merge_commits}/{batch}", json.dumps(marker))


def is_committed(spark: SparkSession, layers: Layers, batch_id: str) -> bool:
    return fs.exists(spark, f"{layers.merge_commits}/{batch_id}")


def recover(spark: SparkSession, layers: Layers) -> list[str]:
    """Replay every staged merge that is complete but not committed, oldest first.  Returns
    the batches replayed.  Incomplete staging (no ``_READY``) is ignored: its merge never
    touched the target and is run again from the changes."""
    committed = set(fs.list_names(spark, layers.merge_commits))
    open_merges = []
    for batch in fs.list_names(spark, layers.merge_staging):
        marker = None if batch in committed else fs.read_text(spark, f"{layers.merge_staging}/{batch}/{READY}")
        if marker:
            open_merges.append((json.loads(marker).get("order", 0), batch))
    for _, batch in sorted(open_merges):
        commit_staged(spark, layers, f"{layers.merge_staging}/{batch}")
    return [batch for _, batch in sorted(open_merges)]


def run_merge(spark: SparkSession, layers: Layers, decided: DataFrame, inserts: DataFrame,
              batch_id: str | None = None, weekly: bool = False, keep_staging: bool = False,
              loads: DataFrame | None = None, conflicts: str = "top") -> list:
    """Stage, commit and clean one merge; returns the affected partitions.  ``conflicts`` is
    passed to :func:`obsflow.operators.merge.apply_changes`."""
    batch_id = batch_id or uuid.uuid4().hex
    if is_committed(spark, layers, batch_id):
        return []
    staging = f"{layers.merge_staging}/{batch_id}"
    if fs.exists(spark, f"{staging}/{READY}"):
        # Staged by an earlier, interrupted run: replay it and leave its folder.
        recover(spark, layers)
        return json.loads(fs.read_text(spark, f"{staging}/{READY}"))["parts"]
    staging, parts = stage_merge(spark, layers, decided, inserts, batch_id, weekly, loads, conflicts)
    if parts:
        commit_staged(spark, layers, staging)
    if not keep_staging:
        # Made by this run; the commit marker records that it was applied.
        fs.delete_own(spark, staging)
    return parts


def record_merged(spark: SparkSession, layers: Layers, loads: DataFrame) -> None:
    """Set the record of merged loads of an environment to the given ones."""
    loads.select("load_id").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(layers.merged_loads)


def pending_loads(spark: SparkSession, layers: Layers, load_history: DataFrame) -> DataFrame:
    """Loads that no merge of this environment has applied: ``load_id, loaded_at``.

    Merged loads are recorded one by one, so neither run times nor the order of load times
    decide what is pending.  An environment without that record takes the loads recorded up
    to its last merge as merged, and keeps them.
    """
    if not fs.exists(spark, f"{layers.merged_loads}/_SUCCESS"):
        record_merged(spark, layers, M.merged_loads(load_history, read_harmonized_stored(spark, layers)))
    merged = spark.read.schema("load_id BIGINT").parquet(layers.merged_loads)
    return load_history.select("load_id", "loaded_at").join(merged.union(withdrawn_loads(spark, layers)), "load_id", "left_anti")


def withdrawn_loads(spark: SparkSession, layers: Layers) -> DataFrame:
    """Loads taken back, which no merge applies again: ``load_id``."""
    return read_parquet_or_empty(spark, layers.withdrawn_loads, T.StructType([T.StructField("load_id", T.LongType())]))


def merge_pending(spark: SparkSession, layers: Layers, raw: DataFrame, load_history: DataFrame,
                  now, weekly: bool = False, batch_id: str | None = None, conflicts: str = "top") -> list:
    """Merge the raw rows of loads not merged yet into the stored harmonized table,
    writing ``created_date = now``.  Returns the affected years.  ``conflicts`` is
    passed to :func:`obsflow.operators.merge.decide_changes`."""
    recover(spark, layers)
    loads = pending_loads(spark, layers, load_history)
    pending = M.changes_of(raw, loads)
    ts = as_timestamp_lit(now)
    decided = M.decide_changes(pending, written_at=ts, conflicts=conflicts)
    inserts = M.null_date_inserts(pending, written_at=ts)
    return run_merge(spark, layers, decided, inserts, batch_id=batch_id, weekly=weekly, loads=loads, conflicts=conflicts)


def withdraw_loads(spark: SparkSession, layers: Layers, raw: DataFrame, load_history: DataFrame, withdrawn: DataFrame, now) -> list:
    """Take bad loads (``load_id``) back and return the affected partitions.

    Every series and date that a withdrawn load decided returns to the value of the best
    merged load that remains, of several values in it the greatest, and its rows go if there
    is none.  Nothing is inserted, and rows of other loads or without a date stay.  The loads
    are recorded as withdrawn, so no later merge applies them.  Only raw rows of the dates at
    fault and only the partitions that hold them are read further.  Like a merge, this is
    staged first and finished after a crash.
    """
    recover(spark, layers)
    waiting = pending_loads(spark, layers, load_history)
    withdrawn = withdrawn.select("load_id").distinct()
    merged = load_history.select("load_id", "loaded_at").join(waiting, "load_id", "left_anti").join(withdrawn_loads(spark, layers), "load_id", "left_anti")
    on = [*SERIES_KEYS, "data_date"]
    staging = f"{layers.merge_staging}/{uuid.uuid4().hex}"
    cols = layers.partition_cols

    bad = M.changes_of(raw, merged.join(withdrawn, "load_id", "left_semi")).filter("data_date is not null")
    bad = bad.groupBy(*on).agg(F.max("_load_id").alias("_bad_load"))
    good = M.changes_of(raw, merged.join(withdrawn, "load_id", "left_anti")).join(bad.select(*on), on, "left_semi")
    good = M.decide_changes(good, conflicts="greatest").drop("_written_at")
    decided = bad.join(good, on, "left").filter("_load_id is null or _load_id < _bad_load").drop("_bad_load")
    with_partitions(decided, layers).write.parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    parts = [tuple(r) for r in changes.select(*cols).distinct().collect()]  # at most one for each year and bucket

    emptied = []
    if parts:
        target = read_harmonized_stored(spark, layers).filter(_partition_filter(cols, parts))
        _stage_rows(M.restore_values(target, changes.drop(*cols), as_timestamp_lit(now)), cols, staging)
        left = {tuple(r) for r in read_harmonized_stored(spark, layers, f"{staging}/data").select(*cols).distinct().collect()}
        held = {tuple(r) for r in target.select(*cols).distinct().collect()}
        emptied = sorted(held - left)
        _stage_derived(spark, layers, staging, changes, parts)
    withdrawn.write.parquet(f"{staging}/withdrawn")
    _mark_ready(spark, layers, staging, parts=parts, emptied=emptied)
    commit_staged(spark, layers, staging)
    return parts
