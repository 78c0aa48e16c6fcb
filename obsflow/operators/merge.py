"""Change capture and last-load-wins upserts, as pure DataFrame transformations.

Raw rows are changes.  For each ``(series, date)`` the row from the highest load
decides; two different values from that load are a conflict and fail the job.  Rows
with a NULL date never match a target row, so each distinct one is inserted.

Stored harmonized rows carry the ``_load_id`` that last wrote them.  A change applies
when its load is at least as new as the row's, which makes merges idempotent and lets
change batches arrive in any grouping without an older load overwriting a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS

CONFLICT_MESSAGE = "conflicting values for one series and date within one load"


def merge_watermark(harmonized: DataFrame) -> Column:
    """Scalar subquery: the latest ``created_date`` of the target (last merge time)."""
    return harmonized.select(F.max("created_date")).scalar()


def pending_loads(load_history: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Loads recorded after the last merge: ``load_id, loaded_at``."""
    wm = merge_watermark(harmonized)
    return (load_history.filter(wm.isNull() | (F.col("loaded_at") > wm))
            .select("load_id", "loaded_at"))


def pending_changes(raw: DataFrame, load_history: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Raw rows whose load was recorded after the last merge, with the load time."""
    return changes_of(raw, pending_loads(load_history, harmonized))


def changes_of(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """The raw rows of the given loads, with the load time.  The least and greatest of their ids
    reach the scan, which skips the row groups of other loads."""
    ends = [loads.select(end("load_id")).scalar() for end in (F.min, F.max)]
    raw = raw.filter(F.col("_load_id").between(*ends))
    return raw.join(loads, raw["_load_id"] == loads["load_id"], "inner").drop("load_id")


def merged_loads(load_history: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Loads recorded no later than the last merge."""
    return load_history.filter(F.col("loaded_at") <= merge_watermark(harmonized))


def last_merged_load(load_history: DataFrame, harmonized: DataFrame) -> Column:
    """Scalar subquery: the greatest load recorded no later than the last merge."""
    return merged_loads(load_history, harmonized).select(F.max("load_id")).scalar()


def inserts_only(changes: DataFrame, action_col: str = "_action") -> DataFrame:
    """Keep insert actions of a change feed; deletes never reach harmonized.  A feed
    without an action column holds inserts only."""
    if action_col not in changes.columns:
        return changes
    return changes.filter(F.col(action_col) == "INSERT")


def distinct_changes(changes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The distinct insert actions a merge sees: business columns only, so rows that
    differ only in their load collapse."""
    return (changes.select(*keys, "data_date", "value").distinct()
            .withColumn("_action", F.lit("INSERT")))


def decide_changes(changes: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   written_at: Column | None = None, conflicts: str = "top") -> DataFrame:
    """One row per ``(keys, data_date)`` with a non-NULL date: the value of the highest
    load, with ``_load_id`` and ``_written_at`` (the time the change is written).

    ``conflicts="top"`` fails when the deciding load holds two values for a key;
    ``"any"`` fails when any load does; ``"greatest"`` takes the greatest non-NULL
    value of the deciding load instead of failing (for unattended runs, which report
    such keys with :func:`conflicting_keys`).

    Two hash aggregations: per key and load (least and greatest value, NULL and
    non-NULL counts), then per key (``max_by`` the load).  Both combine map-side
    before their shuffle, so a hot key or a reloaded file costs no more than its
    distinct loads.
    """
    v = F.col("value")
    when = written_at if written_at is not None else F.col("loaded_at")
    d = changes.filter(F.col("data_date").isNotNull())
    per_load = (d.groupBy(*keys, "data_date", "_load_id")
                .agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"),
                     F.count(F.when(v.isNull(), 1)).alias("_nulls"), F.count(v).alias("_values"),
                     F.max(when).alias("_when")))
    clash = (((F.col("_nulls") > 0) & (F.col("_values") > 0)) | (F.col("_lo") != F.col("_hi")))
    per_load = per_load.withColumn("_clash", F.coalesce(clash, F.lit(False)))
    g = per_load.groupBy(*keys, "data_date").agg(
        F.max("_load_id").alias("_load_id"),
        F.max_by("_hi", "_load_id").alias("_value"),
        F.max_by("_when", "_load_id").alias("_written_at"),
        (F.max_by("_clash", "_load_id") if conflicts == "top" else F.max("_clash")).alias("_conflict"))
    if conflicts == "greatest":
        value = F.col("_value")
    else:
        value = (F.when(F.col("_conflict"), F.raise_error(F.lit(CONFLICT_MESSAGE)).cast("decimal(5,2)"))
                 .otherwise(F.col("_value")))
    return g.select(*keys, "data_date", value.alias("value"), "_load_id", "_written_at")


def conflicting_keys(changes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Keys whose deciding (highest) load holds two different values."""
    v = F.col("value")
    per_load = (changes.filter(F.col("data_date").isNotNull())
                .groupBy(*keys, "data_date", "_load_id")
                .agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"),
                     F.count(F.when(v.isNull(), 1)).alias("_nulls"), F.count(v).alias("_values")))
    clash = F.coalesce(((F.col("_nulls") > 0) & (F.col("_values") > 0)) | (F.col("_lo") != F.col("_hi")),
                       F.lit(False))
    top = per_load.groupBy(*keys, "data_date").agg(F.max_by(clash, "_load_id").alias("_conflict"),
                                                   F.max("_load_id").alias("_load_id"))
    return top.filter("_conflict").select(*keys, "data_date", "_load_id")


def null_date_inserts(changes: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                      written_at: Column | None = None, per_load: bool = False) -> DataFrame:
    """Changes with a NULL date: each distinct ``(keys, value)`` becomes one new row
    (one per load carrying it with ``per_load``)."""
    when = written_at if written_at is not None else F.col("loaded_at")
    d = changes.filter(F.col("data_date").isNull())
    group = [*keys, "value"] + (["_load_id"] if per_load else [])
    return (d.groupBy(*group)
            .agg(F.max("_load_id").alias("_lid"), F.max(when).alias("_written_at"))
            .select(*keys, F.lit(None).cast("date").alias("data_date"), "value",
                    F.col("_lid").alias("_load_id"), "_written_at"))


def apply_changes(target: DataFrame, decided: DataFrame, inserts: DataFrame,
                  keys: Sequence[str] = SERIES_KEYS, conflicts: str = "top") -> DataFrame:
    """Upsert decided changes into stored target rows (``series_id, data_date, value,
    created_date, _load_id``).  Every target row of a changed key takes the change's
    value and write time, even when NULL or equal; new keys are inserted; other rows,
    NULL-date rows included, stay.  NULL-date inserts are appended unless the target has the
    row from the same load, as when a load arrives in parts.

    Where an earlier part of the same load gave a key another value, the merge fails, or takes
    the greatest non-NULL value if ``conflicts`` is ``"greatest"``: parts give what the whole
    load would.

    The target is left-joined to the changes, and new keys are those that no target row
    matches.  Spark broadcasts the changes where they are small, and the target is then
    never shuffled; otherwise it shuffles both sides by key.
    """
    on = [*keys, "data_date"]
    c = decided.select(*on, F.col("value").alias("_c_value"), F.col("_load_id").alias("_c_load"),
                       F.col("_written_at").alias("_c_when"), F.lit(True).alias("_c"))
    t = target.select(*on, F.col("value").alias("_t_value"), F.col("created_date").alias("_t_created"),
                      F.col("_load_id").alias("_t_load"))
    j = t.join(c, on=on, how="left")
    applies = (F.col("_c").isNotNull()
               & (F.col("_t_load").isNull() | (F.col("_c_load") >= F.col("_t_load"))))
    same_load = F.coalesce(F.col("_c_load") == F.col("_t_load"), F.lit(False))
    if conflicts == "greatest":
        value = F.when(same_load, F.greatest("_c_value", "_t_value")).otherwise(F.col("_c_value"))
    else:
        value = (F.when(same_load & ~F.col("_c_value").eqNullSafe(F.col("_t_value")), F.raise_error(F.lit(CONFLICT_MESSAGE)).cast("decimal(5,2)"))
                 .otherwise(F.col("_c_value")))
    merged = j.select(
        *on,
        F.when(applies, value).otherwise(F.col("_t_value")).alias("value"),
        F.when(applies, F.col("_c_when")).otherwise(F.col("_t_created")).alias("created_date"),
        F.when(applies, F.col("_c_load")).otherwise(F.col("_t_load")).alias("_load_id"))
    present = target.select(*on).join(c.select(*on), on=on, how="left_semi")
    new_keys = decided.join(present, on=on, how="left_anti")
    merged = merged.unionByName(
        new_keys.select(*on, "value", F.col("_written_at").alias("created_date"), "_load_id"))
    null_rows = inserts.select(*keys, "data_date", "value", F.col("_written_at").alias("created_date"),
                               "_load_id")
    stored = (target.filter(F.col("data_date").isNull() & F.col("_load_id").isNotNull())
              .select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("value").alias("_s_value"),
                      F.col("_load_id").alias("_s_load")))
    same = [F.col(k) == F.col(f"_s_{k}") for k in keys] + [F.col("value").eqNullSafe(F.col("_s_value")),
                                                           F.col("_load_id") == F.col("_s_load")]
    null_rows = null_rows.join(stored, same, "left_anti")
    return merged.unionByName(null_rows)


def restore_values(target: DataFrame, decided: DataFrame, written_at: Column, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Give stored rows the decided values of their keys; rows whose key was decided without a
    load go.  All columns and other rows stay, and nothing is inserted."""
    on = [*keys, "data_date"]
    c = decided.select(*on, F.col("value").alias("_c_value"), F.col("_load_id").alias("_c_load"), F.lit(True).alias("_c"))
    changed = {"value": F.col("_c_value"), "created_date": written_at, "_load_id": F.col("_c_load")}
    kept = target.join(c, on, "left").filter("_c is null or _c_load is not null")
    return kept.select(*[F.when(F.col("_c"), changed[n]).otherwise(F.col(n)).alias(n) if n in changed else F.col(n) for n in target.columns])


def split_by_repeated_keys(changes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> tuple[DataFrame, DataFrame]:
    """Insert changes taken as they are, without deduplication, split by series.

    A series that repeats a date (exact repeats included) or has a NULL date cannot be merged
    at all.  Returns the changes of the other series, and one row per aborted series with the
    first date at fault and its number of rows.
    """
    counts = changes.groupBy(*keys, "data_date").agg(
        F.count(F.lit(1)).alias("source_rows"), F.first("value").alias("value"), F.max("_load_id").alias("_load_id"))
    at_fault = counts.filter(F.col("data_date").isNull() | (F.col("source_rows") > 1))
    first = F.min(F.struct("data_date", "source_rows"))
    aborted = at_fault.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.data_date", "_first.source_rows")
    return counts.drop("source_rows").join(aborted.select(*keys), list(keys), "left_anti"), aborted
