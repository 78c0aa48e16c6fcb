"""Tables derived from harmonized that a merge keeps current by what it changed.

* **Averages.**  Stored sums and counts by series and year or month.  A merge takes off the
  values that its keys had and adds those they have now, so no other row of a period counts.
  Every average that this adds or changes is reported.
* **Day over day.**  A changed observation also changes the row that follows it, maybe in
  another year.  The stored averages tell which years of a series have rows, so only the
  changed years and the nearest ones around them are read.

An environment has these tables once they are seeded.  They are staged with the merge and
written by its commit, so a crash is repaired like that of the merge itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow import SERIES_KEYS, fs
from obsflow.functions.dates import month_abbrev
from obsflow.functions.numeric import mean_of_total
from obsflow.operators import analytics as A
from obsflow.operators.ordered import observation_order, with_neighbours
from obsflow.plans.layers import Layers, by_partition, read_parquet_or_empty

PERIOD = [*SERIES_KEYS, "year", "month"]  # month 0 is the whole year
TOTALS = ["total", "n_values", "n_rows"]
TOTALS_SCHEMA = "series_id STRING, month INT, total DECIMAL(20,2), n_values BIGINT, n_rows BIGINT, year INT"
STAGED_SCHEMA = "series_id STRING, month INT, total DECIMAL(20,2), n_values BIGINT, n_rows BIGINT, old_total DECIMAL(20,2), old_n_values BIGINT, old_n_rows BIGINT, year INT"
RESTATED_SCHEMA = "series_id STRING, year INT, month STRING, is_new BOOLEAN, old_average DECIMAL(5,2), new_average DECIMAL(5,2)"
DAY_OVER_DAY_SCHEMA = "series_id STRING, date DATE, current_value DECIMAL(5,2), previous_day_value DECIMAL(5,2), percent_difference STRING, year INT"


def period_totals(rows: DataFrame) -> DataFrame:
    """Sum, number of values and number of rows of each series' years and months."""
    months = F.explode(F.array(F.lit(0), F.month("data_date"))).alias("month")
    return (A.dated(rows).select(*SERIES_KEYS, F.year("data_date").alias("year"), months, "value").groupBy(*PERIOD)
            .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("total"), F.count("value").alias("n_values"), F.count("*").alias("n_rows")))


def _overwrite(rows: DataFrame, path: str, mode: str = "dynamic") -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("year").parquet(path)


def seed_averages(spark: SparkSession, layers: Layers, harmonized: DataFrame) -> None:
    """Write the totals behind all monthly and yearly averages."""
    _overwrite(period_totals(harmonized).repartitionByRange("year", *SERIES_KEYS), layers.averages, "static")


def seed_day_over_day(spark: SparkSession, layers: Layers, harmonized: DataFrame) -> None:
    """Write the day-over-day table, and the averages that its updates need."""
    if not fs.exists(spark, layers.averages):
        seed_averages(spark, layers, harmonized)
    rows = A.current_vs_previous(harmonized).withColumn("year", F.year("date"))
    _overwrite(by_partition(rows, "year"), layers.day_over_day, "static")


def read_averages(spark: SparkSession, layers: Layers) -> DataFrame:
    """All stored averages: ``series_id, year, month`` (NULL for a yearly one), ``average_value``."""
    rows = read_parquet_or_empty(spark, layers.averages, TOTALS_SCHEMA).filter("n_rows > 0")
    return rows.select(*SERIES_KEYS, "year", _month_name(), mean_of_total("total", "n_values").alias("average_value"))


def read_restated(spark: SparkSession, layers: Layers, batch_id: str) -> DataFrame:
    """The averages that one merge added or changed."""
    return read_parquet_or_empty(spark, f"{layers.restated_averages}/merge={batch_id}", RESTATED_SCHEMA)


def read_day_over_day(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_parquet_or_empty(spark, layers.day_over_day, DAY_OVER_DAY_SCHEMA).drop("year")


def _month_name() -> Column:
    return F.when(F.col("month") > 0, month_abbrev(F.make_date("year", "month", F.lit(1)))).alias("month")


def stage_derived(spark: SparkSession, layers: Layers, staging: str, keys: DataFrame, before: DataFrame, after: DataFrame, untouched: DataFrame) -> None:
    """Stage the derived tables that the environment has.  ``before`` and ``after`` are the
    partitions that a merge rewrites, ``untouched`` the others, and ``keys`` what it changed."""
    keys = keys.select(*SERIES_KEYS, "data_date").distinct()
    if fs.exists(spark, layers.averages):
        _stage_averages(spark, layers, staging, keys, before, after)
    if fs.exists(spark, layers.day_over_day):
        _stage_day_over_day(spark, layers, staging, keys, untouched.unionByName(after))


def _stage_averages(spark: SparkSession, layers: Layers, staging: str, keys: DataFrame, before: DataFrame, after: DataFrame) -> None:
    on = [*SERIES_KEYS, "data_date"]
    added, taken = (period_totals(rows.join(keys, on, "left_semi")) for rows in (after, before))
    changes = added.unionByName(taken.select(*PERIOD, *[(-F.col(c)).alias(c) for c in TOTALS]))
    stored = read_parquet_or_empty(spark, layers.averages, TOTALS_SCHEMA).join(F.broadcast(keys.select(F.year("data_date").alias("year")).distinct()), "year", "left_semi")
    both = stored.withColumn("stored", F.lit(True)).unionByName(changes.withColumn("stored", F.lit(False)))
    updated = both.groupBy(*PERIOD).agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in zip(TOTALS, ("decimal(20,2)", "long", "long"))],
        *[F.sum(F.when(F.col("stored"), F.col(c))).cast(kind).alias(f"old_{c}") for c, kind in zip(TOTALS, ("decimal(20,2)", "long", "long"))])
    _overwrite(updated, f"{staging}/averages")


def _stage_day_over_day(spark: SparkSession, layers: Layers, staging: str, keys: DataFrame, state: DataFrame) -> None:
    # Each changed year of a series, with the nearest years around it that have rows.
    stored = read_parquet_or_empty(spark, layers.averages, TOTALS_SCHEMA).select(*SERIES_KEYS, "year", "month", "n_rows")
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{staging}/averages").select(*SERIES_KEYS, "year", "month", "n_rows")
    years = stored.unionByName(staged).filter("month = 0 and n_rows > 0").select(*SERIES_KEYS, "year").distinct()
    around = with_neighbours(years, SERIES_KEYS, [F.col("year")], prev=["year"], nxt=["year"])
    changed_years = keys.select(*SERIES_KEYS, F.year("data_date").alias("year")).distinct()
    needed = (around.join(changed_years, [*SERIES_KEYS, "year"]).select(*SERIES_KEYS, F.explode(F.array("prev_year", "year", "next_year")).alias("year"))
              .filter("year is not null").distinct())

    rows = A.dated(state).join(needed, [*SERIES_KEYS, "year"], "left_semi")
    rows = rows.join(keys.withColumn("changed", F.lit(True)), [*SERIES_KEYS, "data_date"], "left")
    followed = with_neighbours(rows, SERIES_KEYS, observation_order(), prev=["changed"])
    of_date = Window.partitionBy(*SERIES_KEYS, "data_date")
    moved = followed.withColumn("moved", F.max(F.coalesce("changed", "prev_changed", F.lit(False))).over(of_date))
    (A.current_vs_previous(moved, more=["moved"]).filter("moved").drop("moved").withColumn("year", F.year("date"))
     .write.mode("overwrite").parquet(f"{staging}/moved_days"))
    moved = spark.read.schema(DAY_OVER_DAY_SCHEMA).parquet(f"{staging}/moved_days")
    table = read_parquet_or_empty(spark, layers.day_over_day, DAY_OVER_DAY_SCHEMA).join(F.broadcast(moved.select("year").distinct()), "year", "left_semi")
    kept = table.join(moved.select(*SERIES_KEYS, "date").distinct(), [*SERIES_KEYS, "date"], "left_anti")
    _overwrite(by_partition(kept.unionByName(moved), "year"), f"{staging}/day_over_day")


def commit_derived(spark: SparkSession, layers: Layers, staging: str) -> None:
    """Replace the years of the derived tables that were staged, and report changed averages."""
    if fs.exists(spark, f"{staging}/averages"):
        staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{staging}/averages")
        _overwrite(staged.select(*SERIES_KEYS, "month", *TOTALS, "year"), layers.averages)
        new, is_new = mean_of_total("total", "n_values"), F.coalesce(F.col("old_n_rows") <= 0, F.lit(True))
        old = F.when(~is_new, mean_of_total("old_total", "old_n_values"))
        batch = staging.rstrip("/").split("/")[-1]
        (staged.filter((is_new & (F.col("n_rows") > 0)) | ~new.eqNullSafe(old))
         .select(*SERIES_KEYS, "year", _month_name(), is_new.alias("is_new"), old.alias("old_average"), new.alias("new_average"))
         .write.mode("overwrite").parquet(f"{layers.restated_averages}/merge={batch}"))
    if fs.exists(spark, f"{staging}/day_over_day"):
        _overwrite(spark.read.schema(DAY_OVER_DAY_SCHEMA).parquet(f"{staging}/day_over_day"), layers.day_over_day)
