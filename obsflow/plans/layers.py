"""The table layout of one environment: raw, load history, harmonized, analytics,
weekly, stage and quarantine folders, plus staging and commit logs for merges."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import fs
from obsflow.functions.dates import as_timestamp_lit
from obsflow.operators.vintages import known_at
from obsflow.sources.tables import HARMONIZED_SCHEMA, LOAD_HISTORY_SCHEMA, RAW_SCHEMA


@dataclass(frozen=True)
class Layers:
    """Paths of one environment.  ``series_buckets > 1`` partitions the harmonized and
    analytics tables by year *and* a hash bucket of the series, so a merge rewrites only
    the (year, bucket) partitions holding changes: a revision of one hot series' history
    then rewrites that series' buckets instead of whole years."""

    root: str
    env: str = "prod"
    series_buckets: int = 1

    @property
    def partition_cols(self) -> list[str]:
        return ["year"] if self.series_buckets <= 1 else ["year", "bucket"]

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.env}/{name}"

    @property
    def raw(self) -> str:
        return self._p("raw_observations")

    @property
    def load_history(self) -> str:
        return self._p("load_history")

    @property
    def harmonized(self) -> str:
        return self._p("harmonized_observations")

    @property
    def analytics(self) -> str:
        return self._p("analytics_observations")

    @property
    def weekly(self) -> str:
        return self._p("weekly_averages")

    @property
    def averages(self) -> str:
        return self._p("period_averages")

    @property
    def restated_averages(self) -> str:
        return self._p("restated_averages")

    @property
    def day_over_day(self) -> str:
        return self._p("day_over_day")

    @property
    def vintages(self) -> str:
        return self._p("vintages")

    @property
    def stage(self) -> str:
        return self._p("stage")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def export(self) -> str:
        return self._p("export")

    @property
    def merge_staging(self) -> str:
        return self._p("_merge_staging")

    @property
    def merge_commits(self) -> str:
        return self._p("_merge_commits")

    @property
    def merged_loads(self) -> str:
        return self._p("_merged_loads")

    @property
    def withdrawn_loads(self) -> str:
        return self._p("_withdrawn_loads")

    @property
    def reserved_load_ids(self) -> str:
        return self._p("_reserved_load_ids")

    @property
    def stream_checkpoints(self) -> str:
        return self._p("_stream_checkpoints")

    @property
    def work(self) -> str:
        return self._p("_work")


def with_partitions(df: DataFrame, layers: Layers, date_col: str = "data_date") -> DataFrame:
    """Add the partition columns of the layout: ``year`` and, when bucketed, ``bucket``."""
    df = df.withColumn("year", F.year(date_col))
    if layers.series_buckets > 1:
        df = df.withColumn("bucket", F.pmod(F.xxhash64("series_id"), F.lit(layers.series_buckets)).cast("int"))
    return df


def by_partition(rows: DataFrame, *cols: str) -> DataFrame:
    """Rows of a partition of the table together, so that each task writes few files; large
    partitions are split.  Unlike ranges, this needs no sample, which would compute the rows twice."""
    return rows.hint("rebalance", *[F.col(c) for c in cols])


def _partition_fields(layers: Layers):
    return [T.StructField(c, T.IntegerType()) for c in layers.partition_cols]


def save_layout(spark: SparkSession, layers: Layers) -> None:
    """Record the partition layout next to the tables, so later jobs can open them."""
    fs.write_text(spark, f"{layers.root.rstrip('/')}/{layers.env}/_layout.json",
                  json.dumps({"series_buckets": layers.series_buckets}))


def open_layers(spark: SparkSession, root: str, env: str = "prod") -> Layers:
    """The layers of an existing environment, with its recorded layout."""
    text = fs.read_text(spark, f"{root.rstrip('/')}/{env}/_layout.json")
    buckets = json.loads(text)["series_buckets"] if text else 1
    return Layers(root, env, buckets)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if fs.exists(spark, path):
        return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def read_raw(spark: SparkSession, layers: Layers, loads: DataFrame | None = None) -> DataFrame:
    """The raw table, or with ``loads`` only the partitions that can hold them: what was appended
    before the first of them is not read.  Rows stored without a partition are always read."""
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("through_load", T.LongType())])
    raw = read_parquet_or_empty(spark, layers.raw, schema)
    if loads is not None:
        raw = raw.filter(F.col("through_load").isNull() | (F.col("through_load") >= loads.select(F.min("load_id")).scalar()))
    return raw.select(*RAW_SCHEMA.names)


def append_raw(layers: Layers, rows: DataFrame, loads: DataFrame) -> None:
    """Append the rows of some ``loads`` (a column ``_load_id``) to the raw table, as one partition named
    after the greatest of them.  Load ids can lie far apart, so ranges of ids would give each load its own."""
    (rows.select(*RAW_SCHEMA.names).withColumn("through_load", loads.select(F.max("_load_id")).scalar())
     .write.mode("append").partitionBy("through_load").parquet(layers.raw))


def read_load_history(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_parquet_or_empty(spark, layers.load_history, LOAD_HISTORY_SCHEMA)


def read_harmonized_stored(spark: SparkSession, layers: Layers, path: str | None = None) -> DataFrame:
    """The stored harmonized table (or a copy of its layout in ``path``), partitioned by
    ``year``, with the ``_load_id`` of the load that last wrote each row (NULL for rows
    written before load tracking)."""
    schema = T.StructType(list(HARMONIZED_SCHEMA.fields) + [T.StructField("_load_id", T.LongType())]
                          + _partition_fields(layers))
    return read_parquet_or_empty(spark, path or layers.harmonized, schema)


def read_harmonized(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_harmonized_stored(spark, layers).select("series_id", "data_date", "value", "created_date")


def seed_harmonized(spark: SparkSession, layers: Layers, source: DataFrame) -> None:
    """Create the stored harmonized table from an existing harmonized DataFrame."""
    save_layout(spark, layers)
    (by_partition(with_partitions(source.select("series_id", "data_date", "value", "created_date")
                                  .withColumn("_load_id", F.lit(None).cast("long")), layers), *layers.partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*layers.partition_cols).parquet(layers.harmonized))


def seed_raw(spark: SparkSession, layers: Layers, raw: DataFrame, load_history: DataFrame) -> None:
    """Create the raw table and its load history from existing ones."""
    append_raw(layers, raw.repartitionByRange("_load_id"), raw)
    load_history.select(*LOAD_HISTORY_SCHEMA.names).write.parquet(layers.load_history)


def seed_analytics(spark: SparkSession, layers: Layers) -> None:
    """Write the analytics table (the daily projection) from the stored harmonized table."""
    (read_harmonized_stored(spark, layers).select("series_id", "data_date", "value", *layers.partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*layers.partition_cols).parquet(layers.analytics))


def read_analytics(spark: SparkSession, layers: Layers) -> DataFrame:
    schema = T.StructType([T.StructField("series_id", T.StringType()),
                           T.StructField("data_date", T.DateType()),
                           T.StructField("value", T.DecimalType(5, 2))] + _partition_fields(layers))
    return read_parquet_or_empty(spark, layers.analytics, schema)


VINTAGE_SCHEMA = "series_id STRING, data_date DATE, version INT, value DECIMAL(5,2), valid_from TIMESTAMP, valid_to TIMESTAMP"


def write_vintages(layers: Layers, history: DataFrame) -> None:
    """Write a vintage history, partitioned by the year in which each value became known, so that
    a query for a past moment does not read what was learnt in later years."""
    (history.withColumn("known_year", F.year("valid_from")).repartitionByRange("known_year", "valid_from", "series_id", "data_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("known_year").parquet(layers.vintages))


def read_vintages(spark: SparkSession, layers: Layers, moment: dt.datetime | None = None) -> DataFrame:
    """The stored vintage history, or the observations as they were known at one ``moment`` (UTC)."""
    history = read_parquet_or_empty(spark, layers.vintages, f"{VINTAGE_SCHEMA}, known_year INT")
    if moment is not None:
        history = known_at(history.filter(F.col("known_year") <= moment.year), as_timestamp_lit(moment))
    return history.drop("known_year")


def _table_specs(layers: Layers) -> list[tuple[str, str, str, str, list[str]]]:
    env = layers.env.lower()
    parts = layers.partition_cols
    part_ddl = ", ".join(f"{c} INT" for c in parts)
    return [
        (f"{env}_raw", "raw_observations", layers.raw,
         "series_id STRING, data_date DATE, value DECIMAL(5,2), _load_id BIGINT, through_load BIGINT", ["through_load"]),
        (f"{env}_raw", "load_history", layers.load_history,
         "load_id BIGINT, file_path STRING, file_size BIGINT, file_modified_at TIMESTAMP, loaded_at TIMESTAMP, "
         "rows_loaded BIGINT, errors_seen BIGINT, status STRING, forced BOOLEAN", []),
        (f"{env}_harmonized", "harmonized_observations", layers.harmonized,
         f"series_id STRING, data_date DATE, value DECIMAL(5,2), created_date TIMESTAMP, _load_id BIGINT, {part_ddl}",
         parts),
        (f"{env}_analytics", "analytics_observations", layers.analytics,
         f"series_id STRING, data_date DATE, value DECIMAL(5,2), {part_ddl}", parts),
        (f"{env}_analytics", "weekly_averages", layers.weekly,
         "series_id STRING, week_start DATE, week_end DATE, avg_percentage DECIMAL(9,6), wyear INT", ["wyear"]),
    ]


def register_catalog(spark: SparkSession, layers: Layers, replace: bool = False) -> list[str]:
    """Create the environment's databases (``<env>_raw``, ``<env>_harmonized``,
    ``<env>_analytics``) and register each table over its folder, creating it if absent
    (or dropping and re-creating it with ``replace``).  Returns the table names."""
    names = []
    for db, table, path, columns, parts in _table_specs(layers):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        name = f"{db}.{table}"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{partitioned} LOCATION '{path}'")
        if parts and fs.exists(spark, path):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        names.append(name)
    return names
