"""Schemas and readers of the project's tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Reads go through ``spark.read.parquet`` so that Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(5, 2)

RAW_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("_load_id", T.LongType()),
])

HARMONIZED_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("created_date", T.TimestampType()),
])

LOAD_HISTORY_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("errors_seen", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("forced", T.BooleanType()),
])

TABLE_NAMES = (
    "series_catalog", "api_responses", "staged_files", "load_history",
    "raw_observations", "harmonized_observations",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one project table from a table folder."""
    return spark.read.parquet(table_path(folder, name))


def harmonized(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "harmonized_observations")


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_observations")


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_history")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def run_day_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_day_responses")


def staged_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_files")


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_catalog")
