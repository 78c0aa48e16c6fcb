"""Export and publishing jobs: JSON records, response bundles, bulk JSON lines and SQL
views for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import fs
from obsflow.jobs import analytics as AJ
from obsflow.operators import analytics as A
from obsflow.plans import exports as E
from obsflow.plans.layers import Layers, seed_analytics, seed_harmonized
from obsflow.session import apply_job_conf, new_workspace
from obsflow.sources import tables


def yearly_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog series, its yearly averages as one JSON array text (``[]`` if none)."""
    apply_job_conf(spark)
    recs = E.yearly_records(A.dated(tables.harmonized(spark, folder)))
    catalog = tables.series_catalog(spark, folder).select("series_id")
    return (catalog.join(recs, on="series_id", how="left")
            .select("series_id", F.coalesce("yearly", F.lit("[]")).alias("records")))


YEARLY_EXPORT_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("average_value", T.DecimalType(5, 2))])


def analytics_json_export(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """Write the yearly view as JSON lines (NULLs written as null), replacing earlier
    output, and return the records read back from the folder."""
    apply_job_conf(spark)
    export_path = export_path or Layers(new_workspace(spark, "export")).export + "/yearly"
    y = A.yearly_average(tables.harmonized(spark, folder))
    y.write.mode("overwrite").options(**E.JSON_OPTIONS).json(export_path)
    return spark.read.schema(YEARLY_EXPORT_SCHEMA).json(export_path)


BUNDLE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.ArrayType(T.StringType()))])


def analytics_bundle_export(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """Per series, a bundle of status 200 and the monthly, yearly and day-over-day JSON
    texts, written as compressed JSON files to an export folder and returned as read back."""
    apply_job_conf(spark)
    export_path = export_path or Layers(new_workspace(spark, "bundles")).export + "/bundles"
    E.bundles(tables.harmonized(spark, folder)).write.mode("overwrite").json(export_path, compression="gzip")
    return spark.read.schema(BUNDLE_SCHEMA).json(export_path)


def bundle_roundtrip_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bundles, then parse their day-over-day texts back into rows."""
    return E.parse_day_over_day(analytics_bundle_export(spark, folder))


# Spark SQL of the published views, over a table of (series_id, data_date, value).
VIEW_SQL = {
    "curr_vs_prev_analytics": """
        SELECT series_id, date, current_value, previous_day_value,
               CASE WHEN previous_day_value = 0 THEN '100 %'
                    WHEN current_value IS NULL THEN NULL
                    ELSE concat(format_number(CAST(CAST(((current_value - previous_day_value) * 10000)
                                div previous_day_value AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)), '0.##'), ' %')
               END AS percent_difference
        FROM (SELECT series_id, data_date AS date, value AS current_value,
                     CAST(coalesce(lag(value) OVER (PARTITION BY series_id
                          ORDER BY data_date, value ASC NULLS FIRST), 0) AS DECIMAL(5, 2)) AS previous_day_value
              FROM {source} WHERE data_date IS NOT NULL)""",
    "year_wise_analytics": """
        SELECT series_id, year(data_date) AS year,
               CAST(CAST((sum(value) * 100) div nullif(count(value), 0) AS DECIMAL(20, 0)) * 0.01
                    AS DECIMAL(5, 2)) AS average_value
        FROM {source} WHERE data_date IS NOT NULL GROUP BY series_id, year(data_date)""",
    "month_wise_analytics": """
        SELECT series_id, year, month, average_value FROM (
          SELECT series_id, year(data_date) AS year, month(data_date) AS month_no,
                 date_format(min(data_date), 'MMM') AS month,
                 CAST(CAST((sum(value) * 100) div nullif(count(value), 0) AS DECIMAL(20, 0)) * 0.01
                      AS DECIMAL(5, 2)) AS average_value
          FROM {source} WHERE data_date IS NOT NULL GROUP BY series_id, year(data_date), month(data_date))""",
}


def publish_views(spark: SparkSession, analytics_path: str, env: str = "PROD") -> DataFrame:
    """Create the environment's analytics database, register the analytics table in it
    and (re)create the three views over it.  Returns each view's row count."""
    db = f"{env.lower()}_analytics"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP TABLE IF EXISTS {db}.analytics_observations")
    # A table without rows yet has no file to take the columns from.
    partitions = [p.split("=")[0] for p in fs.list_names(spark, analytics_path) if "=" in p]
    columns = "" if partitions else "(series_id STRING, data_date DATE, value DECIMAL(5,2), year INT)"
    by_year = "" if partitions else "PARTITIONED BY (year)"
    spark.sql(f"CREATE TABLE {db}.analytics_observations {columns} USING parquet {by_year} LOCATION '{analytics_path}'")
    spark.sql(f"ALTER TABLE {db}.analytics_observations RECOVER PARTITIONS")
    rows = []
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS " + sql.format(source=f"{db}.analytics_observations"))
        rows.append((env, name, spark.table(f"{db}.{name}").count()))
    return spark.createDataFrame(rows, "env STRING, view_name STRING, row_count BIGINT")


def analytics_views_publish(spark: SparkSession, folder: str, env: str = "PROD") -> DataFrame:
    """Write the analytics table from harmonized and publish the views over it."""
    apply_job_conf(spark)
    layers = Layers(new_workspace(spark, "views"), env.lower())
    seed_harmonized(spark, layers, tables.harmonized(spark, folder))
    seed_analytics(spark, layers)
    return publish_views(spark, layers.analytics, env)


# Reference SQL (DuckDB dialect) for the export jobs whose rows it can state.

YEARLY_EXPORT_SQL = AJ.YEARLY_AVERAGE_SQL
BUNDLE_ROUNDTRIP_SQL = AJ.DAY_OVER_DAY_SQL
VIEWS_PUBLISH_SQL = (
    "SELECT 'PROD' AS env, 'curr_vs_prev_analytics' AS view_name, count(*) AS row_count FROM ("
    + AJ.DAY_OVER_DAY_SQL + ") UNION ALL "
    "SELECT 'PROD', 'year_wise_analytics', count(*) FROM (" + AJ.YEARLY_AVERAGE_SQL + ") UNION ALL "
    "SELECT 'PROD', 'month_wise_analytics', count(*) FROM (" + AJ.MONTHLY_AVERAGE_SQL + ")")
