"""Jobs on past states of the data: which value was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import vintages as V
from obsflow.plans.layers import Layers, read_vintages, write_vintages
from obsflow.session import apply_job_conf, new_workspace
from obsflow.sources import tables


def vintage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write, as a table, which value of each observation was known from when until when."""
    apply_job_conf(spark)
    layers = Layers(new_workspace(spark, "vintages"))
    write_vintages(layers, V.vintages(tables.raw(spark, folder), tables.load_history(spark, folder)))
    return read_vintages(spark, layers)


def point_in_time_panel(spark: SparkSession, folder: str, first_month: str = "2020-03", last_month: str = "2026-12") -> DataFrame:
    """Each series' latest value at every month end as it was known then, without later revisions."""
    apply_job_conf(spark)
    history = V.vintages(tables.raw(spark, folder), tables.load_history(spark, folder))
    return V.month_end_panel(history, first_month, last_month)


# Reference SQL (DuckDB dialect) for the jobs above.

VINTAGE_SQL = """
WITH d AS (SELECT series_id, data_date, load_id, loaded_at, max(value) AS value
           FROM raw_observations JOIN load_history ON load_id = _load_id WHERE data_date IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT series_id, data_date, loaded_at AS valid_from FROM d),
k AS (SELECT t.*, max(d.load_id) AS load_id FROM t JOIN d USING (series_id, data_date) WHERE d.loaded_at <= t.valid_from GROUP BY ALL),
v AS (SELECT k.*, d.value, row_number() OVER w AS n, lag(d.value) OVER w AS before
      FROM k JOIN d USING (series_id, data_date, load_id) WINDOW w AS (PARTITION BY k.series_id, k.data_date ORDER BY valid_from))
SELECT series_id, data_date, row_number() OVER w AS version, value, valid_from, lead(valid_from) OVER w AS valid_to
FROM v WHERE n = 1 OR value IS DISTINCT FROM before WINDOW w AS (PARTITION BY series_id, data_date ORDER BY valid_from)
"""

MONTH_END_PANEL_SQL = "WITH h AS (" + VINTAGE_SQL + """),
m AS (SELECT last_day(d::DATE) AS month_end, (d + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC' AS closed
      FROM generate_series(TIMESTAMP '2020-03-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(d)),
p AS (SELECT month_end, series_id, max(data_date) AS data_date, arg_max(value, data_date) AS value
      FROM m JOIN h ON valid_from < closed AND (valid_to IS NULL OR valid_to >= closed) AND data_date <= month_end
      WHERE value IS NOT NULL GROUP BY ALL)
SELECT p.*, p.month_end - p.data_date AS age_days, h.value AS current_value
FROM p JOIN h ON h.series_id = p.series_id AND h.data_date = p.data_date AND h.valid_to IS NULL
"""
