"""Monitoring jobs over the answer logs, the load history and the stored layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import monitoring as O
from obsflow.session import apply_job_conf
from obsflow.sources import tables


def delivery_timeliness(spark: SparkSession, folder: str, as_of=dt.date(2027, 1, 1), max_delay: int = 1) -> DataFrame:
    """Per series, how late its observations reach raw and how many weekdays it lags."""
    apply_job_conf(spark)
    return O.delivery_timeliness(tables.raw(spark, folder), tables.load_history(spark, folder), as_of, max_delay)


def run_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run day, how many fetches and loads ran and failed; skipped runs show as zeros."""
    apply_job_conf(spark)
    logs = [tables.api_responses(spark, folder), tables.read_table(spark, folder, "run_day_responses")]
    return O.run_health(logs, tables.load_history(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every series and date where harmonized disagrees with the raw loads merged into it."""
    apply_job_conf(spark)
    return O.layer_reconciliation(tables.raw(spark, folder), tables.load_history(spark, folder),
                                  tables.harmonized(spark, folder))


# Reference SQL (DuckDB dialect) for the jobs above.

DELIVERY_TIMELINESS_SQL = """
WITH cal AS (SELECT d::DATE AS d, sum((isodow(d) < 6)::INT) OVER (ORDER BY d) AS k
             FROM generate_series(DATE '1980-01-01', DATE '2030-01-01', INTERVAL 1 DAY) t(d)),
p AS (SELECT r.series_id, r.data_date, (min(l.loaded_at) AT TIME ZONE 'UTC')::DATE AS delivery
      FROM raw_observations r JOIN load_history l ON l.load_id = r._load_id
      WHERE r.data_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT series_id, min(delivery) AS first_delivery, max(data_date) AS last_date FROM p GROUP BY 1),
j AS (SELECT p.series_id, greatest(b.k - a.k, 0) AS delay
      FROM p JOIN f ON p.series_id = f.series_id AND p.data_date >= f.first_delivery
      JOIN cal a ON a.d = p.data_date JOIN cal b ON b.d = p.delivery),
s AS (SELECT series_id, count(*) AS dates, count(*) FILTER (WHERE delay > 1) AS late_dates, max(delay) AS longest_delay
      FROM j GROUP BY 1)
SELECT f.series_id, f.first_delivery, coalesce(s.dates, 0) AS dates, coalesce(s.late_dates, 0) AS late_dates,
       s.longest_delay::INT AS longest_delay, f.last_date,
       (SELECT count(*) FROM cal WHERE isodow(d) < 6 AND d > f.last_date AND d < DATE '2027-01-01') AS weekdays_behind
FROM f LEFT JOIN s ON s.series_id = f.series_id
"""

RUN_HEALTH_SQL = """
WITH q AS (SELECT DISTINCT ON (request_id) requested_at, body FROM api_responses
           UNION ALL SELECT DISTINCT ON (request_id) requested_at, body FROM run_day_responses),
r AS (SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS d, count(*) AS requests,
             count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.observations') = 'ARRAY'
                 THEN json_array_length(body, '$.observations') > 0 END, false)) AS failed_requests
      FROM q GROUP BY 1),
l AS (SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS d, count(*) AS loads,
             count(*) FILTER (WHERE status = 'LOAD_FAILED') AS failed_loads,
             count(*) FILTER (WHERE status = 'PARTIALLY_LOADED') AS partial_loads,
             sum(rows_loaded) AS rows_loaded, sum(errors_seen) AS errors_seen
      FROM load_history GROUP BY 1),
a AS (SELECT d FROM r UNION SELECT d FROM l),
cal AS (SELECT unnest(generate_series((SELECT min(d) FROM a), (SELECT max(d) FROM a), INTERVAL 1 DAY))::DATE AS d)
SELECT cal.d AS run_date, coalesce(requests, 0) AS requests, coalesce(failed_requests, 0) AS failed_requests,
       coalesce(loads, 0) AS loads, coalesce(failed_loads, 0) AS failed_loads, coalesce(partial_loads, 0) AS partial_loads,
       coalesce(rows_loaded, 0)::BIGINT AS rows_loaded, coalesce(errors_seen, 0)::BIGINT AS errors_seen
FROM cal LEFT JOIN r ON r.d = cal.d LEFT JOIN l ON l.d = cal.d
WHERE isodow(cal.d) < 6 OR r.d IS NOT NULL OR l.d IS NOT NULL
"""

LAYER_RECONCILIATION_SQL = """
WITH m AS (SELECT load_id FROM load_history WHERE loaded_at <= (SELECT max(created_date) FROM harmonized_observations)),
r AS (SELECT series_id, data_date, _load_id, max(value) AS value FROM raw_observations
      WHERE data_date IS NOT NULL AND _load_id IN (SELECT load_id FROM m) GROUP BY 1, 2, 3),
e AS (SELECT series_id, data_date, value FROM r
      QUALIFY row_number() OVER (PARTITION BY series_id, data_date ORDER BY _load_id DESC) = 1),
k AS (SELECT series_id, data_date FROM e
      UNION SELECT series_id, data_date FROM harmonized_observations WHERE data_date IS NOT NULL),
c AS (SELECT k.series_id, k.data_date, any_value(e.series_id) IS NOT NULL AS in_raw, max(e.value) AS expected_value,
             count(h.series_id) AS harmonized_rows,
             count(*) FILTER (WHERE h.series_id IS NOT NULL AND e.series_id IS NOT NULL
                              AND h.value IS NOT DISTINCT FROM e.value) AS matching_rows
      FROM k LEFT JOIN e ON e.series_id = k.series_id AND e.data_date = k.data_date
      LEFT JOIN harmonized_observations h ON h.series_id = k.series_id AND h.data_date = k.data_date
      GROUP BY 1, 2)
SELECT * FROM c WHERE NOT (in_raw AND harmonized_rows = 1 AND matching_rows = 1)
"""
