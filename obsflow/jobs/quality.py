"""Data-quality jobs over the harmonized, raw and load-history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import analytics as A
from obsflow.operators import quality as Q
from obsflow.session import apply_job_conf
from obsflow.sources import tables


def date_gaps(spark: SparkSession, folder: str, max_days: int = 3) -> DataFrame:
    """Observations more than ``max_days`` after their series' previous distinct date."""
    apply_job_conf(spark)
    return Q.date_gaps(tables.harmonized(spark, folder), max_days)


def weekday_completeness(spark: SparkSession, folder: str, start=dt.date(2020, 2, 23),
                         as_of=dt.date(2027, 1, 1)) -> DataFrame:
    """Rows held in ``[start, as_of)`` per series against the weekdays of that span."""
    apply_job_conf(spark)
    return Q.weekday_completeness(tables.harmonized(spark, folder), start, as_of)


def missing_weekdays(spark: SparkSession, folder: str, start=dt.date(2020, 2, 23),
                     as_of=dt.date(2027, 1, 1)) -> DataFrame:
    """Every weekday of ``[start, as_of)`` on which a series has no row at all."""
    apply_job_conf(spark)
    return Q.missing_weekdays(tables.harmonized(spark, folder), start, as_of)


def duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates a series holds more than once (its NULL dates form one group)."""
    apply_job_conf(spark)
    return Q.duplicate_dates(tables.harmonized(spark, folder))


def series_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One data-quality line per series: rows, NULLs, repeats, gaps and missing weekdays."""
    apply_job_conf(spark)
    return Q.series_quality_report(tables.harmonized(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per series, all rows counted, as the first-backfill check uses them."""
    apply_job_conf(spark)
    return A.row_count(tables.raw(spark, folder))


def load_history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each load reports against the raw rows present under its load id."""
    apply_job_conf(spark)
    return Q.load_history_reconcile(tables.load_history(spark, folder), tables.raw(spark, folder))


def raw_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and date in raw: deliveries, loads, distinct values, first and latest value."""
    apply_job_conf(spark)
    return Q.raw_revision_summary(tables.raw(spark, folder))


def stale_file_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads that appended an unchanged file again, with the first load of that file."""
    apply_job_conf(spark)
    return Q.stale_file_reloads(tables.load_history(spark, folder), tables.raw(spark, folder))


# Reference SQL (DuckDB dialect) for the jobs above.

DATE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT series_id, data_date FROM harmonized_observations WHERE data_date IS NOT NULL),
l AS (SELECT series_id, data_date, lag(data_date) OVER (PARTITION BY series_id ORDER BY data_date) AS prev_date FROM d)
SELECT series_id, data_date, prev_date, (data_date - prev_date)::INT AS gap_days
FROM l WHERE data_date - prev_date > 3
"""

WEEKDAY_COMPLETENESS_SQL = """
WITH s AS (SELECT DISTINCT series_id FROM harmonized_observations),
cal AS (SELECT d::DATE AS d FROM generate_series(DATE '2020-02-23', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
        WHERE isodow(d) < 6),
e AS (SELECT count(*) AS expected FROM cal),
a AS (SELECT series_id, count(*) AS actual_rows FROM harmonized_observations
      WHERE data_date >= DATE '2020-02-23' AND data_date < DATE '2027-01-01' GROUP BY 1),
p AS (SELECT series_id, count(DISTINCT data_date) AS present FROM harmonized_observations
      WHERE data_date IN (SELECT d FROM cal) GROUP BY 1)
SELECT s.series_id, coalesce(a.actual_rows, 0) AS actual_rows, e.expected AS expected_weekdays,
       e.expected - coalesce(p.present, 0) AS missing_weekdays,
       coalesce(a.actual_rows, 0) = e.expected AS complete
FROM s CROSS JOIN e LEFT JOIN a ON a.series_id = s.series_id LEFT JOIN p ON p.series_id = s.series_id
"""

MISSING_WEEKDAYS_SQL = """
WITH s AS (SELECT DISTINCT series_id FROM harmonized_observations),
cal AS (SELECT d::DATE AS d FROM generate_series(DATE '2020-02-23', DATE '2026-12-31', INTERVAL 1 DAY) t(d)
        WHERE isodow(d) < 6)
SELECT s.series_id, cal.d AS missing_date FROM s CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM harmonized_observations h
                  WHERE h.series_id = s.series_id AND h.data_date = cal.d)
"""

DUPLICATE_DATES_SQL = """
SELECT series_id, data_date, count(*) AS row_count FROM harmonized_observations
GROUP BY 1, 2 HAVING count(*) > 1
"""

SERIES_QUALITY_SQL = """
WITH base AS (
  SELECT series_id, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
         count(*) FILTER (WHERE data_date IS NULL) AS null_dates,
         min(data_date) AS first_date, max(data_date) AS last_date
  FROM harmonized_observations GROUP BY 1),
rep AS (SELECT series_id, count(*) AS repeated_dates FROM (
          SELECT series_id, data_date FROM harmonized_observations WHERE data_date IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
d AS (SELECT DISTINCT series_id, data_date FROM harmonized_observations WHERE data_date IS NOT NULL),
g AS (SELECT series_id, count(*) FILTER (WHERE data_date - prev > 3) AS long_gaps FROM (
        SELECT series_id, data_date, lag(data_date) OVER (PARTITION BY series_id ORDER BY data_date) AS prev FROM d)
      GROUP BY 1),
cal AS (SELECT b.series_id, unnest(generate_series(b.first_date, b.last_date, INTERVAL 1 DAY))::DATE AS day
        FROM base b WHERE b.first_date IS NOT NULL),
m AS (SELECT c.series_id, count(*) AS missing FROM cal c
      WHERE isodow(c.day) < 6 AND NOT EXISTS (
        SELECT 1 FROM d WHERE d.series_id = c.series_id AND d.data_date = c.day) GROUP BY 1)
SELECT b.series_id, b.rows, b.null_values, b.null_dates, coalesce(rep.repeated_dates, 0) AS repeated_dates,
       b.first_date, b.last_date, coalesce(g.long_gaps, 0) AS long_gaps, coalesce(m.missing, 0) AS missing_weekdays
FROM base b LEFT JOIN rep USING (series_id) LEFT JOIN g USING (series_id) LEFT JOIN m USING (series_id)
"""

ROW_COUNT_SQL = """
SELECT series_id, count(*) AS row_count FROM raw_observations GROUP BY 1
"""

LOAD_HISTORY_RECONCILE_SQL = """
WITH c AS (SELECT _load_id AS load_id, count(*) AS rows_in_raw FROM raw_observations GROUP BY 1)
SELECT coalesce(h.load_id, c.load_id) AS load_id, h.status, h.rows_loaded,
       coalesce(c.rows_in_raw, 0) AS rows_in_raw,
       coalesce(h.rows_loaded = coalesce(c.rows_in_raw, 0), false) AS matches
FROM load_history h FULL OUTER JOIN c ON h.load_id = c.load_id
"""

RAW_REVISION_SQL = """
WITH r AS (SELECT * FROM raw_observations WHERE data_date IS NOT NULL),
k AS (SELECT series_id, data_date, count(*) AS deliveries, count(DISTINCT _load_id) AS loads,
             count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
             min(_load_id) AS lo, max(_load_id) AS hi
      FROM r GROUP BY 1, 2)
SELECT k.series_id, k.data_date, k.deliveries, k.loads, k.distinct_values, k.distinct_values > 1 AS revised,
       (SELECT max(value) FROM r WHERE r.series_id = k.series_id AND r.data_date = k.data_date AND r._load_id = k.lo) AS first_value,
       (SELECT max(value) FROM r WHERE r.series_id = k.series_id AND r.data_date = k.data_date AND r._load_id = k.hi) AS latest_value
FROM k
"""

STALE_FILE_RELOADS_SQL = """
WITH ok AS (SELECT * FROM load_history WHERE status <> 'LOAD_FAILED'),
f AS (SELECT a.load_id, a.file_path, min(b.load_id) AS first_load_id, any_value(a.forced) AS forced
      FROM ok a JOIN ok b ON a.file_path = b.file_path AND a.file_size = b.file_size
        AND a.file_modified_at = b.file_modified_at AND b.load_id < a.load_id
      GROUP BY a.load_id, a.file_path),
c AS (SELECT _load_id, count(*) AS n FROM raw_observations GROUP BY 1)
SELECT f.load_id, f.file_path, f.first_load_id, f.forced, coalesce(c.n, 0) AS rows_in_raw
FROM f LEFT JOIN c ON c._load_id = f.load_id
"""
