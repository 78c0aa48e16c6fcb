"""obsflow: incremental ingestion and analytics of daily time series on Apache Spark.

Observations travel from logged API answers and staged CSV files into an append-only
raw table, are merged into a harmonized table with last-load-wins upserts, and are
served as day-over-day, weekly, monthly and yearly analytics, filled calendars,
data-quality reports and JSON exports.  Every operator works on many series at once:
series are identified by key columns (``series_id`` by default).
"""

__version__ = "0.1.0"

SERIES_KEYS = ("series_id",)
