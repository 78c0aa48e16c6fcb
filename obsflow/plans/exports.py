"""JSON exports of the analytics views: records per series, response bundles and
bulk JSON lines, and the parse back into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import SERIES_KEYS
from obsflow.functions.numeric import percent_change, percent_label
from obsflow.operators import analytics as A
from obsflow.operators.ordered import spread

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def records_json(df: DataFrame, order_by: Sequence[Column], fields: Sequence[str],
                 keys: Sequence[str] = SERIES_KEYS, out_col: str = "records") -> DataFrame:
    """Per series, one JSON array text of records holding ``fields``, ordered by
    ``order_by``; NULL values keep their keys.

    The records of a series are gathered into one array because the array *is* the
    output; the array holds one series' rows only.
    """
    sort_key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order_by)])
    rec = F.struct(*[F.col(f) for f in fields])
    g = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(sort_key.alias("k"), rec.alias("r"))))
                              .alias("_items"))
    return g.select(*keys, F.to_json(F.transform("_items", lambda x: x.getField("r")), JSON_OPTIONS)
                    .alias(out_col))


def yearly_records(harmonized: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    y = A.yearly_average(harmonized, keys)
    return records_json(y, [F.col("year")], ["year", "average_value"], keys, "yearly")


def monthly_records(harmonized: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    m = A.monthly_average_numbered(harmonized, keys)
    return records_json(m, [F.col("year"), F.col("month_no")], ["year", "month", "average_value"], keys,
                        "monthly")


def day_over_day_records(harmonized: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Day-over-day records in the view's row order (date, then value with NULL first,
    then write time)."""
    d = A.previous_value(harmonized, keys, fill=0, out_col="previous_day_value")
    d = d.select(*keys, F.col("data_date").alias("date"), F.col("value").alias("current_value"),
                 "previous_day_value",
                 percent_label(percent_change("value", "previous_day_value")).alias("percent_difference"),
                 F.col("created_date") if "created_date" in harmonized.columns else F.lit(None).alias("created_date"))
    order = [F.col("date"), F.col("current_value").isNotNull(), F.col("current_value"), F.col("created_date")]
    return records_json(d, order, ["date", "current_value", "previous_day_value", "percent_difference"], keys,
                        "daily")


def bundles(harmonized: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series with observations: status 200 and the monthly, yearly and
    day-over-day JSON texts, in that order.  The day-over-day records hold every row, so they
    are dealt out by the number of rows and a task need not spill them."""
    h = A.dated(harmonized)
    m, y, d = monthly_records(h, keys), yearly_records(h, keys), day_over_day_records(A.dated(spread(harmonized, *keys)), keys)
    j = m.join(y, on=list(keys), how="full_outer").join(d, on=list(keys), how="full_outer")
    empty = F.lit("[]")
    return j.select(*keys, F.lit(200).alias("status_code"),
                    F.array(F.coalesce("monthly", empty), F.coalesce("yearly", empty),
                            F.coalesce("daily", empty)).alias("body"))


DAY_OVER_DAY_RECORD = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("current_value", T.DecimalType(5, 2)),
    T.StructField("previous_day_value", T.DecimalType(5, 2)),
    T.StructField("percent_difference", T.StringType()),
]))


def parse_day_over_day(bundle_df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The day-over-day text of each bundle back as typed rows."""
    parsed = bundle_df.select(*keys, F.inline(F.from_json(F.get(F.col("body"), 2), DAY_OVER_DAY_RECORD)))
    return parsed.select(*keys, F.to_date("date", "yyyy-MM-dd").alias("date"), "current_value",
                         "previous_day_value", "percent_difference")


def parse_records(df: DataFrame, json_col, record_schema: T.StructType,
                  keep: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One typed row per record of a JSON array text (``[]`` gives no rows)."""
    col = F.col(json_col) if isinstance(json_col, str) else json_col
    return df.select(*keep, F.inline(F.from_json(col, T.ArrayType(record_schema))))
