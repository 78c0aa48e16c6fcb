"""Small column functions on built rows, including odd ones (NULL, zero, negative,
bad text)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.dates import date_range, normalize_date, week_start
from obsflow.functions.numeric import null_default, percent_label, trunc_number
from obsflow.operators.merge import inserts_only
from obsflow.plans.exports import parse_records

D = decimal.Decimal


def test_trunc_and_default(spark):
    df = spark.createDataFrame([(D("1.239"),), (D("-1.239"),), (None,)], "x decimal(6,3)")
    got = [(r.t, r.n) for r in df.select(trunc_number("x").alias("t"), null_default("x").alias("n")).collect()]
    assert got == [(D("1.23"), D("1.239")), (D("-1.23"), D("-1.239")), (None, D("0"))]


def test_labels(spark):
    df = spark.createDataFrame([(D("6.45"),), (D("100.00"),), (D("-0.50"),), (D("0.00"),), (None,)],
                               "x decimal(12,2)")
    assert [r.l for r in df.select(percent_label("x").alias("l")).collect()] == [
        "6.45 %", "100 %", "-0.5 %", "0 %", None]


def test_dates(spark):
    df = spark.createDataFrame([("2024-01-03", dt.date(2024, 1, 3)), ("2024-02-30", dt.date(2024, 1, 1)),
                                ("bad", dt.date(2023, 12, 31))], "s string, d date")
    rows = df.select(normalize_date("s").alias("n"), week_start("d").alias("w"),
                     F.size(date_range(F.col("d"), F.lit(dt.date(2024, 1, 2)))).alias("k")).collect()
    assert [(r.n, r.w, r.k) for r in rows] == [
        ("2024-01-03", dt.date(2024, 1, 1), 0), (None, dt.date(2024, 1, 1), 2), (None, dt.date(2023, 12, 25), 3)]


def test_inserts_only_and_records(spark):
    ch = spark.createDataFrame([("A", "INSERT"), ("A", "DELETE")], "series_id string, _action string")
    assert [r._action for r in inserts_only(ch).collect()] == ["INSERT"]
    texts = spark.createDataFrame([("A", '[{"year":2023,"average_value":-0.02},{"year":2024,"average_value":null}]'),
                                   ("B", "[]")], "series_id string, t string")
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("average_value", T.DecimalType(5, 2))])
    rows = sorted((r.series_id, r.year, r.average_value) for r in parse_records(texts, "t", schema).collect())
    assert rows == [("A", 2023, D("-0.02")), ("A", 2024, None)]
