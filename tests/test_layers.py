"""Layer tables registered in the catalog read the same rows as their folders."""

from pyspark.sql import functions as F

from obsflow.jobs.merges import prepare_workspace
from obsflow.plans import derived
from obsflow.plans.layers import Layers, read_harmonized, register_catalog, seed_harmonized
from tests.helpers import data_dir


def test_register_catalog(spark):
    layers = prepare_workspace(spark, data_dir("sf0.001"), "catalog", weekly=True)
    names = register_catalog(spark, layers)
    assert "prod_harmonized.harmonized_observations" in names
    n = spark.sql("SELECT count(*) AS n FROM prod_harmonized.harmonized_observations").collect()[0].n
    assert n == read_harmonized(spark, layers).count()
    assert spark.sql("SELECT count(*) AS n FROM prod_analytics.weekly_averages").collect()[0].n > 0
    assert spark.sql("SELECT count(*) AS n FROM prod_raw.raw_observations").collect()[0].n == 0
    register_catalog(spark, layers, replace=True)


def counted(spark, rows):
    """The rows, and an accumulator of how many were computed."""
    computed = spark.sparkContext.accumulator(0)

    def seen(_):
        computed.add(1)
        return True

    return rows.filter(F.udf(seen, "boolean")("series_id")), computed


def observations(spark):
    return spark.range(300).selectExpr("concat('S', id % 3) series_id", "date_add(date'2020-01-01', cast(id * 5 as int)) data_date",
                                       "cast(id % 7 as decimal(5,2)) value", "timestamp'2024-01-01' created_date")


def test_seeding_computes_each_row_once(spark, tmp_path):
    layers = Layers(str(tmp_path))
    rows, computed = counted(spark, observations(spark))
    seed_harmonized(spark, layers, rows)
    assert computed.value == read_harmonized(spark, layers).count() == 300


def test_seeding_day_over_day_computes_each_row_once(spark, tmp_path, monkeypatch):
    layers, compute, computed = Layers(str(tmp_path)), derived.A.current_vs_previous, []

    def current_vs_previous(*args, **options):
        rows, n = counted(spark, compute(*args, **options))
        computed.append(n)
        return rows

    monkeypatch.setattr(derived.A, "current_vs_previous", current_vs_previous)
    derived.seed_day_over_day(spark, layers, observations(spark))
    assert [n.value for n in computed] == [derived.read_day_over_day(spark, layers).count()] == [300]
