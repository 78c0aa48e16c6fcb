"""The command-line runner writes a job's result where it is told."""

from obsflow.__main__ import main, parse_value
from tests.helpers import data_dir


def test_cli_writes_result(spark, tmp_path):
    out = str(tmp_path / "yearly")
    main(["yearly_average", data_dir("sf0.001"), "--out", out, "--format", "json"])
    back = spark.read.json(out)
    assert back.count() == spark.read.parquet(f"{data_dir('sf0.001')}/harmonized_observations.parquet") \
        .selectExpr("series_id", "year(data_date) AS y").where("y IS NOT NULL").distinct().count()


def test_parameters_are_typed():
    import datetime as dt
    assert parse_value("2024-01-02") == dt.date(2024, 1, 2)
    assert parse_value("7") == 7
    assert parse_value("PROD") == "PROD"
