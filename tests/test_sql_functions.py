"""The percent functions as SQL functions, and the stage folder scan by pattern."""

import pytest

from obsflow.functions.sql import register_sql_functions


@pytest.mark.parametrize("curr,prev,want", [(100, 50, 100.0), (5, 0, 100.0), (0, 5, -100.0), (0, 0, 100.0),
                                            (None, 0, 100.0), (None, 1, None), (1, 3, -66.66),
                                            (0.12, 0.10, 20.0)])
def test_percent_profit_loss(spark, curr, prev, want):
    register_sql_functions(spark)
    c = "NULL" if curr is None else curr
    got = spark.sql(f"SELECT calculate_percent_profit_loss({c}, {prev}) AS x").collect()[0].x
    assert got == want


def test_percent_change_strict(spark):
    register_sql_functions(spark)
    assert spark.sql("SELECT percent_change_strict(100, 50) AS x").collect()[0].x == -50.0
    assert spark.sql("SELECT percent_change_strict(1, 3) AS x").collect()[0].x == 200.0
    with pytest.raises(Exception):
        spark.sql("SELECT percent_change_strict(0, 5) AS x").collect()


def test_stage_folder_scan_by_pattern(spark, tmp_path):
    from obsflow.plans.ingest import stage_listing
    # Made-up stage folder for the test.
    run = tmp_path / "obs" / "run_date=2024-01-02"
    run.mkdir(parents=True)
    (run / "part-00000-0123abcd.csv").write_text("series_id,date,value\nA,2024-01-02,1\n")
    (run / "other.csv").write_text("x\n")
    pattern = r"obs/run_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/part-[0-9]{5}-[0-9a-f]{8}[.]csv"
    got = [r.file_path.rsplit("/", 1)[-1] for r in stage_listing(spark, str(tmp_path), pattern).collect()]
    assert got == ["part-00000-0123abcd.csv"]
