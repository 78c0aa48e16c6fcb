"""A new environment set up in one call."""

import pytest

from obsflow.jobs import bootstrap as J
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("env,scale", [("PROD", "sf0.001"), ("PROD", "odd"), ("dev", "odd"), ("none", "odd")])
def test_bootstrap_matches_sql_and_publishes_views(spark, env, scale):
    folder = data_dir(scale)
    found = J.environment_bootstrap(spark, folder, env)
    sql = J.BOOTSTRAP_SQL.replace("'PROD'", f"'{env.upper()}'")
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(folder), sql, found.columns))
    assert spark.table(f"{env}_analytics.curr_vs_prev_analytics").count() == found.count()
    assert spark.table(f"{env}_harmonized.harmonized_observations").count() == found.count()
    for layer in ("raw", "harmonized", "analytics"):  # made by this test; the tables' files stay
        spark.sql(f"DROP DATABASE {env}_{layer} CASCADE")
