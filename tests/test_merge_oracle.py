"""Merge jobs against reference SQL, plus the merge laws."""

import pytest

from obsflow.jobs import merges as J
from obsflow.operators import analytics as A
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (J.raw_to_harmonized_merge, J.MERGE_SQL),
    (J.analytics_table_refresh, J.ANALYTICS_REFRESH_SQL),
    (J.interrupted_merge_recovery, J.MERGE_SQL),
    (J.per_load_merge_replay, J.PER_LOAD_REPLAY_SQL),
    (J.full_backfill_merge, J.FULL_BACKFILL_SQL),
    (J.change_rows_distinct, J.CHANGE_ROWS_DISTINCT_SQL),
    (J.pending_changes_by_series, J.PENDING_BY_SERIES_SQL),
    (J.merge_if_pending, J.MERGE_IF_PENDING_SQL),
    (J.weekly_table_refresh, J.WEEKLY_REFRESH_SQL),
    (J.update_table_procedure, J.UPDATE_TABLE_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))


@pytest.mark.parametrize("job,sql", CASES[5:7], ids=[c[0].__name__ for c in CASES[5:7]])
def test_backlog_jobs_on_odd_rows(spark, job, sql):
    folder = data_dir("odd")
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))


# The odd tables hold loads with two different values for one series and date, which
# no merge may resolve silently.
@pytest.mark.parametrize("job", [J.raw_to_harmonized_merge, J.per_load_merge_replay, J.full_backfill_merge],
                         ids=lambda j: j.__name__)
def test_conflicting_load_fails_the_merge(spark, job):
    with pytest.raises(Exception, match="conflicting values"):
        job(spark, data_dir("odd"))


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_weekly_refresh_equals_recompute(spark, scale):
    folder = data_dir(scale)
    stored = J.weekly_table_refresh(spark, folder)
    merged = J.raw_to_harmonized_merge(spark, folder)
    assert_same_rows(rows_of_spark(stored), rows_of_spark(A.weekly_average(merged), stored.columns))


def test_update_table_procedure_status(spark):
    out = J.update_table_procedure(spark, data_dir("sf0.001"))
    assert [tuple(r) for r in out.collect()] == [(1,)]


def test_update_table_unknown_name_raises(spark):
    with pytest.raises(Exception):
        J.update_table(spark, "no_such_db.no_such_table", "no_such_db.other")


def test_bucketed_layout_gives_the_same_merge(spark):
    folder = data_dir("sf0.001")
    plain = rows_of_spark(J.raw_to_harmonized_merge(spark, folder))
    assert_same_rows(rows_of_spark(J.raw_to_harmonized_merge(spark, folder, series_buckets=4)), plain)
    assert_same_rows(rows_of_spark(J.interrupted_merge_recovery(spark, folder, series_buckets=4)), plain)
    assert_same_rows(rows_of_spark(J.analytics_table_refresh(spark, folder, series_buckets=4)),
                     [r[:3] for r in plain])


def test_merge_rewrites_only_changed_partitions(spark):
    import glob
    import os

    from obsflow.plans import merge as PM
    from obsflow.plans.layers import read_harmonized_stored
    from obsflow.sources import tables
    folder = data_dir("sf0.001")
    layers = J.prepare_workspace(spark, folder, "partition-check", series_buckets=4)
    root = layers.harmonized
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/year=*/bucket=*/*.parquet")}
    parts = PM.merge_pending(spark, layers, tables.raw(spark, folder), tables.load_history(spark, folder),
                             J.DEFAULT_NOW)
    changed = {f"year={y}/bucket={b}" if y is not None else f"year=__HIVE_DEFAULT_PARTITION__/bucket={b}"
               for y, b in parts}
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/year=*/bucket=*/*.parquet")}
    for path, mtime in before.items():
        part = "/".join(path.split("/")[-3:-1])
        if part not in changed:
            assert after.get(path) == mtime
    assert read_harmonized_stored(spark, layers).count() > 0
