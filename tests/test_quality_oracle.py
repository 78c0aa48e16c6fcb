"""Quality jobs against their reference SQL."""

import pytest

from obsflow.jobs import quality as J
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (J.date_gaps, J.DATE_GAPS_SQL),
    (J.weekday_completeness, J.WEEKDAY_COMPLETENESS_SQL),
    (J.missing_weekdays, J.MISSING_WEEKDAYS_SQL),
    (J.duplicate_dates, J.DUPLICATE_DATES_SQL),
    (J.series_quality_report, J.SERIES_QUALITY_SQL),
    (J.row_count, J.ROW_COUNT_SQL),
    (J.load_history_reconcile, J.LOAD_HISTORY_RECONCILE_SQL),
    (J.raw_revision_summary, J.RAW_REVISION_SQL),
    (J.stale_file_reloads, J.STALE_FILE_RELOADS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))
