"""Payload jobs against reference SQL, plus small built payloads with every kind of dirt."""

import datetime as dt

import pytest

from obsflow.jobs import staging as J
from obsflow.sources import payloads as P
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (J.payload_flatten, J.PAYLOAD_FLATTEN_SQL),
    (J.payload_extract_to_stage, J.EXTRACT_STATUS_SQL),
    (J.extract_status_summary, J.EXTRACT_STATUS_SUMMARY_SQL),
    (J.observation_source_scan, J.OBSERVATION_SCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))


def _responses(spark):
    # Made-up answers for the test: one good body, and the failure kinds a fetch logs.
    good = ('{"count": 3, "observations": ['
            '{"realtime_start": "2024-01-03", "realtime_end": "2024-01-03", "date": "2024-01-01", "value": "."},'
            '{"realtime_start": "2024-01-03", "realtime_end": "2024-01-03", "date": "2024-01-02", "value": "0.125"},'
            '{"realtime_start": "2024-01-03", "realtime_end": "2024-01-03", "date": "2024-01-05", "value": "1000"}]}')
    rows = [
        (1, "AAA", dt.date(2024, 1, 1), dt.date(2024, 1, 2), 200, good),
        (1, "AAA", dt.date(2024, 1, 1), dt.date(2024, 1, 2), 200, good),
        (2, "AAA", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 429, "Too Many Requests"),
        (3, "BBB", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 200, '{"observations": [{"date": "2024-01-03", "val'),
        (4, "BBB", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 400, '{"error_code": 400, "error_message": "x"}'),
        (5, "BBB", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 200, '{"observations": []}'),
        (6, "BBB", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 500, None),
    ]
    return spark.createDataFrame(rows, "request_id long, series_id string, observation_start date, "
                                       "observation_end date, http_status int, body string")


def test_status_per_request(spark):
    got = sorted(tuple(r) for r in P.extract_status(_responses(spark)).collect())
    assert got == [(1, "AAA", 1, 3), (2, "AAA", 0, 0), (3, "BBB", 0, 0), (4, "BBB", 0, 0),
                   (5, "BBB", 0, 0), (6, "BBB", 0, 0)]


def test_scan_keeps_range_and_rounds(spark):
    got = sorted(tuple(r) for r in P.observation_scan(_responses(spark)).collect())
    import decimal
    assert got == [(1, 0, "AAA", dt.date(2024, 1, 1), None),
                   (1, 1, "AAA", dt.date(2024, 1, 2), decimal.Decimal("0.13"))]


def test_staged_files_hold_elements_in_order(spark, tmp_path):
    out = str(tmp_path / "stage")
    P.stage_payloads(_responses(spark), out).collect()
    import glob
    files = glob.glob(f"{out}/request_id=1/*.csv")
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == [
        "series_id,date,value", "AAA,2024-01-01,.", "AAA,2024-01-02,0.125", "AAA,2024-01-05,1000"]
    assert glob.glob(f"{out}/request_id=2*") == []


def test_staged_files_are_dealt_out_by_number(spark, tmp_path):
    # Made-up answers, all alike and small.
    body = '{"observations": [{"date": "2024-01-03", "value": "1"}]}'
    requests = spark.range(6 * P.FILES_PER_TASK).selectExpr("id as request_id", "'AAA' as series_id", f"'{body}' as body")
    P.stage_payloads(requests, str(tmp_path / "stage"))
    files = list((tmp_path / "stage").rglob("*.csv"))
    assert len(files) == 6 * P.FILES_PER_TASK
    assert len({f.name.split("-")[1] for f in files}) > 3  # tasks that wrote them
