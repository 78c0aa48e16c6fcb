"""The executor-side transport, with saved answers served from a folder."""

import datetime as dt
import json

from pyspark.sql import datasource as D

from obsflow.plans.ingest import with_request_ids
from obsflow.sources import payloads as P
from obsflow.sources.datasource import ObservationsReader, read_observations
from obsflow.sources.http import FileFetcher, RequestUrls, http_transport


def test_file_transport_answers_and_scans(spark, tmp_path):
    # Made-up saved answers for the test.
    body = {"count": 2, "observations": [
        {"realtime_start": "2024-01-03", "realtime_end": "2024-01-03", "date": "2024-01-01", "value": "."},
        {"realtime_start": "2024-01-03", "realtime_end": "2024-01-03", "date": "2024-01-02", "value": "0.1"}]}
    (tmp_path / "AAA_2024-01-01_2024-01-02.json").write_text(json.dumps(body))
    windows = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 1), dt.date(2024, 1, 2)), ("BBB", dt.date(2024, 1, 1), dt.date(2024, 1, 1))],
        "series_id string, observation_start date, observation_end date")
    transport = http_transport(RequestUrls("https://example.invalid/series/observations"),
                               FileFetcher(str(tmp_path)), parallelism=2)
    answers = transport(with_request_ids(windows))
    status = {r.series_id: (r.http_status, r.status) for r in
              answers.join(P.extract_status(answers), ["request_id", "series_id"]).collect()}
    assert status == {"AAA": (200, 1), "BBB": (404, 0)}
    rows = sorted((r.data_date, r.value) for r in P.observation_scan(answers).collect())
    assert [(d, None if v is None else str(v)) for d, v in rows] == [
        (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 2), "0.10")]


def saved_answers(spark, folder):
    """Made-up saved answers for the test, one good and one cut off, and the requests for them."""
    body = {"observations": [{"date": "2024-01-01", "value": "."}, {"date": "2024-01-02", "value": "0.125"}]}
    (folder / "AAA_2024-01-01_2024-01-02.json").write_text(json.dumps(body))
    (folder / "AAA_2024-01-02_2024-01-02.json").write_text(json.dumps({"observations": body["observations"][1:]}))
    (folder / "BBB_2024-01-01_2024-01-01.json").write_text('{"observations": [{"date": "2024-01-0')
    rows = [("1", "AAA", "2024-01-01", "2024-01-02"), ("2", "BBB", "2024-01-01", "2024-01-01"), ("3", "CCC", "2024-01-01", "2024-01-01")]
    return spark.createDataFrame(rows, "request_id string, series_id string, observation_start string, observation_end string")


def test_observations_data_source(spark, tmp_path):
    df = read_observations(spark, saved_answers(spark, tmp_path).repartition(3, "request_id"), folder=str(tmp_path))
    rows = sorted((r.request_id, r.position, r.obs_date, r.obs_value, r.http_status) for r in df.collect())
    assert rows == [("1", 0, "2024-01-01", ".", 200), ("1", 1, "2024-01-02", "0.125", 200)]
    typed = sorted((r.data_date, str(r.value)) for r in P.typed_observations(df).collect())
    assert typed == [(dt.date(2024, 1, 1), "None"), (dt.date(2024, 1, 2), "0.13")]


def test_filters_decide_which_requests_are_sent(spark, tmp_path):
    requests = saved_answers(spark, tmp_path)
    df = read_observations(spark, requests, folder=str(tmp_path))
    # The answer for the narrower range is a file of its own, so the rows show what was asked for.
    later = df.filter("series_id in ('AAA', 'CCC') and obs_date > '2024-01-01' and obs_date >= '2024-01-02'")
    (tmp_path / "AAA_2024-01-01_2024-01-02.json").unlink()
    assert [(r.position, r.obs_value) for r in later.filter("obs_date = '2024-01-02'").collect()] == [(0, "0.125")]

    path = str(tmp_path / "plan")
    requests.selectExpr("request_id", "series_id", "date(observation_start) observation_start", "date(observation_end) observation_end").write.parquet(path)
    day = dt.date(2024, 1, 1)
    for filters, sent in [([], [("1", "AAA", day, dt.date(2024, 1, 2)), ("2", "BBB", day, day), ("3", "CCC", day, day)]),
                          ([D.EqualTo(("series_id",), "BBB")], [("2", "BBB", day, day)]),
                          ([D.In(("series_id",), ("AAA", "BBB")), D.EqualTo(("request_id",), "1"), D.LessThan(("obs_date",), "2024-01-01")], [("1", "AAA", day, day)]),
                          ([D.GreaterThan(("obs_date",), "2024-01-03")], []),
                          ([D.LessThan(("obs_date",), "20231231"), D.Not(D.EqualTo(("series_id",), "AAA"))], None)]:
        reader = ObservationsReader({"requests": f"file://{path}"})
        left = list(reader.pushFilters(filters))
        found = sorted(r for part in reader.partitions() for r in reader.needed(part.value))
        assert found == sent if sent is not None else (len(found) == 3 and left == filters)
