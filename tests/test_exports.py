"""Exports: JSON texts parse back to the views they render; views equal the jobs."""

import json
import os
from urllib.parse import urlparse

import pytest

from obsflow.jobs import analytics as AJ
from obsflow.jobs import exports as J
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("job,sql", [(J.analytics_json_export, J.YEARLY_EXPORT_SQL),
                                     (J.bundle_roundtrip_parse, J.BUNDLE_ROUNDTRIP_SQL),
                                     (J.analytics_views_publish, J.VIEWS_PUBLISH_SQL)],
                         ids=["json_export", "roundtrip", "views"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql, df.columns))


def test_yearly_records_parse_to_yearly_view(spark):
    folder = data_dir("odd")
    texts = {r.series_id: r.records for r in J.yearly_json_records(spark, folder).collect()}
    parsed = [(sid, rec["year"], rec["average_value"]) for sid, t in texts.items() for rec in json.loads(t)]
    assert_same_rows([(s, y, None if v is None else round(v, 6)) for s, y, v in parsed],
                     rows_of_spark(AJ.yearly_average(spark, folder)))
    for t in texts.values():
        years = [r["year"] for r in json.loads(t)]
        assert years == sorted(years)
        assert all("average_value" in r for r in json.loads(t))


def test_bundle_texts_in_order(spark):
    folder = data_dir("sf0.001")
    for row in J.analytics_bundle_export(spark, folder).collect():
        assert row.status_code == 200
        monthly, yearly, daily = (json.loads(t) for t in row.body)
        assert [(m["year"]) for m in monthly] == sorted(m["year"] for m in monthly)
        assert [d["date"] for d in daily] == sorted(d["date"] for d in daily)
        assert {"date", "current_value", "previous_day_value", "percent_difference"} == set(daily[0])


def test_views_answer_sql(spark):
    folder = data_dir("sf0.001")
    J.analytics_views_publish(spark, folder, env="DEV")
    got = spark.sql("SELECT * FROM dev_analytics.year_wise_analytics")
    assert_same_rows(rows_of_spark(got), rows_of_spark(AJ.yearly_average(spark, folder), got.columns))
    got = spark.sql("SELECT * FROM dev_analytics.curr_vs_prev_analytics")
    assert_same_rows(rows_of_spark(got), rows_of_spark(AJ.current_vs_previous(spark, folder), got.columns))


@pytest.mark.parametrize("job", [J.analytics_bundle_export, J.bundle_roundtrip_parse])
def test_bundles_take_little_room(spark, job):
    folder = data_dir("sf0.001")
    files = job(spark, folder).inputFiles()
    written = sum(os.path.getsize(urlparse(f).path) for f in files)
    assert files and written < 30 * AJ.current_vs_previous(spark, folder).count()  # a record alone is a text of about 100 bytes
