"""Batches of reports and streams over a landing folder of part files."""

import datetime as dt
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.reports import HISTORICAL, LIVE, ReportArgs, build_report
from clickpulse.schema import REPORT_REQUEST_SCHEMA
from clickpulse.settings import DEFAULT_SETTINGS
from tests.golden import golden_events
from tests.statements import canon, rows_key

DAYS = {"start": "20240501", "end": "20240502"}


@pytest.fixture
def folder(spark, scratch):
    path = f"{scratch}/tables-{uuid.uuid4().hex}"
    for name in ("web_events", "live_events"):
        golden_events(spark).repartition(3).write.parquet(f"{path}/{name}.parquet")
    at = dt.datetime(2024, 5, 3)
    requests = [  # made up for the test
        (1, " Browser_Range ", "20240501", "20240502", None, None, None, "ann", at),
        (2, "browser_range", "20240501", "20240502", None, None, None, "ann", at),
        (3, "live_sessions", None, None, None, 30, "20240501", "bob", at),
        (4, "page_range", "20240503", "20240501", None, None, None, "bob", at),
        (5, "unknown", None, None, None, None, None, "bob", at)]
    spark.createDataFrame(requests, REPORT_REQUEST_SCHEMA).write.parquet(f"{path}/report_requests.parquet")
    return path


def bag(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=rows_key)


def test_historical_suite_equals_single_reports(spark, folder):
    rows = {r["report"]: r["rows"] for r in jobs.historical_report_suite(spark, folder, **DAYS).collect()}
    assert set(rows) == set(HISTORICAL)
    for name in ("browser_range", "page_traffic", "visit_frequency"):
        suite = bag(spark.read.parquet(f"{jobs.table_root(spark)}/{name}"))
        assert len(suite) == rows[name]
        assert suite == bag(getattr(jobs, name)(spark, folder, **DAYS))


def test_live_refresh_publishes_every_live_report(spark, folder):
    assert {r["report"] for r in jobs.live_report_refresh(spark, folder, day="20240501").collect()} == set(LIVE)


def test_requests_run_or_are_rejected(spark, folder):
    rows = {r["request_id"]: r for r in jobs.run_requested_reports(spark, folder).collect()}
    assert [rows[i]["status"] for i in range(1, 6)] == ["published"] * 3 + ["rejected"] * 2
    assert rows[1]["output_rows"] == rows[2]["output_rows"] == 2
    assert rows[4]["reason"] == "bad_dates" and rows[5]["reason"] == "unknown_report"


def test_publish_report_table_takes_dates(spark, folder):
    rows = jobs.publish_report_table(spark, folder, start="20240502", end="20240502").collect()
    assert sorted(r["browser"] for r in rows if r["browser"]) == ["Safari"]


def test_streams_read_a_folder_and_go_on_with_new_files(spark, folder):
    batch = bag(jobs.live_sessions(spark, folder, day="20240501"))
    assert batch and bag(jobs.live_sessions_stream(spark, folder, day="20240501")) == batch
    assert jobs.event_stream_ingest(spark, folder).count() == 11
    golden_events(spark).limit(4).write.mode("append").parquet(f"{folder}/live_events.parquet")
    assert jobs.event_stream_ingest(spark, folder).count() == 15


def test_stream_progress_does_not_hang_on_the_session(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert os.path.basename(spark.sparkContext.getCheckpointDir()) not in jobs.checkpoint_root(spark)


@pytest.mark.parametrize("report", ["browser_range", "visitor_period", "region_traffic"])
def test_reports_of_a_batch_do_not_shuffle_sessions(spark, report):
    with jobs.normalized_once(spark, golden_events(spark), DEFAULT_SETTINGS) as events:
        rows = build_report(report, events, ReportArgs(**DAYS))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count()
    shuffled = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert not [keys for keys in shuffled if "session_key" in keys or "user_pseudo_id" in keys]


@pytest.mark.parametrize("corrected", [False, True])
def test_visit_frequency_of_a_batch_shuffles_no_events(spark, corrected):
    with jobs.normalized_once(spark, golden_events(spark), DEFAULT_SETTINGS) as events:
        rows = build_report("visit_frequency", events, ReportArgs(**DAYS, corrected=corrected))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count()
    shuffled = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert shuffled and not [keys for keys in shuffled if "session_key" in keys or "user_pseudo_id" in keys]


def test_a_batch_can_store_its_events_by_shard(spark):
    with jobs.normalized_once(spark, golden_events(spark).orderBy(F.desc("shard_date")), DEFAULT_SETTINGS, by_shard=True) as events:
        shards = [shard for (shard,) in events.select("shard_date").collect()]
    assert len(set(shards)) > 1 and shards == sorted(shards)


def test_a_batch_stores_pages_without_their_queries(spark):
    rows = [("2024-05-01 02:00", "z", True, "page_view", "Opera", 7, 1, "1", "/a?from=mail")]
    with jobs.normalized_once(spark, golden_events(spark, rows), DEFAULT_SETTINGS) as events:
        assert [page for (pages,) in events.select("page_locations").collect() for page in pages] == ["/a"]
