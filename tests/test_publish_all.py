"""All reports in an embedded database, with exact names and texts, replaced together."""

import uuid

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.reports import HISTORICAL, LIVE
from clickpulse.sources import publish
from tests.golden import GOLDEN_ROWS, golden_events
from tests.statements import canon, rows_key


def database():
    return publish.Database(f"jdbc:derby:memory:all{uuid.uuid4().hex};create=true", {"driver": jobs.DERBY_DRIVER})


def table(spark, base, name):
    return publish.read_jdbc(spark, base.url, publish.quoted(spark, base.url, name), base.properties)


def bag(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=rows_key)


def test_every_report_gets_its_table(spark, scratch):
    path, base = f"{scratch}/all-{uuid.uuid4().hex}", database()
    odd = ("2024-05-01 02:00", "z", True, "page_view", "Opera ", 7, 1, "1", "/é한" + "x" * 3000)
    events = golden_events(spark, [*GOLDEN_ROWS, odd])
    for name in ("web_events", "live_events"):
        events.write.parquet(f"{path}/{name}.parquet")
    dates = {"start": "20240501", "end": "20240502"}
    for day, live_rows in (("20240501", True), ("20240503", False)):
        found = {r["report"]: r for r in jobs.publish_all_reports(spark, path, base, **dates, day=day).collect()}
        assert set(found) == {*HISTORICAL, *LIVE} and (found["live_sessions"]["rows"] > 0) == live_rows
    assert found["browser_range"]["column_names"] == "browser,fromTIME,toTIME,AU,SESSION_AVG_DUR"
    for name in ("page_range", "weekday_profile", "browser_traffic"):
        assert bag(table(spark, base, name)) == bag(getattr(jobs, name)(spark, path, **dates))


def test_a_failed_swap_changes_nothing(spark):
    base = database()
    for name in ("one", "two"):
        publish.stage_table(spark.range(2), base, name)
    publish.swap_staged(spark, base, ["one", "two"])
    publish.stage_table(spark.range(5).select(F.lit("x").alias("Other")), base, "one")
    with pytest.raises(Exception):
        publish.swap_staged(spark, base, ["one", "two"])
    assert table(spark, base, "one").count() == table(spark, base, "two").count() == 2
