"""The live report service: any split and order of files, restarts, archived files and repeated batches."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.plans.normalize import normalize
from clickpulse.reports import LIVE, ReportArgs, build_report
from clickpulse.schema import EVENT_SCHEMA
from clickpulse.sources.export import read_events, scan_day
from clickpulse.streaming.service import condensed, served_days, start_live_service
from tests.golden import golden_events
from tests.statements import canon, rows_key


def bag(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=rows_key)


@pytest.fixture(scope="module")
def export(spark, data_root):
    return read_events(spark, f"{data_root}/sf0.001/live_events.parquet")


@pytest.mark.parametrize("minutes", [7, 30])
def test_condensed_rows_give_the_same_reports(spark, export, minutes):
    day = normalize(scan_day(export, "20270110"))
    halves = [condensed(day.where(f"local_us % 2 = {i}"), minutes) for i in (0, 1)]
    small = condensed(halves[0].unionByName(halves[1]), minutes).cache()
    assert small.count() < day.count()
    for name in LIVE:
        assert bag(build_report(name, small, ReportArgs(minutes=minutes))) == bag(build_report(name, day, ReportArgs(minutes=minutes)))


def test_service_restarts_and_touches_only_changed_days(spark, scratch, data_root, export):
    base = f"{scratch}/service-{uuid.uuid4().hex}"
    landing, archive = f"{base}/landing", f"{base}/archive"
    os.makedirs(landing), os.makedirs(archive)
    table = pq.read_table(f"{data_root}/sf0.001/live_events.parquet")

    def run(files_per_batch=1):
        start_live_service(spark, landing, f"{base}/tables", f"{base}/checkpoint", max_files_per_trigger=files_per_batch).awaitTermination()
        return served_days(spark, f"{base}/tables")

    def land(name, rows):
        pq.write_table(rows, f"{landing}/{name}.parquet")

    third = table.num_rows // 3
    land("b", table.slice(2 * third))
    land("a", table.slice(0, third))
    run()
    for name in os.listdir(landing):
        os.rename(f"{landing}/{name}", f"{archive}/{name}")
    land("c", table.slice(third, third))
    # Made-up shards: one that holds only an event without parameters, and one with an odd name.
    odd = golden_events(spark).limit(1).withColumn("shard_date", F.lit("odd/day %"))
    bare = odd.withColumn("shard_date", F.lit("20260101")).withColumn("event_params", F.lit(None).cast(EVENT_SCHEMA["event_params"].dataType))
    odd.union(bare).coalesce(1).write.mode("append").parquet(landing)
    days = run()
    versions = {day: tables.numbers() for day, tables in days.items()}
    assert set(days) == {r[0] for r in export.select("shard_date").distinct().collect()} | {"odd/day %", "20260101"}
    for day, tables in days.items():
        for name in LIVE:
            assert bag(tables.read(name)) == bag(build_report(name, scan_day(export, day), ReportArgs(minutes=30))), (day, name)
    # Nothing new: no day gets another version. One more row of one day: only that day does.
    assert {day: tables.numbers() for day, tables in run().items()} == versions
    odd.write.mode("append").parquet(landing)
    after = {day: tables.numbers()[-1] for day, tables in run().items()}
    assert {day for day in after if after[day] != versions[day][-1]} == {"odd/day %"}
