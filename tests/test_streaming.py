"""Streams that stop and restart from their checkpoint end equal to batch."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from clickpulse.plans.normalize import normalize
from clickpulse.reports import ReportArgs, live_report
from clickpulse.schema import EVENT_COLUMNS
from clickpulse.sources.export import read_events, scan_day
from clickpulse.sources.publish import read_published
from clickpulse.streaming.ingest import start_event_ingest
from clickpulse.streaming.live import start_live_stream
from tests.statements import canon, rows_key

DAY = "20270110"


def _split(data_root, folder, parts=3):
    """Copy the intraday table into ``parts`` files; the last one arrives late."""
    table = pq.read_table(f"{data_root}/sf0.001/live_events.parquet")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        files.append((path, table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return files


def _rows(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=rows_key)


@pytest.mark.parametrize("report", ["live_dashboard", "live_sessions", "live_devices", "live_regions",
                                    "live_visitors"])
def test_live_stream_restarts_to_batch_result(spark, scratch, data_root, report):
    base = f"{scratch}/stream-{uuid.uuid4().hex}"
    src = f"{base}/source"
    os.makedirs(src)
    files = _split(data_root, src)
    spec = live_report(report, ReportArgs(day=DAY, minutes=30))

    def run():
        q = start_live_stream(spark, src, spec, DAY, f"{base}/tables", report, f"{base}/checkpoint",
                              f"{base}/partials")
        q.awaitTermination()

    for path, part in files[:2]:
        pq.write_table(part, path)
    run()
    pq.write_table(files[2][1], files[2][0])
    run()
    run()
    expected = spec.run(normalize(scan_day(read_events(spark, f"{data_root}/sf0.001/live_events.parquet"), DAY)))
    assert _rows(read_published(spark, f"{base}/tables", report)) == _rows(expected)


def test_event_stream_ingest_restarts_without_loss_or_duplicates(spark, scratch, data_root):
    base = f"{scratch}/ingest-stream-{uuid.uuid4().hex}"
    src = f"{base}/source"
    os.makedirs(src)
    files = _split(data_root, src)

    def run():
        for q in start_event_ingest(spark, src, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"):
            q.awaitTermination()

    pq.write_table(files[0][1], files[0][0])
    run()
    for path, part in files[1:]:
        pq.write_table(part, path)
    run()
    run()
    stored = read_events(spark, f"{base}/table").select(*EVENT_COLUMNS)
    source = read_events(spark, f"{data_root}/sf0.001/live_events.parquet").select(*EVENT_COLUMNS)
    assert _rows(stored) == _rows(source)
