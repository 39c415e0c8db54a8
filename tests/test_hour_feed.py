"""The feed of closed hours: every hour once, and nothing of what arrives is lost."""

import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from clickpulse.plans.normalize import normalize
from clickpulse.sources.export import read_events
from clickpulse.streaming.feed import hours_with_late_rows, start_hour_feed
from tests.golden import golden_events

HOUR = 3_600_000_000


def test_feed_and_late_rows_make_up_all_rows(spark, scratch, data_root):
    base = f"{scratch}/feed-{uuid.uuid4().hex}"
    events = read_events(spark, f"{data_root}/sf0.001/live_events.parquet")
    received = F.floor((F.col("event_timestamp") + F.coalesce("event_server_timestamp_offset", F.lit(0))) / (4 * HOUR))
    quarters = [q for (q,) in events.select(received).distinct().orderBy(received).collect()]
    # Made up: a last delivery with nothing but old events.
    deliveries = [events.where(received == q) for q in quarters] + [golden_events(spark)]
    expected, late, newest = defaultdict(lambda: [set(), 0, set()]), defaultdict(lambda: [0, 0]), -1
    for rows in deliveries:
        rows.write.mode("append").parquet(f"{base}/landing")
        start_hour_feed(spark, f"{base}/landing", f"{base}/feed", f"{base}/checkpoint").awaitTermination()
        found = normalize(rows).where("has_params").select("local_us", "user_pseudo_id", "session_key", "event_name", "page_view_hits").collect()
        for row in found:
            hour = row.local_us // HOUR
            if hour < newest:
                late[hour][0] += 1
                late[hour][1] += row.page_view_hits
            else:
                expected[hour][0].add(row.user_pseudo_id)
                expected[hour][1] += row.page_view_hits
                expected[hour][2].add(row.session_key if row.event_name == "session_start" else None)
        newest = max([newest, *(row.local_us // HOUR for row in found)])
    rows = [(len(expected[hour][0] - {None}), expected[hour][1], len(expected[hour][2] - {None}), *late[hour]) for hour in sorted({*expected, *late} - {newest})]
    got = hours_with_late_rows(spark, f"{base}/feed").orderBy("fromTIME").collect()
    assert len(quarters) > 2 and len({r.fromTIME for r in got}) == len(got) and any(r.LATE_ROWS for r in got)
    assert [tuple(r)[2:] for r in got] == rows
    assert [r.fromTIME[:8] for r in got][:1] == ["20240501"]
