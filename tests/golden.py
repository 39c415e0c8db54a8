"""A hand-checkable event fixture (made up for the tests).

Eleven events over two local days in May 2024; times below are local
(UTC+9).  '-' style absences are None.  Expected report values in the tests
were worked out by hand from these rows.
"""

from __future__ import annotations

import datetime as dt

from clickpulse.schema import EVENT_SCHEMA

# (local time, user, active, event, browser, session id, session number, engaged, url)
GOLDEN_ROWS = [
    ("2024-05-01 00:05", "b", False, "session_start", "Chrome", 100, 2, "0", "/home"),
    ("2024-05-01 00:10", "a", True, "session_start", "Chrome", 100, 1, "0", "/home?x=1"),
    ("2024-05-01 00:11", "a", True, "page_view", "Chrome", 100, 1, "1", "/home"),
    ("2024-05-01 00:30", "h", True, "page_view", "Chrome", 100, 1, "1", "/home"),
    ("2024-05-01 01:11", "a", True, "page_view", "Chrome", 100, 1, "1", "/plan#top"),
    ("2024-05-01 23:50", "c", True, "session_start", "Safari", 300, 3, "1", "/home"),
    ("2024-05-02 00:20", "c", True, "page_view", "Safari", 300, 3, "1", "/home"),
    ("2024-05-02 09:00", "d", None, "page_view", "Safari", None, None, None, "/plan"),
    ("2024-05-02 09:10", "e", True, "page_view", "Safari", None, None, None, "/plan"),
    ("2024-05-02 10:00", "f", True, "page_view", None, 400, 1, "0", "/home"),
    ("2024-05-02 11:00", "g", True, "page_view", "Chrome", None, None, None, None),
]

EPOCH = dt.datetime(1970, 1, 1)


def to_event(row):
    local, user, active, name, browser, sid, snum, engaged, url = row
    t = dt.datetime.strptime(local, "%Y-%m-%d %H:%M")
    ts = int((t - dt.timedelta(hours=9) - EPOCH).total_seconds()) * 1_000_000
    day = t.strftime("%Y%m%d")
    params = []
    if sid is not None:
        params.append(("ga_session_id", (None, sid)))
    if snum is not None:
        params.append(("ga_session_number", (None, snum)))
    if engaged is not None:
        params.append(("session_engaged", (engaged, None)))
    if url is not None:
        params.append(("page_location", (url, None)))
    return (day, ts, name, params, user, active, ("desktop", "Windows", (browser,)),
            ("South Korea", "Seoul"), ("organic", "google"), "WEB", "s1", 0, ts, day)


def golden_events(spark, rows=GOLDEN_ROWS):
    return spark.createDataFrame([to_event(r) for r in rows], EVENT_SCHEMA)
