"""Retention, entry and exit pages and daily restatements against plain loops over the rows."""

import datetime as dt
import os
import uuid
from collections import defaultdict

import pytest

from clickpulse import jobs
from clickpulse.operators.restatement import restatements, take_in_shards
from clickpulse.operators.visitor_paths import conversion_funnel, entry_exit_pages, page_moves, retention_cohorts, rolling_active_users
from clickpulse.plans.normalize import normalize
from clickpulse.sources.export import read_events, scan_range
from tests.golden import golden_events


@pytest.fixture(scope="module")
def norm(spark, data_root):
    return normalize(read_events(spark, f"{data_root}/sf0.001/web_events.parquet")).cache()


@pytest.fixture(scope="module")
def rows(norm):
    names = ["shard_date", "local_us", "event_name", "active_user", "ga_session_number", "session_key", "engaged", "page_locations", "page_view_hits", "medium"]
    return norm.where("has_params").select(*names).collect()


def day_of(row):
    return dt.date(1970, 1, 1) + dt.timedelta(microseconds=row.local_us)


def test_retention_on_worked_rows(spark):
    # Made up: a is new on 31 December and back after one and three days, b is new on 1 January, c is no new user.
    events = [("2026-12-31 10:00", "a", True, "page_view", None, 1, 1, None, None), ("2026-12-31 11:00", "a", True, "page_view", None, 1, 1, None, None),
              ("2027-01-01 10:00", "a", True, "page_view", None, 2, 2, None, None), ("2027-01-03 10:00", "a", True, "page_view", None, 3, 1, None, None),
              ("2027-01-01 12:00", "b", True, "page_view", None, 1, 1, None, None), ("2027-01-02 12:00", "b", False, "page_view", None, 1, 2, None, None),
              ("2027-01-01 12:00", "c", True, "page_view", None, 1, 2, None, None), ("2026-12-30 12:00", "b", True, "page_view", None, 1, 9, None, None)]
    found = retention_cohorts(normalize(golden_events(spark, events)))
    assert sorted(map(tuple, found.collect())) == [("20261231", 0, 1, 1), ("20261231", 1, 1, 1), ("20261231", 3, 1, 1), ("20270101", 0, 1, 1)]


def test_retention_equals_plain_loop(norm, rows):
    active, cohorts = defaultdict(set), {}
    for row in rows:
        if row.active_user is not None:
            active[row.active_user].add(day_of(row))
            if row.ga_session_number == 1:
                cohorts[row.active_user] = min(day_of(row), cohorts.get(row.active_user, dt.date.max))
    users = defaultdict(set)
    for user, first in cohorts.items():
        for day in active[user]:
            if day >= first:
                users[first, (day - first).days].add(user)
    expected = [(f"{first:%Y%m%d}", offset, len(users[first, 0]), len(found)) for (first, offset), found in users.items()]
    assert sorted(map(tuple, retention_cohorts(norm).collect())) == sorted(expected)


def test_entry_and_exit_pages(spark, norm, rows):
    found = entry_exit_pages(normalize(golden_events(spark)))
    assert sorted(map(tuple, found.collect())) == [("/home", 4, 3, 3), ("/plan#top", 0, 1, 0)]
    hits, engaged = defaultdict(list), set()
    for row in rows:
        if row.session_key is None:
            continue
        if row.engaged:
            engaged.add(row.session_key)
        if row.event_name == "page_view":
            hits[row.session_key] += [(row.local_us, url.split("?")[0]) for url in row.page_locations if url is not None]
    pages = defaultdict(lambda: [0, 0, 0])
    for session, seen in hits.items():
        if seen:
            entry, last = min(seen)[1], min((-at, page.encode(), page) for at, page in seen)[2]
            pages[entry][0] += 1
            pages[entry][2] += session in engaged
            pages[last][1] += 1
    assert sorted(map(tuple, entry_exit_pages(norm).collect())) == sorted((page, *counts) for page, counts in pages.items())


def test_rolling_users(norm, rows):
    active = defaultdict(set)
    for row in rows:
        active[day_of(row)] |= {row.active_user} - {None}
    spans = lambda day: (len(set().union(*(active.get(day - dt.timedelta(days=i), set()) for i in range(n)))) for n in (1, 7, 28))
    assert sorted(map(tuple, rolling_active_users(norm).collect())) == sorted((f"{day:%Y%m%d}", *spans(day)) for day in active)


def test_funnel(norm, rows):
    steps, sessions, counts = ("session_start", "page_view", "scroll", "form_start"), defaultdict(list), defaultdict(lambda: [0] * 4)
    for row in rows:
        if row.session_key is not None:
            sessions[row.session_key].append(row)
    for events in sessions.values():
        at, medium = -(2**63), None
        for n, step in enumerate(steps):
            reached = min(((e.local_us, e.medium is None, (e.medium or "").encode()) for e in events if e.event_name == step and e.local_us >= at), default=None)
            if reached is None:
                break
            at, medium = reached[0], medium if n else (None if reached[1] else reached[2].decode())
            counts[medium][n] += 1
    expected = [(medium, n + 1, steps[n], found[n]) for medium, found in counts.items() for n in range(4)]
    assert sorted(map(tuple, conversion_funnel(norm, steps).collect()), key=str) == sorted(expected, key=str)
    assert counts and all(found[0] >= found[1] >= found[2] >= found[3] for found in counts.values())


def test_page_moves(norm, rows):
    hits, moves = defaultdict(set), defaultdict(list)
    for row in rows:
        if row.session_key is not None and row.event_name == "page_view":
            hits[row.session_key] |= {(row.local_us, url.split("?")[0].encode()) for url in row.page_locations if url is not None}
    for session, seen in hits.items():
        pages = [page.decode() for _, page in sorted(seen)]
        for one, other in zip(pages, pages[1:]):
            if one != other:
                moves[one, other].append(session)
    assert sorted(map(tuple, page_moves(norm).collect())) == sorted((*pair, len(found), len(set(found))) for pair, found in moves.items())


def plain_restatements(rows):
    views, users, sessions = defaultdict(int), defaultdict(set), defaultdict(set)
    figures = lambda day: (len(users[day]), views[day], len(sessions[day]))
    for shard in sorted({row.shard_date for row in rows}):
        own = [row for row in rows if row.shard_date == shard]
        before = {day: figures(day) for day in set(map(day_of, own))}
        for row in own:
            views[day_of(row)] += row.page_view_hits
            users[day_of(row)] |= {row.active_user} - {None}
            sessions[day_of(row)] |= {row.session_key if row.event_name == "session_start" else None} - {None}
        for day, old in before.items():
            yield shard, f"{day:%Y%m%d}", *(value for pair in zip(old, figures(day)) for value in pair)


def test_restatements_follow_each_shard(spark, scratch, norm, rows):
    root = f"{scratch}/restated-{uuid.uuid4().hex}"
    expected = sorted(plain_restatements(rows))
    got = lambda: sorted(map(tuple, restatements(spark, root).collect()))
    # All shards but the last three at once, then one after the other, each of them twice.
    take_in_shards(scan_range(norm, "20261101", "20270106"), root)
    for end in ("20270107", "20270108", "20270109"):
        days = {name: os.stat(f"{root}/latest/{name}").st_mtime_ns for name in os.listdir(f"{root}/latest") if name.startswith("day=")}
        for _ in range(2):
            take_in_shards(scan_range(norm, "20261101", end), root)
            assert got() == [row for row in expected if row[0] <= end]
        touched = {f"day={row[1]}" for row in expected if row[0] == end}
        assert {name for name, time in days.items() if os.stat(f"{root}/latest/{name}").st_mtime_ns != time} <= touched
    latest = spark.read.schema("day string, AU bigint, PAGE_VIEW bigint, SESSIONS bigint").parquet(f"{root}/latest")
    last = {row[1]: (row[3], row[5], row[7]) for row in expected}
    assert {row.day: tuple(row)[1:] for row in latest.select("day", "AU", "PAGE_VIEW", "SESSIONS").collect()} == last


def test_jobs_publish(spark, scratch):
    path = f"{scratch}/paths-{uuid.uuid4().hex}"
    golden_events(spark).write.parquet(f"{path}/web_events.parquet")
    days = {"start": "20240501", "end": "20240502"}
    assert jobs.retention_cohorts(spark, path, **days).count() == 2
    assert jobs.entry_exit_pages(spark, path, **days).count() == 2
    assert jobs.nightly_restatement(spark, path, **days).count() == jobs.nightly_restatement(spark, path, **days).count() == 2
