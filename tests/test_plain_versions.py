"""Audience, traffic and live reports against plain loops over made-up events in which no two dimensions agree."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from clickpulse import jobs
from clickpulse.functions.clock import utc_day
from clickpulse.reports import HISTORICAL, LIVE, ReportArgs, build_report
from clickpulse.schema import EVENT_SCHEMA
from tests.golden import EPOCH
from tests.statements import canon, rows_key

START, END = "20240501", "20240502"
WEEKDAYS = "월화수목금토일"


def made_up_events():
    rng = random.Random(11)
    for i in range(400):
        at = dt.datetime(2024, 5, 1) + dt.timedelta(seconds=rng.randrange(2 * 86400 // 400) + i * (2 * 86400 // 400))
        pick = lambda *values: rng.choice(values)
        user, session = pick("a", "b", "c", "d", None), pick(1, 2, None)
        params = {"ga_session_id": (None, session), "ga_session_number": (None, pick(1, 2, None)),
                  "session_engaged": (pick("0", "1", None), None), "page_location": (pick("/x", "/y?q", "/Y", None), None)}
        params = {name: value for name, value in params.items() if name == "page_location" or value != (None, None)}
        event = dict(at=at, user=user, active=pick(True, False), name=pick("page_view", "session_start", "scroll"), params=params if i % 9 else {},
                     browser=pick("B1", "B2", None), category=pick("C1", "C2", "C3"), operating_system=pick("O1", "O2", None),
                     country=pick("South Korea", "K2"), region=pick("R1", "R2", None), medium=pick("organic", "brandsearch", "cpc", "Organic"), source=pick("S1", "S2"))
        event["key"] = None if user is None or session is None or not event["params"] else f"{user}:{session}"
        yield event


EVENTS = list(made_up_events())


@pytest.fixture(scope="module")
def export(spark):
    rows = []
    for e in EVENTS:
        us, day = int((e["at"] - dt.timedelta(hours=9) - EPOCH).total_seconds()) * 1_000_000, f"{e['at']:%Y%m%d}"
        rows.append((day, us, e["name"], list(e["params"].items()), e["user"], e["active"], (e["category"], e["operating_system"], (e["browser"],)),
                     (e["country"], e["region"]), (e["medium"], e["source"]), "WEB", "s", 0, us, day))
    return spark.createDataFrame(rows, EVENT_SCHEMA).cache()


def segment(event, label):
    return "New" if event["params"].get("ga_session_number") == (None, 1) else label


DIMENSIONS = {
    "visitor": ([], "hour"), "browser": (["browser"], "day"), "device": (["category"], "day"), "os": (["operating_system"], "day"),
    "channel": (["medium"], "day"), "search": (["source"], "day"), "region": (["country", "region"], "day"), "loyalty": (["segment"], "hour"),
}


def scanned(family, label, corrected):
    for e in EVENTS:
        if (e["params"] or corrected) and (family != "search" or e["medium"] in ("organic", "brandsearch")):
            yield e | {"segment": segment(e, label)}


def bounds(events, grain):
    first, last = min(e["at"] for e in events), max(e["at"] for e in events)
    return (f"{first:%Y%m%d}0000", f"{last:%Y%m%d}2359") if grain == "day" else (f"{first:%Y%m%d%H}00", f"{last:%Y%m%d%H}59")


def mean_length(events, corrected):
    spans = defaultdict(list)
    for e in events:
        spans[e["key"]].append(e["at"])
    sessions = len(spans) - (None in spans)
    total = sum((max(times) - min(times)).total_seconds() for key, times in spans.items() if key is not None or not corrected)
    return total / sessions if sessions else None


def plain_audience(family, period, corrected):
    dims, grain = DIMENSIONS[family]
    groups = defaultdict(list)
    for e in scanned(family, "Return" if period else "Returning", corrected):
        groups[*(e[d] for d in dims), e["at"].date() if period else None].append(e)
    for (*values, _), events in groups.items():
        if corrected or None not in values:
            users = {e["user"] for e in events if e["active"]} - {None}
            yield *values, *bounds(events, "day" if corrected and period else grain), len(users), mean_length(events, corrected)


def plain_traffic(family, dims, grain, corrected):
    unit = "%Y%m%d" if grain == "day" else "%Y%m%d%H"
    groups, credited, phantom = defaultdict(list), {}, None
    for e in sorted(scanned(family, "Returning", corrected), key=lambda e: e["at"]):
        group = (*(e[d] for d in dims), e["at"].strftime(unit))
        groups[group].append(e)
        if e["params"].get("session_engaged") == ("1", None) and e["key"]:
            credited.setdefault(e["key"], group)
        elif phantom is None:
            phantom = (e["key"], group)
    credits = set(credited.items()) | (set() if corrected or phantom[0] is None else {phantom})
    for group, events in groups.items():
        views = sum(e["name"] == "page_view" and "page_location" in e["params"] for e in events)
        started = {e["key"] for e in events if e["name"] == "session_start"} - {None}
        yield *group[:-1], *bounds(events, grain), views, len(started), sum(place == group for _, place in credits)


def bag(rows):
    return sorted((tuple(canon(x) for x in r) for r in rows), key=rows_key)


def report(export, name, **args):
    return bag(build_report(name, export, ReportArgs(start=START, end=END, **args)).collect())


@pytest.mark.parametrize("corrected", [False, True])
@pytest.mark.parametrize("family", DIMENSIONS)
def test_audience_and_traffic(export, family, corrected):
    dims, grain = DIMENSIONS[family]
    assert report(export, f"{family}_period", corrected=corrected) == bag(plain_audience(family, True, corrected))
    assert report(export, f"{family}_range", corrected=corrected) == bag(plain_audience(family, False, corrected))
    assert report(export, f"{family}_traffic", corrected=corrected) == bag(plain_traffic(family, dims, grain, corrected))


def plain_live(name, minutes, corrected):
    label = {"live_devices": "category", "live_regions": "region", "live_visitors": "segment"}.get(name)
    events = [e | {"segment": segment(e, "Return"), "bucket": (e["at"] - EPOCH) // dt.timedelta(minutes=minutes)} for e in EVENTS
              if (e["params"] or corrected) and f"{e['at']:%Y%m%d}" == END and (name != "live_regions" or e["country"] == "South Korea")]
    groups = defaultdict(list)
    for e in events:
        groups[e["bucket"], e[label] if label else None].append(e)
    for (bucket, value), events_of in groups.items():
        if bucket == max(e["bucket"] for e in events):
            continue
        start = EPOCH + bucket * dt.timedelta(minutes=minutes)
        users = {e["user"] for e in events_of} - {None}
        started = {e["key"] for e in events_of if e["name"] == "session_start"} - {None}
        times = f"{start:%Y%m%d%H%M}", f"{start + dt.timedelta(minutes=minutes):%Y%m%d%H%M}"
        if name == "live_sessions":
            yield *times, len(started)
        elif name == "live_visitors":
            visits = {(e["key"], e["user"]) for e in events_of if e["user"]}
            views = sum(e["name"] == "page_view" and "page_location" in e["params"] for e in events_of)
            sessions = len({e["key"] for e in events_of} - {None})
            yield *times, value, len(users if corrected else visits), views, sessions, mean_length(events_of, corrected)
        else:
            yield *times, value, len(users)


@pytest.mark.parametrize("minutes", [7, 120, 1440])
@pytest.mark.parametrize("name", ["live_sessions", "live_devices", "live_regions", "live_visitors"])
def test_live_reports(export, name, minutes):
    day = export.where(f"shard_date = '{END}'")
    for corrected in (False, True):
        got = build_report(name, day, ReportArgs(minutes=minutes, corrected=corrected)).collect()
        assert bag(got) == bag(plain_live(name, minutes, corrected))


def test_calendar_reports(export):
    days = [(WEEKDAYS[dt.datetime.strptime(row[0][:8], "%Y%m%d").weekday()], *row) for row in plain_traffic("visitor", [], "day", False)]
    assert report(export, "weekday_traffic") == bag(days)
    assert report(export, "hour_traffic") == bag((row[0][8:10], *row) for row in plain_traffic("visitor", [], "hour", False))
    slots = defaultdict(list)
    for e in scanned("visitor", "", False):
        slots[f"{e['at']:%H}", e["at"].date()].append(e)
    hours = defaultdict(list)
    for (hour, _), events in slots.items():
        users = {e["user"] for e in events if e["active"]} - {None}
        hours[hour].append((len(users), mean_length(events, False), *bounds(events, "hour")))
    mean = lambda values: sum(values) / len(values) if values else None
    expected = [(hour, min(d[2] for d in found), max(d[3] for d in found), mean([d[0] for d in found]), mean([d[1] for d in found if d[1] is not None]))
                for hour, found in hours.items()]
    got = {r[0]: r for r in report(export, "hour_profile")}
    assert len(got) == 24
    for row in expected:
        assert got[row[0]][1:3] == row[1:3] and got[row[0]][3:] == pytest.approx(row[3:], nan_ok=True)


def test_correction_impact_adds_up_both_ways(spark, scratch, export):
    for name in ("web_events", "live_events"):
        export.write.mode("overwrite").parquet(f"{scratch}/impact/{name}.parquet")
    found = {(r.report, r.metric): (r.default_total, r.corrected_total) for r in
             jobs.correction_impact(spark, f"{scratch}/impact", START, END, day=END).collect()}
    assert {name for name, _ in found} == {*HISTORICAL, *LIVE}
    for family, (dims, grain) in DIMENSIONS.items():
        rows = [list(plain_traffic(family, dims, grain, corrected)) for corrected in (False, True)]
        assert found[f"{family}_traffic", "ROWS"] == tuple(map(len, rows))
        assert found[f"{family}_traffic", "ENGAGED_SESSIONS"] == tuple(sum(r[-1] for r in side) for side in rows)
    everyone = [{(e["at"].hour, e["user"]) for e in EVENTS if (e["params"] or corrected) and f"{e['at']:%Y%m%d}" == END and e["at"].hour < 23 and e["user"]}
                for corrected in (False, True)]
    assert found["live_dashboard", "AU"] == tuple(map(len, everyone))


def test_scheduled_refresh_takes_the_day_of_its_clock(spark, export):
    # Half past eight in the morning local time is still the day before in UTC.
    morning = dt.datetime(2024, 5, 2, 8, 30, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    assert utc_day(morning) == "20240501" and utc_day(morning + dt.timedelta(hours=1)) == "20240502"
    tables = jobs.refresh_live_tables(export, now=morning)
    assert {r.fromTIME[:8] for r in tables["live_dashboard"].collect()} == {"20240501"}
    assert jobs.refresh_live_tables(export, day="20240502", now=morning)["live_sessions"].first().fromTIME[:8] == "20240502"
