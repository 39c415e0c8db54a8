"""Reports on the hand-checked fixture, in the default and corrected modes."""

import pytest
from pyspark.sql import functions as F
from clickpulse.reports import ReportArgs, build_report
from clickpulse.sources.export import scan_day, scan_range
from tests.golden import GOLDEN_ROWS, golden_events

ARGS = ReportArgs(start="20240501", end="20240502")


def run(spark, name, rows=GOLDEN_ROWS, **kw):
    args = ReportArgs(**{"start": "20240501", "end": "20240502", **kw})
    ev = golden_events(spark, rows)
    scan = scan_day(ev, args.day) if name.startswith("live_") else scan_range(ev, args.start, args.end)
    return [tuple(r) for r in build_report(name, scan, args).collect()]


def key(r):
    return tuple((x is None, str(x)) for x in r)


WITHOUT_11 = GOLDEN_ROWS[:10]


def test_visitor_range(spark):
    assert run(spark, "visitor_range") == [("202405010000", "202405021059", 5, 1212.0)]


def test_visitor_range_corrected(spark):
    assert run(spark, "visitor_range", WITHOUT_11, corrected=True) == [
        ("202405010000", "202405021059", 5, 1092.0)]


def test_visitor_period_by_day(spark):
    assert sorted(run(spark, "visitor_period")) == [
        ("202405010000", "202405012359", 3, 915.0),
        ("202405020000", "202405021059", 3, 300.0)]


def test_visitor_period_corrected_drops_pseudo_session(spark):
    rows = sorted(run(spark, "visitor_period", WITHOUT_11, corrected=True))
    assert rows[1][3] == 0.0


def test_browser_range(spark):
    assert sorted(run(spark, "browser_range")) == [
        ("Chrome", "202405010000", "202405012359", 2, 1220.0),
        ("Safari", "202405010000", "202405022359", 2, 2400.0)]


def test_browser_range_corrected(spark):
    rows = sorted(run(spark, "browser_range", WITHOUT_11, corrected=True), key=key)
    assert ("Safari", "202405010000", "202405022359", 2, 1800.0) in rows
    assert (None, "202405020000", "202405022359", 1, 0.0) in rows


def test_hourly_period_pairs_every_group_with_same_labels(spark):
    rows = run(spark, "browser_period", period="%F%H")
    assert len(rows) == 9
    assert sum(1 for r in rows if r[4] is None) == 2
    assert len(run(spark, "browser_period", WITHOUT_11, period="%F%H", corrected=True)) == 6


def test_weekday_profile(spark):
    assert run(spark, "weekday_profile") == [("수", "202405010000", "202405012359", 3.0, 915.0)]
    rows = sorted(run(spark, "weekday_profile", WITHOUT_11, corrected=True))
    assert ("목", "202405020000", "202405022359", 3.0, 0.0) in rows


def test_browser_traffic(spark):
    assert sorted(run(spark, "browser_traffic"), key=key) == sorted([
        ("Chrome", "202405010000", "202405012359", 3, 2, 3),
        ("Safari", "202405010000", "202405012359", 0, 1, 1),
        ("Safari", "202405020000", "202405022359", 3, 0, 0),
        (None, "202405020000", "202405022359", 1, 0, 0)], key=key)
    corrected = run(spark, "browser_traffic", WITHOUT_11, corrected=True)
    assert ("Chrome", "202405010000", "202405012359", 3, 2, 2) in corrected


def test_page_traffic(spark):
    assert sorted(run(spark, "page_traffic")) == sorted([
        ("/home", "202405010000", "202405010059", 2, 3, 1),
        ("/plan#top", "202405010100", "202405010159", 1, 1, 1),
        ("/home", "202405012300", "202405012359", 0, 1, 1),
        ("/home", "202405020000", "202405020059", 1, 1, 1),
        ("/plan", "202405020900", "202405020959", 2, 0, 0),
        ("/home", "202405021000", "202405021059", 1, 1, 0)])
    corrected = run(spark, "page_traffic", WITHOUT_11, corrected=True)
    assert ("/home", "202405010000", "202405010059", 2, 3, 2) in corrected


def test_visit_frequency_by_month(spark):
    assert run(spark, "visit_frequency", period="%Y%m") == [
        ("1", "202405010000", "202405022359", 7, 5, 3, 4),
        ("2", "202405020000", "202405022359", 1, 2, 0, 0)]
    assert run(spark, "visit_frequency", WITHOUT_11, period="%Y%m", corrected=True) == [
        ("1", "202405010000", "202405022359", 5, 6, 3, 3),
        ("2", "202405020000", "202405022359", 1, 1, 0, 0)]


def test_live_dashboard_drops_newest_hour(spark):
    assert run(spark, "live_dashboard", day="20240502") == [
        ("202405020900", "202405020959", 2, 2, 0),
        ("202405020000", "202405020059", 1, 1, 0)]


def test_empty_range_gives_no_rows(spark):
    assert run(spark, "visitor_range", start="20230101", end="20230102") == []
    assert run(spark, "live_sessions", day="20230101") == []


@pytest.mark.parametrize("name", ["browser_period", "browser_traffic", "visit_frequency", "page_range"])
def test_results_do_not_depend_on_row_order_or_partitioning(spark, name):
    args = ReportArgs(start="20240501", end="20240502")
    ev = golden_events(spark)
    base = sorted((tuple(r) for r in build_report(name, scan_range(ev, "20240501", "20240502"), args).collect()),
                  key=key)
    shuffled = ev.repartition(7).sortWithinPartitions("user_pseudo_id", ascending=False)
    again = sorted((tuple(r) for r in build_report(name, scan_range(shuffled, "20240501", "20240502"),
                                                   args).collect()), key=key)
    assert base == again


def test_corrected_periods_label_at_their_grain(spark):
    rows = run(spark, "browser_period", WITHOUT_11, period="%F%H", corrected=True)
    assert ("Chrome", "202405010100", "202405010159", 1, 0.0) in rows
    # By day: Chrome on one day; by week, month or year also one label for Safari's two days.
    for period, count in (("%U", 3), ("%Y%m", 3), ("%F", 4), ("%H", 6)):
        rows = run(spark, "browser_period", WITHOUT_11, period=period, corrected=True)
        assert len(rows) == count and all(r[1].endswith("00") and r[2].endswith("59") for r in rows)
        assert all(r[1].endswith("0000") and r[2].endswith("2359") for r in rows) == (period != "%H")
