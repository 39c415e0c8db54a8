"""Reports on the hand-checkable events, against rows worked out by hand from them."""

import pytest

from clickpulse.plans.normalize import normalize
from clickpulse.plans.sessions import duration_histogram
from clickpulse.functions.periods import is_valid_period
from tests.golden import golden_events
from tests.test_golden import key, run

WHOLE = ("202405010000", "202405022359", 5, 1212.0)


@pytest.mark.parametrize("report, values", [
    ("device_range", ("desktop",)), ("os_range", ("Windows",)), ("channel_range", ("organic",)),
    ("search_range", ("google",)), ("region_range", ("South Korea", "Seoul"))])
def test_ranges_of_one_group(spark, report, values):
    assert run(spark, report) == [values + WHOLE]


def test_loyalty_range(spark):
    # Keyless rows from 09:00 to 09:10 add 600 s to the 1800 s of the two returning sessions.
    assert sorted(run(spark, "loyalty_range")) == [
        ("New", "202405010000", "202405021059", 3, 1220.0),
        ("Returning", "202405010000", "202405020959", 2, 1200.0)]


def test_hour_profile_corrected(spark):
    assert sorted(run(spark, "hour_profile", corrected=True), key=key) == [
        ("00", "202405010000", "202405020059", 1.5, 10.0),
        ("01", "202405010100", "202405010159", 1.0, 0.0),
        ("09", "202405020900", "202405020959", 1.0, None),
        ("10", "202405021000", "202405021059", 1.0, 0.0),
        ("11", "202405021100", "202405021159", 1.0, None),
        ("23", "202405012300", "202405012359", 1.0, 0.0)]


def test_page_range_corrected_times_only_sessions(spark):
    rows = {r[0].rsplit("/", 1)[-1]: r[1:] for r in run(spark, "page_range", corrected=True)}
    assert rows["home"] == ("202405010000", "202405021059", 4, 372.0)
    assert rows["plan"] == ("202405020900", "202405020959", 1, None)


def test_loyalty_traffic_corrected(spark):
    assert sorted(run(spark, "loyalty_traffic", corrected=True)) == [
        ("New", "202405010000", "202405010059", 2, 1, 2),
        ("New", "202405010100", "202405010159", 1, 0, 0),
        ("New", "202405021000", "202405021059", 1, 0, 0),
        ("Returning", "202405010000", "202405010059", 0, 1, 0),
        ("Returning", "202405012300", "202405012359", 0, 1, 1),
        ("Returning", "202405020000", "202405020059", 1, 0, 0),
        ("Returning", "202405020900", "202405020959", 2, 0, 0),
        ("Returning", "202405021100", "202405021159", 0, 0, 0)]


def test_duration_histogram(spark):
    rows = duration_histogram(normalize(golden_events(spark))).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        ("20240501", 0, 10, 2), ("20240501", 600, 3600, 1), ("20240501", 3600, None, 1), ("20240502", 0, 10, 1)]
