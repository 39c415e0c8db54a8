"""Parameter lookups and calendar fields, against plain Python."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions import clock, params, periods
from clickpulse.schema import PARAM_ENTRY

BAG = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("bag", T.ArrayType(PARAM_ENTRY))])


def entry(key, s=None, i=None):
    return (key, (s, i))


def test_first_entry_wins_and_missing_keys_are_null(spark):
    rows = [
        (1, [entry("ga_session_id", i=5), entry("ga_session_id", i=9), entry("page_location", "/a")]),
        (2, [entry("page_location", None), entry("session_engaged", None, 1)]),
        (3, []),
        (4, None),
        (5, [entry(None, "x"), entry("page_location", "/b"), entry("page_location", "/c")]),
    ]
    df = spark.createDataFrame(rows, BAG)
    b = F.col("bag")
    out = {r["id"]: r for r in df.select(
        "id",
        params.int_param(b, "ga_session_id").alias("sid"),
        params.str_param(b, "page_location").alias("page"),
        params.str_param(b, "session_engaged").alias("engaged"),
        params.count_entries(b, "page_location").alias("n"),
        params.has_entries(b).alias("has"),
    ).collect()}
    assert (out[1]["sid"], out[1]["page"], out[1]["n"], out[1]["has"]) == (5, "/a", 1, True)
    # The engaged flag in the integer slot is not a string '1'.
    assert (out[2]["page"], out[2]["engaged"], out[2]["n"]) == (None, None, 1)
    assert (out[3]["sid"], out[3]["n"], out[3]["has"]) == (None, 0, False)
    assert (out[4]["sid"], out[4]["n"], out[4]["has"]) == (None, 0, False)
    assert (out[5]["page"], out[5]["n"]) == ("/b", 2)


def _instants():
    start = dt.datetime(2020, 12, 20)
    days = [start + dt.timedelta(days=d) for d in range(0, 800, 3)]
    return [d + dt.timedelta(hours=h, minutes=m) for d in days for h, m in ((0, 0), (13, 7), (23, 59))]


@pytest.mark.parametrize("code", ["%F", "%D", "%H", "%U", "%V", "%M", "%Y", "%G", "%m", "%d", "%F%H", "%Y%m"])
def test_period_fields_group_like_strftime(spark, code):
    moments = _instants()
    epoch = dt.datetime(1970, 1, 1)
    rows = [(int((m - epoch).total_seconds()) * 1_000_000,) for m in moments]
    df = spark.createDataFrame(rows, "local_us long")
    fields = df.select(*periods.period_fields(code, F.col("local_us"))).collect()
    expected = [m.strftime(code.replace("%F", "%Y-%m-%d").replace("%D", "%m/%d/%y")) for m in moments]
    for (i, a), (j, b) in itertools.combinations(enumerate(fields), 2):
        assert (tuple(a) == tuple(b)) == (expected[i] == expected[j]), (moments[i], moments[j])


def test_labels_and_calendar_do_not_depend_on_session_time_zone(spark):
    us = 1_793_000_000_000_000
    df = spark.createDataFrame([(us,)], "local_us long")
    cols = [clock.minute_text(F.col("local_us")), clock.wall_clock(F.col("local_us")).cast("string"),
            periods.sunday_week(clock.local_date(F.col("local_us")))]
    before = df.select(*cols).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = df.select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert before[0][0] == dt.datetime(1970, 1, 1) .__add__(dt.timedelta(microseconds=us)).strftime("%Y%m%d%H%M")


def test_period_validation():
    assert periods.is_valid_period("%F%H")
    for bad in ["", None, "%Q", "%F; DROP TABLE x", "F", "%F%"]:
        assert not periods.is_valid_period(bad)
    with pytest.raises(ValueError):
        periods.parse_period("%Y-%m")
