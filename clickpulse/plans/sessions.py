"""Session-level and calendar tables derived from the normalised events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import clock, periods
from clickpulse.plans.crediting import credited_events
from clickpulse.settings import DEFAULT_SETTINGS, Settings


def session_summary(norm: DataFrame) -> DataFrame:
    """One row per session key: span, events, page views, started, engaged.

    A session crossing midnight or shards stays one row; one aggregation
    with map-side combine, so a long session never sits whole in one task.
    """
    rows = norm.where(F.col("has_params") & F.col("session_key").isNotNull())
    s = rows.groupBy("session_key").agg(
        F.min("local_us").alias("_first"), F.max("local_us").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.sum("page_view_hits").alias("page_views"),
        F.max(F.col("event_name") == F.lit("session_start")).alias("started"),
        F.max("engaged").alias("engaged"),
    )
    # The key is ``user ':' id`` and the id has no ':', so both parts are
    # read back from the key (deterministic, no extra aggregate).
    sid_text = F.substring_index(F.col("session_key"), ":", -1)
    user = F.col("session_key").substr(F.lit(1), F.length("session_key") - F.length(sid_text) - F.lit(1))
    return s.select(
        "session_key", user.alias("user_pseudo_id"), sid_text.cast("long").alias("ga_session_id"),
        clock.wall_clock(F.col("_first")).alias("first_time"),
        clock.wall_clock(F.col("_last")).alias("last_time"),
        ((F.col("_last") - F.col("_first")).cast("double") / F.lit(float(clock.US_PER_SECOND))).alias("span_seconds"),
        "events", "page_views", "started", "engaged",
    )


# Bounds in seconds of the length bands of sessions; the last band has no end.
LENGTH_BANDS = (0, 10, 60, 600, 3600)


def duration_histogram(norm: DataFrame) -> DataFrame:
    """Sessions per local day of their first event and band of their whole length."""
    span = F.col("span_seconds")
    start, end = F.lit(LENGTH_BANDS[0]), F.lit(LENGTH_BANDS[1])
    for i, bound in enumerate(LENGTH_BANDS[1:], 1):
        start = F.when(span >= bound, bound).otherwise(start)
        end = F.when(span >= bound, LENGTH_BANDS[i + 1] if i + 1 < len(LENGTH_BANDS) else None).otherwise(end)
    return session_summary(norm).groupBy(
        F.date_format("first_time", "yyyyMMdd").alias("day"),
        start.cast("long").alias("from_seconds"), end.cast("long").alias("to_seconds"),
    ).agg(F.count("*").alias("sessions"))


def first_engaged_events(norm: DataFrame) -> DataFrame:
    """The event each engaged session is credited to, with the phantom marked."""
    rows = norm.where(F.col("has_params")).select("local_us", "event_timestamp", "session_key", "engaged")
    markers = credited_events(rows, ["event_timestamp"], phantom=True)
    return markers.select("session_key", "event_timestamp", "phantom")


def period_calendar(norm: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Calendar fields of every local hour with scanned rows."""
    rows = norm.where(F.col("has_params"))
    hours = rows.groupBy(clock.hour_number(F.col("local_us")).alias("_h")).agg(F.count(F.lit(1)).alias("events"))
    start = F.col("_h") * F.lit(clock.US_PER_HOUR)
    d = clock.local_date(start)
    return hours.select(
        clock.hour_text(start).alias("hour_start"),
        clock.day_text(start).alias("day"),
        F.lpad(F.pmod(F.col("_h"), F.lit(24)).cast("string"), 2, "0").alias("hour"),
        periods.weekday_label(d, settings.weekday_labels).alias("weekday"),
        periods.sunday_week(d).alias("sunday_week"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.date_format(d, "yyyyMM").alias("month"),
        "events",
    )
