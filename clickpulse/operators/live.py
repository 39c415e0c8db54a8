"""Live reports over the intraday shard, per closed local-time bucket.

Buckets start at local epoch time floored to N minutes (or the calendar
hour for the dashboard); ``toTIME`` is exclusive for N-minute buckets and
``HH59`` for hours.  The newest bucket that has rows is withheld as still
open, even if it ended long ago, so one bucket of data gives no rows.  That
step runs on the aggregated buckets (a day's worth), never over raw events.  Live ``AU`` counts distinct non-NULL user
ids whatever ``is_active_user`` says.  Corrected mode also scans rows with no parameters.

Each report is split into ``partial`` - an aggregation to (bucket, value,
session, user) rows that merges exactly across any split of the input - and
``final``, which merges partials into the report.  The batch form is
``final(partial(rows))``; the streaming form stores one partial per
micro-batch and re-runs ``final`` over all of them (see
:mod:`clickpulse.streaming.live`).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import clock, text
from clickpulse.settings import DEFAULT_SETTINGS, Settings

HOUR = "hour"


def check_minutes(minutes: int) -> int:
    if isinstance(minutes, bool) or not isinstance(minutes, int) or not 1 <= minutes <= 1440:
        raise ValueError(f"bucket width must be 1 to 1440 minutes, got {minutes!r}")
    return minutes


def bucket_start(minutes: int | str) -> Column:
    """Bucket start in local microseconds."""
    lus = F.col("local_us")
    if minutes == HOUR:
        return clock.floor_to(lus, clock.US_PER_HOUR).alias("_bucket")
    return clock.floor_to(lus, check_minutes(minutes) * clock.US_PER_MINUTE).alias("_bucket")


def bucket_labels(minutes: int | str) -> tuple[Column, Column]:
    b = F.col("_bucket")
    if minutes == HOUR:
        return clock.hour_bounds(b, b)
    end = b + F.lit(minutes * clock.US_PER_MINUTE)
    return clock.minute_text(b), clock.minute_text(end)


def closed_buckets(agg: DataFrame) -> DataFrame:
    """Drop the newest bucket present in ``agg`` (an aggregate keyed by ``_bucket``).

    ``agg`` holds one row per bucket and value of the day (at most 1440
    buckets times the values), so the newest bucket is found with a window
    over the aggregate itself; the events are scanned and shuffled once.
    """
    newest = F.max("_bucket").over(Window.partitionBy())
    return agg.withColumn("_newest", newest).where(F.col("_bucket") < F.col("_newest")).drop("_newest")


@dataclass(frozen=True)
class LiveReport:
    """A live report as an exact partial aggregation and its merge."""

    name: str
    partial: Callable[[DataFrame], DataFrame]
    final: Callable[[DataFrame], DataFrame]

    def run(self, norm: DataFrame) -> DataFrame:
        return self.final(self.partial(norm))


def _finish(agg: DataFrame, minutes: int | str, cols: list[str], order: list[Column]) -> DataFrame:
    from_t, to_t = bucket_labels(minutes)
    closed = closed_buckets(agg)
    return closed.select(from_t.alias("fromTIME"), to_t.alias("toTIME"), *cols).orderBy(*order)


def _scanned(norm: DataFrame, corrected: bool = False) -> DataFrame:
    return norm if corrected else norm.where(F.col("has_params"))


def _started() -> Column:
    return (F.col("event_name") == F.lit("session_start")).alias("_started")


def dashboard_report(corrected: bool = False) -> LiveReport:
    """Active users, page views and started sessions per closed local hour."""

    def partial(norm: DataFrame) -> DataFrame:
        rows = _scanned(norm, corrected).select(bucket_start(HOUR), "user_pseudo_id", "session_key",
                                     "page_view_hits", _started())
        return rows.groupBy("_bucket", "session_key", "user_pseudo_id").agg(
            F.sum("page_view_hits").alias("_pv"), F.max("_started").alias("_started"))

    def final(parts: DataFrame) -> DataFrame:
        per_key = parts.groupBy("_bucket", "session_key", "user_pseudo_id").agg(
            F.sum("_pv").alias("_pv"), F.max("_started").alias("_started"))
        agg = per_key.groupBy("_bucket").agg(
            F.countDistinct("user_pseudo_id").alias("AU"), F.sum("_pv").alias("PAGE_VIEW"),
            F.count_if(F.col("_started") & F.col("session_key").isNotNull()).alias("SESSIONS"))
        return _finish(agg, HOUR, ["AU", "PAGE_VIEW", "SESSIONS"], [F.desc("fromTIME")])

    return LiveReport("live_dashboard", partial, final)


def sessions_report(minutes: int = 30, corrected: bool = False) -> LiveReport:
    """Started sessions per closed N-minute bucket."""
    check_minutes(minutes)

    def partial(norm: DataFrame) -> DataFrame:
        # Rows other than session starts keep a NULL key: they mark their
        # bucket as having data without adding a session.
        started = F.when(F.col("event_name") == F.lit("session_start"), F.col("session_key"))
        return _scanned(norm, corrected).select(bucket_start(minutes), started.alias("session_key")).distinct()

    def final(parts: DataFrame) -> DataFrame:
        agg = parts.groupBy("_bucket").agg(F.countDistinct("session_key").alias("SESSIONS"))
        return _finish(agg, minutes, ["SESSIONS"], [F.desc("fromTIME"), F.desc("SESSIONS")])

    return LiveReport("live_sessions", partial, final)


def users_by_report(name: str, dim: str, minutes: int = 30, corrected: bool = False, keep: Column | None = None) -> LiveReport:
    """Distinct users per closed bucket and value of ``dim`` (NULL is a value).

    The bucket withheld is the newest one of any value, after ``keep``.
    """
    check_minutes(minutes)

    def partial(norm: DataFrame) -> DataFrame:
        rows = _scanned(norm, corrected)
        if keep is not None:
            rows = rows.where(keep)
        return rows.select(bucket_start(minutes), dim, "user_pseudo_id").distinct()

    def final(parts: DataFrame) -> DataFrame:
        agg = parts.groupBy("_bucket", dim).agg(F.countDistinct("user_pseudo_id").alias("AU"))
        return _finish(agg, minutes, [dim, "AU"], [F.desc("fromTIME"), F.desc("AU")])

    return LiveReport(name, partial, final)


def devices_report(minutes: int = 30, corrected: bool = False) -> LiveReport:
    return users_by_report("live_devices", "category", minutes, corrected)


def regions_report(minutes: int = 30, corrected: bool = False, settings: Settings = DEFAULT_SETTINGS) -> LiveReport:
    """Users per region of one country; the country filter runs first."""
    keep = F.col("country") == F.lit(settings.live_country)
    return users_by_report("live_regions", "region", minutes, corrected, keep)


def visitors_report(minutes: int = 30, corrected: bool = False) -> LiveReport:
    """Users, page views, sessions and mean length for New versus Return.

    Default mode sums per-session user counts (a user with two sessions in a
    bucket counts twice), counts every session seen (started or not) and
    adds the keyless pseudo-session's span.  Corrected mode counts distinct
    users, ignores the pseudo-session and scans parameterless rows.
    """
    check_minutes(minutes)

    def partial(norm: DataFrame) -> DataFrame:
        rows = _scanned(norm, corrected).select(
            bucket_start(minutes),
            text.loyalty_segment(F.col("ga_session_number"), "Return").alias("newVSreturn"),
            "session_key", "user_pseudo_id", "page_view_hits", "local_us")
        return rows.groupBy("_bucket", "newVSreturn", "session_key", "user_pseudo_id").agg(
            F.sum("page_view_hits").alias("_pv"), F.min("local_us").alias("_first"),
            F.max("local_us").alias("_last"))

    def final(parts: DataFrame) -> DataFrame:
        has_key = F.col("session_key").isNotNull()
        if not corrected:
            per_key = parts.groupBy("_bucket", "newVSreturn", "session_key").agg(
                F.countDistinct("user_pseudo_id").alias("_u"), F.sum("_pv").alias("_pv"),
                (F.max("_last") - F.min("_first")).alias("_span"))
            agg = per_key.groupBy("_bucket", "newVSreturn").agg(
                F.sum("_u").alias("AU"), F.sum("_pv").alias("PAGE_VIEW"),
                F.count("session_key").alias("SESSIONS"), F.sum("_span").alias("_span"))
        else:
            per_key = parts.groupBy("_bucket", "newVSreturn", "user_pseudo_id", "session_key").agg(
                F.sum("_pv").alias("_pv"),
                F.when(has_key, F.max("_last") - F.min("_first")).alias("_span"))
            per_user = per_key.groupBy("_bucket", "newVSreturn", "user_pseudo_id").agg(
                F.sum("_pv").alias("_pv"), F.count("session_key").alias("_n"), F.sum("_span").alias("_span"))
            agg = per_user.groupBy("_bucket", "newVSreturn").agg(
                F.count("user_pseudo_id").alias("AU"), F.sum("_pv").alias("PAGE_VIEW"),
                F.sum("_n").alias("SESSIONS"), F.sum("_span").alias("_span"))
        agg = agg.withColumn("SESSION_AVG_DUR", F.try_divide(
            F.coalesce(F.col("_span"), F.lit(0)).cast("double") / F.lit(float(clock.US_PER_SECOND)),
            F.col("SESSIONS")))
        return _finish(agg, minutes, ["newVSreturn", "AU", "PAGE_VIEW", "SESSIONS", "SESSION_AVG_DUR"],
                       [F.desc("fromTIME"), F.asc("newVSreturn")])

    return LiveReport("live_visitors_corrected" if corrected else "live_visitors", partial, final)
