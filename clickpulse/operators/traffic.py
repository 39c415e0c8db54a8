"""Traffic reports: page views, started sessions and engaged sessions.

Per group of dimension values and local time unit (day or calendar hour):

* ``PAGE_VIEW`` - ``page_location`` entries on events named exactly ``page_view``.
* ``SESSIONS`` - distinct session keys of ``session_start`` events.
* ``ENGAGED_SESSIONS`` - distinct session keys credited to the group's events:
  each engaged session once, at its earliest engaged event, plus (default
  mode) the earliest of all other events with its own key, as described in
  :mod:`clickpulse.plans.crediting`.

NULL dimension values are groups of their own and all-zero groups stay.

Plan: one scan and one level-1 aggregation by (group, user, session key) with
map-side combine, which shuffles nothing where the scan is bucketed by user; crediting and the final counts work on those session-level
rows, so the events are read and shuffled once and no ``Expand`` multiplies
them for several distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import clock, periods, text
from clickpulse.settings import DEFAULT_SETTINGS, Settings


def _unit(grain: str) -> Column:
    lus = F.col("local_us")
    if grain == "day":
        return clock.day_number(lus).cast("long").alias("_t")
    if grain == "hour":
        return clock.hour_number(lus).alias("_t")
    raise ValueError(f"unknown grain {grain!r}")


def unit_bounds(grain: str, unit: Column) -> tuple[Column, Column]:
    """Labels of a day number or calendar-hour number."""
    factor = clock.US_PER_DAY if grain == "day" else clock.US_PER_HOUR
    start = unit * F.lit(factor)
    return clock.bounds(grain, start, start)


def traffic_counts(rows: DataFrame, attrs: list[str], phantom: bool) -> DataFrame:
    """PAGE_VIEW, SESSIONS, ENGAGED_SESSIONS per ``attrs`` of the event rows.

    One scan feeds one level-1 aggregate per (group, user, session key).  The
    engaged credit is read off those rows with a window per session key (a
    session has one row per group it touches; keyless rows are one row per
    group and user), and the extra credit is a scalar subquery over the same rows.
    """
    engaged_keyed = F.col("engaged") & F.col("session_key").isNotNull()
    level1 = rows.groupBy(*attrs, "user_pseudo_id", "session_key").agg(
        F.sum("page_view_hits").alias("_pv"),
        F.max(F.col("event_name") == F.lit("session_start")).alias("_started"),
        F.min(F.when(engaged_keyed, F.col("local_us"))).alias("_eng"),
        F.min(F.when(~engaged_keyed, F.col("local_us"))).alias("_oth"),
    )
    return count_credits(level1, attrs, phantom)


def count_credits(level1: DataFrame, attrs: list[str], phantom: bool) -> DataFrame:
    """Final traffic counts from level-1 rows (``attrs``, user, key, _pv, _started, _eng, _oth).

    The window per session key is bounded: a session has one level-1 row per
    group it touches, and keyless rows one per group and user.
    """
    has_key = F.col("session_key").isNotNull()
    cols = [*attrs, "session_key", "_pv", "_started", "_eng", "_oth"]
    # Earliest engaged event of each session; ties go to smaller attribute
    # values, NULL first (struct ordering).
    by_key = Window.partitionBy("user_pseudo_id", "session_key")
    target = F.struct("_eng", *attrs)
    first = F.min(F.when(F.col("_eng").isNotNull(), target)).over(by_key)
    credited = has_key & F.col("_eng").isNotNull() & (target == first)
    if phantom:
        # The earliest other row overall (ties: smaller key, then attributes).
        # The struct carries every level-1 column so both uses of level1
        # prune to the same plan and share one shuffle.
        other = F.struct("_oth", "session_key", *attrs, "_pv", "_started", "_eng")
        ghost = level1.where(F.col("_oth").isNotNull()).select(F.min(other)).scalar()
        credited = credited | (has_key & F.col("_oth").isNotNull() & (other == ghost))
    marked = level1.select(*cols, credited.alias("_credited"))
    return marked.groupBy(*attrs).agg(
        F.sum("_pv").alias("PAGE_VIEW"),
        F.count_if(F.col("_started") & has_key).alias("SESSIONS"),
        F.count_if(F.col("_credited")).alias("ENGAGED_SESSIONS"),
    )


def traffic(norm: DataFrame, dims: list[str], grain: str, corrected: bool = False) -> DataFrame:
    """Traffic per dimension values and local day or calendar hour.

    Corrected mode drops the phantom credit and also scans events with no
    parameters (they add to no metric but may form a zero group).
    """
    rows = norm if corrected else norm.where(F.col("has_params"))
    rows = rows.select(*dims, _unit(grain), "local_us", "user_pseudo_id", "session_key", "engaged",
                       "event_name", "page_view_hits")
    counts = traffic_counts(rows, [*dims, "_t"], phantom=not corrected)
    from_t, to_t = unit_bounds(grain, F.col("_t"))
    return counts.select(*dims, from_t.alias("fromTIME"), to_t.alias("toTIME"),
                         "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")


def weekday_traffic(norm: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                    corrected: bool = False) -> DataFrame:
    """Traffic per local date, labelled with its weekday (one row per date)."""
    t = traffic(norm, [], "day", corrected)
    day = F.to_date(F.substring("fromTIME", 1, 8), "yyyyMMdd")
    return t.select(periods.weekday_label(day, settings.weekday_labels).alias("DayOfweek"),
                    "fromTIME", "toTIME", "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")


def hour_traffic(norm: DataFrame, corrected: bool = False) -> DataFrame:
    """Traffic per local calendar hour, labelled with its hour of day."""
    t = traffic(norm, [], "hour", corrected)
    return t.select(F.substring("fromTIME", 9, 2).alias("hour"),
                    "fromTIME", "toTIME", "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")


def page_traffic(norm: DataFrame, corrected: bool = False) -> DataFrame:
    """Hits, sessions and engaged sessions per normalised page and local hour.

    Every ``page_location`` entry is a hit on its page (NULL values dropped);
    a session counts in every page and hour it touches.  Default mode counts
    engaged sessions by the bare session id, so equal ids of different users
    count once; corrected mode uses the full session key.
    """
    hits = norm.where("has_params").select(
        F.explode("page_locations").alias("_hit"),
        clock.hour_number(F.col("local_us")).alias("_t"),
        "user_pseudo_id",
        "session_key",
        F.col("ga_session_id").alias("_sid"),
        (F.col("event_name") == F.lit("page_view")).cast("long").alias("_pv"),
        F.col("engaged").alias("_engaged"),
    ).select(text.page_of(F.col("_hit")).alias("page"), "_t", "user_pseudo_id", "session_key",
             "_sid", "_pv", "_engaged").where(F.col("page").isNotNull())
    # One level-1 row per (page, hour, user, session key, id): a key fixes its user and id,
    # so keys are unique per group at level 2 and need no distinct.
    per_session = hits.groupBy("page", "_t", "user_pseudo_id", "session_key", "_sid").agg(
        F.sum("_pv").alias("_pv"), F.max("_engaged").alias("_engaged"))
    engaged_id = F.col("session_key") if corrected else F.col("_sid")
    counted = per_session.groupBy("page", "_t").agg(
        F.sum("_pv").alias("PAGE_VIEW"),
        F.count("session_key").alias("SESSIONS"),
        (F.count(F.when(F.col("_engaged"), engaged_id)) if corrected
         else F.countDistinct(F.when(F.col("_engaged"), engaged_id))).alias("ENGAGED_SESSIONS"),
    )
    from_t, to_t = unit_bounds("hour", F.col("_t"))
    return counted.select("page", from_t.alias("fromTIME"), to_t.alias("toTIME"),
                          "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")
