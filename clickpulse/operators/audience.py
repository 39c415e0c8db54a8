"""Audience reports: distinct active users and mean session length.

Per group (dimensions and optionally a period of local time):

* ``AU`` - distinct active users (user id on rows flagged active).
* ``SESSION_AVG_DUR`` - sum of session spans / number of distinct sessions,
  where a span is last minus first local time of the session's rows *within
  the group*.  In the default mode rows without a session key form one
  pseudo-session whose span enters the numerator but not the denominator; a
  zero denominator gives NULL.

Plan: one scan, three aggregations.  Level 1 groups by (group, user, session
key) with partial aggregation before its shuffle, so a long session of a hot
monitoring browser collapses map-side.  Level 2 groups by (group, user) and
level 3 by the group keys.  Where the scan is bucketed by user, the first two
shuffle nothing.  Nothing is joined
unless the period is finer than the bound labels: only then does the
default mode reproduce the pairing of every user group with every duration
group that carries the same labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import clock, periods
from clickpulse.functions.clock import US_PER_SECOND


def session_duration(span_us: Column, sessions: Column) -> Column:
    """Mean session length in seconds; NULL when there is no session."""
    return F.try_divide(span_us.cast("double") / F.lit(float(US_PER_SECOND)), sessions)


def audience_groups(rows: DataFrame, groups: list[Column], pseudo_session: bool) -> DataFrame:
    """Per-group AU, SESSION_AVG_DUR and first/last local time (``_first``, ``_last``).

    ``rows`` carries ``local_us``, ``session_key``, ``user_pseudo_id`` and ``active_user``;
    ``groups`` are aliased grouping expressions over those rows.
    """
    keyed = rows.select(*groups, "local_us", "session_key", "user_pseudo_id",
                        F.col("active_user").isNotNull().alias("_active"))
    gnames = keyed.columns[: len(groups)]
    # A session key fixes its user, so grouping by the user as well never
    # splits a session; rows without a key are split by user and activity
    # so level 2 can still count their active users.  Only fixed-width
    # aggregation buffers, so all levels run as hash aggregates.
    nk_active = F.when(F.col("session_key").isNull(), F.col("_active")).alias("_nk_active")
    level1 = keyed.groupBy(*gnames, "session_key", "user_pseudo_id", nk_active).agg(
        F.min("local_us").alias("_first"),
        F.max("local_us").alias("_last"),
        F.max("_active").alias("_any_active"),
    )
    has_key = F.col("session_key").isNotNull()
    level2 = level1.groupBy(*gnames, "user_pseudo_id").agg(
        F.max("_any_active").alias("_any_active"),
        F.sum(F.when(has_key, F.col("_last") - F.col("_first"))).alias("_span"),
        F.count("session_key").alias("_sessions"),
        F.min(F.when(~has_key, F.col("_first"))).alias("_nk_first"),
        F.max(F.when(~has_key, F.col("_last"))).alias("_nk_last"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    level3 = level2.groupBy(*gnames).agg(
        F.count_if("_any_active").alias("AU"),
        *[F.sum(name).alias(name) for name in ("_span", "_sessions")],
        *[F.min(name).alias(name) for name in ("_nk_first", "_first")],
        *[F.max(name).alias(name) for name in ("_nk_last", "_last")],
    )
    span = F.coalesce(F.col("_span"), F.lit(0))
    if pseudo_session:
        span = span + F.coalesce(F.col("_nk_last") - F.col("_nk_first"), F.lit(0))
    # A global aggregate yields one row even over no input; it has no time.
    return level3.where(F.col("_first").isNotNull()).select(
        *gnames, "AU", session_duration(span, F.col("_sessions")).alias("SESSION_AVG_DUR"),
        "_first", "_last",
    )


def audience(
    norm: DataFrame,
    dims: list[str],
    grain: str,
    period: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Audience per dimension values (and per ``period`` when given).

    ``norm`` is the normalised scan (see :func:`clickpulse.plans.normalize.normalize`),
    already restricted to the requested shards and any report filter.
    ``grain`` ('day' or 'hour') sets the fromTIME/toTIME labels.

    Default mode: rows with no parameters are not scanned, groups with a NULL
    dimension give no row, and when the period is finer than the labels
    (e.g. ``%F%H`` with day labels) each user group pairs with every duration
    group of the same dimension values and labels.  Corrected mode keeps
    parameterless rows and NULL groups, never pairs across periods and
    ignores the pseudo-session.
    """
    rows = norm if corrected else norm.where(F.col("has_params"))
    groups: list[Column] = [F.col(d) for d in dims]
    if period:
        groups += periods.period_fields(period, F.col("local_us"))
    g = audience_groups(rows, groups, pseudo_session=not corrected)
    from_t, to_t = clock.bounds(grain, F.col("_first"), F.col("_last"))
    labelled = g.select(*g.columns[: len(groups)], from_t.alias("fromTIME"), to_t.alias("toTIME"),
                        "AU", "SESSION_AVG_DUR")
    if corrected:
        return labelled.select(*dims, "fromTIME", "toTIME", "AU", "SESSION_AVG_DUR")
    for d in dims:
        labelled = labelled.where(F.col(d).isNotNull())
    if period and not periods.constant_within(period, grain):
        users = labelled.select(*dims, "fromTIME", "toTIME", "AU")
        durations = labelled.select(*dims, "fromTIME", "toTIME", "SESSION_AVG_DUR")
        return users.join(durations, [*dims, "fromTIME", "toTIME"], "inner") \
            .select(*dims, "fromTIME", "toTIME", "AU", "SESSION_AVG_DUR")
    return labelled.select(*dims, "fromTIME", "toTIME", "AU", "SESSION_AVG_DUR")
