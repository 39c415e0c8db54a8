"""Visit frequency: traffic and users by the user's n-th active day in the range.

A row's ordinal is the dense rank of its ``event_date`` among the rows of
the same user value, counted within the scanned range only; bands are '1'
to '9' and '10_over'.

Plan: the ranking never runs over raw events, only over the dates of each
user value, and events are pre-aggregated down to (user value, date, period)
rows before they get their rank.  The NULL user value - every row without an
active user - therefore never becomes one huge window partition or one skewed
join key.  All groups over events hold the user, so where the scan is
bucketed by user, no event is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import clock, periods, text
from clickpulse.plans.crediting import is_engaged_keyed


def day_ordinals(pairs: DataFrame, who: str) -> DataFrame:
    """Dense rank of ``event_date`` per ``who`` over distinct (who, event_date) pairs."""
    w = Window.partitionBy(who).orderBy("event_date")
    return pairs.select(who, "event_date", F.dense_rank().over(w).cast("int").alias("visit_ordinal"))


def visit_ordinals(norm: DataFrame) -> DataFrame:
    """Each active user's n-th active day; the NULL value ranks all other rows as one."""
    rows = norm.where(F.col("has_params"))
    pairs = rows.select("active_user", "event_date").distinct()
    return day_ordinals(pairs, "active_user")


def _labelled(out: DataFrame, pnames: list[str]) -> DataFrame:
    from_t, to_t = clock.day_bounds(F.col("_first"), F.col("_last"))
    return out.select("visit_count", from_t.alias("fromTIME"), to_t.alias("toTIME"),
                      "AU", "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")


def visit_frequency(norm: DataFrame, period: str = "%F", corrected: bool = False) -> DataFrame:
    """Traffic and users per frequency band and period of local time.

    Default mode works on (local time to the microsecond, active user value)
    groups: each takes its largest ordinal, counts 1 towards AU when its user
    value is non-NULL, and contributes its page views, distinct started keys
    and distinct credited keys (phantom included).  So AU counts
    (time, user) pairs, as the established report always has.

    Corrected mode ranks days per ``user_pseudo_id`` (active or not), scans
    parameterless rows, drops the phantom and counts true distinct users and
    sessions per band and period.
    """
    if corrected:
        return _visit_frequency_corrected(norm, period)
    rows = norm.where(F.col("has_params")).select(
        "local_us", "user_pseudo_id", "active_user", "event_date", "session_key", "page_view_hits",
        (F.col("event_name") == F.lit("session_start")).alias("_started"), is_engaged_keyed().alias("_engaged"),
        # Keeps rows without a key from becoming one huge window partition.
        F.when(F.col("session_key").isNull(), F.col("local_us")).alias("_alone"))
    has_key = F.col("session_key").isNotNull()
    session = ["user_pseudo_id", "session_key", "_alone"]
    per_key = rows.groupBy(*session, "local_us", "active_user").agg(
        F.max("event_date").alias("_date"), F.sum("page_view_hits").alias("_pv"),
        F.max("_started").alias("_started"), F.max("_engaged").alias("_engaged"), F.max(~F.col("_engaged")).alias("_other"))
    # Each session's earliest engaged event, and the earliest of all other rows.
    instant, other = F.struct("local_us", "active_user"), F.struct("local_us", "session_key", "active_user")
    first = F.min(F.when(F.col("_engaged"), instant)).over(Window.partitionBy(*session))
    ghost = rows.where(~F.col("_engaged")).select(F.min(other)).scalar()
    credited = (F.col("_engaged") & (instant == first)) | (F.col("_other") & (other == ghost))
    # The largest ordinal of a group is the ordinal of its latest event_date, since ranks grow with dates.
    per_instant = per_key.withColumn("_credited", credited).groupBy("user_pseudo_id", "local_us", "active_user").agg(
        F.max("_date").alias("_date"), F.sum("_pv").alias("_pv"),
        F.count_if(F.col("_started") & has_key).alias("_s"),
        F.count_if(F.col("_credited") & has_key).alias("_e"))
    pcols = periods.period_fields(period, F.col("local_us"))
    pnames = [f"_p{i}" for i in range(len(pcols))]

    def totals(au):
        return [au.alias("_au"), *[F.sum(name).alias(name) for name in ("_pv", "_s", "_e")]]

    # Active users shrink to their days before anything is shuffled. The rows of all others count as one user's,
    # so those of one instant still have to meet.
    active = F.col("active_user").isNotNull()
    span = [F.min("_first").alias("_first"), F.max("_last").alias("_last")]
    per_user = per_instant.groupBy("user_pseudo_id", "active_user", "_date", F.when(~active, F.col("local_us")).alias("_instant"), *pcols).agg(
        *totals(F.count_if(active)), F.min("local_us").alias("_first"), F.max("local_us").alias("_last"))
    met = per_user.groupBy("active_user", F.when(active, F.col("_date")).alias("_day"), "_instant", *pnames).agg(
        F.max("_date").alias("_date"), *totals(F.sum("_au")), *span)
    per_day = met.groupBy("active_user", F.col("_date").alias("event_date"), *pnames).agg(*totals(F.sum("_au")), *span)
    pairs = rows.select("active_user", "event_date").distinct()
    ranks = day_ordinals(pairs, "active_user").withColumnRenamed("active_user", "_who") \
        .withColumnRenamed("event_date", "_day")
    joined = per_day.join(ranks, per_day["active_user"].eqNullSafe(ranks["_who"])
                          & (per_day["event_date"] == ranks["_day"]), "inner")
    out = joined.groupBy(text.frequency_band(F.col("visit_ordinal")).alias("visit_count"), *pnames).agg(
        F.sum("_au").alias("AU"), F.sum("_pv").alias("PAGE_VIEW"), F.sum("_s").alias("SESSIONS"),
        F.sum("_e").alias("ENGAGED_SESSIONS"), *span)
    return _labelled(out, pnames).orderBy("fromTIME", "visit_count")


def _visit_frequency_corrected(norm: DataFrame, period: str) -> DataFrame:
    pcols = periods.period_fields(period, F.col("local_us"))
    pnames = [f"_p{i}" for i in range(len(pcols))]
    has_key = F.col("session_key").isNotNull()
    # (user, date, period, key) rows carry everything that follows, so the events themselves are grouped once.
    per_date = norm.groupBy("user_pseudo_id", "event_date", *pcols, "session_key", F.col("active_user").isNotNull().alias("_active")).agg(
        F.sum("page_view_hits").alias("_pv"), F.max(F.col("event_name") == F.lit("session_start")).alias("_started"),
        F.min(F.when(is_engaged_keyed(), F.col("local_us"))).alias("_eng"),
        F.min("local_us").alias("_first"), F.max("local_us").alias("_last"))
    ranked = per_date.withColumn("visit_ordinal", F.dense_rank().over(Window.partitionBy("user_pseudo_id").orderBy("event_date")))
    # Each session is credited where its earliest engaged event lies.
    target = F.struct("_eng", "_active", "event_date")
    first = F.min(F.when(F.col("_eng").isNotNull(), target)).over(Window.partitionBy("user_pseudo_id", "session_key"))
    marked = ranked.withColumn("_credited", F.col("_eng").isNotNull() & (target == first)).where(F.col("event_date").isNotNull())
    # A session spanning two dates of one band still counts once.
    band = text.frequency_band(F.col("visit_ordinal")).alias("visit_count")
    per_key = marked.groupBy(band, *pnames, "user_pseudo_id", "session_key").agg(
        F.max("_active").alias("_active"), F.sum("_pv").alias("_pv"),
        F.max("_started").alias("_started"), F.max("_credited").alias("_credited"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    # A key belongs to one user, so per-user counts of keys are distinct counts.
    per_user = per_key.groupBy("visit_count", *pnames, "user_pseudo_id").agg(
        F.max("_active").alias("_active"), F.sum("_pv").alias("_pv"),
        F.count_if(F.col("_started") & has_key).alias("_s"),
        F.count_if(F.col("_credited") & has_key).alias("_e"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    out = per_user.groupBy("visit_count", *pnames).agg(
        F.count_if(F.col("_active") & F.col("user_pseudo_id").isNotNull()).alias("AU"),
        F.sum("_pv").alias("PAGE_VIEW"), F.sum("_s").alias("SESSIONS"), F.sum("_e").alias("ENGAGED_SESSIONS"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return _labelled(out, pnames).orderBy("fromTIME", "visit_count")
