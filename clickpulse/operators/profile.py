"""Calendar profiles: the average weekday and the average hour of day.

Audience is computed per local day (or per local day and hour) and the daily
values are averaged per weekday (or per hour of day).  The daily rows are
small (one per day or day-hour), so the second aggregation is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import clock, periods
from clickpulse.operators.audience import audience_groups
from clickpulse.settings import DEFAULT_SETTINGS, Settings


def weekday_profile(norm: DataFrame, corrected: bool = False,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean daily active users and mean daily session length per local weekday.

    Default mode keeps a day only when it has rows in local hour 00 and in
    hour 23 (its day labels must equal its first/last hour labels) and
    counts the pseudo-session of keyless rows; corrected mode keeps every
    day, scans parameterless rows and ignores the pseudo-session.
    """
    rows = norm if corrected else norm.where(F.col("has_params"))
    daily = audience_groups(rows, [clock.day_number(F.col("local_us")).alias("_day")],
                            pseudo_session=not corrected)
    if not corrected:
        daily = daily.where((clock.hour_of_day(F.col("_first")) == 0)
                            & (clock.hour_of_day(F.col("_last")) == 23))
    label = periods.weekday_label(F.date_from_unix_date(F.col("_day")), settings.weekday_labels)
    out = daily.groupBy(label.alias("DayOfweek")).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.avg("AU").alias("AU"), F.avg("SESSION_AVG_DUR").alias("SESSION_AVG_DUR"))
    from_t, to_t = clock.day_bounds(F.col("_first"), F.col("_last"))
    return out.select("DayOfweek", from_t.alias("fromTIME"), to_t.alias("toTIME"),
                      F.col("AU").cast("double").alias("AU"), "SESSION_AVG_DUR")


def hour_profile(norm: DataFrame, corrected: bool = False) -> DataFrame:
    """Mean active users and session length per local hour of day, over its days.

    Corrected mode scans parameterless rows too and ignores the pseudo-session.
    """
    rows = norm if corrected else norm.where(F.col("has_params"))
    hourly = audience_groups(rows, [clock.hour_number(F.col("local_us")).alias("_hour")],
                             pseudo_session=not corrected)
    out = hourly.groupBy(F.lpad(F.pmod(F.col("_hour"), F.lit(24)).cast("string"), 2, "0").alias("hour")).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.avg("AU").alias("AU"), F.avg("SESSION_AVG_DUR").alias("SESSION_AVG_DUR"))
    from_t, to_t = clock.hour_bounds(F.col("_first"), F.col("_last"))
    return out.select("hour", from_t.alias("fromTIME"), to_t.alias("toTIME"),
                      F.col("AU").cast("double").alias("AU"), "SESSION_AVG_DUR")
