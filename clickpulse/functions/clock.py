"""Local wall-clock arithmetic on epoch microseconds.

Event time is UTC epoch microseconds.  The property's local time is a fixed
offset from UTC, so every calendar field is derived with integer arithmetic
on ``local_us`` (microseconds since 1970-01-01 00:00 *local*).  Nothing
depends on ``spark.sql.session.timeZone``: dates come from
``date_from_unix_date`` and wall-clock timestamps are ``TIMESTAMP_NTZ``.
Labels are formatted only after aggregation, from minima and maxima.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def utc_day(now: datetime | None = None) -> str:
    """``yyyyMMdd`` of a moment in UTC, by default the present one: the shard that a live report reads."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y%m%d")


def floor_div(col: Column, n: int) -> Column:
    """Integer floor of ``col / n`` for a positive constant ``n``."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def floor_to(col: Column, n: int) -> Column:
    """``col`` rounded down to a multiple of ``n``."""
    return col - F.pmod(col, F.lit(n))


def local_us(event_timestamp: Column, offset_us: int) -> Column:
    return event_timestamp + F.lit(offset_us)


def day_number(lus: Column) -> Column:
    """Local day as days since 1970-01-01."""
    return floor_div(lus, US_PER_DAY).cast("int")


def hour_number(lus: Column) -> Column:
    """Local calendar hour as hours since 1970-01-01 00:00."""
    return floor_div(lus, US_PER_HOUR)


def local_date(lus: Column) -> Column:
    return F.date_from_unix_date(day_number(lus))


def wall_clock(lus: Column) -> Column:
    """Local time as a TIMESTAMP_NTZ (time-zone independent)."""
    return F.timestamp_add("MICROSECOND", lus, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def day_text(lus: Column) -> Column:
    """``yyyyMMdd`` of the local day."""
    return F.date_format(local_date(lus), "yyyyMMdd")


def hour_text(lus: Column) -> Column:
    """``yyyyMMddHH`` of the local hour."""
    return F.concat(day_text(lus), F.lpad(F.pmod(hour_number(lus), F.lit(24)).cast("string"), 2, "0"))


def minute_text(lus: Column) -> Column:
    """``yyyyMMddHHmm`` of the local minute."""
    return F.concat(hour_text(lus),
                    F.lpad(F.pmod(floor_div(lus, US_PER_MINUTE), F.lit(60)).cast("string"), 2, "0"))


def hour_of_day(lus: Column) -> Column:
    return F.pmod(hour_number(lus), F.lit(24)).cast("int")


def day_bounds(first_us: Column, last_us: Column) -> tuple[Column, Column]:
    """Day labels: first observed day + '0000', last observed day + '2359'."""
    return F.concat(day_text(first_us), F.lit("0000")), F.concat(day_text(last_us), F.lit("2359"))


def hour_bounds(first_us: Column, last_us: Column) -> tuple[Column, Column]:
    """Hour labels: first observed hour + '00', last observed hour + '59'."""
    return F.concat(hour_text(first_us), F.lit("00")), F.concat(hour_text(last_us), F.lit("59"))


def bounds(grain: str, first_us: Column, last_us: Column) -> tuple[Column, Column]:
    if grain == "day":
        return day_bounds(first_us, last_us)
    if grain == "hour":
        return hour_bounds(first_us, last_us)
    raise ValueError(f"unknown bound grain {grain!r}")
