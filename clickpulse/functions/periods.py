"""Calendar fields of local time and caller-chosen period codes.

A report period is written as a run of strftime codes (``%F``, ``%F%H``,
``%Y%m``, ``%U`` ...).  The period key itself is never shown, only the
grouping it induces, and strftime fields are fixed-width, so grouping by the
formatted string equals grouping by the tuple of calendar fields.  Each code
therefore maps to one or more integer field expressions on ``local_us``.
Week and hour-of-day codes carry no year or date, so they merge dates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.functions import clock

# The strftime codes a period may be made of.
PERIOD_CODES = ("%F", "%D", "%H", "%U", "%V", "%M", "%Y", "%G", "%m", "%d")

_PERIOD_RE = re.compile(r"(%[FDHUVMYGmd])+")

# Codes whose value is constant within a local day / within a local hour.
_DAY_LEVEL = {"%F", "%D", "%U", "%V", "%Y", "%G", "%m", "%d"}
_HOUR_LEVEL = _DAY_LEVEL | {"%H"}


def is_valid_period(period: str | None) -> bool:
    return bool(period) and _PERIOD_RE.fullmatch(period) is not None


def parse_period(period: str) -> list[str]:
    if not is_valid_period(period):
        raise ValueError(f"unsupported period code {period!r}; use a run of {' '.join(PERIOD_CODES)}")
    return re.findall(r"%[A-Za-z]", period)


def constant_within(period: str, grain: str) -> bool:
    """True when every code of ``period`` is constant within one ``grain`` unit.

    Then each bound unit (day or hour) belongs to exactly one period, so two
    periods never share both first and last observed unit.
    """
    codes = set(parse_period(period))
    return codes <= (_DAY_LEVEL if grain == "day" else _HOUR_LEVEL)


def sunday_week(d: Column) -> Column:
    """strftime ``%U``: week of year 0..53, weeks start on Sunday."""
    return clock.floor_div(F.dayofyear(d) + F.lit(7) - F.dayofweek(d), 7).cast("int")


def iso_year(d: Column) -> Column:
    """strftime ``%G``: year of the ISO week (the year of its Thursday)."""
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def code_fields(code: str, lus: Column) -> list[Column]:
    d = clock.local_date(lus)
    if code == "%F":
        return [clock.day_number(lus)]
    if code == "%D":
        return [F.month(d), F.dayofmonth(d), F.pmod(F.year(d), F.lit(100))]
    if code == "%H":
        return [clock.hour_of_day(lus)]
    if code == "%M":
        return [F.pmod(clock.floor_div(lus, clock.US_PER_MINUTE), F.lit(60)).cast("int")]
    if code == "%U":
        return [sunday_week(d)]
    if code == "%V":
        return [F.weekofyear(d)]
    if code == "%Y":
        return [F.year(d)]
    if code == "%G":
        return [iso_year(d)]
    if code == "%m":
        return [F.month(d)]
    if code == "%d":
        return [F.dayofmonth(d)]
    raise ValueError(f"unsupported period code {code!r}")


def period_fields(period: str, lus: Column) -> list[Column]:
    """Grouping columns ``_p0, _p1, ...`` equivalent to formatting with ``period``."""
    out: list[Column] = []
    seen: set[str] = set()
    for code in parse_period(period):
        if code in seen:
            continue
        seen.add(code)
        out.extend(code_fields(code, lus))
    return [c.alias(f"_p{i}") for i, c in enumerate(out)]


def weekday_label(d: Column, labels: tuple[str, ...]) -> Column:
    """Weekday name of a date; ``labels`` run Sunday to Saturday."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), F.dayofweek(d))
