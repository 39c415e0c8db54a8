"""Crediting engaged sessions to one event.

Traffic reports count an engaged session once, at the time and dimension
values of its earliest engaged event (``session_engaged`` = '1' and a
session key).  Ties at one microsecond go to the smaller dimension values,
NULL first.

The established report definition ranks all *other* rows as one partition
too, so the earliest of those rows credits its own key: one "phantom"
engaged session per run (ties: smaller key, then smaller dimension values,
NULL first).  The default mode keeps it for continuity of published
numbers; ``phantom=False`` leaves it out.

Plan: a ``min(struct(time, dims...))`` aggregation per session key instead
of a window, so each map task pre-aggregates (a day-long session of one
browser never lands whole in one task), plus one global minimum for the
phantom, which reduces to a single row per partition before its exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_engaged_keyed() -> F.Column:
    return F.col("engaged") & F.col("session_key").isNotNull()


def credited_events(rows: DataFrame, attrs: list[str], phantom: bool = True) -> DataFrame:
    """Marker rows ``(local_us, session_key, *attrs, phantom)`` of credited events.

    ``rows`` carries ``local_us``, ``session_key``, ``engaged`` and the
    report's grouping attributes ``attrs`` (dimensions, time buckets); the
    markers say which group each credit falls in.
    """
    engaged = rows.where(is_engaged_keyed())
    first = engaged.groupBy("session_key").agg(
        F.min(F.struct("local_us", *attrs)).alias("_m"))
    markers = first.select("_m.local_us", "session_key", *[F.col(f"_m.{a}").alias(a) for a in attrs],
                           F.lit(False).alias("phantom"))
    if not phantom:
        return markers
    others = rows.where(~is_engaged_keyed())
    earliest = others.agg(F.min(F.struct("local_us", "session_key", *attrs)).alias("_m"))
    ghost = earliest.where(F.col("_m.session_key").isNotNull()).select(
        "_m.local_us", "_m.session_key", *[F.col(f"_m.{a}").alias(a) for a in attrs],
        F.lit(True).alias("phantom"))
    return markers.unionByName(ghost)
