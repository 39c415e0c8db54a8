"""The report catalogue: every report by name, with the arguments it uses.

Historical reports read a range of daily shards of the site export; live
reports read one intraday shard.  ``build`` turns a scan of raw export rows
into the report's DataFrame; nothing runs until the result is written.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import text
from clickpulse.functions.periods import parse_period
from clickpulse.operators import audience as aud
from clickpulse.operators import frequency as freq
from clickpulse.operators import live
from clickpulse.operators import profile as prof
from clickpulse.operators import traffic as trf
from clickpulse.plans.normalize import normalize, page_hits
from clickpulse.settings import DEFAULT_SETTINGS, Settings


@dataclass(frozen=True)
class ReportArgs:
    """Run arguments; each report reads only the ones it uses."""

    start: str | None = None
    end: str | None = None
    period: str = "%F"
    day: str | None = None
    minutes: int = 30
    corrected: bool = False


@dataclass(frozen=True)
class Dimension:
    """A report dimension: output column, expression on normalised rows, row filter."""

    name: str
    expr: Callable[[], Column] | None = None
    keep: Callable[[Settings], Column] | None = None


def _segment(label: str) -> Callable[[], Column]:
    return lambda: text.loyalty_segment(F.col("ga_session_number"), label)


def _search(settings: Settings) -> Column:
    return F.col("medium").isin(*settings.search_media)


# family -> (dimension columns, label grain, row filter)
_AUDIENCE = {
    "visitor": ([], "hour", None),
    "browser": (["browser"], "day", None),
    "device": (["category"], "day", None),
    "os": (["operating_system"], "day", None),
    "channel": (["medium"], "day", None),
    "search": (["source"], "day", _search),
    "region": (["country", "region"], "day", None),
    "page": (["page"], "hour", None),
}

_TRAFFIC = {
    "visitor": ([], "hour", None),
    "browser": (["browser"], "day", None),
    "device": (["category"], "day", None),
    "os": (["operating_system"], "day", None),
    "channel": (["medium"], "day", None),
    "search": (["source"], "day", _search),
    "region": (["country", "region"], "day", None),
}


def _prepared(scan: DataFrame, settings: Settings, keep, extra: dict[str, Column] | None = None) -> DataFrame:
    norm = normalize(scan, settings)
    for name, expr in (extra or {}).items():
        norm = norm.withColumn(name, expr)
    if keep is not None:
        norm = norm.where(keep(settings))
    return norm


def _grain(default: str, args: ReportArgs, with_period: bool) -> str:
    """Corrected per-period reports label each row at its period's own grain."""
    if not (args.corrected and with_period):
        return default
    return "hour" if {"%H", "%M"} & set(parse_period(args.period)) else "day"


def _audience_builder(family: str, with_period: bool):
    def build(scan: DataFrame, args: ReportArgs, settings: Settings) -> DataFrame:
        if family == "loyalty":
            col, label = ("newVSreturn", "Return") if with_period else ("newVsReturning", "Returning")
            norm = _prepared(scan, settings, None, {col: _segment(label)()})
            return aud.audience(norm, [col], _grain("hour", args, with_period),
                                args.period if with_period else None, args.corrected)
        dims, grain, keep = _AUDIENCE[family]
        grain = _grain(grain, args, with_period)
        norm = page_hits(normalize(scan, settings)) if family == "page" else _prepared(scan, settings, keep)
        return aud.audience(norm, dims, grain, args.period if with_period else None, args.corrected)
    return build


def _traffic_builder(family: str):
    def build(scan: DataFrame, args: ReportArgs, settings: Settings) -> DataFrame:
        if family == "loyalty":
            norm = _prepared(scan, settings, None, {"newVsReturning": _segment("Returning")()})
            return trf.traffic(norm, ["newVsReturning"], "hour", args.corrected)
        if family == "page":
            return trf.page_traffic(normalize(scan, settings), args.corrected)
        if family == "weekday":
            return trf.weekday_traffic(normalize(scan, settings), settings, args.corrected)
        if family == "hour":
            return trf.hour_traffic(normalize(scan, settings), args.corrected)
        dims, grain, keep = _TRAFFIC[family]
        return trf.traffic(_prepared(scan, settings, keep), dims, grain, args.corrected)
    return build


def _weekday_profile(scan, args, settings):
    return prof.weekday_profile(normalize(scan, settings), args.corrected, settings)


def _hour_profile(scan, args, settings):
    return prof.hour_profile(normalize(scan, settings), args.corrected)


def _visit_frequency(scan, args, settings):
    return freq.visit_frequency(normalize(scan, settings), args.period, args.corrected)


HISTORICAL: dict[str, Callable[[DataFrame, ReportArgs, Settings], DataFrame]] = {}
for _family in ("visitor", "browser", "device", "os", "channel", "search", "region", "loyalty", "page"):
    HISTORICAL[f"{_family}_period"] = _audience_builder(_family, True)
for _family in ("visitor", "browser", "device", "os", "channel", "search", "region", "loyalty", "page"):
    HISTORICAL[f"{_family}_range"] = _audience_builder(_family, False)
HISTORICAL["weekday_profile"] = _weekday_profile
HISTORICAL["hour_profile"] = _hour_profile
for _family in ("visitor", "browser", "device", "os", "channel", "search", "region", "loyalty", "page",
                "weekday", "hour"):
    HISTORICAL[f"{_family}_traffic"] = _traffic_builder(_family)
HISTORICAL["visit_frequency"] = _visit_frequency


def _live_builder(name: str):
    def build(scan: DataFrame, args: ReportArgs, settings: Settings) -> DataFrame:
        return live_report(name, args, settings).run(normalize(scan, settings))
    return build


def live_report(name: str, args: ReportArgs, settings: Settings = DEFAULT_SETTINGS) -> live.LiveReport:
    if name == "live_dashboard":
        return live.dashboard_report(args.corrected)
    if name == "live_sessions":
        return live.sessions_report(args.minutes, args.corrected)
    if name == "live_devices":
        return live.devices_report(args.minutes, args.corrected)
    if name == "live_regions":
        return live.regions_report(args.minutes, args.corrected, settings)
    if name == "live_visitors":
        return live.visitors_report(args.minutes, args.corrected)
    raise KeyError(name)


LIVE: dict[str, Callable[[DataFrame, ReportArgs, Settings], DataFrame]] = {
    name: _live_builder(name)
    for name in ("live_dashboard", "live_sessions", "live_devices", "live_regions", "live_visitors")
}

REPORTS = {**HISTORICAL, **LIVE}

# Reports that take a period code, and live reports that take a bucket width.
PERIOD_REPORTS = tuple(n for n in HISTORICAL if n.endswith("_period")) + ("visit_frequency",)
MINUTE_REPORTS = ("live_sessions", "live_devices", "live_regions", "live_visitors")

# Published order of the reports that have one: (column, descending).
ORDER: dict[str, list[tuple[str, bool]]] = {
    "page_range": [("AU", True)],
    "visit_frequency": [("fromTIME", False), ("visit_count", False)],
    "live_dashboard": [("fromTIME", True)],
    "live_sessions": [("fromTIME", True), ("SESSIONS", True)],
    "live_devices": [("fromTIME", True), ("AU", True)],
    "live_regions": [("fromTIME", True), ("AU", True)],
    "live_visitors": [("fromTIME", True), ("newVSreturn", False)],
}


def order_of(name: str) -> list[Column]:
    """Sort columns of the report's published order (empty when it has none)."""
    return [F.desc(c) if desc else F.asc(c) for c, desc in ORDER.get(name, [])]


def build_report(name: str, scan: DataFrame, args: ReportArgs,
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The report ``name`` over ``scan`` (export rows of the requested shards)."""
    return REPORTS[name](scan, args, settings)
