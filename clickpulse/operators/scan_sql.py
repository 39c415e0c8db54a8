"""SQL fragments shared by the DuckDB statements that state report results.

The statements are independent checks of the Spark plans: they keep the
shape of warehouse SQL (parameter bag unnested with a lateral join, user and
duration aggregates joined on labels, ranking windows) and are run by tests
over the same Parquet tables registered as views.
"""

from clickpulse.defaults import DEFAULT_END, DEFAULT_LIVE_DAY, DEFAULT_START

START, END, LIVE_DAY = DEFAULT_START, DEFAULT_END, DEFAULT_LIVE_DAY

# Local wall-clock time (UTC+9) and local epoch microseconds.
LUS = "(event_timestamp + 32400000000)"
TS = f"make_timestamp({LUS})"


def param(key: str, slot: str) -> str:
    """First entry's value of ``key`` in the parameter bag."""
    return f"(list_filter(event_params, lambda p: p.key = '{key}'))[1].value.{slot}"


SID = param("ga_session_id", "int_value")
SNUM = param("ga_session_number", "int_value")
ENGAGED = f"coalesce({param('session_engaged', 'string_value')} = '1', false)"
KEY = f"(user_pseudo_id || ':' || CAST({SID} AS VARCHAR))"
ACTIVE = "CASE WHEN is_active_user THEN user_pseudo_id END"

DIM_EXPR = {
    "browser": "device.web_info.browser",
    "category": "device.category",
    "operating_system": "device.operating_system",
    "country": "geo.country",
    "region": "geo.region",
    "medium": "traffic_source.medium",
    "source": "traffic_source.source",
    "newVSreturn": f"CASE WHEN {SNUM} = 1 THEN 'New' ELSE 'Return' END",
    "newVsReturning": f"CASE WHEN {SNUM} = 1 THEN 'New' ELSE 'Returning' END",
}

SEARCH = "traffic_source.medium IN ('organic', 'brandsearch')"

DAY = "strftime(ts, '%Y%m%d')"
HOUR = "strftime(ts, '%Y%m%d%H')"
WEEKDAY = "list_extract(['일', '월', '화', '수', '목', '금', '토'], dayofweek(ts) + 1)"


def shard_range(table: str = "web_events") -> str:
    return f"{table} WHERE shard_date BETWEEN '{START}' AND '{END}'"


def bounds(grain: str) -> tuple[str, str]:
    if grain == "day":
        return f"MIN({DAY} || '0000')", f"MAX({DAY} || '2359')"
    return f"MIN({HOUR} || '00')", f"MAX({HOUR} || '59')"


def mean_seconds(span_us: str, sessions: str) -> str:
    return f"CASE WHEN {sessions} = 0 THEN NULL ELSE CAST({span_us} AS DOUBLE) / 1e6 / {sessions} END"
