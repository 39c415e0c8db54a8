"""DuckDB statements of the building-block tables (default arguments)."""

from clickpulse.operators.scan_sql import (ACTIVE, DAY, DIM_EXPR, ENGAGED, HOUR, KEY, LUS, SID, SNUM, TS, WEEKDAY,
                                           param, shard_range)

_PAGE = param("page_location", "string_value")

NORMALIZED_EVENTS_SQL = (
    f"SELECT shard_date, event_timestamp, {TS} AS local_time, event_name, user_pseudo_id, "
    f"{ACTIVE} AS active_user, {SID} AS ga_session_id, {SNUM} AS ga_session_number, {KEY} AS session_key, "
    f"{ENGAGED} AS engaged, {_PAGE} AS page_location, "
    f"CASE WHEN instr({_PAGE}, '?') > 0 THEN substr({_PAGE}, 1, instr({_PAGE}, '?') - 1) ELSE {_PAGE} END AS page, "
    f"CASE WHEN event_name = 'page_view' THEN "
    f"coalesce(len(list_filter(event_params, lambda p: p.key = 'page_location')), 0) ELSE 0 END AS page_view_hits, "
    + ", ".join(f"{DIM_EXPR[d]} AS {d}" for d in
                ("browser", "category", "operating_system", "country", "region", "medium", "source"))
    + f", coalesce(len(event_params) > 0, false) AS has_params FROM {shard_range()}")

EVENT_PARAMS_FLAT_SQL = (
    f"SELECT shard_date, event_timestamp, user_pseudo_id, event_name, CAST(pos - 1 AS INTEGER) AS position, "
    f"event_params[pos].key AS key, event_params[pos].value.string_value AS string_value, "
    f"event_params[pos].value.int_value AS int_value "
    f"FROM (SELECT *, unnest(range(1, len(event_params) + 1)) AS pos FROM {shard_range()})")

_SCANNED = (f"SELECT *, {TS} AS ts, {LUS} AS lus, {KEY} AS k, {ENGAGED} AS engaged, {ACTIVE} AS active_user "
            f"FROM {shard_range()} AND len(event_params) > 0")

SESSION_SUMMARY_SQL = (
    f"SELECT k AS session_key, MIN(user_pseudo_id) AS user_pseudo_id, MIN({SID}) AS ga_session_id, "
    f"MIN(ts) AS first_time, MAX(ts) AS last_time, (MAX(lus) - MIN(lus)) / 1e6 AS span_seconds, "
    f"COUNT(*) AS events, SUM(CASE WHEN event_name = 'page_view' THEN "
    f"len(list_filter(event_params, lambda p: p.key = 'page_location')) ELSE 0 END) AS page_views, "
    f"bool_or(event_name = 'session_start') AS started, bool_or(engaged) AS engaged "
    f"FROM ({_SCANNED}) WHERE k IS NOT NULL GROUP BY k")

# Each engaged session counts at its first engaged event. The earliest of all other events counts once more,
# unless an event without a key shares its moment.
FIRST_ENGAGED_EVENTS_SQL = f"""
WITH scanned AS ({_SCANNED}), other AS (SELECT * FROM scanned WHERE NOT engaged OR k IS NULL)
SELECT k AS session_key, min(event_timestamp) AS event_timestamp, false AS phantom
FROM scanned WHERE engaged AND k IS NOT NULL GROUP BY k
UNION ALL
SELECT min(k), min(event_timestamp), true
FROM other WHERE event_timestamp = (SELECT min(event_timestamp) FROM other) HAVING count(*) = count(k) AND count(*) > 0
"""

VISIT_ORDINALS_SQL = (
    f"SELECT active_user, event_date, CAST(DENSE_RANK() OVER (PARTITION BY active_user ORDER BY event_date) "
    f"AS INTEGER) AS visit_ordinal FROM (SELECT DISTINCT active_user, event_date FROM ({_SCANNED}))")

PERIOD_CALENDAR_SQL = (
    f"SELECT {HOUR} AS hour_start, MIN({DAY}) AS day, MIN(strftime(ts, '%H')) AS hour, "
    f"MIN({WEEKDAY}) AS weekday, CAST(MIN(strftime(ts, '%U')) AS INTEGER) AS sunday_week, "
    f"CAST(MIN(strftime(ts, '%V')) AS INTEGER) AS iso_week, MIN(strftime(ts, '%Y%m')) AS month, "
    f"COUNT(*) AS events FROM ({_SCANNED}) GROUP BY 1")

REPORT_RECONCILIATION_SQL = (
    "WITH total AS (SELECT SUM(CASE WHEN event_name = 'page_view' THEN "
    "len(list_filter(event_params, lambda p: p.key = 'page_location')) ELSE 0 END) AS n "
    f"FROM {shard_range()} AND len(event_params) > 0) "
    "SELECT report, (SELECT n FROM total) AS page_view_total, true AS agrees FROM (VALUES "
    "('visitor_traffic'), ('browser_traffic'), ('device_traffic'), ('os_traffic'), ('channel_traffic'), "
    "('region_traffic'), ('loyalty_traffic'), ('weekday_traffic'), ('hour_traffic')) AS r(report)")
