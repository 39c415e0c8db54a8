"""DuckDB statement of request validation."""

HISTORICAL_NAMES = [f"{f}_{k}" for k in ("period", "range") for f in
                    ("visitor", "browser", "device", "os", "channel", "search", "region", "loyalty", "page")] + \
    ["weekday_profile", "hour_profile"] + [f"{f}_traffic" for f in
                                           ("visitor", "browser", "device", "os", "channel", "search", "region",
                                            "loyalty", "page", "weekday", "hour")] + ["visit_frequency"]
LIVE_NAMES = ["live_dashboard", "live_sessions", "live_devices", "live_regions", "live_visitors"]


def _quoted(names):
    return ", ".join(f"'{n}'" for n in names)


def _real(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '[0-9]{{8}}') AND try_strptime({col}, '%Y%m%d') IS NOT NULL, false)"


_PERIODIC = _quoted([n for n in HISTORICAL_NAMES if n.endswith("_period")] + ["visit_frequency"])
_MINUTES = _quoted(LIVE_NAMES[1:])

VALIDATE_REPORT_REQUESTS_SQL = (
    "WITH r AS (SELECT request_id, lower(trim(report)) AS report, start_date, end_date, period, "
    "bucket_minutes, live_day FROM report_requests), c AS (SELECT request_id, report, CASE "
    f"WHEN report NOT IN ({_quoted(HISTORICAL_NAMES + LIVE_NAMES)}) THEN 'unknown_report' "
    f"WHEN report IN ({_quoted(HISTORICAL_NAMES)}) AND NOT ({_real('start_date')} AND {_real('end_date')} "
    "AND coalesce(start_date <= end_date, false)) THEN 'bad_dates' "
    f"WHEN report IN ({_PERIODIC}) AND NOT coalesce(regexp_full_match(period, '(%[FDHUVMYGmd])+'), false) "
    "THEN 'bad_period' "
    f"WHEN report IN ({_quoted(LIVE_NAMES)}) AND NOT {_real('live_day')} THEN 'bad_day' "
    f"WHEN report IN ({_MINUTES}) AND NOT coalesce(bucket_minutes BETWEEN 1 AND 1440, false) THEN 'bad_minutes' "
    "END AS reason FROM r) SELECT request_id, report, reason IS NULL AS valid, reason FROM c")
