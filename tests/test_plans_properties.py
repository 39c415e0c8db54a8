"""Physical plan shape, approximate counts and cross-report properties."""

import pytest

from clickpulse import jobs
from clickpulse.reports import HISTORICAL, LIVE, ReportArgs, build_report
from clickpulse.sources.export import read_events, scan_day, scan_range

START, END = "20261101", "20270109"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def web(spark, data_root):
    return read_events(spark, f"{data_root}/sf0.001/web_events.parquet")


@pytest.mark.parametrize("name", sorted(HISTORICAL))
def test_historical_plans(web, name):
    df = build_report(name, scan_range(web, START, END), ReportArgs(start=START, end=END))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert f"GreaterThanOrEqual(shard_date,{START})" in pushed and f"LessThanOrEqual(shard_date,{END})" in pushed
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # Windows only run partitioned (per session or per user), never globally.
    assert "windowspecdefinition(specifiedwindowframe" not in plan
    # One scan (and one reused in a subquery) per report; visit frequency
    # reads the rows in four independently pruned branches.
    assert plan.count("FileScan parquet") <= (4 if name.startswith("visit_frequency") else 2)


@pytest.mark.parametrize("name", sorted(LIVE))
def test_live_plans_scan_once(spark, data_root, name):
    live = read_events(spark, f"{data_root}/sf0.001/live_events.parquet")
    plan = _plan(build_report(name, scan_day(live, "20270110"), ReportArgs(day="20270110")))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(shard_date,20270110)" in pushed
    assert plan.count("FileScan parquet") == 1


def test_scan_reads_only_needed_leaves(web):
    df = build_report("browser_range", scan_range(web, START, END), ReportArgs(start=START, end=END))
    plan = _plan(df)
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "device:struct<web_info:struct<browser:string>>" in schema
    for unused in ("geo", "traffic_source", "platform", "stream_id", "event_name"):
        assert unused not in schema


def test_page_view_totals_agree(spark, data_root):
    rows = jobs.report_reconciliation(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 9 and all(r["agrees"] for r in rows)
    assert len({r["page_view_total"] for r in rows}) == 1


def test_range_users_between_max_and_sum_of_periods(spark, data_root):
    d = f"{data_root}/sf0.001"
    per = {r["browser"]: [] for r in jobs.browser_period(spark, d).collect()}
    for r in jobs.browser_period(spark, d).collect():
        per[r["browser"]].append(r["AU"])
    for r in jobs.browser_range(spark, d).collect():
        assert max(per[r["browser"]]) <= r["AU"] <= sum(per[r["browser"]])
