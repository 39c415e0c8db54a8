"""Publishing to relational tables and checking submitted requests."""

import datetime as dt

from clickpulse.reports import ReportArgs, build_report
from clickpulse.sources import publish
from clickpulse.sources.export import scan_range
from tests.golden import golden_events

DERBY = "jdbc:derby:memory:clickpulse_tests;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_jdbc_publish_replaces_table(spark):
    rows = build_report("browser_range", scan_range(golden_events(spark), "20240501", "20240502"),
                        ReportArgs(start="20240501", end="20240502"))
    publish.publish_jdbc(rows, DERBY, "browser_range", PROPS)
    publish.publish_jdbc(rows, DERBY, "browser_range", PROPS)
    back = publish.read_jdbc(spark, DERBY, "browser_range", PROPS)
    assert back.columns == ["browser", "fromTIME", "toTIME", "AU", "SESSION_AVG_DUR"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
