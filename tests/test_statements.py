"""Jobs against the library's DuckDB statements of their results.

The statements keep the shape of warehouse SQL (unnested parameters, user
and duration aggregates joined on labels, ranking windows), so they check
the restructured Spark plans independently.  Runs on the smallest scale and
on the copy of the tables with nulls, repeated rows and repeated keys.
"""

import pytest

from clickpulse import jobs
from tests.statements import duck, same_rows, statements

STATEMENTS = statements()
NAMES = sorted(n for n in STATEMENTS if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, tables, name):
    path, con = tables
    got = getattr(jobs, name)(spark, path).collect()
    expected = con.sql(STATEMENTS[name]).fetchall()
    assert same_rows(got, expected)


def test_published_order(spark, data_root):
    rows = jobs.page_range(spark, f"{data_root}/sf0.001").collect()
    au = [r["AU"] for r in rows]
    assert au == sorted(au, reverse=True)
    live = jobs.live_visitors(spark, f"{data_root}/sf0.001").collect()
    keys = [(r["fromTIME"], r["newVSreturn"]) for r in live]
    assert keys == sorted(keys, key=lambda k: (-int(k[0]), k[1]))
