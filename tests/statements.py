"""The library's DuckDB statements, by query name."""

import duckdb

from clickpulse import requests_sql
from clickpulse.plans import tables_sql
from clickpulse.sources import ingest_sql

MODULES = [tables_sql, requests_sql, ingest_sql]


def statements() -> dict[str, str]:
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper():
                out[name[:-4].lower()] = getattr(mod, name)
    return out


def duck(data_dir: str):
    con = duckdb.connect()
    for t in ("web_events", "live_events", "report_requests"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def canon(v):
    from pyspark.sql import Row
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(spark_rows, duck_rows) -> bool:
    a = sorted((tuple(canon(x) for x in r) for r in spark_rows), key=rows_key)
    b = sorted((tuple(canon(x) for x in r) for r in duck_rows), key=rows_key)
    return a == b
