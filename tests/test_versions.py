"""Sets of tables that are published together."""

import uuid

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.sources.versions import TableVersions
from tests.golden import golden_events


def test_readers_see_whole_versions(spark, scratch):
    root = f"{scratch}/versions-{uuid.uuid4().hex}"
    first, other = TableVersions(spark, root), TableVersions(spark, root)
    numbers = lambda n: {"a": spark.range(n), "b": spark.range(n).select(F.lit("x").alias("text"))}
    assert first.numbers() == [] and first.publish(numbers(1)) == 1
    reader = first.read("a")
    with pytest.raises(Exception):
        other.publish({"a": spark.range(5), "b": spark.range(5).select(F.raise_error(F.lit("broken")))})
    assert other.numbers() == [1] and other.read("a").count() == 1
    assert other.publish(numbers(0)) == 2 and other.read("b").columns == ["text"] and other.read("b").count() == 0
    assert reader.count() == 1 and other.publish(numbers(3)) == 3
    with pytest.raises(ValueError):
        other.publish(numbers(3), 3)
    other.keep(1)
    # Version 1 was published elsewhere, so it stays.
    assert other.numbers() == [1, 3] and other.read("a").count() == 3


def test_range_reports_by_version(spark, scratch):
    path = f"{scratch}/versions-export-{uuid.uuid4().hex}"
    golden_events(spark).write.parquet(f"{path}/web_events.parquet")
    found = jobs.report_versions(spark, path, "20240430", ("20240430", "20240501", "20240502"), keep=2).collect()
    assert len(found) == 18 and {(r.version, r.end_date) for r in found} == {(2, "20240501"), (3, "20240502")}
    totals = {(r.version, r.report): (r.rows, r.AU_total) for r in found}
    assert totals[3, "browser_range"] == (2, 4) and totals[2, "browser_range"] == (2, 3) and totals[3, "visitor_range"] == (1, 5)
