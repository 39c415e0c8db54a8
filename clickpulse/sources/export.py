"""Scans of the event export.

The export is read with the declared nested schema (never inferred: an
inferred partition column would turn ``shard_date`` into an integer).  A
stored table written by :mod:`clickpulse.sources.ingest` is partitioned by
``shard_date``, so the shard predicates below prune whole directories; on a
plain Parquet file they become pushed-down row-group filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schema import EVENT_SCHEMA, REPORT_REQUEST_SCHEMA


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The event export (a Parquet file, directory or shard-partitioned table)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_REQUEST_SCHEMA).parquet(path)


def shard_between(start: str, end: str) -> Column:
    """Inclusive ``yyyyMMdd`` shard range, on the shard name, not event time."""
    return F.col("shard_date").between(F.lit(start), F.lit(end))


def scan_range(events: DataFrame, start: str, end: str) -> DataFrame:
    """Daily shards ``start`` to ``end`` inclusive."""
    return events.where(shard_between(start, end))


def scan_day(events: DataFrame, day: str) -> DataFrame:
    """One shard, e.g. the intraday shard of the live day."""
    return events.where(F.col("shard_date") == F.lit(day))
