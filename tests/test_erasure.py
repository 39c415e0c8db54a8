"""Erasing users from a stored event table."""

import uuid

import pytest
from pyspark.sql import functions as F
from clickpulse.sources.erasure import ErasableTable
from clickpulse.sources.ingest import load_delivery, read_stored
from tests.golden import golden_events


@pytest.fixture
def path(scratch):
    return f"{scratch}/erasure-{uuid.uuid4().hex}"


def asking(spark, *users):
    return spark.createDataFrame([(user,) for user in users], "user_pseudo_id string")


def users_of(rows):
    return sorted((row.shard_date, row.user_pseudo_id or "") for row in rows.select("shard_date", "user_pseudo_id").collect())


def delivery(spark):
    """The golden events, one row without a user, and rejected rows (made up) of users a and b."""
    events = golden_events(spark)
    broken = events.where("user_pseudo_id in ('a', 'b')").withColumn("event_timestamp", F.lit(None).cast("long"))
    nobody = events.where("user_pseudo_id = 'd'").withColumn("user_pseudo_id", F.lit(None).cast("string"))
    return events.unionByName(broken).unionByName(nobody)


def test_folders_of_others_are_left_and_listed(spark, path):
    load_delivery(golden_events(spark), path, "odd: name")
    table = ErasableTable(spark, path)
    table.erase(asking(spark, "c"))
    assert "c" not in {row[1] for row in users_of(read_stored(spark, path))} and read_stored(spark, path).count() == 9
    assert len(table.left_over) == 2 and all("/load=1/" in folder for folder in table.left_over)
    assert ErasableTable(spark, f"{path}-new").erase(asking(spark, "c")).count() == 0
