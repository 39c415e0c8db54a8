"""Storing export shards: quarantine, idempotent reloads and shard upserts."""

import uuid

from pyspark.sql import functions as F

from clickpulse.schema import EVENT_COLUMNS
from clickpulse.sources.ingest import OPEN_FILES, load_delivery, read_rejected, read_stored
from tests.golden import golden_events
from tests.statements import canon, rows_key


def _bag(df):
    return sorted((tuple(canon(x) for x in r) for r in df.select(*EVENT_COLUMNS).collect()), key=rows_key)


def test_quarantine_and_reload(spark, scratch):
    base = f"{scratch}/ingest-{uuid.uuid4().hex}"
    good = golden_events(spark)
    # Made-up broken rows: an impossible shard date, a dashed date and a missing timestamp.
    bad = good.limit(3).withColumn(
        "shard_date", F.element_at(F.array(F.lit("20241301"), F.lit("2024-05-01"), F.lit("20240501")),
                                   F.monotonically_increasing_id().cast("int") % 3 + 1))
    bad = bad.withColumn("event_timestamp", F.when(F.col("shard_date") == "20240501", F.lit(None).cast("long"))
                         .otherwise(F.col("event_timestamp")))
    delivery = good.unionByName(good.limit(2)).unionByName(bad)
    load_delivery(delivery, f"{base}/t", "d1")
    stored = _bag(read_stored(spark, f"{base}/t"))
    assert stored == _bag(good.unionByName(good.limit(2)))
    q = read_rejected(spark, f"{base}/t")
    assert sorted((r["reason"], r["shard_date"]) for r in q.collect()) == [
        ("bad_shard_date", "2024-05-01"), ("bad_shard_date", "20241301"), ("null_timestamp", "20240501")]
    load_delivery(delivery, f"{base}/t", "d1")
    assert _bag(read_stored(spark, f"{base}/t")) == stored
    assert read_rejected(spark, f"{base}/t").count() == 3


def test_upsert_replaces_only_resent_shards(spark, scratch):
    base = f"{scratch}/upsert-{uuid.uuid4().hex}"
    ev = golden_events(spark)
    load_delivery(ev, f"{base}/t", "first")
    resent = ev.where(F.col("shard_date") == "20240502")
    load_delivery(resent, f"{base}/t", "second")
    assert _bag(read_stored(spark, f"{base}/t")) == _bag(ev)
    fewer = resent.limit(1)
    load_delivery(fewer, f"{base}/t", "third")
    after = read_stored(spark, f"{base}/t")
    assert after.where("shard_date = '20240502'").count() == 1
    assert after.where("shard_date = '20240501'").count() == ev.where("shard_date = '20240501'").count()


def test_rejected_shard_replaces_and_unfinished_load_does_not(spark, scratch):
    table = f"{scratch}/loads-{uuid.uuid4().hex}"
    assert read_stored(spark, table).count() == 0
    ev = golden_events(spark)
    load_delivery(ev, table, "first")
    before = read_stored(spark, table)
    kept = _bag(before.where("shard_date <> '20240502'"))
    resent = ev.where("shard_date = '20240502'").withColumn("event_timestamp", F.lit(None).cast("long"))
    load_delivery(resent, table, "second")
    assert _bag(read_stored(spark, table)) == kept
    assert _bag(before) == _bag(ev)  # a reader that began earlier keeps its rows
    # A load that was stopped before its end has written files but no marker.
    rows = ev.drop("shard_date").withColumns({"delivery": F.lit("x"), "kind": F.lit("stored"), "shard_date": F.lit("20240501")})
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        rows.write.partitionBy("delivery", "kind", "shard_date").parquet(f"{table}/load=3")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert _bag(read_stored(spark, table)) == kept
    load_delivery(ev, table, "third")
    assert _bag(read_stored(spark, table)) == _bag(ev)


def test_no_delivery_is_sorted_before_it_is_stored(spark, scratch, monkeypatch):
    kind, open_folders = type(spark.range(1).write), []
    write = kind.parquet

    def noted(self, *args, **options):
        open_folders.append(int(spark.conf.get(OPEN_FILES)))
        return write(self, *args, **options)

    monkeypatch.setattr(kind, "parquet", noted)
    table, before = f"{scratch}/unsorted-{uuid.uuid4().hex}", spark.conf.get(OPEN_FILES)
    events = golden_events(spark)
    load_delivery(events, table, "first")
    load_delivery(events.where("shard_date = '20240502'"), table, "second")
    assert len(open_folders) == 2 and min(open_folders) >= 70
    assert spark.conf.get(OPEN_FILES) == before
    assert _bag(read_stored(spark, table)) == _bag(events)
