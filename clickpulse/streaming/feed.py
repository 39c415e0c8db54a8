"""A feed of finished local hours: each is released once, when a later hour begins to arrive, and never revised.

Other systems can add up what they get, as nothing of it changes. The price is that rows of an hour that is
already closed come too late for it; they are counted in a table of their own, so feed and late rows together
always make up all that arrived.

Each micro-batch is published as a version (see clickpulse.sources.versions) of three tables: ``released``
holds the hours that it closed, ``late`` the rows it had of closed hours, and ``open`` what is known of the
newest hour so far. A batch that runs again after a failure goes on from the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.live import HOUR, bucket_labels, bucket_start, dashboard_report
from clickpulse.plans.normalize import normalize
from clickpulse.settings import DEFAULT_SETTINGS, Settings
from clickpulse.sources.versions import TableVersions
from clickpulse.streaming.live import FILES_PER_BATCH, event_stream

KEYS = ["_bucket", "session_key", "user_pseudo_id"]


def start_hour_feed(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the stream that releases the hours of a landing folder under ``root``.

    Files that are taken in together close no hour for each other. ``root`` and ``checkpoint`` belong
    together and outlive the session.
    """
    rows = normalize(event_stream(spark, source, max_files_per_trigger), settings).where("has_params")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        tables = TableVersions(batch.sparkSession, root)
        published = tables.numbers()
        if batch_id in published:
            return
        started = F.coalesce(F.col("event_name") == "session_start", F.lit(False)).alias("_started")
        arrived = batch.select(bucket_start(HOUR), *KEYS[1:], "page_view_hits", started).groupBy(*KEYS).agg(
            F.sum("page_view_hits").alias("_pv"), F.max("_started").alias("_started"), F.count("*").alias("_rows"))
        arrived = tables.draft("arrived", arrived, batch_id)
        parts = arrived
        if published:
            before = tables.read("open")
            newest = F.coalesce(before.agg(F.max("_bucket")).scalar(), F.lit(-2**63))
            parts = before.union(arrived.where(F.col("_bucket") >= newest))
            late = arrived.where(F.col("_bucket") < newest)
        else:
            late = arrived.limit(0)
        begin, end = bucket_labels(HOUR)
        tables.publish({
            "open": parts.where(F.col("_bucket") == parts.agg(F.max("_bucket")).scalar()),
            "released": dashboard_report().final(parts),
            "late": late.groupBy("_bucket").agg(F.sum("_rows").alias("LATE_ROWS"), F.sum("_pv").alias("LATE_PAGE_VIEW"))
                        .select(begin.alias("fromTIME"), end.alias("toTIME"), "LATE_ROWS", "LATE_PAGE_VIEW"),
        }, batch_id)

    writer = rows.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hours_with_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every released hour, and beside it what came too late for it; 0 where there is nothing."""
    tables = TableVersions(spark, root)

    def all_of(table: str) -> DataFrame:
        return spark.read.parquet(*(tables.path(number, table) for number in tables.numbers()))

    late = all_of("late").groupBy("fromTIME", "toTIME").agg(F.sum("LATE_ROWS").alias("LATE_ROWS"), F.sum("LATE_PAGE_VIEW").alias("LATE_PAGE_VIEW"))
    return all_of("released").join(late, ["fromTIME", "toTIME"], "full").na.fill(0)
