"""Ingest of the intraday export as a stream into a stored event table.

Two file-sink streams share the source: storable rows go to the event table
partitioned by ``shard_date``, rejected rows (bad shard date, NULL
timestamp) to a quarantine table with their reason.  The file sink commits
each micro-batch through its metadata log, so a restart from the checkpoint
re-runs an unfinished batch without storing any row twice, and readers see
only committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickpulse.sources.ingest import split_delivery
from clickpulse.streaming.live import FILES_PER_BATCH, event_stream


def start_event_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> list[StreamingQuery]:
    stored, quarantined = split_delivery(event_stream(spark, source, max_files_per_trigger))
    queries = []
    for df, path, sub, parts in ((stored, table, "stored", ["shard_date"]),
                                 (quarantined, quarantine, "quarantine", [])):
        w = (df.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{sub}"))
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries
