"""Live reports maintained continuously from the intraday export as a stream.

Every row of the live day's shard must count, however late it arrives, so no
watermark drops data.  Instead each micro-batch is reduced to the report's
exact partial aggregate (:class:`clickpulse.operators.live.LiveReport`),
stored under its batch id, and the report is re-merged from all stored
partials and republished.  A replayed batch rewrites its own partial, so a
stop and restart from the checkpoint neither loses nor double counts rows;
partials are small (one row per bucket, value, session and user), so the
merge stays cheap through the day.  The newest bucket is withheld by the
report itself, so the published table only ever shows closed buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.live import LiveReport
from clickpulse.plans.normalize import normalize
from clickpulse.schema import EVENT_SCHEMA
from clickpulse.settings import DEFAULT_SETTINGS, Settings
from clickpulse.sources.export import scan_day
from clickpulse.sources.publish import publish_parquet


# Files that one micro-batch takes in at most; the next one follows at once when more have landed.
FILES_PER_BATCH = 1000


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, asked of the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The export read as a stream of Parquet files, oldest first.

    ``source`` is a folder the export lands in, whatever its name, a single
    file, or ``folder/pattern`` to take only the files whose names match the
    glob ``pattern``.
    """
    folder, _, pattern = source.rstrip("/").rpartition("/")
    reader = (spark.readStream.schema(EVENT_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", "false"))
    if is_folder(spark, source):
        return reader.parquet(source)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def merge_partials(spark: SparkSession, report: LiveReport, partials: str, schema) -> DataFrame:
    merged = spark.read.schema(schema).parquet(partials)
    return report.final(merged.select(*schema.fieldNames()))


def start_live_stream(
    spark: SparkSession,
    source: str,
    report: LiveReport,
    day: str,
    table_root: str,
    table_name: str,
    checkpoint: str,
    partials: str,
    settings: Settings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the stream that keeps ``table_root/table_name`` equal to the live report.

    ``checkpoint`` keeps source progress and ``partials`` the per-batch
    partial aggregates; both belong in the cluster's shared folder.
    """
    rows = normalize(scan_day(event_stream(spark, source, max_files_per_trigger), day), settings)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        part = report.partial(batch)
        part.write.mode("overwrite").parquet(f"{partials.rstrip('/')}/batch_id={batch_id}")
        publish_parquet(merge_partials(batch.sparkSession, report, partials, part.schema),
                        table_root, table_name)

    writer = rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
