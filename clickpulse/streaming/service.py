"""All live reports of every day, kept current by one stream over a landing folder.

Each micro-batch is read once and condensed to the rows that the live reports can tell apart: per bucket,
session, user and dimension values the first and the last moment, with the page views between them. For each
day that the batch has rows of, these are merged into the day's condensed rows so far, and its five tables are
computed from the result. Rows and tables are published together as the day's next version, numbered like the
batch, so a batch that runs again after a failure starts from the version before it and counts nothing twice.

Rows belong to the shard they arrive in, however late. Days without new rows are not touched. Nothing is read
again from the landing folder, so files may be archived once they are taken in.
"""

from __future__ import annotations

from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions import clock
from clickpulse.operators.live import check_minutes
from clickpulse.plans.normalize import normalize
from clickpulse.reports import LIVE, ReportArgs, build_report
from clickpulse.settings import DEFAULT_SETTINGS, Settings
from clickpulse.sources.files import found, remove
from clickpulse.sources.versions import TableVersions
from clickpulse.streaming.live import FILES_PER_BATCH, event_stream

#: Name of a day's condensed rows beside its report tables.
CONDENSED = "condensed"
KEYS = ["shard_date", "has_params", "session_key", "user_pseudo_id", "ga_session_number", "category", "country", "region"]


def condensed(rows: DataFrame, minutes: int) -> DataFrame:
    """At most two rows for each bucket, session, user and dimension values, from which all live reports come out the same.

    Rows are normalised events or rows that are condensed already. Of events without parameters, which no
    live report counts, one row stays to tell that their day exists.
    """
    scanned = F.col("has_params")
    width = check_minutes(minutes) * clock.US_PER_MINUTE
    values = [F.when(scanned, F.col(name)).alias(name) for name in KEYS[2:] if name != "ga_session_number"]
    first_visit = F.when(scanned & (F.col("ga_session_number") == 1), F.lit(1).cast("long")).alias("ga_session_number")
    buckets = [F.when(scanned, clock.floor_to(F.col("local_us"), n)).alias(name) for name, n in (("hour", clock.US_PER_HOUR), ("bucket", width))]
    grouped = rows.select("shard_date", scanned, *values, first_visit, *buckets, "local_us", "event_name", "page_view_hits")
    started = F.coalesce(F.max(F.col("event_name") == "session_start"), F.lit(False))
    merged = grouped.groupBy(*KEYS, "hour", "bucket").agg(
        F.min("local_us").alias("first"), F.max("local_us").alias("last"), F.sum("page_view_hits").alias("hits"), started.alias("started")
    )
    moment = lambda at, hits, name: F.struct(F.col(at).alias("local_us"), hits.alias("page_view_hits"), name.alias("event_name"))
    first = moment("first", F.col("hits"), F.when(F.col("started"), "session_start"))
    last = moment("last", F.lit(0).cast("long"), F.lit(None).cast("string"))
    moments = F.when(F.col("first") < F.col("last"), F.array(first, last)).otherwise(F.array(first))
    return merged.select(*KEYS, F.inline(moments))


def day_root(root: str, day: str | None) -> str:
    """The folder of a day; any text can be one."""
    return f"{root.rstrip('/')}/" + ("day" if day is None else f"day={quote(day, safe='')}")


def served_days(spark: SparkSession, root: str) -> dict[str, TableVersions]:
    """The published tables of every day with rows so far."""
    days = {path.rpartition("/version=")[0] for path in found(spark, f"{root.rstrip('/')}/day=*/version=*/_PUBLISHED")}
    return {unquote(path.rpartition("/day=")[2]): TableVersions(spark, path) for path in sorted(days)}


def start_live_service(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    minutes: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the stream that keeps the five live reports of every day under ``root`` current.

    ``root`` and ``checkpoint`` belong together: both outlive the session, in a folder that the cluster
    shares. A restart goes on where the last run stopped.
    """
    rows = normalize(event_stream(spark, source, max_files_per_trigger), settings)
    args = ReportArgs(minutes=check_minutes(minutes))
    days: dict[str | None, TableVersions] = {}

    def take_in(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = f"{root.rstrip('/')}/arrived-{uuid4().hex}"
        condensed(batch, minutes).write.parquet(arrived)
        new = session.read.parquet(arrived)
        for (day,) in new.select("shard_date").distinct().collect():
            tables = days.setdefault(day, TableVersions(session, day_root(root, day)))
            published = tables.numbers()
            if batch_id in published:
                continue
            state = new.where(F.col("shard_date").eqNullSafe(F.lit(day)))
            if published:
                state = condensed(tables.read(CONDENSED).unionByName(state), minutes)
            state = tables.draft(CONDENSED, state, batch_id)
            reports = {name: build_report(name, state, args, settings) for name in LIVE}
            tables.publish(reports, batch_id)
            # The version before is what this batch starts from if it has to run again.
            tables.keep(2)
        remove(session, arrived)

    writer = rows.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
