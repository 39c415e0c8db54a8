"""Runnable jobs: each takes a Spark session and the folder holding the export
tables (``web_events.parquet``, ``live_events.parquet``,
``report_requests.parquet``), runs one report or pipeline step, publishes
what it produces and returns the result as a DataFrame.

Published tables and stream state go under the session's shared folders:
report tables under ``spark.sql.warehouse.dir`` (one directory per table,
named after the report), stream checkpoints under ``spark.checkpoint.dir``
when the cluster names one.  Arguments default to the export's full range
and the live day; pass others to re-run any range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions import text
from clickpulse.functions.clock import utc_day
from clickpulse.operators import approx, restatement, visitor_paths
from clickpulse.operators.frequency import visit_ordinals as _visit_ordinals
from clickpulse.plans import sessions
from clickpulse.plans.normalize import flat_params, normalize, normalized_events as _normalized_events, session_key
from clickpulse.reports import (HISTORICAL, LIVE, MINUTE_REPORTS, PERIOD_REPORTS, ReportArgs, build_report,
                                live_report, order_of)
from clickpulse.requests import validate_requests, validated_arguments
from clickpulse.defaults import DEFAULT_END, DEFAULT_LIVE_DAY, DEFAULT_MINUTES, DEFAULT_PERIOD, DEFAULT_START
from clickpulse.settings import DEFAULT_SETTINGS, Settings
from clickpulse.sources import publish
from clickpulse.sources.export import read_events, read_report_requests, scan_day, scan_range, shard_between
from clickpulse.sources.files import remove
from clickpulse.sources.ingest import load_delivery, read_stored, unsorted_writes
from clickpulse.sources.versions import TableVersions
from clickpulse.streaming.ingest import start_event_ingest
from clickpulse.streaming.live import merge_partials, start_live_stream
from clickpulse.streaming.service import served_days, start_live_service

WEB_EVENTS = "web_events.parquet"
LIVE_EVENTS = "live_events.parquet"
REPORT_REQUESTS = "report_requests.parquet"


# Concurrent report jobs when a batch of reports runs together.
PARALLEL_REPORTS = 16
# Events in a bucket of the copy that a batch of reports shares, about.
BUCKET_ROWS = 250_000


# ---------------------------------------------------------------- locations

def table_root(spark: SparkSession) -> str:
    return publish.warehouse_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else one inside the warehouse.

    The folder that setCheckpointDir makes is another one in each session, so
    a stream would not find its progress there again.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{table_root(spark)}/_checkpoints").rstrip("/")


def _tag(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, f"{data_dir.rstrip('/')}/{WEB_EVENTS}")


def live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, f"{data_dir.rstrip('/')}/{LIVE_EVENTS}")


@contextmanager
def normalized_once(spark: SparkSession, scan: DataFrame, settings: Settings, by_shard: bool = False) -> Iterator[DataFrame]:
    """A stored copy of the scan's normalised events, for a batch of reports to share; removed at the end.

    All events of a user lie in one bucket, so that reports need not shuffle them again to count sessions and users.
    With ``by_shard``, a report of a few shards skips the other shards' pages of each file.
    """
    name = f"normalized_{uuid4().hex}"
    path = f"{checkpoint_root(spark)}/{name}"
    buckets = scan.count() // BUCKET_ROWS + 1
    # No report reads these columns; its pages come from page_locations.
    rows = normalize(scan, settings).drop("page_location", "page", "event_timestamp", "session_key")
    # Every report cuts its pages at the query, so the queries need not be shuffled and stored.
    rows = rows.withColumn("page_locations", F.transform("page_locations", text.page_of))
    # The user's id is shuffled once; the columns that repeat it are filled in afterwards.
    user = F.col("user_pseudo_id")
    rows = (rows.withColumn("active_user", F.col("active_user").isNotNull()).repartition(buckets, user)
            .withColumn("active_user", F.when(F.col("active_user"), user))
            .withColumn("session_key", session_key(user, F.col("ga_session_id"))))
    if by_shard:
        rows = rows.sortWithinPartitions("shard_date")
    with unsorted_writes(spark):
        rows.write.bucketBy(buckets, "user_pseudo_id").option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
        remove(spark, path)


def published(spark: SparkSession, name: str, df: DataFrame, report: str | None = None,
              root: str | None = None, database: publish.Database | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the published rows, in the report's order.

    With a database, its table of that name is replaced by the same rows.
    """
    root = root or table_root(spark)
    publish.publish_parquet(df, root, name)
    out = publish.read_published(spark, root, name)
    if database:
        publish.publish_jdbc(out, database.url, name, database.properties)
    order = order_of(report or name)
    return out.orderBy(*order) if order else out


# ---------------------------------------------------------------- reports

def run_historical(spark: SparkSession, data_dir: str, report: str, args: ReportArgs,
                   table: str | None = None, settings: Settings = DEFAULT_SETTINGS,
                   events: DataFrame | None = None, database: publish.Database | None = None) -> DataFrame:
    scan = scan_range(events if events is not None else web_events(spark, data_dir), args.start, args.end)
    return published(spark, table or report, build_report(report, scan, args, settings), report=report,
                     database=database)


def run_live(spark: SparkSession, data_dir: str, report: str, args: ReportArgs,
             table: str | None = None, settings: Settings = DEFAULT_SETTINGS,
             events: DataFrame | None = None, database: publish.Database | None = None) -> DataFrame:
    scan = scan_day(events if events is not None else live_events(spark, data_dir), args.day)
    return published(spark, table or report, build_report(report, scan, args, settings), report=report,
                     database=database)


def _historical_job(report: str, corrected: bool = False):
    name = f"{report}_corrected" if corrected else report

    def job(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
            period: str = DEFAULT_PERIOD, settings: Settings = DEFAULT_SETTINGS,
            database: publish.Database | None = None) -> DataFrame:
        args = ReportArgs(start=start, end=end, period=period, corrected=corrected)
        return run_historical(spark, data_dir, report, args, table=name, settings=settings, database=database)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"Run the {name} report over shards start..end of the site export and publish it."
    return job


def _live_job(report: str, corrected: bool = False):
    name = f"{report}_corrected" if corrected else report

    def job(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_LIVE_DAY,
            minutes: int = DEFAULT_MINUTES, settings: Settings = DEFAULT_SETTINGS,
            database: publish.Database | None = None) -> DataFrame:
        args = ReportArgs(day=day or utc_day(), minutes=minutes, corrected=corrected)
        return run_live(spark, data_dir, report, args, table=name, settings=settings, database=database)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"Run the {name} report over the intraday shard of ``day`` (None: today in UTC) and replace its table."
    return job


visitor_period = _historical_job("visitor_period")
browser_period = _historical_job("browser_period")
device_period = _historical_job("device_period")
os_period = _historical_job("os_period")
channel_period = _historical_job("channel_period")
search_period = _historical_job("search_period")
region_period = _historical_job("region_period")
loyalty_period = _historical_job("loyalty_period")
page_period = _historical_job("page_period")
visitor_range = _historical_job("visitor_range")
browser_range = _historical_job("browser_range")
device_range = _historical_job("device_range")
os_range = _historical_job("os_range")
channel_range = _historical_job("channel_range")
search_range = _historical_job("search_range")
region_range = _historical_job("region_range")
loyalty_range = _historical_job("loyalty_range")
page_range = _historical_job("page_range")
weekday_profile = _historical_job("weekday_profile")
hour_profile = _historical_job("hour_profile")
visitor_traffic = _historical_job("visitor_traffic")
browser_traffic = _historical_job("browser_traffic")
device_traffic = _historical_job("device_traffic")
os_traffic = _historical_job("os_traffic")
channel_traffic = _historical_job("channel_traffic")
search_traffic = _historical_job("search_traffic")
region_traffic = _historical_job("region_traffic")
loyalty_traffic = _historical_job("loyalty_traffic")
page_traffic = _historical_job("page_traffic")
weekday_traffic = _historical_job("weekday_traffic")
hour_traffic = _historical_job("hour_traffic")
visit_frequency = _historical_job("visit_frequency")
visitor_period_corrected = _historical_job("visitor_period", corrected=True)
visitor_range_corrected = _historical_job("visitor_range", corrected=True)
visitor_traffic_corrected = _historical_job("visitor_traffic", corrected=True)
browser_period_corrected = _historical_job("browser_period", corrected=True)
browser_range_corrected = _historical_job("browser_range", corrected=True)
weekday_profile_corrected = _historical_job("weekday_profile", corrected=True)
browser_traffic_corrected = _historical_job("browser_traffic", corrected=True)
page_traffic_corrected = _historical_job("page_traffic", corrected=True)
visit_frequency_corrected = _historical_job("visit_frequency", corrected=True)
hour_profile_corrected = _historical_job("hour_profile", corrected=True)
loyalty_traffic_corrected = _historical_job("loyalty_traffic", corrected=True)
page_range_corrected = _historical_job("page_range", corrected=True)
live_dashboard = _live_job("live_dashboard")
live_sessions = _live_job("live_sessions")
live_devices = _live_job("live_devices")
live_regions = _live_job("live_regions")
live_visitors = _live_job("live_visitors")
live_visitors_corrected = _live_job("live_visitors", corrected=True)


# ---------------------------------------------------------------- building blocks

def _scan(spark, data_dir, start, end):
    return scan_range(web_events(spark, data_dir), start, end)


def normalized_events(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One flat row of typed report fields per scanned event."""
    return _normalized_events(_scan(spark, data_dir, start, end), settings)


def event_params_flat(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """One row per parameter entry of every scanned event."""
    return flat_params(_scan(spark, data_dir, start, end))


def session_summary(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per session over the range."""
    return sessions.session_summary(normalize(_scan(spark, data_dir, start, end), settings))


def first_engaged_events(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The event each engaged session is credited to, phantom credit marked."""
    return sessions.first_engaged_events(normalize(_scan(spark, data_dir, start, end), settings))


def session_duration_histogram(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions per length band and local day of their first event, which a mean length hides."""
    norm = normalize(_scan(spark, data_dir, start, end), settings)
    return published(spark, "session_duration_histogram", sessions.duration_histogram(norm))


def retention_cohorts(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How many of the users who were new on a day come back on each later day."""
    norm = normalize(_scan(spark, data_dir, start, end), settings)
    return published(spark, "retention_cohorts", visitor_paths.retention_cohorts(norm))


def entry_exit_pages(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Where sessions enter and leave the site, and how many of those entering a page go on to engage."""
    norm = normalize(_scan(spark, data_dir, start, end), settings)
    return published(spark, "entry_exit_pages", visitor_paths.entry_exit_pages(norm))


def rolling_active_users(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily, weekly and monthly active users for every day."""
    norm = normalize(_scan(spark, data_dir, start, end), settings)
    return published(spark, "rolling_active_users", visitor_paths.rolling_active_users(norm))


FUNNEL = ("session_start", "view_item", "form_start", "form_submit")


def conversion_funnel(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      steps: tuple[str, ...] = FUNNEL, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How many sessions of each traffic medium get from arriving to sending a form."""
    norm = normalize(_scan(spark, data_dir, start, end), settings)
    return published(spark, "conversion_funnel", visitor_paths.conversion_funnel(norm, steps))


def page_moves(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
               end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Which page visitors go to from which page."""
    norm = normalize(_scan(spark, data_dir, start, end), settings)
    return published(spark, "page_moves", visitor_paths.page_moves(norm))


def visit_ordinals(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each active user's n-th active day within the range."""
    return _visit_ordinals(normalize(_scan(spark, data_dir, start, end), settings))


def period_calendar(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Calendar fields of every local hour with events."""
    return sessions.period_calendar(normalize(_scan(spark, data_dir, start, end), settings), settings)


def approx_daily_active_users(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated distinct active users per local day (HyperLogLog++)."""
    return approx.approx_daily_active_users(normalize(_scan(spark, data_dir, start, end), settings))


def approx_page_users(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated distinct active users per normalised page (HyperLogLog++)."""
    return approx.approx_page_users(normalize(_scan(spark, data_dir, start, end), settings))


RECONCILED = ("visitor_traffic", "browser_traffic", "device_traffic", "os_traffic", "channel_traffic",
              "region_traffic", "loyalty_traffic", "weekday_traffic", "hour_traffic")


def report_reconciliation(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Page-view totals of the traffic reports that partition the same events."""
    args = ReportArgs(start=start, end=end)
    with normalized_once(spark, _scan(spark, data_dir, start, end), settings) as events:

        def total(name):
            views = F.coalesce(F.sum("PAGE_VIEW"), F.lit(0)).cast("long")
            return lambda: (name, build_report(name, events, args, settings).agg(views).first()[0])

        totals = spark.createDataFrame(_run_many([total(n) for n in RECONCILED]), "report string, page_view_total bigint")
    site_total = totals.where(F.col("report") == F.lit("visitor_traffic")).select("page_view_total").scalar()
    return totals.select("report", "page_view_total", (F.col("page_view_total") == site_total).alias("agrees"))


# ---------------------------------------------------------------- publishing and batches

DERBY_MEMORY_URL = "jdbc:derby:memory:clickpulse;create=true"
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def publish_report_table(spark: SparkSession, data_dir: str, url: str = DERBY_MEMORY_URL,
                         properties: dict[str, str] | None = None, report: str = "browser_range",
                         start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Publish a report to the relational table named after it, replacing it.

    The connection comes from the caller; the default is an embedded
    in-memory database of this process, for a trial run.
    """
    props = dict(properties or {})
    if url.startswith("jdbc:derby:"):
        props.setdefault("driver", DERBY_DRIVER)
    rows = build_report(report, _scan(spark, data_dir, start, end), ReportArgs(start=start, end=end))
    publish.publish_jdbc(rows, url, report, props)
    return publish.read_jdbc(spark, url, report, props)


def _run_many(tasks):
    with ThreadPoolExecutor(max_workers=PARALLEL_REPORTS) as pool:
        return list(pool.map(lambda t: t(), tasks))


def historical_report_suite(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END, period: str = DEFAULT_PERIOD,
                            settings: Settings = DEFAULT_SETTINGS,
                            database: publish.Database | None = None) -> DataFrame:
    """Run and publish all 32 historical reports on one snapshot of the export.

    The export is read once into a normalised copy that every report scans
    for its own columns; reports run as concurrent Spark jobs.
    """
    args = ReportArgs(start=start, end=end, period=period)
    names = list(HISTORICAL)

    def task(name):
        return lambda: (name, run_historical(spark, data_dir, name, args, settings=settings,
                                             events=events, database=database).count())

    with normalized_once(spark, _scan(spark, data_dir, start, end), settings) as events:
        rows = _run_many([task(n) for n in names])
    return spark.createDataFrame(rows, "report string, rows bigint")


def refresh_live_tables(events: DataFrame, day: str | None = None, minutes: int = DEFAULT_MINUTES,
                        settings: Settings = DEFAULT_SETTINGS, database: publish.Database | None = None,
                        now: datetime | None = None) -> dict[str, DataFrame]:
    """Replace the five live tables by those of a day's rows so far, and return them by report.

    A scheduled run names no day and takes the present one in UTC; ``now`` sets another clock.
    """
    spark, args = events.sparkSession, ReportArgs(day=day or utc_day(now), minutes=minutes)

    def task(name):
        return lambda: (name, run_live(spark, "", name, args, settings=settings, events=shared, database=database))

    with normalized_once(spark, scan_day(events, args.day), settings) as shared:
        return dict(_run_many([task(n) for n in LIVE]))


def live_report_refresh(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_LIVE_DAY,
                        minutes: int = DEFAULT_MINUTES, settings: Settings = DEFAULT_SETTINGS,
                        database: publish.Database | None = None) -> DataFrame:
    """Recompute and replace the five live tables from all rows of the day (None: today in UTC) so far."""
    tables = refresh_live_tables(live_events(spark, data_dir), day, minutes, settings, database)
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "report string, rows bigint")


METRICS = ("AU", "PAGE_VIEW", "SESSIONS", "ENGAGED_SESSIONS")


def correction_impact(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      period: str = DEFAULT_PERIOD, day: str = DEFAULT_LIVE_DAY, minutes: int = DEFAULT_MINUTES,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How far corrected counting moves the number of rows and the totals of every report.

    Both ways of counting read the same stored rows; each corrected table is published as ``report_corrected``.
    """
    args = ReportArgs(start=start, end=end, period=period, day=day, minutes=minutes)

    def totals(table):
        metrics = [name for name in METRICS if name in table.columns]
        sums = [F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in metrics]
        return table.agg(F.count("*").cast("double").alias("ROWS"), *sums).first().asDict()

    def task(name, events):
        def run():
            corrected = build_report(name, events, replace(args, corrected=True), settings)
            after = totals(published(spark, f"{name}_corrected", corrected, report=name))
            before = totals(build_report(name, events, args, settings))
            return [(name, metric, before[metric], after[metric]) for metric in before]
        return run

    with (normalized_once(spark, _scan(spark, data_dir, start, end), settings) as web,
          normalized_once(spark, scan_day(live_events(spark, data_dir), day), settings) as live):
        found = _run_many([task(name, web) for name in HISTORICAL] + [task(name, live) for name in LIVE])
    return spark.createDataFrame([row for rows in found for row in rows],
                                 "report string, metric string, default_total double, corrected_total double")


def publish_all_reports(spark: SparkSession, data_dir: str, database: publish.Database | None = None,
                        start: str = DEFAULT_START, end: str = DEFAULT_END, period: str = DEFAULT_PERIOD,
                        day: str = DEFAULT_LIVE_DAY, minutes: int = DEFAULT_MINUTES,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish every report to the database's table of its name, and tell what the tables hold.

    Executors write the tables beside the old ones; when all are complete, they replace the old ones
    together.  The default database is an embedded one in this process's memory, for a trial run.
    """
    database = database or publish.Database(DERBY_MEMORY_URL, {"driver": DERBY_DRIVER})
    args = ReportArgs(start=start, end=end, period=period, day=day, minutes=minutes)

    def staged(name, events):
        return lambda: publish.stage_table(build_report(name, events, args, settings), database, name)

    with (normalized_once(spark, _scan(spark, data_dir, start, end), settings) as web,
          normalized_once(spark, scan_day(live_events(spark, data_dir), day), settings) as live):
        _run_many([staged(name, web) for name in HISTORICAL] + [staged(name, live) for name in LIVE])
    publish.swap_staged(spark, database, [*HISTORICAL, *LIVE])

    def held(name):
        def read():
            table = publish.read_jdbc(spark, database.url, publish.quoted(spark, database.url, name), database.properties)
            return name, ",".join(table.columns), table.count()
        return read

    return spark.createDataFrame(_run_many([held(name) for name in (*HISTORICAL, *LIVE)]),
                                 "report string, column_names string, rows bigint")


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first rejection reason of every request; rejects quarantined."""
    checked = validate_requests(read_report_requests(spark, f"{data_dir.rstrip('/')}/{REPORT_REQUESTS}"))
    publish.publish_parquet(checked.where(~F.col("valid")), table_root(spark), "report_requests_rejected")
    return published(spark, "report_requests_checked", checked)


RUN_STATUS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("output_rows", T.LongType()),
])


def run_requested_reports(spark: SparkSession, data_dir: str,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Validate every request, then run each valid one and publish ``report__id``.

    The request table is the job's control input: its valid rows (a bounded
    list of run arguments, not event data) are fetched to schedule one
    Spark job per request, with several running at once.
    """
    requests = read_report_requests(spark, f"{data_dir.rstrip('/')}/{REPORT_REQUESTS}")
    checked = validate_requests(requests)
    publish.publish_parquet(checked.where(~F.col("valid")), table_root(spark), "report_requests_rejected")
    todo = validated_arguments(requests).collect()
    def task(r):
        def run():
            table = f"{r['report']}__{r['request_id']}"
            if r["report"] in LIVE:
                args = ReportArgs(day=r["live_day"],
                                  minutes=int(r["bucket_minutes"]) if r["report"] in MINUTE_REPORTS else 30)
                out = run_live(spark, data_dir, r["report"], args, table=table, settings=settings, events=live)
            else:
                period = r["period"] if r["report"] in PERIOD_REPORTS else DEFAULT_PERIOD
                args = ReportArgs(start=r["start_date"], end=r["end_date"], period=period)
                out = run_historical(spark, data_dir, r["report"], args, table=table, settings=settings,
                                     events=web)
            return (r["request_id"], out.count())
        return run

    # Only shards that some request asks for are read and stored.
    ranges = {(r["start_date"], r["end_date"]) for r in todo if r["report"] not in LIVE}
    days = {r["live_day"] for r in todo if r["report"] in LIVE}
    asked = reduce(or_, [shard_between(*dates) for dates in sorted(ranges)], F.lit(False))
    with (normalized_once(spark, web_events(spark, data_dir).where(asked), settings, by_shard=True) as web,
          normalized_once(spark, live_events(spark, data_dir).where(F.col("shard_date").isin(days)), settings) as live):
        done = spark.createDataFrame(_run_many([task(r) for r in todo]), RUN_STATUS)
    return checked.join(done, "request_id", "left").select(
        "request_id", "report",
        F.when(F.col("valid"), F.lit("published")).otherwise(F.lit("rejected")).alias("status"),
        "reason", "output_rows")


# ---------------------------------------------------------------- storage and streams

def ingest_event_export(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the delivered export shards, partitioned by shard, with bad rows kept apart.

    The default table belongs to its source folder, so shards of another
    export never linger in it; loading the same delivery again gives the same rows.
    """
    source = f"{data_dir.rstrip('/')}/{WEB_EVENTS}"
    table = table or f"{table_root(spark)}/web_events_loads_{_tag(source)}"
    load_delivery(web_events(spark, data_dir), table, delivery=WEB_EVENTS)
    return read_stored(spark, table)


def event_stream_ingest(spark: SparkSession, data_dir: str, table: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Ingest the intraday export as a stream; restarts resume from the checkpoint."""
    source = f"{data_dir.rstrip('/')}/{LIVE_EVENTS}"
    tag = _tag(source)
    root = table_root(spark)
    table = table or f"{root}/live_events_stored_{tag}"
    quarantine = quarantine or f"{root}/live_events_quarantine_{tag}"
    for q in start_event_ingest(spark, source, table, quarantine, f"{checkpoint_root(spark)}/event_stream_ingest_{tag}"):
        q.awaitTermination()
    return read_events(spark, table)


def _live_stream_job(report: str):
    name = f"{report}_stream"

    def job(spark: SparkSession, data_dir: str, day: str = DEFAULT_LIVE_DAY,
            minutes: int = DEFAULT_MINUTES, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        source = f"{data_dir.rstrip('/')}/{LIVE_EVENTS}"
        spec = live_report(report, ReportArgs(day=day, minutes=minutes), settings)
        schema = spec.partial(normalize(scan_day(live_events(spark, data_dir), day), settings)).schema
        # Progress and partials belong to one source, day, width and partial
        # layout, so a changed layout never merges with older partials.
        tag = _tag(source, day, minutes, settings, schema.json())
        root = table_root(spark)
        partials = f"{root}/{name}_partials_{tag}"
        query = start_live_stream(spark, source, spec, day, root, name,
                                  f"{checkpoint_root(spark)}/{name}_{tag}", partials, settings)
        query.awaitTermination()
        # Re-merge from this source's partials so the table matches this
        # checkpoint even when the stream had nothing new to read.
        return published(spark, name, merge_partials(spark, spec, partials, schema), report=report)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"Maintain the {report} report from the intraday export read as a stream."
    return job


live_dashboard_stream = _live_stream_job("live_dashboard")
live_sessions_stream = _live_stream_job("live_sessions")
live_devices_stream = _live_stream_job("live_devices")
live_regions_stream = _live_stream_job("live_regions")
live_visitors_stream = _live_stream_job("live_visitors")


def live_report_service(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Take in all files that have landed, and tell what the five live tables of every day hold now."""
    source = f"{data_dir.rstrip('/')}/{LIVE_EVENTS}"
    tag = _tag(source, minutes, settings)
    root = f"{table_root(spark)}/live_report_service_{tag}"
    start_live_service(spark, source, root, f"{checkpoint_root(spark)}/live_report_service_{tag}", minutes,
                       settings).awaitTermination()

    def held(day, tables, report):
        return lambda: (day, report, *tables.read(report).agg(F.count("*"), F.max("fromTIME")).first())

    rows = _run_many([held(day, tables, report) for day, tables in served_days(spark, root).items() for report in LIVE])
    return spark.createDataFrame(rows, "shard_date string, report string, rows bigint, latest string")


def report_versions(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                    ends: tuple[str, ...] = ("20261130", "20261231", "20270109"), keep: int = 2,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the range reports up to each date in turn as one version, and tell what the kept versions hold."""
    tables = TableVersions(spark, f"{table_root(spark)}/report_versions/{uuid4().hex}")
    names = [name for name in HISTORICAL if name.endswith("_range")]
    dates = {}
    with normalized_once(spark, _scan(spark, data_dir, start, max(ends)), settings) as events:
        for end in ends:
            scan, args = scan_range(events, start, end), ReportArgs(start=start, end=end)
            dates[tables.publish({name: build_report(name, scan, args, settings) for name in names})] = end
            tables.keep(keep)

    def held(number, report):
        total = F.coalesce(F.sum("AU"), F.lit(0))
        return lambda: (number, report, dates[number], *tables.read(report, number).agg(F.count("*"), total).first())

    rows = _run_many([held(number, report) for number in tables.numbers() for report in names])
    return spark.createDataFrame(rows, "version int, report string, end_date string, rows bigint, AU_total bigint")


def nightly_restatement(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Take in the shards delivered since the last run, and tell how each one moved the days it touched."""
    root = f"{table_root(spark)}/daily_figures_{_tag(data_dir.rstrip('/'), start, settings)}"
    restatement.take_in_shards(normalize(_scan(spark, data_dir, start, end), settings), root)
    return restatement.restatements(spark, root).where(F.col("shard_date").between(start, end))
