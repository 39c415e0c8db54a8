"""The normalised event table every report starts from.

One flat row per scanned event with the typed report fields: local time,
user, active user, session key, engagement, page and the dimension leaves.
Parameters are looked up once here (first entry of a key wins) so no report
re-evaluates the array lambdas, and the parameter bag is never exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import clock, params, text
from clickpulse.settings import DEFAULT_SETTINGS, Settings

# Dimension columns and the nested leaf each one copies.
DIMENSIONS = {
    "browser": "device.web_info.browser",
    "category": "device.category",
    "operating_system": "device.operating_system",
    "country": "geo.country",
    "region": "geo.region",
    "medium": "traffic_source.medium",
    "source": "traffic_source.source",
}


def session_key(user: F.Column, session_id: F.Column) -> F.Column:
    """``user ':' session id``; NULL when either part is NULL.

    The separator keeps user ``1`` with id ``23`` apart from user ``12``
    with id ``3``; ``concat`` (unlike ``concat_ws``) propagates NULL.
    """
    return F.concat(user, F.lit(":"), session_id.cast("string"))


def normalize(events: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Flatten raw export rows into report fields (one output row per input row).

    Rows that are normalised already pass as they are, so a batch of reports
    can share one stored copy.
    """
    if "session_key" in events.columns:
        return events
    p = F.col("event_params")
    keys = params.keys_of(p)
    lus = clock.local_us(F.col("event_timestamp"), settings.offset_us)
    sid = params.int_param(p, "ga_session_id", keys)
    page_location = params.str_param(p, "page_location", keys)
    base = events.select(
        "shard_date",
        "event_date",
        "event_timestamp",
        lus.alias("local_us"),
        "event_name",
        "user_pseudo_id",
        F.when(F.col("is_active_user"), F.col("user_pseudo_id")).alias("active_user"),
        sid.alias("ga_session_id"),
        params.int_param(p, "ga_session_number", keys).alias("ga_session_number"),
        session_key(F.col("user_pseudo_id"), sid).alias("session_key"),
        F.coalesce(params.str_param(p, "session_engaged", keys) == F.lit("1"), F.lit(False)).alias("engaged"),
        page_location.alias("page_location"),
        text.page_of(page_location).alias("page"),
        F.transform(params.entries(p, "page_location"), lambda e: e["value"]["string_value"]).alias("page_locations"),
        F.when(F.col("event_name") == F.lit("page_view"), params.count_entries(p, "page_location", keys))
        .otherwise(F.lit(0)).cast("long").alias("page_view_hits"),
        *[F.col(path).alias(name) for name, path in DIMENSIONS.items()],
        params.has_entries(p).alias("has_params"),
    )
    return base


def page_hits(norm: DataFrame) -> DataFrame:
    """One row for each ``page_location`` entry with a value, with the event's fields and the entry's page."""
    pages = F.transform("page_locations", text.page_of)
    return norm.withColumn("page", F.explode(F.filter(pages, lambda page: page.isNotNull())))


def normalized_events(events: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Public form of the normalised table, with local time as TIMESTAMP_NTZ."""
    n = normalize(events, settings)
    return n.select(
        "shard_date", "event_timestamp",
        clock.wall_clock(F.col("local_us")).alias("local_time"),
        "event_name", "user_pseudo_id", "active_user", "ga_session_id", "ga_session_number",
        "session_key", "engaged", "page_location", "page", "page_view_hits",
        *DIMENSIONS.keys(), "has_params",
    )


def flat_params(events: DataFrame) -> DataFrame:
    """One row per parameter entry, with its 0-based position in the bag.

    ``posexplode`` (not the ``_outer`` form) drops events whose bag is NULL
    or empty; repeated keys and repeated rows stay repeated.
    """
    return events.select(
        "shard_date", "event_timestamp", "user_pseudo_id", "event_name",
        F.posexplode("event_params").alias("position", "entry"),
    ).select(
        "shard_date", "event_timestamp", "user_pseudo_id", "event_name",
        F.col("position").cast("int").alias("position"),
        F.col("entry.key").alias("key"),
        F.col("entry.value.string_value").alias("string_value"),
        F.col("entry.value.int_value").alias("int_value"),
    )
