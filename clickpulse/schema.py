"""Declared schemas of the event export and of the report outputs."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
])

PARAM_ENTRY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

DEVICE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("operating_system", T.StringType()),
    T.StructField("web_info", T.StructType([T.StructField("browser", T.StringType())])),
])

GEO = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
])

TRAFFIC_SOURCE = T.StructType([
    T.StructField("medium", T.StringType()),
    T.StructField("source", T.StringType()),
])

# One nested row per collected event; shard_date is the daily export shard
# (partition column of a stored table), kept last as in a partitioned read.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(PARAM_ENTRY)),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("is_active_user", T.BooleanType()),
    T.StructField("device", DEVICE),
    T.StructField("geo", GEO),
    T.StructField("traffic_source", TRAFFIC_SOURCE),
    T.StructField("platform", T.StringType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("shard_date", T.StringType()),
])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

REPORT_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("bucket_minutes", T.LongType()),
    T.StructField("live_day", T.StringType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
