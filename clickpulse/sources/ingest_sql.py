"""DuckDB statements of the stored event tables."""

_STORABLE = ("coalesce(regexp_full_match(shard_date, '[0-9]{8}') AND try_strptime(shard_date, '%Y%m%d') "
             "IS NOT NULL, false) AND event_timestamp IS NOT NULL")

INGEST_EVENT_EXPORT_SQL = f"SELECT * FROM web_events WHERE {_STORABLE}"
EVENT_STREAM_INGEST_SQL = f"SELECT * FROM live_events WHERE {_STORABLE}"
