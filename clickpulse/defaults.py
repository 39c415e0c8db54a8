"""Default run arguments: the export's full shard range and its live day."""

DEFAULT_START = "20261101"
DEFAULT_END = "20270109"
DEFAULT_PERIOD = "%F"
DEFAULT_LIVE_DAY = "20270110"
DEFAULT_MINUTES = 30
