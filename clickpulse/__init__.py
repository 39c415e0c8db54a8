"""clickpulse: clickstream reports on Spark.

Turns a nested web-analytics event export (one row per collected event, a
repeated key/value parameter bag, device/geo/traffic structs, daily shards)
into audience, traffic, visit-frequency and live reports.  Every report is a
DataFrame-to-DataFrame function built from Spark's own operators, so Catalyst
prunes columns, pushes the shard filter into the scan and plans partial
aggregation before each shuffle.
"""

from clickpulse.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
