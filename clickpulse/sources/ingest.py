"""Storing delivered export shards as a shard-partitioned event table.

A row is stored when its ``shard_date`` is a real calendar date written
``yyyyMMdd`` and its ``event_timestamp`` is present; any other row goes to a
quarantine table with a reason, never to the event table.  Stored rows are
the input rows field by field (NULL structs, empty arrays, parameter order,
repeated keys, exact repeats), since Parquet keeps nested values as they are.

A table is a folder of numbered loads, each the rows of one delivery:

    load=<number>/delivery=<name>/kind=<stored or rejected>/shard_date=<shard>

Every shard present in a delivery replaces all stored rows of that shard,
even where all its new rows are rejected, and other shards stay untouched.
So reading a table takes each shard from the newest load that holds it.  A
load counts once its job has finished, which one marker file tells: readers
see a delivery as a whole or not at all, and a failed load changes nothing.
The delivery is read once.  Superseded loads stay on disk for readers that
began earlier; remove those folders when none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from clickpulse.sources.files import found

BAD_SHARD_DATE = "bad_shard_date"
NULL_TIMESTAMP = "null_timestamp"
STORED = "stored"
REJECTED = "rejected"

#: Spark's setting for how many folders a task may write to at once; by default it sorts its rows by folder first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: More than the shards of a quarter. A task with rows of more folders sorts only what is left.
OPEN_FOLDERS = 100


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """In this context, rows go to their folders or buckets without a sort, which would spill most of a large table to disk."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def real_yyyymmdd(col: Column) -> Column:
    """True when ``col`` is a real calendar date written as eight digits."""
    return F.coalesce(
        col.rlike("^[0-9]{8}$") & F.try_to_date(col, "yyyyMMdd").isNotNull(), F.lit(False))


def rejection_reason(shard_date: Column, event_timestamp: Column) -> Column:
    """First failed storage check, NULL for a storable row."""
    return (F.when(~real_yyyymmdd(shard_date), F.lit(BAD_SHARD_DATE))
            .when(event_timestamp.isNull(), F.lit(NULL_TIMESTAMP)))


def split_delivery(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(storable rows, quarantined rows with ``reason``) of one delivery."""
    checked = events.withColumn("_reason", rejection_reason(F.col("shard_date"), F.col("event_timestamp")))
    stored = checked.where(F.col("_reason").isNull()).select(*EVENT_COLUMNS)
    quarantined = checked.where(F.col("_reason").isNotNull()) \
        .select(*EVENT_COLUMNS, F.col("_reason").alias("reason"))
    return stored, quarantined


def load_number(path: str) -> int:
    return int(path.rpartition("/load=")[2].partition("/")[0])


def load_delivery(events: DataFrame, table: str, delivery: str) -> int:
    """Store one delivery of export rows (a load, or an upsert over a stored table) and return its load's number.

    Two loads into one table at the same moment get the same number; the
    later one fails and can be run again.
    """
    shard, reason = F.col("shard_date"), rejection_reason(F.col("shard_date"), F.col("event_timestamp"))
    checked = events.select(*EVENT_COLUMNS, reason.alias("reason"))
    rejected = F.col("reason").isNotNull()
    rows = checked.select(
        *[name for name in EVENT_COLUMNS if name != "shard_date"], "reason",
        F.when(rejected, shard).alias("rejected_shard_date"),
        F.lit(delivery).alias("delivery"),
        F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(STORED)).alias("kind"),
        F.when(real_yyyymmdd(shard), shard).otherwise(F.lit("none")).alias("shard_date"))
    numbers = map(load_number, found(events.sparkSession, f"{table}/load=*"))
    number = max(numbers, default=0) + 1
    with unsorted_writes(events.sparkSession):
        rows.write.partitionBy("delivery", "kind", "shard_date").parquet(f"{table}/load={number}")
    return number


def folders_in_force(spark: SparkSession, table: str, depth: str, kind: str) -> list[str]:
    """Shard folders of a kind in the newest finished load of each shard (``shard_date``) or ``delivery``."""
    finished = {load_number(path) for path in found(spark, f"{table}/load=*/_SUCCESS")}
    folders = [path for path in found(spark, f"{table}/load=*/delivery=*/kind=*/shard_date=*")
               if load_number(path) in finished]

    def value(path: str) -> str:
        return path.rpartition(f"/{depth}=")[2].partition("/")[0]

    newest: dict[str, int] = {}
    for path in folders:
        newest[value(path)] = max(load_number(path), newest.get(value(path), 0))
    return [path for path in folders if f"/kind={kind}/" in path and load_number(path) == newest[value(path)]]


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows of a table as its finished loads stand now; a shard range prunes folders."""
    folders = folders_in_force(spark, table, "shard_date", STORED)
    if not folders:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).option("basePath", table).parquet(*folders).select(*EVENT_COLUMNS)


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """The rejected rows of each delivery's newest load, with ``reason`` and ``delivery``."""
    more = StructType().add("reason", "string").add("rejected_shard_date", "string").add("delivery", "string")
    schema = StructType(EVENT_SCHEMA.fields + more.fields)
    folders = folders_in_force(spark, table, "delivery", REJECTED)
    rows = spark.read.schema(schema).option("basePath", table).parquet(*folders) if folders \
        else spark.createDataFrame([], schema)
    return rows.withColumn("shard_date", F.col("rejected_shard_date")).select(*EVENT_COLUMNS, "reason", "delivery")
