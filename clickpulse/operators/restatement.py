"""Figures per local day that follow each delivered shard, without counting earlier shards again.

Late events make a shard touch earlier days, and distinct users and sessions do not add up over shards. So the
members of every day, its users and started sessions, are stored once each, with the run that brought them:

    version=<run>/members/day=<day>/   users and sessions that the day did not have before
    version=<run>/figures/             one row for each shard and day it touched
    latest/day=<day>/                  the day's figures as they stand

A run takes in all shards delivered since the last one. It reads the stored members of the days they touch, and
no other. The outcome is that of one run for each shard, in order of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions import clock
from clickpulse.sources.files import found, remove
from clickpulse.sources.versions import TableVersions

FIGURES = ("AU", "PAGE_VIEW", "SESSIONS")
FIGURE_SCHEMA = "shard_date string, day string, " + ", ".join(f"{name}_before bigint, {name} bigint" for name in FIGURES)
MEMBER_SCHEMA = "day string, kind string, member string, shard_date string"


def restatements(spark: SparkSession, root: str) -> DataFrame:
    """The figures of each taken-in shard and day it touched, with and without that shard."""
    tables = TableVersions(spark, root)
    paths = [tables.path(number, "figures") for number in tables.numbers()]
    return spark.read.schema(FIGURE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FIGURE_SCHEMA)


def members_of(tables: TableVersions, days: list[str]) -> DataFrame:
    """The stored users and sessions of some days."""
    paths = [path for number in tables.numbers() for day in days for path in found(tables.spark, f"{tables.path(number, 'members')}/day={day}")]
    if not paths:
        return tables.spark.createDataFrame([], MEMBER_SCHEMA)
    return tables.spark.read.schema(MEMBER_SCHEMA).option("basePath", tables.root).parquet(*paths)


def take_in_shards(norm: DataFrame, root: str) -> None:
    """Bring the figures under ``root`` up to date with the shards of ``norm`` that were not taken in before."""
    spark = norm.sparkSession
    tables, before = TableVersions(spark, root), restatements(spark, root)
    number = max(tables.numbers(), default=0) + 1
    # One name for each day of deliveries.
    taken = [shard for (shard,) in before.select("shard_date").distinct().collect()]
    session = F.when(F.col("event_name") == "session_start", F.col("session_key"))
    rows = norm.where(F.col("has_params") & ~F.col("shard_date").isin(taken))
    arrived = rows.groupBy("shard_date", clock.day_number(F.col("local_us")).alias("day"), "active_user", session.alias("session")).agg(
        F.sum("page_view_hits").alias("hits")
    )
    day = F.date_format(F.date_from_unix_date("day"), "yyyyMMdd")
    arrived = tables.draft("arrived", arrived.withColumn("day", day), number)
    days = [day for (day,) in arrived.select("day").distinct().collect()]
    if not days:
        return

    member = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("member")) for kind in ("active_user", "session")]))
    members = arrived.select("day", "shard_date", member).where("member is not null")
    first = members.groupBy("day", "kind", "member").agg(F.min("shard_date").alias("shard_date"))
    new = first.join(members_of(tables, days), ["day", "kind", "member"], "left_anti")
    new.repartition("day", "kind", F.pmod(F.xxhash64("member"), F.lit(8))).write.mode("overwrite").partitionBy("day").parquet(tables.path(number, "members"))
    new = spark.read.schema(MEMBER_SCHEMA).parquet(tables.path(number, "members"))

    gained = new.groupBy("shard_date", "day").agg(
        F.count_if(F.col("kind") == "active_user").alias("AU"), F.count_if(F.col("kind") == "session").alias("SESSIONS")
    )
    viewed = arrived.groupBy("shard_date", "day").agg(F.sum("hits").alias("PAGE_VIEW"))
    # No figure ever falls, so the largest one stored is the last.
    stored = before.groupBy("day").agg(*[F.max(name).alias(f"{name}_stored") for name in FIGURES])
    so_far = Window.partitionBy("day").orderBy("shard_date")
    changes = viewed.join(gained, ["shard_date", "day"], "left").join(stored, "day", "left").na.fill(0)
    for name in FIGURES:
        total = F.col(f"{name}_stored") + F.sum(name).over(so_far)
        changes = changes.withColumn(f"{name}_total", total).withColumn(f"{name}_before", F.col(f"{name}_total") - F.col(name))
    columns = [column for name in FIGURES for column in (F.col(f"{name}_before"), F.col(f"{name}_total").alias(name))]
    figures = tables.draft("figures", changes.select("shard_date", "day", *columns), number)

    latest = figures.groupBy("day").agg(*[F.max(name).alias(name) for name in FIGURES])
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{tables.root}/latest")
    tables.publish({}, number)
    remove(spark, tables.path(number, "arrived"))
