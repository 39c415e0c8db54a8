"""Carrying out users' requests to be forgotten, on the event table that deliveries are loaded into.

Only shard folders that hold rows of these users are touched. What stays of them is written as one more
load, which takes their place for readers all at once; then every folder that held such a row is removed,
superseded copies and quarantined rows included. A folder of which nothing stays, and each removed one,
leaves an empty folder behind (kind=erased), so that no older load of the same shard comes back into force.
"""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from clickpulse.sources.files import found, mark, remove
from clickpulse.sources.ingest import REJECTED, STORED, folders_in_force, load_delivery, load_number, read_stored, unsorted_writes

ERASED = "erased"
#: Delivery that stored rows belong to once a load of this module holds them.
REWRITTEN = "_rewritten"
#: Up to this many users go to every task as one list, so that the rows of the table need not be shuffled to meet them.
LISTED_USERS = 2_000_000
PLACE = ["load", "delivery", "kind", "shard_date"]
ROW_SCHEMA = StructType([*EVENT_SCHEMA.fields]).add("reason", "string").add("rejected_shard_date", "string") \
    .add("load", "integer").add("delivery", "string").add("kind", "string")


def place_of(folder: str) -> tuple[int, str, str, str]:
    """load, delivery, kind and shard_date of a shard folder."""
    load, *names = (part.partition("=")[2] for part in folder.split("/")[-4:])
    return int(load), *map(unquote, names)


class ErasableTable:
    """A table of event deliveries from which users can be erased.

    Folders are removed only if this object loaded them. Of tables that others loaded, `left_over` lists
    the folders that still hold erased rows after `erase`: readers no longer see them, and whoever owns them
    should remove them. Readers that began before an erasure may fail when their files go.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.left_over: list[str] = []
        self._made: set[int] = set()

    def load(self, events: DataFrame, delivery: str) -> None:
        self._made.add(load_delivery(events, self.path, delivery))

    def erase(self, users: DataFrame) -> DataFrame:
        """Delete all rows whose user_pseudo_id is among those of `users`, compared as exact text.

        Returns shard_date, rows_before, rows_after and users_erased of every stored shard. Rows without a
        user stay. Erasing the same users again changes nothing. `users` is read once.
        """
        requests = f"{self.path}/_requests-{uuid4().hex}"
        users.select("user_pseudo_id").where("user_pseudo_id is not null").distinct().write.parquet(requests)
        try:
            gone = self.spark.read.schema("user_pseudo_id string").parquet(requests)
            return self._erase(F.broadcast(gone) if gone.count() <= LISTED_USERS else gone)
        finally:
            remove(self.spark, requests)

    def _erase(self, gone: DataFrame) -> DataFrame:
        folders = {place_of(path): path for path in found(self.spark, f"{self.path}/load=*/delivery=*/kind=*/shard_date=*")}
        counts = self._counts([path for place, path in folders.items() if place[2] != ERASED], gone)
        hit = {folders[place] for place, (_, users_here) in counts.items() if users_here}
        stored = folders_in_force(self.spark, self.path, "shard_date", STORED)
        rejected = folders_in_force(self.spark, self.path, "delivery", REJECTED)
        # A delivery's rejected rows are read from its newest load only, so they move together.
        deliveries = {place_of(path)[1] for path in hit.intersection(rejected)}
        moved = [path for path in stored if path in hit] + [path for path in rejected if place_of(path)[1] in deliveries]
        if moved:
            self._rewrite(moved, gone)
        self.left_over = sorted(path for path in hit if load_number(path) not in self._made)
        for path in hit.difference(self.left_over):
            self._leave_empty(path, load_number(path))
            remove(self.spark, path)
        before = [(place_of(path)[3], *counts.get(place_of(path), (0, 0))) for path in stored]
        after = read_stored(self.spark, self.path).groupBy("shard_date").agg(F.count("*").alias("rows_after"))
        return self.spark.createDataFrame(before, "shard_date string, rows_before bigint, users_erased bigint") \
            .join(after, "shard_date", "left") \
            .select("shard_date", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "users_erased")

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(ROW_SCHEMA).option("basePath", self.path).parquet(*folders)

    def _counts(self, folders: list[str], gone: DataFrame) -> dict[tuple, tuple[int, int]]:
        """Rows, and users to erase, of every folder that holds rows."""
        if not folders:
            return {}
        # One row per folder and user before the join, so the mass of rows without a user is one row as well.
        per_user = self._rows(folders).groupBy(*PLACE, "user_pseudo_id").agg(F.count("*").alias("n"))
        per_folder = per_user.join(gone.withColumn("gone", F.lit(True)), "user_pseudo_id", "left") \
            .groupBy(*PLACE).agg(F.sum("n").alias("n"), F.count("gone").alias("users"))
        return {tuple(row[name] for name in PLACE): (row.n, row.users) for row in per_folder.collect()}

    def _rewrite(self, folders: list[str], gone: DataFrame) -> None:
        """Write what stays of the folders as the newest load."""
        number = max(map(load_number, found(self.spark, f"{self.path}/load=*"))) + 1
        for path in folders:
            self._leave_empty(path, number)
        stored = F.col("kind") == STORED
        rows = self._rows(folders).join(gone, "user_pseudo_id", "left_anti").select(
            *[name for name in EVENT_COLUMNS if name != "shard_date"], "reason", "rejected_shard_date",
            F.when(stored, F.lit(REWRITTEN)).otherwise(F.col("delivery")).alias("delivery"), "kind",
            # A folder of rejected rows named after a shard would replace that shard's stored rows.
            F.when(stored, F.col("shard_date")).otherwise(F.lit("none")).alias("shard_date"))
        self._made.add(number)
        with unsorted_writes(self.spark):
            rows.write.mode("append").partitionBy(*PLACE[1:]).parquet(f"{self.path}/load={number}")

    def _leave_empty(self, folder: str, number: int) -> None:
        """Make load `number` hold the folder's shard, or its delivery's rejected rows, even where no row stays."""
        _, delivery, kind, shard = folder.split("/")[-4:]
        if number != load_number(folder):
            delivery, shard = (f"delivery={REWRITTEN}", shard) if kind == f"kind={STORED}" else (delivery, "shard_date=none")
        mark(self.spark, f"{self.path}/load={number}/{delivery}/kind={ERASED}/{shard}/_EMPTY")
