"""Sets of tables that are published together, version after version.

    root/version=<number>/<table>/...      one Parquet table each
    root/version=<number>/_PUBLISHED       written last

A version is in force once its marker file is there, so whoever takes the newest one reads all its tables or
all those of the version before it, and a publish that breaks off changes nothing for readers. A published
version is never written again. One publisher works on a root at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clickpulse.sources.files import found, mark, remove

PUBLISHED = "_PUBLISHED"
#: Tables of one version that are written at the same time.
PARALLEL_TABLES = 9


class TableVersions:
    """The versions of a set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: list[int] = []

    def numbers(self) -> list[int]:
        """Published versions, oldest first."""
        markers = found(self.spark, f"{self.root}/version=*/{PUBLISHED}")
        return sorted(int(path.rpartition("/version=")[2].partition("/")[0]) for path in markers)

    def path(self, number: int, table: str) -> str:
        return f"{self.root}/version={number}/{table}"

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """A table of one version, by default of the newest."""
        return self.spark.read.parquet(self.path(self.numbers()[-1] if number is None else number, table))

    def draft(self, table: str, rows: DataFrame, number: int) -> DataFrame:
        """Write a table of a version that is still to be published, for its other tables to read."""
        rows.write.mode("overwrite").parquet(self.path(number, table))
        return self.read(table, number)

    def publish(self, tables: dict[str, DataFrame], number: int | None = None) -> int:
        """Write the tables and put them in force together, by default as the version after the newest."""
        published = self.numbers()
        number = max(published, default=0) + 1 if number is None else number
        if number in published:
            raise ValueError(f"version {number} of {self.root} is published already")
        with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
            list(pool.map(lambda name: tables[name].write.mode("overwrite").parquet(self.path(number, name)), tables))
        mark(self.spark, self.path(number, PUBLISHED))
        self._made.append(number)
        return number

    def keep(self, newest: int) -> None:
        """Remove versions that this object published, but for the `newest` ones of all; others are left alone.

        A reader that has begun on a removed version fails, so keep at least as many as are published while one reads.
        """
        for number in self.numbers()[: -newest or None]:
            if number in self._made:
                remove(self.spark, self.path(number, PUBLISHED))
                remove(self.spark, f"{self.root}/version={number}")
                self._made.remove(number)
