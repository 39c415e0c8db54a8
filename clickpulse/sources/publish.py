"""Publishing finished reports, replacing any earlier version.

Executors write their partitions directly; no result passes through the
Spark driver.  A Parquet table is a directory named after the report under
a root folder (the cluster's shared warehouse by default); a relational
table is dropped and recreated over JDBC with a cap on concurrent
connections.  A set of relational tables is first written under names of its
own and then takes the place of the old tables in one transaction.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A relational database that reports are published to as well."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def warehouse_root(spark: SparkSession) -> str:
    """The session's shared warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_parquet(df: DataFrame, root: str, name: str) -> str:
    """Replace the Parquet table ``root/name`` with ``df``; returns its path."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 max_connections: int = 8) -> None:
    """Drop and recreate ``table`` over JDBC with the rows of ``df``.

    ``truncate`` stays off so the table is recreated with the report's own
    column types; ``numPartitions`` caps concurrent connections.  The
    connection settings come from the caller.
    """
    (df.write.mode("overwrite")
     .option("truncate", "false")
     .option("numPartitions", str(max_connections))
     .jdbc(url, table, properties=dict(properties or {})))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


STAGED = "__staged"


def quoted(spark: SparkSession, url: str, name: str) -> str:
    """A table name as the database of the URL takes it letter by letter."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator:
    """A JDBC connection of the Spark driver whose changes take effect together at the end, or not at all."""
    jvm = spark._jvm
    settings = jvm.java.util.Properties()
    for key, value in database.properties.items():
        settings.setProperty(key, value)
    if "driver" in database.properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(database.properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(database.url, settings)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def stage_table(df: DataFrame, database: Database, name: str) -> None:
    """Write a table from the executors under a name that no reader uses; swap_staged puts it in place."""
    publish_jdbc(df, database.url, quoted(df.sparkSession, database.url, name + STAGED), database.properties)


def swap_staged(spark: SparkSession, database: Database, names: list[str]) -> None:
    """Replace the named tables by their staged ones, all in one transaction.

    Databases that can undo a change of tables (most but MySQL) show readers the old set or the new one.
    """
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
    no_schema = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.String, 0)

    def identifier(name: str):
        return spark._jvm.org.apache.spark.sql.connector.catalog.Identifier.of(no_schema, name)

    with transaction(spark, database) as connection:
        statement = connection.createStatement()
        for name in names:
            found = connection.getMetaData().getTables(connection.getCatalog(), connection.getSchema(), name, None)
            exists = found.next()
            found.close()
            own = dialect.quoteIdentifier(name)
            if exists:
                statement.executeUpdate(f"DROP TABLE {own}")
            rename = dialect.renameTable(identifier(name + STAGED), identifier(name))
            # Some dialects leave the new name bare, and the database would change its letter case.
            statement.executeUpdate(rename if rename.endswith(own) else rename.removesuffix(name) + own)
        statement.close()
