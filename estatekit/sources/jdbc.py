"""Bulk copy of the four tables into a relational database over JDBC.

The target tables are first emptied in one transaction, children before their
parent, with deletes: databases refuse to truncate a table that foreign keys
refer to. They are then filled parent first by parallel writers in batches of
``batch_size`` rows; ``num_partitions`` bounds the open connections. The
caller supplies the JDBC URL, driver and credentials; none are built in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.sources.tables import ListingTables


def clear_tables(connection, names: Sequence[str]) -> None:
    """Delete all rows of the tables, the last named first, in one transaction."""
    connection.setAutoCommit(False)
    statement = connection.createStatement()
    for name in reversed(names):
        statement.executeUpdate(f"DELETE FROM {name}")
    connection.commit()


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    given = jvm.java.util.Properties()
    for key, value in properties.items():
        given.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, given)


def export_tables(t: ListingTables, url: str, properties: Mapping[str, str],
                  batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Replace the rows of each database table with the frame's rows, parent first."""
    connection = _connect(t.properties.sparkSession, url, properties)
    try:
        clear_tables(connection, [name for name, _ in t.named()])
    finally:
        connection.close()
    for name, df in t.named():
        (df.repartition(num_partitions).write.mode("append")
         .option("batchsize", str(batch_size))
         .option("isolationLevel", "READ_COMMITTED")
         .jdbc(url, name, properties=dict(properties)))


def read_back_counts(spark: SparkSession, names: list[str], url: str,
                     properties: Mapping[str, str]) -> DataFrame:
    """(table_name, record_count) read back from the database tables."""
    out = None
    for name in names:
        part = spark.read.jdbc(url, name, properties=dict(properties)) \
            .agg(F.count(F.lit(1)).alias("record_count")) \
            .select(F.lit(name).alias("table_name"), "record_count")
        out = part if out is None else out.unionByName(part)
    return out


def export_and_count(spark: SparkSession, t: ListingTables, url: str,
                     properties: Mapping[str, str], batch_size: int = 10_000) -> DataFrame:
    export_tables(t, url, properties, batch_size)
    return read_back_counts(spark, [name for name, _ in t.named()], url, properties)
