"""Reading the listing feed and the four normalized tables from a folder.

A folder holds one Parquet dataset per table: ``listing_feed`` (the raw
feed), ``property_records``, ``hoa_records``, ``rehab_records`` and
``valuation_records`` (the normalized tables as a database holds them) and
``valuation_sources`` (the label map of the five value columns).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from estatekit.schemas import RECORD_FILES


def dataset_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Read one table of a folder by its role: feed, properties, hoa, rehab,
    valuations or valuation_sources."""
    return spark.read.parquet(dataset_path(folder, RECORD_FILES[key]))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    A feed delivered as a few large files scans in a few tasks, and the
    cleaning that follows is CPU-bound; a round-robin spread lets every core
    work. With many input splits (the normal case at scale) this is a no-op.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listing feed, spread so cleaning runs on every core."""
    return spread(read_dataset(spark, folder, "feed"))


@dataclass(frozen=True)
class ListingTables:
    """The four normalized tables: the parent and its three children."""

    properties: DataFrame
    hoa: DataFrame
    rehab: DataFrame
    valuations: DataFrame

    def named(self) -> list[tuple[str, DataFrame]]:
        """(stored table name, frame) pairs, parent first."""
        return [
            (RECORD_FILES["properties"], self.properties),
            (RECORD_FILES["hoa"], self.hoa),
            (RECORD_FILES["rehab"], self.rehab),
            (RECORD_FILES["valuations"], self.valuations),
        ]


def read_tables(spark: SparkSession, folder: str) -> ListingTables:
    """Lazily read the four normalized tables of a folder."""
    return ListingTables(
        properties=read_dataset(spark, folder, "properties"),
        hoa=read_dataset(spark, folder, "hoa"),
        rehab=read_dataset(spark, folder, "rehab"),
        valuations=read_dataset(spark, folder, "valuations"),
    )
