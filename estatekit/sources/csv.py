"""Delivery-style CSV files: reading listing files and writing them back.

Files have a header row; every field may be quoted, inner quotes are
doubled, and quoted fields may hold commas and line breaks. Reading uses a
declared schema (no type guessing) and keeps edge white space; null tokens
then become nulls. ``multiLine`` parsing makes each file one task, so
parallelism comes from the number of delivered files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.functions.text import null_tokens
from estatekit.schemas import FEED_SCHEMA
from estatekit.session import path_exists

# Timestamps as text with microseconds and the UTC offset, so they read back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


class NoListingFolder(FileNotFoundError):
    """None of the candidate folders for delivered files exists."""


def first_existing(spark: SparkSession, candidates: Sequence[str]) -> str:
    for path in candidates:
        if path_exists(spark, path):
            return path
    raise NoListingFolder("no listing folder found among: " + ", ".join(candidates))


def read_csv_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse CSV files under ``path`` with a declared schema, text kept as is."""
    reader = spark.read.schema(schema).options(**_COMMON).options(
        multiLine="true", mode="FAILFAST", recursiveFileLookup="true",
        nullValue="", enforceSchema="false")
    return reader.csv(path)


def read_listing_csv(spark: SparkSession, candidates: Sequence[str],
                     schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Rows of all delivered files in the first existing candidate folder,
    with null tokens turned into nulls in every text column."""
    raw = read_csv_rows(spark, first_existing(spark, candidates), schema)
    return raw.select(*[
        null_tokens(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in schema.fields])


def write_listing_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write rows as CSV with a header, every field quoted, quotes doubled and
    edge white space kept; null is an empty field."""
    writer = df.write.mode("errorifexists").options(**_COMMON).options(
        quoteAll="true", nullValue="", emptyValue='""')
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
