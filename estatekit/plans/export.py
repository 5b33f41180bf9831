"""Export of cleaned listings as delivery-style CSV files that read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatekit.plans.cleaning import CLEAN_LISTING_COLUMNS, CLEAN_LISTINGS_SQL, clean_listings
from estatekit.session import new_work_dir
from estatekit.sources.csv import read_csv_rows, write_listing_csv
from estatekit.sources.tables import read_feed

# Columns shown by the export check.
EXPORT_COLUMNS = ("source_line", "property_title", "address", "city", "state", "zip",
                  "list_price")


def export_clean_listings(feed: DataFrame, path: str) -> DataFrame:
    """Write the cleaned listings to CSV under ``path`` and read them back.

    The read-back uses the same CSV rules as ingest (header, quoting,
    multi-line fields, declared types) but leaves text as written: the rows
    are already clean, and a cleaned value may legitimately read like a
    null token (a trimmed ' N/A ').
    """
    rows = clean_listings(feed)
    write_listing_csv(rows, path)
    return read_csv_rows(feed.sparkSession, path, rows.schema).select(*CLEAN_LISTING_COLUMNS)


def listing_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    path = new_work_dir(spark, "listing-export")
    return export_clean_listings(read_feed(spark, folder), path).select(*EXPORT_COLUMNS)


# Reference SQL (DuckDB dialect): the exported rows equal the cleaned rows.
LISTING_CSV_EXPORT_SQL = (
    f"SELECT {', '.join(EXPORT_COLUMNS)} FROM ({CLEAN_LISTINGS_SQL}) AS clean")
