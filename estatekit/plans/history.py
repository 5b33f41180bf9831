"""Stored valuation history to which every load adds its own date.

The plain load replaces all valuations. Here each valuation date is a folder of
its own, and the published version lists the folders. Loading a date writes that
date's rows only and publishes a list in which the other folders stay as they
are; until then readers keep the list before. Loading the same date again
replaces it, with the same ids, so repeated loads never double a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.plans.cleaning import clean_feed
from estatekit.plans.normalize import (NORMALIZE_VALUATIONS_SQL, RUN_AS_OF, RUN_LOADED_AT, Day, Instant,
                                       resolve_clock, table_rows, valuation_candidates)
from estatekit.schemas import VALUATIONS, table_schema
from estatekit.session import new_work_dir
from estatekit.sources import publish
from estatekit.sources.tables import read_feed, read_tables

HISTORY = table_schema(VALUATIONS, extended=True)
COLUMNS = ("id", "property_id", "valuation_type", "estimated_value", "source", "valuation_date",
           "confidence_score", "created_at")
#: Name of the rows without a date in a version's list of folders.
UNDATED = "undated"


def _day(name: str) -> str:
    return f"{VALUATIONS}/{name}"


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    rows = spark.read.schema(HISTORY).parquet(*folders) if folders else spark.createDataFrame([], HISTORY)
    return rows.select(*COLUMNS)


def read_history(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """All valuations of the published (or a given) version of the history."""
    return _read(spark, list(publish.committed_tables(spark, root, version).values()))


def start_history(spark: SparkSession, root: str, valuations: DataFrame) -> str:
    """Publish given valuation rows as the first history, one folder per date."""
    version = publish.new_version()
    day = F.coalesce(F.col("valuation_date").cast("string"), F.lit(UNDATED))
    folder = f"{root.rstrip('/')}/loads/{version}/{VALUATIONS}"
    rows = valuations.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY]).withColumn("day", day)
    # Rows of a date go to a few tasks each, not one file from every task.
    rows.repartition("day", F.pmod(F.xxhash64("id"), F.lit(8))).write.partitionBy("day").parquet(folder)
    days = [r.day for r in valuations.select(day.alias("day")).distinct().collect()]
    publish.commit_version(spark, root, version, {_day(d): f"{folder}/day={d}" for d in days})
    return version


def load_valuations(spark: SparkSession, feed: DataFrame, root: str, as_of: Day = None,
                    loaded_at: Instant = None) -> DataFrame:
    """Replace the history's rows of ``as_of`` by the feed's valuations; return the new history.

    New ids start one above the largest id among the rows that stay.
    """
    as_of, loaded_at = resolve_clock(as_of, loaded_at)
    name = _day(as_of.isoformat() if isinstance(as_of, dt.date) else as_of)
    stay = {day: path for day, path in publish.committed_tables(spark, root).items() if day != name}
    top = _read(spark, list(stay.values())).agg(F.max("id")).first()[0] or 0
    rows = table_rows(VALUATIONS, valuation_candidates(clean_feed(feed)), as_of, loaded_at, start=top + 1)
    version = publish.new_version()
    path = publish.write_table(spark, root, version, name, rows.withColumn("confidence_score", F.lit(None).cast("decimal(3,2)")))
    publish.commit_version(spark, root, version, stay | {name: path})
    return read_history(spark, root, version)


#: Fixed run clock of the folder job: one of the stored dates, which the load replaces.
HISTORY_AS_OF, HISTORY_LOADED_AT = dt.date(2025, 5, 25), "2025-05-25 00:00:00"


def valuation_history_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add the folder's feed to its stored valuations, in a fresh published location."""
    root = new_work_dir(spark, "valuation-history")
    start_history(spark, root, read_tables(spark, folder).valuations)
    return load_valuations(spark, read_feed(spark, folder), root, HISTORY_AS_OF, HISTORY_LOADED_AT)


# Reference SQL (DuckDB dialect) over views named listing_feed and valuation_records.
_SQL_NEW = NORMALIZE_VALUATIONS_SQL.replace(RUN_LOADED_AT, HISTORY_LOADED_AT).replace(
    f"DATE '{RUN_AS_OF}'", f"DATE '{HISTORY_AS_OF}'")
VALUATION_HISTORY_LOAD_SQL = f"""
WITH stay AS (SELECT {", ".join(COLUMNS)} FROM valuation_records WHERE valuation_date IS DISTINCT FROM DATE '{HISTORY_AS_OF}')
SELECT * FROM stay UNION ALL
SELECT id + (SELECT coalesce(max(id), 0) FROM stay), property_id, valuation_type, estimated_value, source, valuation_date,
  CAST(NULL AS DECIMAL(3,2)), created_at FROM ({_SQL_NEW})
"""
