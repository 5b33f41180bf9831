"""Every version of a property's attributes across its relistings.

The property table keeps a title's first line only. Here each run of successive
lines that agree in all attributes becomes one version, with the lines that
carried it.

One title can hold a large share of the feed, so no step takes all of a title's
lines at once. Lines are cut into chunks of a fixed width of the line number, and
runs are found inside each chunk. Then one summary row per chunk (its first and
last attributes and its number of runs) says which runs go on across a border,
and how many versions came before. Pieces of one run are added up at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.operators.dedup import drop_copies
from estatekit.operators.ids import DEFAULT_LINE_BUCKET, line_bucket
from estatekit.plans.cleaning import CLEAN_FEED_SQL, clean_feed
from estatekit.plans.normalize import property_attributes, sql_int_above
from estatekit.schemas import PROPERTIES, PROPERTY_ATTRIBUTES, table_schema
from estatekit.sources.tables import read_feed


def property_versions(feed: DataFrame, width: int = DEFAULT_LINE_BUCKET) -> DataFrame:
    """One row per title and version: its attributes, lines and when it began.

    Nulls agree with each other. Values that return after others are a new
    version. ``width`` is the number of feed lines in one chunk.
    """
    types = table_schema(PROPERTIES)
    lines = drop_copies(clean_feed(feed).select(
        "source_line", "captured_at", F.col("property_title").alias("property_id"), *property_attributes()), "source_line")
    lines = lines.select("source_line", "captured_at", "property_id", line_bucket("source_line", width).alias("chunk"),
                         F.struct(*[F.col(a).cast(types[a].dataType).alias(a) for a in PROPERTY_ATTRIBUTES]).alias("values"))

    in_chunk = Window.partitionBy("property_id", "chunk").orderBy("source_line")
    before = F.lag(F.struct("values")).over(in_chunk)  # wrapped, so that only a chunk's first line has none
    marked = lines.withColumn("changed", (before.isNotNull() & ~before["values"].eqNullSafe(F.col("values"))).cast("int"))
    pieces = marked.withColumn("piece", F.sum("changed").over(in_chunk)).groupBy("property_id", "chunk", "piece").agg(
        F.min(F.struct("source_line", "captured_at", "values")).alias("first"),
        F.max("source_line").alias("last_line"), F.count("*").alias("lines"))

    chunks = pieces.groupBy("property_id", "chunk").agg(
        F.min_by(F.struct("first.values"), "piece").alias("begin"), F.max_by(F.struct("first.values"), "piece").alias("end"),
        F.count("*").alias("runs"))
    of_title = Window.partitionBy("property_id").orderBy("chunk")
    goes_on = F.lag("end").over(of_title).eqNullSafe(F.col("begin")).cast("int")
    chunks = chunks.withColumn("goes_on", goes_on).withColumn("own", F.col("runs") - F.col("goes_on"))
    chunks = chunks.select("property_id", "chunk",
                           (F.sum("own").over(of_title) - F.col("runs")).alias("earlier"),
                           F.sum("own").over(Window.partitionBy("property_id")).alias("versions"))

    numbered = pieces.join(chunks, ["property_id", "chunk"]) \
        .withColumn("version", F.col("earlier") + F.col("piece") + 1)
    whole = numbered.groupBy("property_id", "version").agg(
        F.min("first").alias("first"), F.max("last_line").alias("last_line"), F.sum("lines").alias("lines"),
        F.max("versions").alias("versions"))
    return whole.select(
        "property_id", "version", *[F.col(f"first.values.{a}").alias(a) for a in PROPERTY_ATTRIBUTES],
        F.col("first.source_line").alias("first_line"), "last_line", "lines",
        F.col("first.captured_at").alias("valid_from"), (F.col("version") == F.col("versions")).alias("is_current"))


def property_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return property_versions(read_feed(spark, folder))


# Reference SQL (DuckDB dialect) over a view named listing_feed.
_SQL_VALUES = f"""property_title AS property_id, address, {sql_int_above('year_built', 1800)} AS year_built, city, state,
  zip AS zip_code, property_type, {sql_int_above('bed', 0)} AS bedrooms, {sql_int_above('bath', 0)} AS bathrooms,
  {sql_int_above('sqft_total', 0)} AS sqft_total, {sql_int_above('sqft_basement', 0)} AS sqft_basement, parking"""
_SQL_NAMES = ", ".join(PROPERTY_ATTRIBUTES)
PROPERTY_VERSIONS_SQL = f"""
WITH lines AS (SELECT DISTINCT source_line, captured_at, {_SQL_VALUES} FROM ({CLEAN_FEED_SQL})),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR {" OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in PROPERTY_ATTRIBUTES)}
    THEN 1 ELSE 0 END AS starts
  FROM lines WINDOW w AS (PARTITION BY property_id ORDER BY source_line)),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY property_id ORDER BY source_line) AS BIGINT) AS version FROM marked)
SELECT property_id, version, {_SQL_NAMES}, min(source_line) AS first_line, max(source_line) AS last_line,
  count(*) AS lines, arg_min(captured_at, source_line) AS valid_from,
  version = max(version) OVER (PARTITION BY property_id) AS is_current
FROM numbered GROUP BY property_id, version, {_SQL_NAMES}
"""
