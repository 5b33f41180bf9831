"""Sales seen in the listing feed, and how close the value estimates came to them.

A listing that is sold and offered again begins a new cycle, so one title can
have many. One title can also hold a large share of the feed. Its lines are
therefore cut into chunks of time; cycles are found inside each chunk, and one
summary row per chunk tells how many began before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.operators.dedup import drop_copies
from estatekit.operators.medians import grouped_median
from estatekit.plans.cleaning import CLEAN_FEED_SQL, clean_feed
from estatekit.plans.valuations import VALUATION_HISTORY_SQL, valuation_history
from estatekit.session import written_once
from estatekit.sources.tables import ListingTables, read_feed, read_tables

SOLD = "Sold"
#: Sources of value estimates that sales are compared with.
ESTIMATES = ("Zestimate", "Redfin Estimate")
CHUNK_SECONDS = 6 * 3600


def utc_day(instant: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def sale_cycles(feed: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per title and cycle: when it began and was sold, and its asking prices.

    Lines count in order of capture. A cycle ends before the first unsold line
    after a sale, so repeated sale lines are one sale. Prices count up to the
    first sale line. ``chunk_seconds`` is the width of one chunk of a title's lines.
    """
    place = F.struct("captured_at", "source_line")
    lines = drop_copies(clean_feed(feed).select(
        "source_line", "captured_at", "property_title", F.when(F.col("list_price") > 0, F.col("list_price")).alias("price"),
        F.coalesce(F.col("most_recent_status") == SOLD, F.lit(False)).alias("sold")), "source_line")
    lines = lines.withColumn("chunk", F.floor(F.unix_seconds("captured_at") / chunk_seconds)).withColumn("place", place)

    in_chunk = Window.partitionBy("property_title", "chunk").orderBy("place")
    anew = (~F.col("sold") & F.coalesce(F.lag("sold").over(in_chunk), F.lit(False))).cast("int")
    offered = ~F.col("sold") & F.col("price").isNotNull()
    pieces = lines.withColumn("anew", anew).withColumn("piece", F.sum("anew").over(in_chunk)) \
        .groupBy("property_title", "chunk", "piece").agg(
            F.min("place").alias("first"), F.count("*").alias("lines"), F.bool_and("sold").alias("only_sold"),
            F.min(F.when(F.col("sold"), F.struct("place", "price"))).alias("sale"),
            F.min(F.when(offered, F.struct("place", "price"))).alias("first_offer"),
            F.max(F.when(offered, F.struct("place", "price"))).alias("last_offer"))

    # Inside a piece sale lines come last, so its ends tell whether a cycle goes on across a border.
    chunks = pieces.groupBy("property_title", "chunk").agg(
        F.min_by("only_sold", "piece").alias("begins_sold"),
        F.max_by(F.col("sale").isNotNull(), "piece").alias("ends_sold"), F.max("piece").alias("begun"))
    of_title = Window.partitionBy("property_title").orderBy("chunk")
    at_border = (~F.col("begins_sold") & F.coalesce(F.lag("ends_sold").over(of_title), F.lit(False))).cast("int")
    chunks = chunks.withColumn("own", F.col("begun") + at_border).select(
        "property_title", "chunk", (F.sum("own").over(of_title) - F.col("begun")).alias("earlier"))

    whole = pieces.join(chunks, ["property_title", "chunk"]) \
        .groupBy("property_title", (F.col("earlier") + F.col("piece") + 1).alias("cycle")).agg(
            F.min("first").alias("first"), F.min("sale").alias("sale"), F.sum("lines").alias("lines"),
            F.min("first_offer").alias("first_offer"), F.max("last_offer").alias("last_offer"))
    return whole.select(
        "property_title", "cycle", F.col("first.captured_at").alias("started_at"),
        F.col("sale.place.captured_at").alias("sold_at"), "lines",
        F.coalesce("first_offer.price", "sale.price").alias("first_price"),
        F.coalesce("sale.price", "last_offer.price").alias("last_price"))


def valuation_accuracy(feed: DataFrame, t: ListingTables) -> DataFrame:
    """Per source of estimates and month of sale: compared sales, their mean error and median absolute error.

    The last asking price stands for the price paid. A sale is compared with the
    latest estimate of an earlier day.
    """
    sales = sale_cycles(feed).filter(F.col("sold_at").isNotNull() & F.col("last_price").isNotNull()).select(
        F.col("property_title").alias("property_id"), utc_day(F.col("sold_at")).alias("day"), "last_price")
    # One row per property, holding one value per valuation date: a property sold many times
    # is then not multiplied by its dates. Written, so that Spark can split its sales.
    estimates = valuation_history(t).filter(F.col("valuation_type").isin(*ESTIMATES)) \
        .groupBy("property_id").agg(F.collect_list(F.struct(
            "valuation_type", "valuation_date", F.col("value").cast("double").alias("value"))).alias("estimates"))
    matched = sales.join(written_once(estimates, "estimates"), "property_id")

    def latest(kind: str) -> Column:
        earlier = F.filter("estimates", lambda e: (e["valuation_type"] == kind) & (e["valuation_date"] < F.col("day")))
        newest = F.array_max(F.transform(earlier, lambda e: F.struct(e["valuation_date"], e["value"].alias("value"))))
        return F.struct(F.lit(kind).alias("valuation_type"), newest["value"].alias("value"))

    compared = matched.select("day", "last_price", F.inline(F.array(*[latest(kind) for kind in ESTIMATES]))) \
        .filter(F.col("value").isNotNull())
    error = (F.col("value") - F.col("last_price")) / F.col("last_price") * 100
    errors = written_once(compared.select("valuation_type", F.trunc("day", "month").alias("month"), error.alias("error"),
                                          F.abs(error).alias("size")), "estimate-errors")
    keys = ["valuation_type", "month"]
    means = errors.groupBy(*keys).agg(F.count("*").alias("sales"), F.avg("error").alias("mean_error_pct"))
    return means.join(grouped_median(errors, keys, "size", "median_abs_error_pct"), keys)


def listing_sale_cycles_job(spark: SparkSession, folder: str) -> DataFrame:
    return sale_cycles(read_feed(spark, folder))


def valuation_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    return valuation_accuracy(read_feed(spark, folder), read_tables(spark, folder))


# Reference SQL (DuckDB dialect) over views named listing_feed and valuation_records.
LISTING_SALE_CYCLES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT source_line, captured_at, property_title, CASE WHEN list_price > 0 THEN list_price END AS price,
    coalesce(most_recent_status = '{SOLD}', false) AS sold FROM ({CLEAN_FEED_SQL})),
marked AS (
  SELECT *, NOT sold AND coalesce(lag(sold) OVER (PARTITION BY property_title ORDER BY captured_at, source_line), false) AS anew
  FROM lines),
numbered AS (
  SELECT *, 1 + CAST(sum(CAST(anew AS INT)) OVER (PARTITION BY property_title ORDER BY captured_at, source_line) AS BIGINT) AS cycle
  FROM marked),
placed AS (
  SELECT *, row_number() OVER w AS place, coalesce(sum(CAST(sold AS INT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sold_before
  FROM numbered WINDOW w AS (PARTITION BY property_title, cycle ORDER BY captured_at, source_line))
SELECT property_title, cycle, min(captured_at) AS started_at, min(captured_at) FILTER (WHERE sold) AS sold_at, count(*) AS lines,
  arg_min(price, place) FILTER (WHERE sold_before = 0 AND price IS NOT NULL) AS first_price,
  arg_max(price, place) FILTER (WHERE sold_before = 0 AND price IS NOT NULL) AS last_price
FROM placed GROUP BY property_title, cycle
"""

VALUATION_ACCURACY_SQL = f"""
WITH sales AS (
  SELECT property_title, cycle, CAST(sold_at AS DATE) AS day, last_price FROM ({LISTING_SALE_CYCLES_SQL})
  WHERE sold_at IS NOT NULL AND last_price IS NOT NULL),
compared AS (
  SELECT valuation_type, day, last_price, CAST(arg_max(value, valuation_date) AS DOUBLE) AS value
  FROM sales JOIN ({VALUATION_HISTORY_SQL}) ON property_id = property_title AND valuation_date < day
  WHERE valuation_type IN {ESTIMATES} GROUP BY valuation_type, property_title, cycle, day, last_price)
SELECT valuation_type, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS sales,
  avg((value - last_price) / last_price * 100) AS mean_error_pct,
  median(abs((value - last_price) / last_price * 100)) AS median_abs_error_pct
FROM compared GROUP BY ALL
"""
