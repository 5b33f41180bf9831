"""Approximate statistics of the feed for fast dashboards.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
quantile summaries; both aggregate partially in every task, so memory per
group is bounded however many rows a state or title holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.operators.dedup import drop_copies
from estatekit.plans.cleaning import clean_feed
from estatekit.sources.tables import read_feed

# Relative standard error of the distinct-count sketches: about 95% of
# estimates fall within two standard errors (4%).
DISTINCT_RSD = 0.02
# Quantile accuracy: rank error at most listings / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_summary(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct titles, states and cities over the cleaned rows."""
    clean = clean_feed(feed)
    return clean.agg(
        F.approx_count_distinct("property_title", rsd).alias("titles"),
        F.approx_count_distinct("state", rsd).alias("states"),
        F.approx_count_distinct("city", rsd).alias("cities"))


def approx_price_quantiles_by_state(feed: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per state: exact listing count and approximate median and 90th percentile."""
    priced = clean_feed(feed).filter((F.col("list_price") > 0) & F.col("state").isNotNull()) \
        .select("source_line", "state", "list_price")
    lines = drop_copies(priced, "source_line")
    q = F.percentile_approx("list_price", [0.5, 0.9], accuracy)
    return lines.groupBy("state").agg(F.count(F.lit(1)).alias("listings"), q.alias("_q")) \
        .select("state", "listings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_summary(read_feed(spark, folder))


def approx_price_quantiles_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles_by_state(read_feed(spark, folder))
