"""Grouping listing titles that denote the same property.

Two titles are linked when their folded forms are equal (lower case, white
space runs as one space, trimmed), or when any of their feed rows share a
non-null street address and zip, both folded the same way. Groups are the
connected components of these links; each title gets the smallest title of
its group (byte order) and the group's size. Groups whose titles currently
list at different prices point at double listings priced apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.text import fold_spaces_lower
from estatekit.operators.components import connected_components
from estatekit.operators.dedup import keep_first
from estatekit.plans.cleaning import clean_feed
from estatekit.sources.tables import read_feed


def title_links(feed: DataFrame) -> DataFrame:
    """(title, link) pairs, repeats included: each title's folded form and its folded address keys."""
    clean = clean_feed(feed).select("property_title", "street_address", "zip")
    by_title = clean.select(
        F.col("property_title").alias("node"),
        F.concat(F.lit("t:"), fold_spaces_lower("property_title")).alias("link"))
    has_address = F.col("street_address").isNotNull() & F.col("zip").isNotNull()
    by_address = clean.filter(has_address).select(
        F.col("property_title").alias("node"),
        F.concat(F.lit("a:"), fold_spaces_lower("street_address"), F.lit("\u0000"),
                 fold_spaces_lower("zip")).alias("link"))
    return by_title.unionByName(by_address)


def listing_entity_groups(feed: DataFrame) -> DataFrame:
    """One row per distinct title with its group key and group size."""
    groups = connected_components(title_links(feed), node="node", link="link")
    return groups.select(F.col("node").alias("property_title"), F.col("component").alias("group_key"),
                         F.col("size").alias("group_size"))


def listing_entity_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return listing_entity_groups(read_feed(spark, folder))


def current_prices(feed: DataFrame) -> DataFrame:
    """Per title, the positive list price of its largest feed line."""
    priced = clean_feed(feed).filter(F.col("list_price") > 0) \
        .select("property_title", "source_line", "list_price") \
        .withColumn("_desc", -F.col("source_line"))
    return keep_first(priced, ["property_title"], "_desc", ["list_price"]) \
        .select("property_title", "list_price")


def duplicate_listing_prices(feed: DataFrame) -> DataFrame:
    """Entity groups whose titles currently list at different prices:
    priced titles, distinct prices and the low and high price per group."""
    groups = listing_entity_groups(feed).filter(F.col("group_size") >= 2)
    priced = groups.join(current_prices(feed), "property_title")
    per_group = priced.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("priced_titles"),
        F.count_distinct("list_price").alias("distinct_prices"),
        F.min("list_price").alias("low_price"),
        F.max("list_price").alias("high_price"))
    return per_group.filter(F.col("distinct_prices") >= 2)


def duplicate_listing_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_listing_prices(read_feed(spark, folder))
