"""Comparable properties: the priced ones of the same place and type closest in size.

One city can hold most properties, and thousands can have the same size, so pairs
are never listed. Of all priced properties of one place and size only the first few
ids can ever be among the closest, so each size keeps just those. Sizes that hold a
price are numbered within their place. The closest of any size lie within a few
numbers of it, which gives every size one short sorted list, and each property
takes its comparables from the list of its size.

What is sorted per place is its distinct sizes (whole square feet), not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.plans.valuations import VALUATION_PIVOT_SQL, valuation_pivot
from estatekit.session import written_once
from estatekit.sources.tables import ListingTables, read_tables

PLACE = ("city", "state", "property_type")


def comparable_properties(t: ListingTables, n: int = 5) -> DataFrame:
    """Per property up to ``n`` comparables by size difference, equal ones by id.

    Properties without size, city, state or type take no part. Of rows that share a
    property_id the one with the smallest id counts.
    """
    described = F.col("sqft_total") > 0
    for column in PLACE:
        described &= F.col(column) != ""
    rows = t.properties.filter(described & F.col("property_id").isNotNull()).groupBy("property_id").agg(
        F.min(F.struct("id", *PLACE, "sqft_total")).alias("first")).select("property_id", "first.*")
    prices = valuation_pivot(t).filter(F.col("list_price") > 0).select("property_id", "list_price")
    rows = written_once(rows.join(prices, "property_id", "left"), "sized-properties")

    # A property may be first in its own list, so one more than n is kept throughout.
    keep = n + 1
    priced = F.col("list_price").isNotNull()
    lowest = Window.partitionBy(*PLACE, "sqft_total", priced).orderBy("id")
    offered = F.struct("id", "property_id", "list_price", "sqft_total")
    sizes = rows.withColumn("place_in_size", F.row_number().over(lowest)).filter(F.col("place_in_size") <= keep) \
        .groupBy(*PLACE, "sqft_total").agg(F.collect_list(F.when(priced, offered)).alias("offers"))

    by_size = Window.partitionBy(*PLACE).orderBy("sqft_total")
    numbered = written_once(sizes.withColumn("number", F.count_if(F.size("offers") > 0).over(by_size)), "sizes")
    around = by_size.rowsBetween(-n, keep)
    near = numbered.filter(F.size("offers") > 0).select(
        *PLACE, "number", F.flatten(F.collect_list("offers").over(around)).alias("near"))

    def gap(offer):
        return F.struct(F.abs(offer["sqft_total"] - F.col("sqft_total")).alias("sqft_gap"), offer["id"].alias("id"),
                        offer["property_id"].alias("comparable_id"), offer["list_price"].alias("list_price"))

    # Sizes below the first priced one have number 0 and look from there.
    closest = numbered.withColumn("number", F.greatest("number", F.lit(1))).join(near, [*PLACE, "number"]).select(
        *PLACE, "sqft_total", F.slice(F.array_sort(F.transform("near", gap)), 1, keep).alias("closest"))
    closest = written_once(closest, "closest-by-size")  # so that Spark can split a size that very many share

    own = F.filter("closest", lambda c: c["id"] != F.col("id"))
    return rows.select("id", "property_id", *PLACE, "sqft_total").join(closest, [*PLACE, "sqft_total"]).select(
        "property_id", F.posexplode(F.slice(own, 1, n)).alias("place", "of")).select(
        "property_id", (F.col("place") + 1).alias("rank"), "of.comparable_id", "of.sqft_gap", "of.list_price")


def comparable_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    return comparable_properties(read_tables(spark, folder))


# Reference SQL (DuckDB dialect) over views named like the stored tables.
COMPARABLE_PROPERTIES_SQL = f"""
WITH sized AS (
  SELECT id, property_id, city, state, property_type, sqft_total FROM property_records
  WHERE sqft_total > 0 AND city <> '' AND state <> '' AND property_type <> '' AND property_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY id) = 1),
priced AS (SELECT s.*, list_price FROM sized s JOIN ({VALUATION_PIVOT_SQL}) USING (property_id) WHERE list_price > 0)
SELECT a.property_id, CAST(row_number() OVER (PARTITION BY a.id ORDER BY abs(a.sqft_total - b.sqft_total), b.id) AS INTEGER) AS rank,
  b.property_id AS comparable_id, abs(a.sqft_total - b.sqft_total) AS sqft_gap, b.list_price
FROM sized a JOIN priced b ON a.city = b.city AND a.state = b.state AND a.property_type = b.property_type AND a.id <> b.id
QUALIFY rank <= 5
"""
