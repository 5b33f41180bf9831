"""What a new load would change, property by property, before it is published.

Child rows are compared by counting: each content counts up in the new load and
down in the previous one, and a property differs where a count isn't zero. The
counts are added up inside each task first, so a property with a large share of
the rows doesn't gather them in one place.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.schemas import HOA_DETAILS, LOAD_TABLES, PROPERTIES, PROPERTY_ATTRIBUTES, REHAB_ESTIMATES, VALUATIONS
from estatekit.session import written_once
from estatekit.sources import publish

#: What child rows are compared by: neither ids nor dates, which every load sets anew.
CONTENT = {
    HOA_DETAILS: ("dues", "frequency"),
    REHAB_ESTIMATES: ("estimate_amount", "calculation_amount", "scope"),
    VALUATIONS: ("valuation_type", "estimated_value", "source"),
}


def _differing(name: str, previous: DataFrame, new: DataFrame, shared: DataFrame) -> DataFrame:
    """Keys whose rows of one child table are not the same multiset in both loads, among those with a hash in ``shared``."""
    columns = ("property_id", *CONTENT[name])
    both = new.select(*columns, F.lit(1).alias("side")).union(previous.select(*columns, F.lit(-1).alias("side"))) \
        .join(shared, F.xxhash64("property_id") == F.col("shared"), "left_semi")
    return both.groupBy(*columns).agg(F.sum("side").alias("left_over")).filter(F.col("left_over") != 0) \
        .select("property_id", F.lit(name).alias("table_name"))


def compare_loads(previous: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """One row per property of either load: added, removed, changed or unchanged, and what differs.

    Both loads are given as the four tables by name. ``property_id`` must be
    unique in ``properties``. Nulls equal each other.
    """
    def attributes(load: Mapping[str, DataFrame], name: str) -> DataFrame:
        return load[PROPERTIES].select("property_id", F.struct(*PROPERTY_ATTRIBUTES).alias(name))

    found = [F.when(~F.col(f"old.{a}").eqNullSafe(F.col(f"new.{a}")), F.lit(a)) for a in PROPERTY_ATTRIBUTES]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
    properties = written_once(
        attributes(previous, "old").join(attributes(new, "new"), "property_id", "full")
        .select("property_id", change.alias("change"), F.when(change.isNull(), F.concat_ws(",", *found)).alias("attributes")),
        "compared-properties")
    # Only properties of both loads can have changed. Written, so that Spark knows how few they are.
    shared = written_once(properties.filter(F.col("change").isNull()).select(F.xxhash64("property_id").alias("shared")), "shared-properties")
    tables = written_once(reduce(DataFrame.union, [_differing(name, previous[name], new[name], shared) for name in CONTENT])
                          .groupBy("property_id").agg(F.collect_set("table_name").alias("tables")), "differing-tables")
    parts = [F.when(F.col("attributes") != "", F.col("attributes")),
             *[F.when(F.array_contains("tables", name), F.lit(name)) for name in CONTENT]]
    named = properties.join(tables, "property_id", "left").select(
        "property_id", "change", F.when(F.col("change").isNull(), F.concat_ws(",", *parts)).otherwise("").alias("differences"))
    return named.select("property_id", F.coalesce("change", F.when(F.col("differences") != "", "changed").otherwise("unchanged")).alias("change"),
                        "differences")


def compare_with_published(spark: SparkSession, root: str, paths: Mapping[str, str]) -> DataFrame:
    """Compare written but unpublished tables (folders by name) with the load published under ``root``.

    Nothing is published or changed; ``publish.commit_version`` with the same
    folders publishes the new load once it is found good.
    """
    published = publish.committed_tables(spark, root)
    return compare_loads(*[{name: spark.read.parquet(folders[name]) for name in LOAD_TABLES} for folders in (published, paths)])
