"""Merging properties that were loaded under several spellings of one key.

Keys that differ only in case, accents or trailing spaces name one property. Its
rows become one, and its dues, estimates and valuations take its key, those too
that had no property because of their spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.functions.folding import fold_key
from estatekit.schemas import PROPERTY_ATTRIBUTES, RECORD_FILES
from estatekit.session import new_work_dir, written_once
from estatekit.sources import publish
from estatekit.sources.tables import ListingTables, read_tables

CHILD_COUNTS = {"hoa_rows": "hoa", "rehab_rows": "rehab", "valuation_rows": "valuations"}


def merge_properties(properties: DataFrame) -> DataFrame:
    """One row per folded key (``folded``) with the number of its rows (``merged_rows``).

    Id and key are those of the smallest id. Other columns take their first value
    in id order that is neither null nor empty, or else the smallest id's value.
    Rows without a key stay apart.
    """
    rest = [f for f in properties.schema if f.name not in ("id", "property_id")]

    def first_filled(field: T.StructField) -> Column:
        given = F.col(field.name).isNotNull()
        if isinstance(field.dataType, T.StringType):
            given &= F.col(field.name) != ""
        return F.min(F.when(given, F.struct("id", F.col(field.name).alias("value")))).alias(field.name)

    keyed = properties.withColumn("folded", fold_key("property_id"))
    groups = keyed.groupBy("folded", F.when(F.col("folded").isNull(), F.col("id")).alias("alone")).agg(
        F.min(F.struct(*properties.columns)).alias("own"), F.count("*").alias("merged_rows"), *map(first_filled, rest))
    return groups.select(
        F.col("own.id").alias("id"), F.col("own.property_id").alias("property_id"),
        *[F.coalesce(F.col(f.name)["value"], F.col("own")[f.name]).alias(f.name) for f in rest], "folded", "merged_rows")


def renamed_keys(merged: DataFrame, children: list[DataFrame]) -> DataFrame:
    """(spelling, target) of the children's keys that have to change. Each key is folded once."""
    keys = reduce(DataFrame.union, [c.select("property_id").distinct() for c in children]).distinct() \
        .filter(F.col("property_id").isNotNull()).select(F.col("property_id").alias("spelling"), fold_key("property_id").alias("folded"))
    targets = merged.select("folded", F.col("property_id").alias("target"))
    return keys.join(targets, "folded").filter(F.col("spelling") != F.col("target")).select("spelling", "target")


def merge_published(spark: SparkSession, t: ListingTables, root: str) -> DataFrame:
    """Merge the properties, publish the four tables together, and report each property with its rows.

    No child row is dropped or merged. Merging the published tables again changes nothing.
    """
    merged = written_once(merge_properties(t.properties), "merged-properties")
    # Written, so that Spark can split a key that many child rows share.
    renamed = written_once(renamed_keys(merged, [t.hoa, t.rehab, t.valuations]), "renamed-keys")

    def attach(child: DataFrame) -> DataFrame:
        rows = child.join(renamed, child["property_id"] == renamed["spelling"], "left")
        return rows.select(*[F.coalesce(renamed["target"], child[c]).alias(c) if c == "property_id" else child[c]
                             for c in child.columns])

    tables = ListingTables(merged.select(*t.properties.columns), attach(t.hoa), attach(t.rehab), attach(t.valuations))
    version = publish.publish(spark, root, dict(tables.named()))
    report = merged.select("id", "property_id", *PROPERTY_ATTRIBUTES, "merged_rows")
    for name, role in CHILD_COUNTS.items():
        rows = publish.read_published(spark, root, RECORD_FILES[role], version)
        report = report.join(rows.groupBy("property_id").agg(F.count("*").alias(name)), "property_id", "left")
    return report.select("id", "property_id", *PROPERTY_ATTRIBUTES, "merged_rows",
                         *[F.coalesce(name, F.lit(0)).alias(name) for name in CHILD_COUNTS])


def merge_duplicate_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's properties into a fresh published location."""
    return merge_published(spark, read_tables(spark, folder), new_work_dir(spark, "merged-properties"))
