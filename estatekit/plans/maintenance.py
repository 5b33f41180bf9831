"""Table maintenance: extended-schema conform, cascading delete and the
feed upsert of the property table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.numbers import int_above
from estatekit.operators.dedup import keep_first
from estatekit.operators.ids import line_bucket, with_dense_ids
from estatekit.plans.cleaning import CLEAN_FEED_SQL, clean_feed
from estatekit.plans.normalize import RUN_LOADED_AT, Instant, sql_int_above, timestamp_literal
from estatekit.schemas import (EXTENDED_TYPES, PROPERTY_ATTRIBUTES,
                               PROPERTY_EXTENDED_COLUMNS, RECORD_FILES)
from estatekit.session import new_work_dir, written_once
from estatekit.sources import publish
from estatekit.sources.tables import ListingTables, read_feed, read_tables


# --- extended schema ----------------------------------------------------------

def conform_extended(properties: DataFrame,
                     loaded_at: Instant = None) -> DataFrame:
    """The property table in the extended column set.

    Flags default to false, a missing created_at to ``loaded_at`` and a
    missing updated_at to created_at; other columns are copied, and columns
    the input lacks come out null.
    """
    present = set(properties.columns)

    def column(name: str) -> Column:
        if name in present:
            return F.col(name)
        return F.lit(None).cast(EXTENDED_TYPES.get(name, "string"))

    created = F.coalesce(column("created_at"), timestamp_literal(loaded_at))
    exprs = []
    for name in PROPERTY_EXTENDED_COLUMNS:
        if name in ("highway_nearby", "train_nearby"):
            exprs.append(F.coalesce(column(name), F.lit(False)).alias(name))
        elif name == "created_at":
            exprs.append(created.alias(name))
        elif name == "updated_at":
            exprs.append(F.coalesce(column(name), created).alias(name))
        else:
            exprs.append(column(name).alias(name))
    return properties.select(*exprs)


def extended_schema_conform_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_extended(read_tables(spark, folder).properties, RUN_LOADED_AT)


# --- cascading delete -----------------------------------------------------------

def cascade_delete(t: ListingTables, predicate: Column) -> ListingTables:
    """Remove the properties matching ``predicate`` and every row keyed by them.

    All property rows sharing a deleted key go, matching or not, and so does
    every child row whose key equals a deleted key byte for byte; null keys
    and orphans stay.
    """
    # Written, so that the keys are found once and Spark can split one that many child rows share.
    deleted = written_once(t.properties.filter(predicate & F.col("property_id").isNotNull())
                           .select("property_id").distinct(), "deleted-keys")

    def keep(df: DataFrame) -> DataFrame:
        return df.join(deleted, "property_id", "left_anti").select(*df.columns)

    return ListingTables(properties=keep(t.properties), hoa=keep(t.hoa),
                         rehab=keep(t.rehab), valuations=keep(t.valuations))


def cascade_delete_published(spark: SparkSession, t: ListingTables, predicate: Column,
                             root: str) -> DataFrame:
    """Delete in one published change and report rows before, deleted and after."""
    reduced = cascade_delete(t, predicate)
    names = [name for name, _ in t.named()]
    version = publish.publish(spark, root, dict(zip(names, [df for _, df in reduced.named()])))
    parts = []
    for name, before in t.named():
        after = publish.read_published(spark, root, name, version)
        parts.append(before.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit("before").alias("when"), "rows"))
        parts.append(after.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit("after").alias("when"), "rows"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    per_table = counts.groupBy("table_name").agg(
        F.max(F.when(F.col("when") == "before", F.col("rows"))).alias("rows_before"),
        F.max(F.when(F.col("when") == "after", F.col("rows"))).alias("rows_after"))
    return per_table.select(
        "table_name", "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")


def state_is(value: str) -> Column:
    """Predicate: the property's state is exactly ``value``."""
    return F.col("state") == F.lit(value)


def cascade_delete_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the properties whose state is exactly 'TX', with their child rows."""
    root = new_work_dir(spark, "cascade-delete")
    return cascade_delete_published(spark, read_tables(spark, folder), state_is("TX"), root)


# --- feed upsert ------------------------------------------------------------

UPSERT_COLUMNS = ("id", "property_id") + PROPERTY_ATTRIBUTES + ("created_at", "updated_at")


def latest_changes(feed: DataFrame) -> DataFrame:
    """Per title, the property attributes of its largest feed line."""
    clean = clean_feed(feed).select(
        "source_line", "captured_at", "property_title", "address", "city", "state", "zip",
        "property_type", "parking", "year_built", "bed", "bath", "sqft_total", "sqft_basement")
    last = keep_first(clean.withColumn("_desc", -F.col("source_line")),
                      ["property_title"], "_desc")
    return last.select(
        "source_line", "captured_at",
        F.col("property_title").alias("property_id"), "address",
        int_above("year_built", 1800).alias("year_built"), "city", "state",
        F.col("zip").alias("zip_code"), "property_type",
        int_above("bed", 0).alias("bedrooms"), int_above("bath", 0).alias("bathrooms"),
        int_above("sqft_total", 0).alias("sqft_total"),
        int_above("sqft_basement", 0).alias("sqft_basement"), "parking")


def upsert_properties(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the property table by exact property_id.

    Matched rows take the change's attributes; updated_at moves to the
    change's capture time only when some attribute differs (null-safe).
    Unmatched changes are inserted with ids above the target's largest id,
    in feed order, created and updated at their capture time.
    """
    t = target.select(*UPSERT_COLUMNS).alias("t")
    c = changes.alias("c")
    merged = t.join(c, F.col("t.property_id") == F.col("c.property_id"), "left")
    matched = F.col("c.property_id").isNotNull()
    differs = F.lit(False)
    for a in PROPERTY_ATTRIBUTES:
        differs = differs | ~F.col(f"t.{a}").eqNullSafe(F.col(f"c.{a}"))
    updated = merged.select(
        F.col("t.id").alias("id"), F.col("t.property_id").alias("property_id"),
        *[F.when(matched, F.col(f"c.{a}")).otherwise(F.col(f"t.{a}")).alias(a)
          for a in PROPERTY_ATTRIBUTES],
        F.col("t.created_at").alias("created_at"),
        F.when(matched & differs, F.col("c.captured_at"))
         .otherwise(F.col("t.updated_at")).alias("updated_at"))

    top = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).collect()[0].m
    new = changes.join(target.select("property_id").distinct(), "property_id", "left_anti")
    inserted = with_dense_ids(new, ["source_line"], [line_bucket("source_line")],
                              start=int(top) + 1).select(
        "id", "property_id", *PROPERTY_ATTRIBUTES,
        F.col("captured_at").alias("created_at"), F.col("captured_at").alias("updated_at"))
    return updated.unionByName(inserted)


def upsert_published(spark: SparkSession, target: DataFrame, feed: DataFrame,
                     root: str) -> DataFrame:
    """Write the merged property table as a published version and read it back."""
    merged = upsert_properties(target, latest_changes(feed))
    version = publish.publish(spark, root, {RECORD_FILES["properties"]: merged})
    return publish.read_published(spark, root, RECORD_FILES["properties"], version)


def feed_upsert_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "feed-upsert")
    return upsert_published(spark, read_tables(spark, folder).properties,
                            read_feed(spark, folder), root)



# Reference SQL (DuckDB dialect) over views named like the stored tables,
# with the fixed run clock of the folder jobs.
CONFORM_EXTENDED_SQL = f"""
SELECT id, property_id, address, year_built, city, state, zip_code, property_type, bedrooms,
  bathrooms, sqft_total, sqft_basement, parking, pool, commercial, flood_zone,
  coalesce(highway_nearby, false) AS highway_nearby, coalesce(train_nearby, false) AS train_nearby,
  occupancy, source, coalesce(created_at, TIMESTAMP '{RUN_LOADED_AT}') AS created_at,
  coalesce(updated_at, created_at, TIMESTAMP '{RUN_LOADED_AT}') AS updated_at
FROM property_records
"""

CASCADE_DELETE_TX_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, "
    f"count(*) FILTER (WHERE property_id IN (SELECT property_id FROM property_records "
    f"WHERE state = 'TX' AND property_id IS NOT NULL)) AS rows_deleted, "
    f"count(*) FILTER (WHERE property_id IS NULL OR property_id NOT IN (SELECT property_id "
    f"FROM property_records WHERE state = 'TX' AND property_id IS NOT NULL)) AS rows_after "
    f"FROM {t}"
    for t in ("property_records", "hoa_records", "rehab_records", "valuation_records"))

_SQL_DIFFERS = " OR ".join(f"t.{a} IS DISTINCT FROM c.{a}" for a in PROPERTY_ATTRIBUTES)
_SQL_ATTRS = ", ".join(
    f"CASE WHEN c.property_id IS NOT NULL THEN c.{a} ELSE t.{a} END AS {a}"
    for a in PROPERTY_ATTRIBUTES)

FEED_UPSERT_PROPERTIES_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL}),
last_rows AS (
  SELECT *, row_number() OVER (PARTITION BY property_title ORDER BY source_line DESC) AS rn
  FROM clean),
c AS (
  SELECT source_line, captured_at, property_title AS property_id, address,
    {sql_int_above('year_built', 1800)} AS year_built, city, state, zip AS zip_code,
    property_type, {sql_int_above('bed', 0)} AS bedrooms, {sql_int_above('bath', 0)} AS bathrooms,
    {sql_int_above('sqft_total', 0)} AS sqft_total,
    {sql_int_above('sqft_basement', 0)} AS sqft_basement, parking
  FROM last_rows WHERE rn = 1)
SELECT t.id, t.property_id, {_SQL_ATTRS}, t.created_at,
  CASE WHEN c.property_id IS NOT NULL AND ({_SQL_DIFFERS}) THEN c.captured_at
       ELSE t.updated_at END AS updated_at
FROM property_records t LEFT JOIN c ON c.property_id = t.property_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM property_records)
    + row_number() OVER (ORDER BY c.source_line) AS id,
  c.property_id, {", ".join("c." + a for a in PROPERTY_ATTRIBUTES)}, c.captured_at, c.captured_at
FROM c WHERE NOT EXISTS (SELECT 1 FROM property_records p WHERE p.property_id = c.property_id)
"""
