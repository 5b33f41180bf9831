"""Market screens over the normalized tables: rental yield by state and
month, stale valuations, and HOA dues as a monthly amount.

Valuations and dues are reduced per key (and month) before they meet the
property table, so a hot property adds one row per key to each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.plans.normalize import RUN_AS_OF, Day, date_literal
from estatekit.sources.tables import ListingTables, read_tables

# Months per payment for the dues frequencies that state one (compared
# case-insensitively); other values ('Yes', 'No', null) give no monthly amount.
MONTHS_PER_PAYMENT = (("monthly", 1), ("quarterly", 3), ("annually", 12))

DEFAULT_MAX_AGE_DAYS = 180


def rent_yield_by_state(t: ListingTables) -> DataFrame:
    """Per (state, month): properties with both a positive list price and a
    positive monthly rent valued that month, and their average gross annual
    yield in percent (12 x largest rent / largest price, per property)."""
    month = F.trunc(F.col("valuation_date"), "month")
    value = F.col("estimated_value")
    per_key = t.valuations.filter(
        F.col("property_id").isNotNull() & F.col("valuation_date").isNotNull() & (value > 0)
    ).groupBy("property_id", month.alias("month")).agg(
        F.max(F.when(F.col("valuation_type") == "List Price", value)).alias("_price"),
        F.max(F.when(F.col("valuation_type") == "Monthly Rent", value)).alias("_rent"),
    ).filter(F.col("_price").isNotNull() & F.col("_rent").isNotNull())
    props = t.properties.filter(F.col("state").isNotNull()) \
        .select("property_id", "state").distinct()
    pairs = props.join(per_key, "property_id")
    yield_pct = F.col("_rent").cast("double") * 1200.0 / F.col("_price").cast("double")
    return pairs.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("properties"),
        F.avg(yield_pct).alias("avg_yield_pct"))


def stale_valuations(t: ListingTables, as_of: Day = None,
                     max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    """Per property key and valuation type: the latest valuation date when it
    is more than ``max_age_days`` before ``as_of`` (today when None)."""
    latest = t.valuations.filter(
        F.col("property_id").isNotNull() & F.col("valuation_type").isNotNull()
        & F.col("valuation_date").isNotNull()
    ).groupBy("property_id", "valuation_type").agg(
        F.max("valuation_date").alias("last_valuation_date"))
    known = t.properties.select("property_id").distinct()
    age = F.datediff(date_literal(as_of), F.col("last_valuation_date"))
    return latest.join(known, "property_id", "left_semi") \
        .withColumn("age_days", age).filter(F.col("age_days") > max_age_days)


def monthly_dues(frequency, dues):
    """Dues per month from a stated frequency, or null when none is stated."""
    freq = F.lower(frequency)
    out = None
    for name, months in MONTHS_PER_PAYMENT:
        step = dues / F.lit(months)
        out = F.when(freq == name, step) if out is None else out.when(freq == name, step)
    return out


def hoa_monthly_dues(t: ListingTables) -> DataFrame:
    """Per property key: HOA rows, rows with a stated frequency, and the
    average and largest dues per month over those rows."""
    per_row = t.hoa.filter(F.col("property_id").isNotNull()).select(
        "property_id",
        monthly_dues(F.col("frequency"), F.col("dues").cast("double")).alias("_monthly"))
    return per_row.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("hoa_rows"),
        F.count("_monthly").alias("stated_rows"),
        F.avg("_monthly").alias("avg_monthly_dues"),
        F.max("_monthly").alias("max_monthly_dues"))


def rent_yield_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return rent_yield_by_state(read_tables(spark, folder))


def stale_valuations_job(spark: SparkSession, folder: str) -> DataFrame:
    return stale_valuations(read_tables(spark, folder), RUN_AS_OF)


def hoa_monthly_dues_job(spark: SparkSession, folder: str) -> DataFrame:
    return hoa_monthly_dues(read_tables(spark, folder))


# Reference SQL (DuckDB dialect) over views named like the stored tables.
RENT_YIELD_BY_STATE_SQL = """
WITH k AS (
  SELECT property_id, CAST(date_trunc('month', valuation_date) AS DATE) AS month,
    max(CASE WHEN valuation_type = 'List Price' THEN estimated_value END) AS price,
    max(CASE WHEN valuation_type = 'Monthly Rent' THEN estimated_value END) AS rent
  FROM valuation_records
  WHERE property_id IS NOT NULL AND valuation_date IS NOT NULL AND estimated_value > 0
  GROUP BY property_id, month),
p AS (SELECT DISTINCT property_id, state FROM property_records WHERE state IS NOT NULL)
SELECT p.state, k.month, count(*) AS properties,
  avg(CAST(k.rent AS DOUBLE) * 1200.0 / CAST(k.price AS DOUBLE)) AS avg_yield_pct
FROM p JOIN k ON k.property_id = p.property_id
WHERE k.price IS NOT NULL AND k.rent IS NOT NULL
GROUP BY p.state, k.month
"""

STALE_VALUATIONS_SQL = f"""
WITH l AS (
  SELECT property_id, valuation_type, max(valuation_date) AS last_valuation_date
  FROM valuation_records
  WHERE property_id IS NOT NULL AND valuation_type IS NOT NULL AND valuation_date IS NOT NULL
  GROUP BY property_id, valuation_type)
SELECT property_id, valuation_type, last_valuation_date,
  CAST(DATE '{RUN_AS_OF.isoformat()}' - last_valuation_date AS INTEGER) AS age_days
FROM l
WHERE property_id IN (SELECT property_id FROM property_records)
  AND DATE '{RUN_AS_OF.isoformat()}' - last_valuation_date > {DEFAULT_MAX_AGE_DAYS}
"""

HOA_MONTHLY_DUES_SQL = """
WITH r AS (
  SELECT property_id, CASE lower(frequency) WHEN 'monthly' THEN CAST(dues AS DOUBLE)
    WHEN 'quarterly' THEN CAST(dues AS DOUBLE) / 3 WHEN 'annually' THEN CAST(dues AS DOUBLE) / 12
    END AS monthly
  FROM hoa_records WHERE property_id IS NOT NULL)
SELECT property_id, count(*) AS hoa_rows, count(monthly) AS stated_rows,
  avg(monthly) AS avg_monthly_dues, max(monthly) AS max_monthly_dues
FROM r GROUP BY property_id
"""
