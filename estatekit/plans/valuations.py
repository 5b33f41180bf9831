"""Valuation analytics: value history, the per-key pivot, source spread,
regional trends, renovation budgets and the undervaluation screen.

Valuation rows are reduced per key (and per date or month) before any join
with properties, so a hot property adds one row per key to the join, not
every reading. In the value history a property and type hold one row per date
by then, which bounds each window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.operators.reshape import max_pivot
from estatekit.plans.summary import PROPERTY_SUMMARY_SQL, property_summary
from estatekit.sources.tables import ListingTables, read_tables

# Valuation types of the pivot and their output columns.
PIVOT_OUTPUTS = (
    ("List Price", "list_price"),
    ("Zestimate", "zestimate"),
    ("Redfin Estimate", "redfin_value"),
    ("After Repair Value", "arv"),
    ("Monthly Rent", "monthly_rent"),
)
# Price columns compared by the source spread (rent is not a price).
SPREAD_COLUMNS = ("list_price", "zestimate", "redfin_value", "arv")


def valuation_history(t: ListingTables) -> DataFrame:
    """Per (property, type, date): the day's largest value, readings and the
    value at the latest earlier date."""
    v = t.valuations
    rows = v.filter(F.col("property_id").isNotNull() & F.col("valuation_type").isNotNull()
                    & F.col("valuation_date").isNotNull() & (F.col("estimated_value") > 0))
    daily = rows.groupBy("property_id", "valuation_type", "valuation_date").agg(
        F.max("estimated_value").alias("value"), F.count(F.lit(1)).alias("readings"))
    dates = Window.partitionBy("property_id", "valuation_type").orderBy("valuation_date")
    return daily.withColumn("prev_value", F.lag("value").over(dates))


def valuation_pivot(t: ListingTables) -> DataFrame:
    """One row per valuation key with its largest value of each type."""
    return max_pivot(t.valuations.filter(F.col("property_id").isNotNull()),
                     "property_id", "valuation_type", "estimated_value", PIVOT_OUTPUTS)


def valuation_source_spread(t: ListingTables) -> DataFrame:
    """How far the positive price types of a key disagree."""
    pivot = valuation_pivot(t)
    pos = [F.when(F.col(c) > 0, F.col(c)) for c in SPREAD_COLUMNS]
    sources = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in pos[1:]),
                  F.when(pos[0].isNotNull(), 1).otherwise(0))
    shaped = pivot.select("property_id", sources.cast("int").alias("sources"),
                          F.least(*pos).alias("low"), F.greatest(*pos).alias("high"))
    return shaped.filter(F.col("sources") >= 2).withColumn(
        "spread_pct",
        (F.col("high") - F.col("low")).cast("double") / F.col("low").cast("double") * 100.0)


def state_value_trend(t: ListingTables) -> DataFrame:
    """Monthly pair count and average list-price valuation per state."""
    month = F.trunc(F.col("valuation_date"), "month")
    per_key = t.valuations.filter(
        (F.col("valuation_type") == "List Price") & (F.col("estimated_value") > 0)
        & F.col("valuation_date").isNotNull()
    ).groupBy("property_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("estimated_value").alias("_sum"))
    props = t.properties.filter(F.col("state").isNotNull()).select("property_id", "state")
    pairs = props.join(per_key, "property_id")
    return pairs.groupBy("state", "month").agg(
        F.sum("_n").alias("valuations"),
        (F.sum("_sum").cast("double") / F.sum("_n")).alias("avg_value"))


def rehab_budget_by_state(t: ListingTables) -> DataFrame:
    """Per state: properties with estimates, pair count, exact total and average."""
    per_key = t.rehab.filter(F.col("estimate_amount") > 0).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("estimate_amount").alias("_sum"))
    pairs = t.properties.select("property_id", "state").join(per_key, "property_id")
    return pairs.groupBy("state").agg(
        F.count_distinct("property_id").alias("properties"),
        F.sum("_n").alias("estimates"),
        F.sum("_sum").cast("decimal(22,2)").alias("total_estimate"),
        (F.sum("_sum").cast("double") / F.sum("_n")).alias("avg_estimate"))


def undervalued_properties(t: ListingTables, discount: float = 0.10,
                           summary: DataFrame | None = None) -> DataFrame:
    """Summary keys listed at least ``discount`` below their Zestimate."""
    view = summary if summary is not None else property_summary(t)
    keep = Decimal(1) - Decimal(str(discount))
    lp, z = F.col("list_price"), F.col("zestimate")
    rows = view.select("property_id", "list_price", "zestimate", "redfin_value") \
        .filter((lp > 0) & (z > 0)).distinct() \
        .filter(lp <= z * F.lit(keep))
    return rows.withColumn("gap_pct", (z - lp).cast("double") / z.cast("double") * 100.0)


def valuation_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return valuation_history(read_tables(spark, folder))


def valuation_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return valuation_pivot(read_tables(spark, folder))


def valuation_source_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return valuation_source_spread(read_tables(spark, folder))


def state_value_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_value_trend(read_tables(spark, folder))


def rehab_budget_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return rehab_budget_by_state(read_tables(spark, folder))


def undervalued_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    return undervalued_properties(read_tables(spark, folder))


# Reference SQL (DuckDB dialect) over views named like the stored tables.
VALUATION_HISTORY_SQL = """
WITH d AS (
  SELECT property_id, valuation_type, valuation_date, max(estimated_value) AS value,
    count(*) AS readings
  FROM valuation_records
  WHERE property_id IS NOT NULL AND valuation_type IS NOT NULL AND valuation_date IS NOT NULL
    AND estimated_value > 0
  GROUP BY property_id, valuation_type, valuation_date)
SELECT property_id, valuation_type, valuation_date, value, readings,
  lag(value) OVER (PARTITION BY property_id, valuation_type ORDER BY valuation_date) AS prev_value
FROM d
"""

VALUATION_PIVOT_SQL = "SELECT property_id, " + ", ".join(
    f"max(CASE WHEN valuation_type = '{vt}' THEN estimated_value END) AS {name}"
    for vt, name in PIVOT_OUTPUTS
) + " FROM valuation_records WHERE property_id IS NOT NULL GROUP BY property_id"

_SQL_POS = [f"(CASE WHEN {c} > 0 THEN {c} END)" for c in SPREAD_COLUMNS]

VALUATION_SOURCE_SPREAD_SQL = f"""
WITH p AS ({VALUATION_PIVOT_SQL}),
s AS (
  SELECT property_id, CAST({' + '.join(f'(CASE WHEN {x} IS NOT NULL THEN 1 ELSE 0 END)' for x in _SQL_POS)} AS INTEGER) AS sources,
    least({', '.join(_SQL_POS)}) AS low, greatest({', '.join(_SQL_POS)}) AS high
  FROM p)
SELECT property_id, sources, low, high,
  CAST(high - low AS DOUBLE) / CAST(low AS DOUBLE) * 100.0 AS spread_pct
FROM s WHERE sources >= 2
"""

STATE_VALUE_TREND_SQL = """
SELECT p.state, CAST(date_trunc('month', v.valuation_date) AS DATE) AS month,
  count(*) AS valuations, avg(CAST(v.estimated_value AS DOUBLE)) AS avg_value
FROM property_records p JOIN valuation_records v ON v.property_id = p.property_id
WHERE p.state IS NOT NULL AND v.valuation_type = 'List Price' AND v.estimated_value > 0
  AND v.valuation_date IS NOT NULL
GROUP BY p.state, month
"""

REHAB_BUDGET_BY_STATE_SQL = """
SELECT p.state, count(DISTINCT p.property_id) AS properties, count(*) AS estimates,
  CAST(sum(r.estimate_amount) AS DECIMAL(22,2)) AS total_estimate,
  avg(CAST(r.estimate_amount AS DOUBLE)) AS avg_estimate
FROM property_records p JOIN rehab_records r ON r.property_id = p.property_id
WHERE r.estimate_amount > 0
GROUP BY p.state
"""

UNDERVALUED_PROPERTIES_SQL = f"""
WITH summary AS ({PROPERTY_SUMMARY_SQL}),
d AS (SELECT DISTINCT property_id, list_price, zestimate, redfin_value FROM summary
      WHERE list_price > 0 AND zestimate > 0)
SELECT property_id, list_price, zestimate, redfin_value,
  CAST(zestimate - list_price AS DOUBLE) / CAST(zestimate AS DOUBLE) * 100.0 AS gap_pct
FROM d WHERE list_price <= zestimate * 0.90
"""
