"""The wide property summary: each property with its pivoted valuations and
its distinct HOA and rehab pairs.

Children are reduced per key before any join: valuations to one pivoted row
per key, HOA and rehab rows to their distinct pairs. Those reductions
combine map-side, so a hot property stays cheap. The joins are then on
``property_id`` with at most a handful of rows per key on the child side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.operators.reshape import max_pivot
from estatekit.sources.tables import ListingTables, read_tables

SUMMARY_PROPERTY_COLUMNS = (
    "property_id", "address", "city", "state", "zip_code", "property_type",
    "year_built", "bedrooms", "bathrooms", "sqft_total",
)
SUMMARY_COLUMNS = SUMMARY_PROPERTY_COLUMNS + (
    "list_price", "zestimate", "redfin_value", "arv", "expected_rent",
    "hoa_dues", "hoa_frequency", "rehab_estimate", "rehab_scope", "created_at",
)

DEFAULT_RENT_LABEL = "Monthly Rent"


def summary_pivot_outputs(rent_label: str = DEFAULT_RENT_LABEL) -> list[tuple[str, str]]:
    """(valuation_type, output column) pairs of the summary's value columns."""
    return [
        ("List Price", "list_price"),
        ("Zestimate", "zestimate"),
        ("Redfin Estimate", "redfin_value"),
        ("After Repair Value", "arv"),
        (rent_label, "expected_rent"),
    ]


def valued_properties(t: ListingTables, rent_label: str = DEFAULT_RENT_LABEL) -> DataFrame:
    """Distinct property rows, each with its largest value of every valuation type."""
    props = t.properties.select(*SUMMARY_PROPERTY_COLUMNS, "created_at").distinct()
    values = max_pivot(
        t.valuations.filter(F.col("property_id").isNotNull()),
        "property_id", "valuation_type", "estimated_value",
        summary_pivot_outputs(rent_label),
    )
    return props.join(values, "property_id", "left")


def hoa_pairs(t: ListingTables) -> DataFrame:
    """The distinct dues and frequency of each property key."""
    return (t.hoa.filter(F.col("property_id").isNotNull())
            .select("property_id", F.col("dues").alias("hoa_dues"),
                    F.col("frequency").alias("hoa_frequency"))
            .distinct())


def rehab_pairs(t: ListingTables) -> DataFrame:
    """The distinct renovation estimate and scope of each property key."""
    return (t.rehab.filter(F.col("property_id").isNotNull())
            .select("property_id", F.col("estimate_amount").alias("rehab_estimate"),
                    F.col("scope").alias("rehab_scope"))
            .distinct())


def property_summary(t: ListingTables, rent_label: str = DEFAULT_RENT_LABEL) -> DataFrame:
    """One row per distinct property row x HOA pair x rehab pair."""
    joined = (valued_properties(t, rent_label)
              .join(hoa_pairs(t), "property_id", "left")
              .join(rehab_pairs(t), "property_id", "left"))
    return joined.select(*SUMMARY_COLUMNS)


def property_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return property_summary(read_tables(spark, folder))


def register_summary_view(spark: SparkSession, t: ListingTables,
                          name: str = "property_summary") -> DataFrame:
    """Register the summary as a temporary view for SQL users."""
    view = property_summary(t)
    view.createOrReplaceTempView(name)
    return view


# Reference SQL (DuckDB dialect) over views named like the stored tables.
PROPERTY_SUMMARY_SQL = """
WITH props AS (
  SELECT DISTINCT property_id, address, city, state, zip_code, property_type, year_built,
    bedrooms, bathrooms, sqft_total, created_at FROM property_records),
vals AS (
  SELECT property_id,
    max(CASE WHEN valuation_type = 'List Price' THEN estimated_value END) AS list_price,
    max(CASE WHEN valuation_type = 'Zestimate' THEN estimated_value END) AS zestimate,
    max(CASE WHEN valuation_type = 'Redfin Estimate' THEN estimated_value END) AS redfin_value,
    max(CASE WHEN valuation_type = 'After Repair Value' THEN estimated_value END) AS arv,
    max(CASE WHEN valuation_type = 'Monthly Rent' THEN estimated_value END) AS expected_rent
  FROM valuation_records WHERE property_id IS NOT NULL GROUP BY property_id),
hoa AS (SELECT DISTINCT property_id, dues AS hoa_dues, frequency AS hoa_frequency
        FROM hoa_records WHERE property_id IS NOT NULL),
rehab AS (SELECT DISTINCT property_id, estimate_amount AS rehab_estimate, scope AS rehab_scope
          FROM rehab_records WHERE property_id IS NOT NULL)
SELECT p.property_id, p.address, p.city, p.state, p.zip_code, p.property_type, p.year_built,
  p.bedrooms, p.bathrooms, p.sqft_total, v.list_price, v.zestimate, v.redfin_value, v.arv,
  v.expected_rent, h.hoa_dues, h.hoa_frequency, r.rehab_estimate, r.rehab_scope, p.created_at
FROM props p
LEFT JOIN vals v ON v.property_id = p.property_id
LEFT JOIN hoa h ON h.property_id = p.property_id
LEFT JOIN rehab r ON r.property_id = p.property_id
"""
