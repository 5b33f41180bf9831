"""Names, labels and column sets of the listing data model.

The load job reads one wide listing feed and splits it into four tables:
``properties`` (parent, keyed by the listing title), ``hoa_details``,
``rehab_estimates`` and ``valuations`` (children keyed by ``property_id``).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Text that the feed uses for "no value". A field equal to one of these,
# exactly and untrimmed, is read as null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values that a trimmed text attribute may still hold that mean "missing".
TEXT_SENTINELS = ("nan", "NaN", "None", "")

# Title value that drops a row even though it is not a null token after reading.
MISSING_TITLE = "nan"

# Feed columns that hold text attributes, in feed order.
FEED_TEXT_COLUMNS = (
    "property_title", "address", "year_built", "city", "state", "zip",
    "property_type", "bed", "bath", "sqft_total", "sqft_basement", "parking",
    "hoa", "hoa_flag", "underwriting_rehab", "rehab_calculation",
    "redfin_value", "list_price", "zestimate", "arv", "expected_rent",
    "reviewed_status", "most_recent_status", "source", "market", "occupancy",
    "flood", "street_address",
)

# Full feed layout: line position, delivery file and capture time, then text.
FEED_COLUMNS = ("source_line", "batch_name", "captured_at") + FEED_TEXT_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_line", T.LongType()),
        T.StructField("batch_name", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)

# Columns parsed as lenient numbers (doubles) by the cleaning step.
NUMERIC_COLUMNS = (
    "year_built", "bed", "bath", "sqft_total", "sqft_basement", "hoa",
    "underwriting_rehab", "rehab_calculation", "redfin_value", "list_price",
    "zestimate", "arv", "expected_rent",
)

# Columns trimmed of white space and cleared of sentinel values.
TRIMMED_COLUMNS = ("address", "city", "state", "zip", "property_type", "parking")

# The five value columns of the feed and their (valuation_type, source)
# labels, in load order.
VALUATION_LABELS = (
    ("redfin_value", "Redfin Estimate", "Redfin"),
    ("list_price", "List Price", "Market"),
    ("zestimate", "Zestimate", "Zillow"),
    ("arv", "After Repair Value", "Analysis"),
    ("expected_rent", "Monthly Rent", "Rental Market"),
)

# Default frequency of dues when the feed gives none.
DEFAULT_HOA_FREQUENCY = "Monthly"

# Stored table names of the four normalized tables, parent first.
PROPERTIES = "properties"
HOA_DETAILS = "hoa_details"
REHAB_ESTIMATES = "rehab_estimates"
VALUATIONS = "valuations"
LOAD_TABLES = (PROPERTIES, HOA_DETAILS, REHAB_ESTIMATES, VALUATIONS)

# Snapshot file names of the same four tables as a database holds them,
# plus the raw feed and the label map.
RECORD_FILES = {
    "feed": "listing_feed",
    "properties": "property_records",
    "hoa": "hoa_records",
    "rehab": "rehab_records",
    "valuations": "valuation_records",
    "valuation_sources": "valuation_sources",
}

PROPERTY_EXTENDED_COLUMNS = (
    "id", "property_id", "address", "year_built", "city", "state", "zip_code",
    "property_type", "bedrooms", "bathrooms", "sqft_total", "sqft_basement",
    "parking", "pool", "commercial", "flood_zone", "highway_nearby",
    "train_nearby", "occupancy", "source", "created_at", "updated_at",
)

EXTENDED_TYPES = {
    "flood_zone": "string", "highway_nearby": "boolean", "train_nearby": "boolean",
    "occupancy": "string", "source": "string", "updated_at": "timestamp",
    "pool": "string", "commercial": "string",
}

# Declared sizes: (table, column, max characters) for text columns.
TEXT_LIMITS = (
    ("property_records", "property_id", 255),
    ("property_records", "city", 255),
    ("property_records", "state", 255),
    ("property_records", "zip_code", 10),
    ("property_records", "property_type", 100),
    ("property_records", "parking", 100),
    ("property_records", "pool", 50),
    ("property_records", "commercial", 50),
    ("hoa_records", "property_id", 255),
    ("hoa_records", "frequency", 50),
    ("rehab_records", "property_id", 255),
    ("valuation_records", "property_id", 255),
    ("valuation_records", "valuation_type", 100),
    ("valuation_records", "source", 100),
)

# Declared numeric sizes: (table, column, max integer digits).
DIGIT_LIMITS = (
    ("hoa_records", "dues", 8),
    ("rehab_records", "estimate_amount", 10),
    ("rehab_records", "calculation_amount", 10),
    ("valuation_records", "estimated_value", 10),
    ("valuation_records", "confidence_score", 1),
)

# Property attributes that a feed change may replace.
PROPERTY_ATTRIBUTES = (
    "address", "year_built", "city", "state", "zip_code", "property_type",
    "bedrooms", "bathrooms", "sqft_total", "sqft_basement", "parking",
)


def _fields(spec: str, required: tuple[str, ...] = ()) -> list[T.StructField]:
    out = []
    for item in re.split(r",\s*(?![^()]*\))", spec):
        name, kind = item.split()
        out.append(T.StructField(name, _TYPES[kind], nullable=name not in required))
    return out


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "decimal(10,2)": T.DecimalType(10, 2), "decimal(12,2)": T.DecimalType(12, 2),
    "decimal(3,2)": T.DecimalType(3, 2),
}

# Column sets of the four tables as the load creates them ("core") and with
# the columns no loader fills ("extended", where child keys are required).
CORE_TABLE_SPECS = {
    PROPERTIES: "id bigint, property_id string, address string, year_built int, city string, "
                "state string, zip_code string, property_type string, bedrooms int, "
                "bathrooms int, sqft_total int, sqft_basement int, parking string, "
                "pool string, commercial string, created_at timestamp",
    HOA_DETAILS: "id bigint, property_id string, dues decimal(10,2), frequency string, "
                 "created_at timestamp",
    REHAB_ESTIMATES: "id bigint, property_id string, estimate_amount decimal(12,2), "
                     "calculation_amount decimal(12,2), scope string, created_at timestamp",
    VALUATIONS: "id bigint, property_id string, valuation_type string, "
                "estimated_value decimal(12,2), source string, valuation_date date, "
                "created_at timestamp",
}
EXTENDED_TABLE_SPECS = {
    PROPERTIES: "flood_zone string, highway_nearby boolean, train_nearby boolean, "
                "occupancy string, source string, updated_at timestamp",
    HOA_DETAILS: "hoa_flag string",
    REHAB_ESTIMATES: "paint_needed string, flooring_needed string, kitchen_needed string, "
                     "bathroom_needed string, hvac_needed string",
    VALUATIONS: "confidence_score decimal(3,2)",
}


def table_schema(table: str, extended: bool = False) -> T.StructType:
    """The declared schema of one of the four tables.

    Extended property columns sit before the timestamps, as in
    ``PROPERTY_EXTENDED_COLUMNS``; other tables append theirs.
    """
    required = ("id", "property_id") if extended or table == PROPERTIES else ("id",)
    spec = CORE_TABLE_SPECS[table]
    if extended and table == PROPERTIES:
        head = spec.rsplit(", created_at timestamp", 1)[0]
        extra = EXTENDED_TABLE_SPECS[table].rsplit(", updated_at timestamp", 1)[0]
        spec = f"{head}, {extra}, created_at timestamp, updated_at timestamp"
    elif extended:
        spec = spec + ", " + EXTENDED_TABLE_SPECS[table]
    return T.StructType(_fields(spec, required))
