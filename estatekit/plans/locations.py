"""States and cities of properties, repaired from their postal codes.

The first three digits of a postal code lie in one state, so the state that most
properties with them carry replaces missing and misspelled ones. All five digits
tell a missing city in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.plans.cleaning import clean_feed
from estatekit.plans.normalize import NORMALIZE_PROPERTIES_SQL, normalize_properties
from estatekit.session import written_once
from estatekit.sources.tables import read_feed


def most_frequent(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key`` the ``value`` that most rows hold, ties taking the smallest text; nulls don't count."""
    counted = rows.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("rows"))
    return counted.groupBy(key).agg(F.min(F.struct((-F.col("rows")).alias("rank"), F.col(value).alias("value"))).alias("top")) \
        .select(key, F.col("top.value").alias(name))


def complete_locations(properties: DataFrame) -> DataFrame:
    """Properties with the state and city that their postal code tells, and what was changed.

    Rows whose zip code doesn't begin with five digits stay as they are. The
    properties are read three times.
    """
    coded = F.col("zip_code").rlike("^[0-9]{5}")
    rows = properties.select("property_id", "zip_code", "city", "state",
                             F.when(coded, F.substring("zip_code", 1, 3)).alias("area"),
                             F.when(coded, F.substring("zip_code", 1, 5)).alias("code"))
    # There are at most 1,000 areas and 100,000 codes, however many properties.
    states = F.broadcast(most_frequent(rows, "area", "state", "area_state"))
    cities = F.broadcast(most_frequent(rows, "code", "city", "code_city"))
    state = F.coalesce("area_state", "state")
    return rows.join(states, "area", "left").join(cities, "code", "left").select(
        "property_id", "zip_code", F.coalesce("city", "code_city").alias("city"), state.alias("state"),
        (F.col("city").isNull() & F.col("code_city").isNotNull()).alias("city_filled"),
        (~state.eqNullSafe(F.col("state"))).alias("state_changed"))


def complete_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    properties = normalize_properties(clean_feed(read_feed(spark, folder)))
    return complete_locations(written_once(properties.select("property_id", "zip_code", "city", "state"), "locations"))


# Reference SQL (DuckDB dialect) over a view named listing_feed.
def _sql_most_frequent(digits: int, column: str) -> str:
    return (f"SELECT zip_code[:{digits}] AS code, {column} AS found FROM p WHERE coded AND {column} IS NOT NULL GROUP BY 1, 2 "
            f"QUALIFY row_number() OVER (PARTITION BY zip_code[:{digits}] ORDER BY count(*) DESC, {column}) = 1")


COMPLETE_LOCATIONS_SQL = f"""
WITH p AS (SELECT property_id, zip_code, city, state, coalesce(regexp_matches(zip_code, '^[0-9]{{5}}'), false) AS coded
  FROM ({NORMALIZE_PROPERTIES_SQL})),
states AS ({_sql_most_frequent(3, "state")}), cities AS ({_sql_most_frequent(5, "city")})
SELECT property_id, zip_code, coalesce(city, c.found) AS city, coalesce(s.found, state) AS state,
  city IS NULL AND c.found IS NOT NULL AS city_filled, coalesce(s.found, state) IS DISTINCT FROM state AS state_changed
FROM p LEFT JOIN states s ON coded AND s.code = zip_code[:3] LEFT JOIN cities c ON coded AND c.code = zip_code[:5]
"""
