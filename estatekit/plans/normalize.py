"""Splitting cleaned listing rows into the four typed tables.

``properties`` keeps one row per exact title, from the title's first feed
line. ``hoa_details``, ``rehab_estimates`` and ``valuations`` take a row from
every cleaned feed row that qualifies, so relisted titles and re-sent lines
each add child rows. Ids are dense 1..n in feed order (valuations: by value
column first), assigned per bounded range of feed lines, never by a
single-partition sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.display import money_text
from estatekit.functions.numbers import above, positive
from estatekit.operators.dedup import keep_first
from estatekit.operators.ids import line_bucket, with_dense_ids
from estatekit.operators.reshape import labelled_unpivot
from estatekit.plans.cleaning import CLEAN_FEED_SQL, clean_feed
from estatekit.schemas import (DEFAULT_HOA_FREQUENCY, HOA_DETAILS, PROPERTIES,
                               REHAB_ESTIMATES, VALUATION_LABELS, VALUATIONS, table_schema)
from estatekit.sources.tables import read_feed

# Fixed run clock of the folder jobs (``*_job``), so their results can be
# reproduced; library calls without dates use the current date and time.
RUN_AS_OF = dt.date(2025, 6, 29)
RUN_LOADED_AT = "2025-06-29 00:00:00"

Day = str | dt.date | None
Instant = str | dt.datetime | None


def resolve_clock(as_of: Day = None, loaded_at: Instant = None) -> tuple[Day, Instant]:
    """Concrete run date and load time: one value for the whole run."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (as_of if as_of is not None else now.date(),
            loaded_at if loaded_at is not None else now)


def timestamp_literal(value: Instant) -> Column:
    """A timestamp literal for a UTC wall-clock time (now when None).

    Built from epoch microseconds, so it names the same instant whatever the
    session time zone.
    """
    value = resolve_clock(None, value)[1]
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: Day) -> Column:
    """A date literal (today, UTC, when None)."""
    value = resolve_clock(value, None)[0]
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.to_date(F.lit(text))


def property_candidates(clean: DataFrame) -> DataFrame:
    """One row per exact title from its smallest source line, numbers unconverted
    (year above 1800, counts and areas above 0, else null)."""
    wanted = ["address", "year_built", "city", "state", "zip", "property_type",
              "bed", "bath", "sqft_total", "sqft_basement", "parking"]
    first = keep_first(clean, ["property_title"], "source_line", wanted)
    return first.select("source_line", F.col("property_title").alias("property_id"), *property_attributes())


def property_attributes() -> list[Column]:
    """The attributes of a cleaned line under their table names, numbers unconverted."""
    return [
        F.col("address"),
        above("year_built", 1800).alias("year_built"),
        F.col("city"), F.col("state"),
        F.col("zip").alias("zip_code"),
        F.col("property_type"),
        above("bed", 0).alias("bedrooms"),
        above("bath", 0).alias("bathrooms"),
        above("sqft_total", 0).alias("sqft_total"),
        above("sqft_basement", 0).alias("sqft_basement"),
        F.col("parking"),
    ]


def hoa_candidates(clean: DataFrame) -> DataFrame:
    """One dues row per cleaned row with positive dues; frequency defaults to Monthly."""
    return clean.filter(F.col("hoa") > 0).select(
        "source_line",
        F.col("property_title").alias("property_id"),
        F.col("hoa").alias("dues"),
        F.coalesce(F.col("hoa_flag"), F.lit(DEFAULT_HOA_FREQUENCY)).alias("frequency"),
    )


def rehab_scope(underwriting: Column, calculation: Column) -> Column:
    """'Underwriting: $A, Calculation: $B' from the unguarded parsed figures."""
    return F.concat(F.lit("Underwriting: $"), money_text(underwriting),
                    F.lit(", Calculation: $"), money_text(calculation))


def rehab_candidates(clean: DataFrame, feed_columns: set[str] | None = None) -> DataFrame:
    """One row per cleaned row with a positive estimate or calculation.

    With ``feed_columns`` (the raw feed's columns), a rehab column the feed
    lacks counts as 0 (printed as $0.00); lacking both gives no rows.
    """
    u, c = F.col("underwriting_rehab"), F.col("rehab_calculation")
    if feed_columns is not None:
        u = u if "underwriting_rehab" in feed_columns else F.lit(0.0)
        c = c if "rehab_calculation" in feed_columns else F.lit(0.0)
    return clean.filter((u > 0) | (c > 0)).select(
        "source_line",
        F.col("property_title").alias("property_id"),
        positive(u).alias("estimate_amount"),
        positive(c).alias("calculation_amount"),
        rehab_scope(u, c).alias("scope"),
    )


def valuation_candidates(clean: DataFrame) -> DataFrame:
    """Five value columns to long rows labelled (valuation_type, source), positive values only."""
    return labelled_unpivot(
        clean, ["source_line", "property_title"], VALUATION_LABELS,
        ["valuation_type", "source"], value_name="estimated_value", order_name="label_order",
    ).filter(F.col("estimated_value") > 0).withColumnRenamed("property_title", "property_id")


def all_candidates(clean: DataFrame, feed_columns: set[str] | None = None) -> dict[str, DataFrame]:
    """Rows for the four tables before their numbers are converted, parent first."""
    return {
        PROPERTIES: property_candidates(clean),
        HOA_DETAILS: hoa_candidates(clean),
        REHAB_ESTIMATES: rehab_candidates(clean, feed_columns),
        VALUATIONS: valuation_candidates(clean),
    }


def table_rows(table: str, candidates: DataFrame, as_of: Day = None,
               loaded_at: Instant = None, start: int = 1) -> DataFrame:
    """Candidates as rows of ``table``: numbers converted, ids from ``start`` in
    feed order (valuations: by value column first), stamped with the run's clock.

    Integers lose their fraction and amounts are rounded to cents. A number that
    doesn't fit its column is an error, never a null.
    """
    given = {"created_at": timestamp_literal(loaded_at), "valuation_date": date_literal(as_of)}
    order, buckets = ["source_line"], [line_bucket("source_line")]
    if table == VALUATIONS:
        order, buckets = ["label_order", *order], [F.col("label_order"), *buckets]
    schema = table_schema(table)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name in candidates.columns]
    numbered = with_dense_ids(candidates.select(*order, *typed), order, buckets, start=start)
    # Columns with one value for all rows come last, so that numbering doesn't move them.
    return numbered.select(*[F.col(f.name) if f.name in numbered.columns else
                             given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def normalize_properties(clean: DataFrame,
                         loaded_at: Instant = None) -> DataFrame:
    """The properties table: see ``property_candidates``."""
    return table_rows(PROPERTIES, property_candidates(clean), loaded_at=loaded_at)


def normalize_hoa_details(clean: DataFrame,
                          loaded_at: Instant = None) -> DataFrame:
    """The dues table: see ``hoa_candidates``."""
    return table_rows(HOA_DETAILS, hoa_candidates(clean), loaded_at=loaded_at)


def normalize_rehab_estimates(clean: DataFrame, loaded_at: Instant = None,
                              feed_columns: set[str] | None = None) -> DataFrame:
    """The renovation table: see ``rehab_candidates``."""
    return table_rows(REHAB_ESTIMATES, rehab_candidates(clean, feed_columns), loaded_at=loaded_at)


def normalize_valuations(clean: DataFrame,
                         as_of: Day = None,
                         loaded_at: Instant = None) -> DataFrame:
    """The valuations table: see ``valuation_candidates``."""
    return table_rows(VALUATIONS, valuation_candidates(clean), as_of, loaded_at)


def normalize_all(feed: DataFrame, as_of: Day = None,
                  loaded_at: Instant = None,
                  clean: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four tables of one load, parent first, keyed by stored name."""
    as_of, loaded_at = resolve_clock(as_of, loaded_at)
    rows = clean if clean is not None else clean_feed(feed)
    return {name: table_rows(name, candidates, as_of, loaded_at)
            for name, candidates in all_candidates(rows, set(feed.columns)).items()}


def normalize_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_properties(clean_feed(read_feed(spark, folder)), RUN_LOADED_AT)


def normalize_hoa_details_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_hoa_details(clean_feed(read_feed(spark, folder)), RUN_LOADED_AT)


def normalize_rehab_estimates_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_rehab_estimates(clean_feed(read_feed(spark, folder)), RUN_LOADED_AT)


def normalize_valuations_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_valuations(clean_feed(read_feed(spark, folder)), RUN_AS_OF, RUN_LOADED_AT)


# Reference SQL (DuckDB dialect) for the four tables over a view named
# listing_feed, with the fixed run clock of the folder jobs. Cents come from the double's
# shortest decimal text, rounded half away from zero.
def sql_cents(col: str, precision: int) -> str:
    exact = f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,10))"
    return f"TRY_CAST(round({exact}, 2) AS DECIMAL({precision},2))"


def sql_int_above(col: str, floor: int) -> str:
    return f"(CASE WHEN {col} > {floor} THEN TRY_CAST(trunc({col}) AS INTEGER) END)"


def _sql_money(col: str) -> str:
    return f"coalesce(format('{{:,.2f}}', {col}), 'nan')"


_SQL_LOADED_AT = f"TIMESTAMP '{RUN_LOADED_AT}'"
_SQL_AS_OF = f"DATE '{RUN_AS_OF.isoformat()}'"

NORMALIZE_PROPERTIES_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL}),
first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY property_title ORDER BY source_line) AS rn
  FROM clean)
SELECT CAST(row_number() OVER (ORDER BY source_line) AS BIGINT) AS id,
  property_title AS property_id, address,
  {sql_int_above('year_built', 1800)} AS year_built, city, state, zip AS zip_code,
  property_type, {sql_int_above('bed', 0)} AS bedrooms,
  {sql_int_above('bath', 0)} AS bathrooms, {sql_int_above('sqft_total', 0)} AS sqft_total,
  {sql_int_above('sqft_basement', 0)} AS sqft_basement, parking,
  CAST(NULL AS VARCHAR) AS pool, CAST(NULL AS VARCHAR) AS commercial,
  {_SQL_LOADED_AT} AS created_at
FROM first_rows WHERE rn = 1
"""

NORMALIZE_HOA_DETAILS_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL})
SELECT CAST(row_number() OVER (ORDER BY source_line) AS BIGINT) AS id,
  property_title AS property_id, {sql_cents('hoa', 10)} AS dues,
  coalesce(hoa_flag, '{DEFAULT_HOA_FREQUENCY}') AS frequency, {_SQL_LOADED_AT} AS created_at
FROM clean WHERE hoa > 0
"""

NORMALIZE_REHAB_ESTIMATES_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL})
SELECT CAST(row_number() OVER (ORDER BY source_line) AS BIGINT) AS id,
  property_title AS property_id,
  CASE WHEN underwriting_rehab > 0 THEN {sql_cents('underwriting_rehab', 12)} END AS estimate_amount,
  CASE WHEN rehab_calculation > 0 THEN {sql_cents('rehab_calculation', 12)} END AS calculation_amount,
  'Underwriting: $' || {_sql_money('underwriting_rehab')} || ', Calculation: $'
    || {_sql_money('rehab_calculation')} AS scope,
  {_SQL_LOADED_AT} AS created_at
FROM clean WHERE underwriting_rehab > 0 OR rehab_calculation > 0
"""

_SQL_LONG_VALUES = " UNION ALL ".join(
    f"SELECT source_line, property_title, {pos} AS label_order, '{vtype}' AS valuation_type, "
    f"'{source}' AS source, {col} AS value FROM clean"
    for pos, (col, vtype, source) in enumerate(VALUATION_LABELS, start=1)
)

NORMALIZE_VALUATIONS_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL}),
long AS ({_SQL_LONG_VALUES})
SELECT CAST(row_number() OVER (ORDER BY label_order, source_line) AS BIGINT) AS id,
  property_title AS property_id, valuation_type, {sql_cents('value', 12)} AS estimated_value,
  source, {_SQL_AS_OF} AS valuation_date, {_SQL_LOADED_AT} AS created_at
FROM long WHERE value > 0
"""
