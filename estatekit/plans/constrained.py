"""A load that enforces the tables' constraints row by row.

The plain load refuses a whole feed for one number that doesn't fit. Here every
row is judged before anything is published: rows that break a size limit, and
child rows whose property was refused for one, are set apart with their table and
reason, and all others are loaded. A refused property is not replaced by a later
line of its title, so its dues, estimates and valuations are set apart too.

Numbers keep their full value until they are judged, and the refused rows store
them so. The refused rows are published together with the four tables, as the
version's fifth table ``refused_rows``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.plans.cleaning import CLEAN_FEED_SQL, require_title
from estatekit.plans.load import cleaned_once, run_identity
from estatekit.plans.normalize import (RUN_AS_OF, RUN_LOADED_AT, Day, Instant, all_candidates,
                                       resolve_clock, table_rows)
from estatekit.schemas import (DEFAULT_HOA_FREQUENCY, HOA_DETAILS, LOAD_TABLES, PROPERTIES,
                               RECORD_FILES, REHAB_ESTIMATES, TEXT_LIMITS, VALUATION_LABELS,
                               VALUATIONS, table_schema)
from estatekit.session import new_work_dir
from estatekit.sources import publish
from estatekit.sources.tables import read_feed

REFUSED = "refused_rows"
OVERSIZED, ORPHANED = "oversized", "orphaned"
#: The stored counterpart of each loaded table, whose text limits it shares.
_RECORDS = {PROPERTIES: RECORD_FILES["properties"], HOA_DETAILS: RECORD_FILES["hoa"],
            REHAB_ESTIMATES: RECORD_FILES["rehab"], VALUATIONS: RECORD_FILES["valuations"]}


def oversized_columns(table: str, candidates: DataFrame) -> Column:
    """Names of the columns whose value doesn't fit: longer text than declared, or
    a number that the column's type can't hold once rounded."""
    wrong = {column: F.length(column) > limit for name, column, limit in TEXT_LIMITS
             if name == _RECORDS[table] and column in candidates.columns}
    for field in table_schema(table):
        if field.name in candidates.columns and not isinstance(field.dataType, T.StringType):
            value = F.col(field.name)
            wrong[field.name] = value.isNotNull() & value.try_cast(field.dataType).isNull()
    return F.array_compact(F.array(*[F.when(is_wrong, F.lit(column)) for column, is_wrong in wrong.items()]))


def _apart(table: str, reason: str, rows: DataFrame) -> DataFrame:
    """Refused rows in one layout for all tables; ``row`` holds the values as JSON."""
    values = [c for c in rows.columns if c not in ("source_line", "label_order", OVERSIZED)]
    return rows.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), "source_line", "property_id",
                       F.col(OVERSIZED).alias("columns"), F.to_json(F.struct(*values)).alias("row"))


def load_report(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Per table of a published constrained load: candidates, oversized, orphaned and loaded rows."""
    paths = publish.committed_tables(spark, root, version)
    refused = spark.read.parquet(paths[REFUSED]).groupBy("table_name").agg(
        F.count_if(F.col("reason") == OVERSIZED).alias(OVERSIZED),
        F.count_if(F.col("reason") == ORPHANED).alias(ORPHANED), F.lit(0).cast("long").alias("loaded"))
    loaded = [spark.read.parquet(paths[name]).agg(F.count("*").alias("loaded")).select(
        F.lit(name).alias("table_name"), F.lit(0).cast("long").alias(OVERSIZED),
        F.lit(0).cast("long").alias(ORPHANED), "loaded") for name in LOAD_TABLES]
    totals = reduce(DataFrame.unionByName, [refused, *loaded]).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in (OVERSIZED, ORPHANED, "loaded")])
    return totals.select("table_name", (F.col(OVERSIZED) + F.col(ORPHANED) + F.col("loaded")).alias("candidates"),
                         OVERSIZED, ORPHANED, "loaded")


def write_constrained_load(spark: SparkSession, feed: DataFrame, root: str, version: str, as_of: Day = None,
                           loaded_at: Instant = None, resume: bool = False) -> dict[str, str]:
    """Write the tables of a load, refused rows included, without publishing them; return their folders.

    ``publish.commit_version`` publishes them. With ``resume`` the tables that a
    stopped attempt at the same version finished are kept.
    """
    require_title(feed)
    as_of, loaded_at = resolve_clock(as_of, loaded_at)
    written = publish.version_writer(spark, root, version, resume=resume)
    candidates = all_candidates(cleaned_once(feed, written), set(feed.columns))
    judged = {name: rows.withColumn(OVERSIZED, oversized_columns(name, rows)) for name, rows in candidates.items()}

    # Written, as three steps need it: Spark can then also split a title that many child rows share.
    properties = spark.read.schema(judged[PROPERTIES].schema).parquet(written("judged_properties", judged[PROPERTIES]))
    judged[PROPERTIES] = properties
    # Every child's title has a candidate property, so only refused ones leave orphans. They are
    # written apart: Spark then knows how few they are, and leaves the child rows in place.
    missing = properties.filter(F.size(OVERSIZED) > 0).select(F.col("property_id").alias("missing"))
    missing = spark.read.schema(missing.schema).parquet(written("refused_properties", missing))
    kept, refused = {}, []
    for name, rows in judged.items():
        sound = F.size(OVERSIZED) == 0
        refused.append(_apart(name, OVERSIZED, rows.filter(~sound)))
        kept[name] = rows.filter(sound)
        if name != PROPERTIES:
            same = F.col("property_id") == F.col("missing")
            refused.append(_apart(name, ORPHANED, kept[name].join(missing, same, "left_semi")))
            kept[name] = kept[name].join(missing, same, "left_anti")

    paths = {REFUSED: written(REFUSED, reduce(DataFrame.unionByName, refused))}
    for name, rows in kept.items():
        paths[name] = written(name, table_rows(name, rows, as_of, loaded_at))
    return paths


def run_constrained_load(spark: SparkSession, feed: DataFrame, root: str, as_of: Day = None,
                         loaded_at: Instant = None, run_id: str | None = None) -> DataFrame:
    """Load the rows that keep all constraints, set the others apart, and report both.

    With ``run_id`` a stopped attempt of the same id is resumed, and a finished
    one is only reported again.
    """
    version = run_id or publish.new_version()
    if run_id and publish.is_stored(spark, root, version):
        if publish.published_version(spark, root) != version:
            publish.commit_version(spark, root, version, publish.committed_tables(spark, root, version))
        return load_report(spark, root, version)
    paths = write_constrained_load(spark, feed, root, version, as_of, loaded_at, resume=run_id is not None)
    publish.commit_version(spark, root, version, paths)
    return load_report(spark, root, version)


def constrained_listing_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's feed under its constraints into a fresh published location."""
    feed = read_feed(spark, folder)
    return run_constrained_load(spark, feed, new_work_dir(spark, "constrained-load"), RUN_AS_OF, RUN_LOADED_AT,
                                run_id=run_identity(feed, RUN_AS_OF, RUN_LOADED_AT))


# Reference SQL (DuckDB dialect) over a view named listing_feed.
def _sql_amount_oversized(column: str, digits: int) -> str:
    return f"coalesce(round(CASE WHEN {column} > 0 THEN {column} END, 2) >= 1e{digits}, false)"


_SQL_COUNTED = {
    HOA_DETAILS: ("hoa > 0", f"length(coalesce(hoa_flag, '{DEFAULT_HOA_FREQUENCY}')) > 50 OR {_sql_amount_oversized('hoa', 8)}"),
    REHAB_ESTIMATES: ("underwriting_rehab > 0 OR rehab_calculation > 0",
                      f"{_sql_amount_oversized('underwriting_rehab', 10)} OR {_sql_amount_oversized('rehab_calculation', 10)}"),
    **{column: (f"{column} > 0", _sql_amount_oversized(column, 10)) for column, *_ in VALUATION_LABELS},
}
_SQL_CHILDREN = " UNION ALL ".join(
    f"SELECT '{name if name in LOAD_TABLES else VALUATIONS}' AS table_name, "
    f"coalesce(length(property_title) > 255 OR {wrong}, false) AS oversized, property_title IN (SELECT property_title FROM refused) AS orphaned "
    f"FROM clean WHERE {wanted}" for name, (wanted, wrong) in _SQL_COUNTED.items())

CONSTRAINED_LOAD_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL}),
first_rows AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY property_title ORDER BY source_line) = 1),
judged AS (
  SELECT property_title, coalesce(length(property_title) > 255, false) OR coalesce(length(city) > 255, false)
    OR coalesce(length(state) > 255, false) OR coalesce(length(zip) > 10, false)
    OR coalesce(length(property_type) > 100, false) OR coalesce(length(parking) > 100, false)
    OR coalesce(greatest(year_built, bed, bath, sqft_total, sqft_basement) >= 2147483648, false) AS oversized
  FROM first_rows),
refused AS (SELECT property_title FROM judged WHERE oversized),
rows_of AS (SELECT 'properties' AS table_name, oversized, false AS orphaned FROM judged UNION ALL {_SQL_CHILDREN})
SELECT t.table_name, count(oversized) AS candidates, count(*) FILTER (WHERE oversized) AS oversized,
  count(*) FILTER (WHERE NOT oversized AND orphaned) AS orphaned,
  count(*) FILTER (WHERE NOT oversized AND NOT orphaned) AS loaded
FROM (VALUES ('properties'), ('hoa_details'), ('rehab_estimates'), ('valuations')) AS t(table_name)
LEFT JOIN rows_of USING (table_name) GROUP BY t.table_name
"""
