"""Reports over the four normalized tables and the property summary.

Each report is a function from the tables to a DataFrame; nothing runs until
the caller acts on it. Counts of all four tables are one union of global
aggregates; shares use the unfiltered property count as a one-row
aggregate. Top-k reports sort by the numbers, then format, and plan as a
bounded ``TakeOrderedAndProject``. Joins of properties to child rows first
reduce the child rows per key, so a hot key never gathers in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.functions.display import (bed_bath, exact_share, first_chars,
                                         location, percent_text, whole_money)
from estatekit.plans.summary import (PROPERTY_SUMMARY_SQL, hoa_pairs, rehab_pairs,
                                     valued_properties)
from estatekit.sources.tables import ListingTables, dataset_path, read_tables

log = logging.getLogger(__name__)

# Display labels of the four tables, in table order.
TABLE_LABELS = ("Properties", "HOA Details", "Rehab Estimates", "Valuations")
# Names of the four tables in the load audit, in table order.
AUDIT_NAMES = ("properties", "hoa_details", "rehab_estimates", "valuations")


def _frames(t: ListingTables) -> list[DataFrame]:
    return [t.properties, t.hoa, t.rehab, t.valuations]


def _counts(t: ListingTables, names) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(name).alias("table_name"), "record_count")
             for name, df in zip(names, _frames(t))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _grouping(name: str, collation: str | None) -> Column:
    """A grouping key: the exact text, or its collated form (for example
    'UNICODE_CI_AI' to group case and accent variants together)."""
    return F.collate(F.col(name), collation) if collation else F.col(name)


def _first_rows(rows: DataFrame, joins: list[DataFrame], keep: Column, first: Column,
                shown: dict[str, Column], n: int, joined: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` summary rows by ``first``, then by the shown columns.

    ``joins`` are child rows still missing from ``rows``. A left join keeps every
    row, so the first ``n`` results come from the first ``n`` rows, and only their
    keys are joined. The shown columns start with the key, so rows that tie have
    the same children. ``joined`` names shown columns (the last ones) that need
    the joins.
    """
    def leading(df: DataFrame, names: list[str]) -> DataFrame:
        return df.filter(keep).orderBy(first, *[shown[c].asc_nulls_last() for c in names]).limit(n)

    if joins:
        rows = leading(rows, [c for c in shown if c not in joined])
        keys = rows.select("property_id").distinct()
        for child in joins:
            rows = rows.join(child.join(keys, "property_id", "left_semi"), "property_id", "left")
    return leading(rows, list(shown)).select(*[c.alias(name) for name, c in shown.items()])


# --- counts and integrity -------------------------------------------------

def record_counts(t: ListingTables) -> DataFrame:
    """Rows per table under display labels, largest first."""
    return _counts(t, TABLE_LABELS).orderBy(F.col("record_count").desc(), "table_name")


def load_audit(t: ListingTables, preview: int = 3) -> DataFrame:
    """Rows per table and their grand total; logs the first properties by id."""
    for row in t.properties.select("id", "property_id", "address", "city", "state") \
            .orderBy("id").limit(preview).collect():
        log.info("sample property %s: %s, %s, %s", row.property_id, row.address,
                 row.city, row.state)
    counts = _counts(t, AUDIT_NAMES)
    total = counts.agg(F.sum("record_count").alias("record_count")) \
        .select(F.lit("total").alias("table_name"), "record_count")
    return counts.unionByName(total)


def integrity_checks(t: ListingTables) -> DataFrame:
    """Child rows without a parent (null keys included) and properties
    without an address."""
    parents = t.properties.select("property_id")
    labels = ("HOA records without properties", "Rehab records without properties",
              "Valuation records without properties")
    parts = []
    for label, child in zip(labels, [t.hoa, t.rehab, t.valuations]):
        orphans = child.select("property_id").join(parents, "property_id", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violation_count"))
                     .select(F.lit(label).alias("check_type"), "violation_count"))
    address = F.col("address")
    missing = t.properties.filter(address.isNull() | (address == "")) \
        .agg(F.count(F.lit(1)).alias("violation_count")) \
        .select(F.lit("Properties with missing address").alias("check_type"),
                "violation_count")
    out = parts[0]
    for p in parts[1:] + [missing]:
        out = out.unionByName(p)
    return out


# --- previews ---------------------------------------------------------------

def property_sample(t: ListingTables, n: int = 5) -> DataFrame:
    """The first properties by id, address cut to 40 characters."""
    return t.properties.orderBy("id").limit(n).select(
        "id", "property_id", first_chars("address", 40).alias("address"), "city", "state",
        "property_type", "year_built", "bedrooms", "bathrooms", "sqft_total")


def valuation_sample(t: ListingTables, n: int = 10) -> DataFrame:
    """The first valuation rows by id, value as grouped whole money."""
    return t.valuations.orderBy("id").limit(n).select(
        "id", "property_id", "valuation_type",
        whole_money("estimated_value").alias("estimated_value"), "source", "valuation_date")


# --- summary-based listings -------------------------------------------------

def listing_cards(t: ListingTables, n: int = 8, summary: DataFrame | None = None,
                  sort_as_text: bool = False) -> DataFrame:
    """Top listings by list price as display cards.

    ``sort_as_text`` orders by the formatted price text instead of the number
    (so '900' outranks '1,000,000'), for output that must match a report
    which sorted its display column.
    """
    shown = {
        "property_id": F.col("property_id"),
        "address": first_chars("address", 35),
        "location": location("city", "state"),
        "property_type": F.col("property_type"),
        "year_built": F.col("year_built"),
        "bed_bath": bed_bath("bedrooms", "bathrooms"),
        "sqft": whole_money("sqft_total"),
        "list_price": whole_money("list_price"),
        "monthly_rent": whole_money("expected_rent"),
        "zestimate": whole_money("zestimate"),
        "hoa_dues": whole_money("hoa_dues"),
        "rehab_cost": whole_money("rehab_estimate"),
    }
    rows, joins = (summary, []) if summary is not None else \
        (valued_properties(t), [hoa_pairs(t), rehab_pairs(t)])
    price = shown["list_price"] if sort_as_text else F.col("list_price")
    return _first_rows(rows, joins, F.col("address").isNotNull(), price.desc_nulls_last(),
                       shown, n, joined=("hoa_dues", "rehab_cost"))


def _summary_weights(t: ListingTables) -> DataFrame:
    """Properties with their values and ``weight``: how many summary rows each gives."""
    def pairs(child: DataFrame, name: str) -> DataFrame:
        return child.groupBy("property_id").agg(F.count(F.lit(1)).alias(name))

    rows = valued_properties(t).join(pairs(hoa_pairs(t), "_hoa"), "property_id", "left") \
        .join(pairs(rehab_pairs(t), "_rehab"), "property_id", "left")
    return rows.withColumn("weight", F.coalesce("_hoa", F.lit(1)) * F.coalesce("_rehab", F.lit(1)))


def properties_by_state(t: ListingTables, min_count: int = 5, n: int = 10,
                        summary: DataFrame | None = None,
                        collation: str | None = None) -> DataFrame:
    """States with at least ``min_count`` summary rows, busiest first.

    Without a given summary its rows are counted, not built. With ``collation``
    the states are grouped under that collation and shown by their smallest
    exact spelling.
    """
    rows = summary.withColumn("weight", F.lit(1).cast("long")) if summary is not None \
        else _summary_weights(t)
    state, weight = F.col("state"), F.col("weight")

    def average(name: str) -> Column:
        value = F.col(name)
        return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))

    groups = rows.filter(state.isNotNull() & (state != "")).groupBy(
        _grouping("state", collation).alias("_key")).agg(
        F.min(F.col("state").cast("string")).alias("state"),
        F.sum(weight).alias("property_count"),
        average("list_price").alias("_avg_price"),
        average("expected_rent").alias("_avg_rent"),
    ).filter(F.col("property_count") >= min_count)
    top = groups.orderBy(F.col("property_count").desc(), "state").limit(n)
    return top.select("state", "property_count",
                      whole_money("_avg_price").alias("avg_list_price"),
                      whole_money("_avg_rent").alias("avg_rent"))


def top_value_properties(t: ListingTables, n: int = 5,
                         summary: DataFrame | None = None) -> DataFrame:
    """The highest list-priced summary rows."""
    shown = {
        "property_id": F.col("property_id"),
        "address": first_chars("address", 30),
        "location": location("city", "state"),
        "list_price": whole_money("list_price"),
        "zestimate": whole_money("zestimate"),
        "monthly_rent": whole_money("expected_rent"),
    }
    rows, joins = (summary, []) if summary is not None else \
        (valued_properties(t), [hoa_pairs(t), rehab_pairs(t)])
    price = F.col("list_price")
    return _first_rows(rows, joins, price.isNotNull(), price.desc(), shown, n)


def best_rental_yields(t: ListingTables, min_price: float = 50000, min_rent: float = 500,
                       n: int = 5, summary: DataFrame | None = None) -> DataFrame:
    """Highest gross annual rental yield above a price and a rent floor."""
    price, rent = F.col("list_price"), F.col("expected_rent")
    annual = F.round(F.try_divide(rent * F.lit(1200), price), 2).cast("decimal(38,2)")
    shown = {
        "property_id": F.col("property_id"),
        "address": first_chars("address", 30),
        "location": location("city", "state"),
        "list_price": whole_money(price),
        "monthly_rent": whole_money(rent),
        "annual_yield_pct": annual,
    }
    rows, joins = (summary, []) if summary is not None else \
        (valued_properties(t), [hoa_pairs(t), rehab_pairs(t)])
    return _first_rows(rows, joins, (price > F.lit(min_price)) & (rent > F.lit(min_rent)),
                       annual.desc(), shown, n)


def high_rehab_burden(t: ListingTables, n: int = 5,
                      summary: DataFrame | None = None) -> DataFrame:
    """Summary rows whose renovation estimate is the largest share of price."""
    price, est = F.col("list_price"), F.col("rehab_estimate")
    pct = F.round(F.try_divide(est * F.lit(100), price), 1).cast("decimal(38,1)")
    shown = {
        "property_id": F.col("property_id"),
        "address": first_chars("address", 25),
        "location": location("city", "state"),
        "list_price": whole_money(price),
        "rehab_cost": whole_money(est),
        "rehab_pct": pct,
    }
    rows, joins = (summary, []) if summary is not None else \
        (valued_properties(t).join(rehab_pairs(t), "property_id"), [hoa_pairs(t)])
    return _first_rows(rows, joins, (est > 0) & (price > 0), pct.desc(), shown, n)


# --- property profiles ------------------------------------------------------

def property_type_shares(t: ListingTables, collation: str | None = None) -> DataFrame:
    """Rows per property type and their share of all properties.

    One aggregation over every row (untyped ones included) gives the counts;
    the total is a sum over that small per-type result. With ``collation``
    types are grouped under it and shown by their smallest exact spelling.
    """
    ptype = F.col("property_type")
    per_type = t.properties.groupBy(_grouping("property_type", collation).alias("_key")).agg(
        F.min(F.col("property_type").cast("string")).alias("property_type"),
        F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    shares = per_type.select(
        "property_type", "count",
        F.round(exact_share(F.col("count"), F.sum("count").over(everything)), 2)
        .cast("double").alias("percentage"))
    return shares.filter(ptype.isNotNull() & (ptype != "")) \
        .orderBy(F.col("count").desc(), "property_type")


def decade_bucket(year: Column) -> Column:
    """Decade label of a build year: '2020s' and up, '1970s'..'2010s', else
    'Pre-1970s'; 'Unknown' for null."""
    bucket = F.when(year.isNull(), F.lit("Unknown")).when(year >= 2020, F.lit("2020s"))
    for start in (2010, 2000, 1990, 1980, 1970):
        bucket = bucket.when(year >= start, F.lit(f"{start}s"))
    return bucket.otherwise(F.lit("Pre-1970s"))


def properties_by_decade(t: ListingTables) -> DataFrame:
    """Histogram of properties by decade built."""
    return (t.properties.groupBy(decade_bucket(F.col("year_built")).alias("decade"))
            .agg(F.count(F.lit(1)).alias("property_count"))
            .orderBy(F.col("property_count").desc(), "decade"))


# --- valuation and renovation figures --------------------------------------

def valuation_type_stats(t: ListingTables, sort_as_text: bool = False) -> DataFrame:
    """Per valuation type: positive rows and their average, minimum, maximum.

    ``sort_as_text`` orders by the formatted average instead of the number.
    """
    value = F.col("estimated_value")
    groups = t.valuations.filter(value > 0).groupBy("valuation_type").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.avg(value).alias("_avg"), F.min(value).alias("_min"), F.max(value).alias("_max"))
    shown = groups.select("valuation_type", "property_count", "_avg",
                          whole_money("_avg").alias("avg_value"),
                          whole_money("_min").alias("min_value"),
                          whole_money("_max").alias("max_value"))
    first = F.col("avg_value") if sort_as_text else F.col("_avg")
    return shown.orderBy(first.desc(), F.col("valuation_type").asc_nulls_last()).drop("_avg")


def rehab_statistics(t: ListingTables) -> DataFrame:
    """Rows with a positive estimate, their average and exact total."""
    est = F.col("estimate_amount")
    return t.rehab.filter(est > 0).agg(
        F.count(F.lit(1)).alias("properties_with_rehab"),
        whole_money(F.avg(est)).alias("avg_rehab_cost"),
        whole_money(F.sum(est)).alias("total_rehab_cost"))


def data_completeness(t: ListingTables) -> DataFrame:
    """Five completeness metrics as counts and percents of all properties."""
    address = F.col("address")
    complete = (address.isNotNull() & (address != "") & F.col("city").isNotNull()
                & F.col("state").isNotNull())
    props = t.properties.agg(F.count(F.lit(1)).alias("total"),
                             F.count(F.when(complete, F.lit(1))).alias("complete"))
    parts = [
        props.select(F.lit(1).alias("pos"), F.lit("Total Properties").alias("metric"),
                     F.col("total").alias("count")),
        t.valuations.agg(F.count_distinct("property_id").alias("count")).select(
            F.lit(2).alias("pos"), F.lit("Properties with Valuations").alias("metric"), "count"),
        t.hoa.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(3).alias("pos"), F.lit("Properties with HOA Data").alias("metric"), "count"),
        t.rehab.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(4).alias("pos"), F.lit("Properties with Rehab Data").alias("metric"), "count"),
        props.select(F.lit(5).alias("pos"),
                     F.lit("Properties with Complete Address").alias("metric"),
                     F.col("complete").alias("count")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    total = F.max(F.when(F.col("pos") == 1, F.col("count"))).over(Window.partitionBy())
    shown = F.when(F.col("pos") == 1, F.lit("100%")).otherwise(
        percent_text(exact_share(F.col("count"), total), 1))
    return rows.select("pos", "metric", "count", shown.alias("completeness")) \
        .orderBy("pos").drop("pos")


def summary_line(t: ListingTables, collation: str | None = None) -> DataFrame:
    """One sentence with the property, state and valuation counts (states
    compared exactly, or under ``collation``)."""
    props = t.properties.agg(F.count(F.lit(1)).alias("n"),
                             F.count_distinct(_grouping("state", collation)).alias("s"))
    vals = t.valuations.agg(F.count(F.lit(1)).alias("v"))
    figures = props.select(F.col("n"), F.col("s"), F.lit(None).cast("long").alias("v")) \
        .unionByName(vals.select(F.lit(None).cast("long").alias("n"),
                                 F.lit(None).cast("long").alias("s"), "v")) \
        .agg(F.max("n").alias("n"), F.max("s").alias("s"), F.max("v").alias("v"))
    return figures.select(F.concat(
        F.lit("Database contains "), F.col("n").cast("string"), F.lit(" properties across "),
        F.col("s").cast("string"), F.lit(" states with "), F.col("v").cast("string"),
        F.lit(" total valuations")).alias("summary_info"))


def avg_list_price_by_state(t: ListingTables, collation: str | None = None) -> DataFrame:
    """Average list price per state over property x list-price pairs.

    List-price rows are first reduced to (key, rows, value sum, value count),
    then joined to every property row of the key; pairs multiply exactly as
    a row-level join would.
    """
    per_key = t.valuations.filter(F.col("valuation_type") == "List Price") \
        .groupBy("property_id").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("estimated_value").alias("_sum"),
            F.count("estimated_value").alias("_valued"))
    pairs = t.properties.select("property_id", "state").join(per_key, "property_id")
    groups = pairs.groupBy(_grouping("state", collation).alias("_key")).agg(
        F.min(F.col("state").cast("string")).alias("state"),
        F.sum("_rows").alias("properties"),
        F.try_divide(F.sum("_sum"), F.sum("_valued")).cast("decimal(16,6)").alias("avg_price"))
    return groups.select("state", "properties", "avg_price") \
        .orderBy(F.col("properties").desc(), F.col("state").asc_nulls_last())


def top_rehab_costs(t: ListingTables, n: int = 10) -> DataFrame:
    """The property x rehab pairs with the largest estimates."""
    pairs = t.properties.select("property_id", "address", "city") \
        .join(t.rehab.select("property_id", "estimate_amount"), "property_id")
    return pairs.orderBy(F.col("estimate_amount").desc_nulls_last(),
                         F.col("address").asc_nulls_last(),
                         F.col("city").asc_nulls_last()) \
        .limit(n).select("address", "city", "estimate_amount")


# --- storage profile --------------------------------------------------------

def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes stored under the given paths, from the file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        total += hpath.getFileSystem(conf).getContentSummary(hpath).getLength()
    return total


def table_overview(spark: SparkSession, t: ListingTables,
                   locations: dict[str, str] | None = None) -> DataFrame:
    """Per base table: name, exact row count and stored size in megabytes.

    Sizes come from one file-system summary per table location (its folder),
    or from the table's input files when no location is given.
    """
    parts = []
    for name, df in t.named():
        paths = [locations[name]] if locations and name in locations else df.inputFiles()
        size_mb = round(stored_bytes(spark, paths) / 1048576, 2)
        parts.append(df.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(name).alias("table_name"), "table_rows",
            F.lit(size_mb).cast("double").alias("size_mb")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs over a folder of tables -------------------------------------------

def record_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return record_counts(read_tables(spark, folder))


def load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_audit(read_tables(spark, folder))


def integrity_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_checks(read_tables(spark, folder))


def property_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return property_sample(read_tables(spark, folder))


def valuation_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return valuation_sample(read_tables(spark, folder))


def listing_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    return listing_cards(read_tables(spark, folder))


def properties_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return properties_by_state(read_tables(spark, folder))


def top_value_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_value_properties(read_tables(spark, folder))


def best_rental_yields_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_rental_yields(read_tables(spark, folder))


def high_rehab_burden_job(spark: SparkSession, folder: str) -> DataFrame:
    return high_rehab_burden(read_tables(spark, folder))


def property_type_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    return property_type_shares(read_tables(spark, folder))


def properties_by_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    return properties_by_decade(read_tables(spark, folder))


def valuation_type_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return valuation_type_stats(read_tables(spark, folder))


def rehab_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return rehab_statistics(read_tables(spark, folder))


def data_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return data_completeness(read_tables(spark, folder))


def summary_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary_line(read_tables(spark, folder))


def avg_list_price_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_list_price_by_state(read_tables(spark, folder))


def top_rehab_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rehab_costs(read_tables(spark, folder))


def table_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return table_overview(spark, t, {name: dataset_path(folder, name) for name, _ in t.named()})


# --- reference SQL (DuckDB dialect) over views named like the stored tables ---

def _sql_whole(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE format('{{:,}}', CAST(round({x}, 0) AS HUGEINT)) END)"


def _sql_tenths(count: str, total: str) -> str:
    """count * 100 / total in tenths, rounded half up, as an integer."""
    return f"((2 * {count} * 1000 + {total}) // (2 * {total}))"


_SUMMARY_CTE = f"WITH summary AS ({PROPERTY_SUMMARY_SQL})"

RECORD_COUNTS_SQL = """
SELECT 'Properties' AS table_name, count(*) AS record_count FROM property_records
UNION ALL SELECT 'HOA Details', count(*) FROM hoa_records
UNION ALL SELECT 'Rehab Estimates', count(*) FROM rehab_records
UNION ALL SELECT 'Valuations', count(*) FROM valuation_records
"""

LOAD_AUDIT_SQL = """
WITH c AS (
  SELECT 'properties' AS table_name, count(*) AS record_count FROM property_records
  UNION ALL SELECT 'hoa_details', count(*) FROM hoa_records
  UNION ALL SELECT 'rehab_estimates', count(*) FROM rehab_records
  UNION ALL SELECT 'valuations', count(*) FROM valuation_records)
SELECT table_name, record_count FROM c
UNION ALL SELECT 'total', CAST(sum(record_count) AS BIGINT) FROM c
"""

INTEGRITY_CHECKS_SQL = """
SELECT 'HOA records without properties' AS check_type, count(*) AS violation_count
FROM hoa_records c WHERE NOT EXISTS (SELECT 1 FROM property_records p WHERE p.property_id = c.property_id)
UNION ALL
SELECT 'Rehab records without properties', count(*)
FROM rehab_records c WHERE NOT EXISTS (SELECT 1 FROM property_records p WHERE p.property_id = c.property_id)
UNION ALL
SELECT 'Valuation records without properties', count(*)
FROM valuation_records c WHERE NOT EXISTS (SELECT 1 FROM property_records p WHERE p.property_id = c.property_id)
UNION ALL
SELECT 'Properties with missing address', count(*) FROM property_records
WHERE address IS NULL OR address = ''
"""

PROPERTY_SAMPLE_SQL = """
SELECT id, property_id, left(address, 40) AS address, city, state, property_type, year_built,
  bedrooms, bathrooms, sqft_total
FROM property_records ORDER BY id LIMIT 5
"""

VALUATION_SAMPLE_SQL = f"""
SELECT id, property_id, valuation_type, {_sql_whole('estimated_value')} AS estimated_value,
  source, valuation_date
FROM valuation_records ORDER BY id LIMIT 10
"""

LISTING_CARDS_SQL = f"""{_SUMMARY_CTE},
cards AS (
  SELECT list_price AS price, property_id, left(address, 35) AS address,
    city || ', ' || state AS location, property_type, year_built,
    CAST(bedrooms AS VARCHAR) || 'bed/' || CAST(bathrooms AS VARCHAR) || 'bath' AS bed_bath,
    {_sql_whole('sqft_total')} AS sqft, {_sql_whole('list_price')} AS list_price,
    {_sql_whole('expected_rent')} AS monthly_rent, {_sql_whole('zestimate')} AS zestimate,
    {_sql_whole('hoa_dues')} AS hoa_dues, {_sql_whole('rehab_estimate')} AS rehab_cost
  FROM summary WHERE address IS NOT NULL)
SELECT property_id, address, location, property_type, year_built, bed_bath, sqft, list_price,
  monthly_rent, zestimate, hoa_dues, rehab_cost
FROM cards
ORDER BY price DESC NULLS LAST, property_id, address NULLS LAST, location NULLS LAST,
  property_type NULLS LAST, year_built NULLS LAST, bed_bath NULLS LAST, sqft NULLS LAST,
  list_price NULLS LAST, monthly_rent NULLS LAST, zestimate NULLS LAST, hoa_dues NULLS LAST,
  rehab_cost NULLS LAST
LIMIT 8
"""

PROPERTIES_BY_STATE_SQL = f"""{_SUMMARY_CTE}
SELECT state, count(*) AS property_count, {_sql_whole('avg(list_price)')} AS avg_list_price,
  {_sql_whole('avg(expected_rent)')} AS avg_rent
FROM summary WHERE state IS NOT NULL AND state <> ''
GROUP BY state HAVING count(*) >= 5
ORDER BY property_count DESC, state LIMIT 10
"""

TOP_VALUE_PROPERTIES_SQL = f"""{_SUMMARY_CTE}
SELECT property_id, left(address, 30) AS address, city || ', ' || state AS location,
  {_sql_whole('list_price')} AS list_price, {_sql_whole('zestimate')} AS zestimate,
  {_sql_whole('expected_rent')} AS monthly_rent
FROM summary WHERE list_price IS NOT NULL
ORDER BY summary.list_price DESC, property_id, address NULLS LAST, location NULLS LAST,
  list_price NULLS LAST, zestimate NULLS LAST, monthly_rent NULLS LAST
LIMIT 5
"""

BEST_RENTAL_YIELDS_SQL = f"""{_SUMMARY_CTE},
y AS (
  SELECT property_id, left(address, 30) AS address, city || ', ' || state AS location,
    {_sql_whole('list_price')} AS list_price, {_sql_whole('expected_rent')} AS monthly_rent,
    CAST((2 * CAST(expected_rent * 100 AS HUGEINT) * 120000 + CAST(list_price * 100 AS HUGEINT))
         // (2 * CAST(list_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 100 AS y100
  FROM summary WHERE list_price > 50000 AND expected_rent > 500)
SELECT property_id, address, location, list_price, monthly_rent,
  CAST(y100 AS DECIMAL(38,2)) AS annual_yield_pct
FROM y ORDER BY annual_yield_pct DESC, property_id, address NULLS LAST, location NULLS LAST,
  list_price NULLS LAST, monthly_rent NULLS LAST
LIMIT 5
"""

HIGH_REHAB_BURDEN_SQL = f"""{_SUMMARY_CTE},
b AS (
  SELECT property_id, left(address, 25) AS address, city || ', ' || state AS location,
    {_sql_whole('list_price')} AS list_price, {_sql_whole('rehab_estimate')} AS rehab_cost,
    CAST((2 * CAST(rehab_estimate * 100 AS HUGEINT) * 1000 + CAST(list_price * 100 AS HUGEINT))
         // (2 * CAST(list_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10 AS p10
  FROM summary WHERE rehab_estimate > 0 AND list_price > 0)
SELECT property_id, address, location, list_price, rehab_cost,
  CAST(p10 AS DECIMAL(38,1)) AS rehab_pct
FROM b ORDER BY rehab_pct DESC, property_id, address NULLS LAST, location NULLS LAST,
  list_price NULLS LAST, rehab_cost NULLS LAST
LIMIT 5
"""

PROPERTY_TYPE_SHARES_SQL = """
WITH total AS (SELECT count(*) AS n FROM property_records)
SELECT property_type, count(*) AS count,
  CAST((2 * count(*) * 10000 + max(total.n)) // (2 * max(total.n)) AS DOUBLE) / 100 AS percentage
FROM property_records, total
WHERE property_type IS NOT NULL AND property_type <> ''
GROUP BY property_type ORDER BY count DESC, property_type
"""

PROPERTIES_BY_DECADE_SQL = """
SELECT CASE WHEN year_built IS NULL THEN 'Unknown' WHEN year_built >= 2020 THEN '2020s'
  WHEN year_built >= 2010 THEN '2010s' WHEN year_built >= 2000 THEN '2000s'
  WHEN year_built >= 1990 THEN '1990s' WHEN year_built >= 1980 THEN '1980s'
  WHEN year_built >= 1970 THEN '1970s' ELSE 'Pre-1970s' END AS decade,
  count(*) AS property_count
FROM property_records GROUP BY decade ORDER BY property_count DESC, decade
"""

VALUATION_TYPE_STATS_SQL = f"""
SELECT valuation_type, count(*) AS property_count, {_sql_whole('avg(estimated_value)')} AS avg_value,
  {_sql_whole('min(estimated_value)')} AS min_value, {_sql_whole('max(estimated_value)')} AS max_value
FROM valuation_records WHERE estimated_value > 0 GROUP BY valuation_type
ORDER BY avg(estimated_value) DESC, valuation_type NULLS LAST
"""

REHAB_STATISTICS_SQL = f"""
SELECT count(*) AS properties_with_rehab, {_sql_whole('avg(estimate_amount)')} AS avg_rehab_cost,
  {_sql_whole('sum(estimate_amount)')} AS total_rehab_cost
FROM rehab_records WHERE estimate_amount > 0
"""

DATA_COMPLETENESS_SQL = f"""
WITH p AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE address IS NOT NULL AND address <> '' AND city IS NOT NULL
                     AND state IS NOT NULL) AS complete FROM property_records),
m AS (
  SELECT 2 AS pos, 'Properties with Valuations' AS metric,
    (SELECT count(DISTINCT property_id) FROM valuation_records) AS count
  UNION ALL SELECT 3, 'Properties with HOA Data', (SELECT count(*) FROM hoa_records)
  UNION ALL SELECT 4, 'Properties with Rehab Data', (SELECT count(*) FROM rehab_records)
  UNION ALL SELECT 5, 'Properties with Complete Address', (SELECT complete FROM p))
SELECT 'Total Properties' AS metric, n AS count, '100%' AS completeness FROM p
UNION ALL
SELECT metric, count,
  CASE WHEN p.n = 0 THEN NULL ELSE
    CAST({_sql_tenths('count', 'p.n')} // 10 AS VARCHAR) || '.'
    || CAST({_sql_tenths('count', 'p.n')} % 10 AS VARCHAR) || '%' END
FROM m, p
"""

SUMMARY_LINE_SQL = """
SELECT 'Database contains ' || (SELECT count(*) FROM property_records) || ' properties across '
  || (SELECT count(DISTINCT state) FROM property_records) || ' states with '
  || (SELECT count(*) FROM valuation_records) || ' total valuations' AS summary_info
"""

AVG_LIST_PRICE_BY_STATE_SQL = """
SELECT p.state, count(*) AS properties, CAST(avg(v.estimated_value) AS DECIMAL(16,6)) AS avg_price
FROM property_records p JOIN valuation_records v
  ON v.property_id = p.property_id AND v.valuation_type = 'List Price'
GROUP BY p.state ORDER BY properties DESC, p.state NULLS LAST
"""

TOP_REHAB_COSTS_SQL = """
SELECT p.address, p.city, r.estimate_amount
FROM property_records p JOIN rehab_records r ON r.property_id = p.property_id
ORDER BY r.estimate_amount DESC NULLS LAST, p.address NULLS LAST, p.city NULLS LAST
LIMIT 10
"""
