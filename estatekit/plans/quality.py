"""Key, reference and size checks over the four tables, and the load gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.folding import fold_key
from estatekit.functions.numbers import integer_digits
from estatekit.operators.integrity import duplicate_values, orphans, row_violations, union_all
from estatekit.schemas import DIGIT_LIMITS, RECORD_FILES, TEXT_LIMITS
from estatekit.session import new_work_dir
from estatekit.sources import publish
from estatekit.sources.tables import ListingTables, read_tables


class LoadRejected(RuntimeError):
    """The tables break a key, reference or size rule and are not published."""


def null_key_violations(t: ListingTables) -> DataFrame:
    """Rows with a null id or property_id, in any of the four tables."""
    return union_all([row_violations(df, name, {c: F.col(c).isNull() for c in ("id", "property_id")})
                      for name, df in t.named()])


def duplicate_keys(t: ListingTables) -> DataFrame:
    """Repeated ids in every table and repeated property_id in properties."""
    parts = [duplicate_values(df, name, "id") for name, df in t.named()]
    parts.append(duplicate_values(t.properties, RECORD_FILES["properties"], "property_id"))
    return union_all(parts)


def folded_key_collisions(t: ListingTables) -> DataFrame:
    """Property keys distinct as bytes that collide once case, accents and
    trailing spaces are ignored.

    Keys are first reduced to (key, rows), so folding runs once per distinct
    key; the fold groups then aggregate map-side.
    """
    per_key = t.properties.filter(F.col("property_id").isNotNull()) \
        .groupBy("property_id").agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_key.select(fold_key("property_id").alias("folded_key"), "_rows")
    groups = folded.groupBy("folded_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("row_count"))
    return groups.filter(F.col("variants") >= 2)


def domain_violations(t: ListingTables) -> DataFrame:
    """Values longer or wider than their declared column sizes."""
    rules: dict[str, dict[str, Column]] = {}
    for table, column, limit in TEXT_LIMITS:
        rules.setdefault(table, {})[column] = F.length(column) > limit
    for table, column, digits in DIGIT_LIMITS:
        rules.setdefault(table, {})[column] = integer_digits(column) > digits
    return union_all([
        row_violations(df, name, {c: wrong for c, wrong in rules[name].items() if c in df.columns})
        for name, df in t.named()])


def orphan_children(t: ListingTables) -> DataFrame:
    """Child rows whose non-null property_id has no parent property."""
    children = [(RECORD_FILES["hoa"], t.hoa), (RECORD_FILES["rehab"], t.rehab),
                (RECORD_FILES["valuations"], t.valuations)]
    return union_all([
        orphans(df.select("id", "property_id"), t.properties, "property_id")
        .select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id"),
                "property_id")
        for name, df in children])


def load_gate(t: ListingTables) -> DataFrame:
    """Four checks with their violation counts; passed when the count is 0."""
    def count_of(name: str, df: DataFrame, measure) -> DataFrame:
        return df.agg(F.coalesce(measure, F.lit(0)).cast("long").alias("violation_count")) \
            .select(F.lit(name).alias("check_name"), "violation_count")

    checks = union_all([
        count_of("null_keys", null_key_violations(t), F.count(F.lit(1))),
        count_of("duplicate_keys", duplicate_keys(t), F.sum("occurrences")),
        count_of("orphans", orphan_children(t), F.count(F.lit(1))),
        count_of("domain", domain_violations(t), F.count(F.lit(1))),
    ])
    return checks.withColumn("passed", F.col("violation_count") == 0)


def enforce_gate(t: ListingTables) -> DataFrame:
    """Run the gate; raise ``LoadRejected`` when any check fails.

    Returns the gate rows (already computed) when every check passes.
    """
    gate = load_gate(t)
    rows = gate.collect()
    failed = [f"{r.check_name}={r.violation_count}" for r in rows if not r.passed]
    if failed:
        raise LoadRejected("load refused: " + ", ".join(failed))
    return t.properties.sparkSession.createDataFrame(rows, gate.schema)


def publish_checked(t: ListingTables, root: str) -> DataFrame:
    """Write the four tables under ``root`` and publish them only if every check passes.

    Returns the gate's rows for the written tables; after a failed check the
    previous load stays published.
    """
    spark = t.properties.sparkSession
    version = publish.new_version()
    paths = publish.write_version(spark, root, version, dict(t.named()))
    gate = load_gate(ListingTables(*[spark.read.parquet(paths[name]) for name, _ in t.named()]))
    rows = gate.collect()
    if all(r.passed for r in rows):
        publish.commit_version(spark, root, version, paths)
    return spark.createDataFrame(rows, gate.schema)


def null_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_key_violations(read_tables(spark, folder))


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(read_tables(spark, folder))


def folded_key_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return folded_key_collisions(read_tables(spark, folder))


def domain_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return domain_violations(read_tables(spark, folder))


def orphan_children_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_children(read_tables(spark, folder))


def strict_load_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_checked(read_tables(spark, folder), new_work_dir(spark, "checked-load"))


# Reference SQL (DuckDB dialect) over views named like the stored tables.
def _null_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'id' AS column_name, id FROM {table} WHERE id IS NULL "
            f"UNION ALL SELECT '{table}', 'property_id', id FROM {table} WHERE property_id IS NULL")


def _dup_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST({column} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) >= 2")


_TABLES = ("property_records", "hoa_records", "rehab_records", "valuation_records")

NULL_KEY_VIOLATIONS_SQL = " UNION ALL ".join(_null_sql(t) for t in _TABLES)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    [_dup_sql(t, "id") for t in _TABLES] + [_dup_sql("property_records", "property_id")])

DOMAIN_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, id FROM {t} WHERE length({c}) > {n}"
     for t, c, n in TEXT_LIMITS]
    + [f"SELECT '{t}', '{c}', id FROM {t} "
       f"WHERE length(CAST(CAST(floor(abs({c})) AS HUGEINT) AS VARCHAR)) > {d}"
       for t, c, d in DIGIT_LIMITS])

ORPHAN_CHILDREN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, property_id FROM {t} c WHERE property_id IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM property_records p WHERE p.property_id = c.property_id)"
    for t in _TABLES[1:])

STRICT_LOAD_GATE_SQL = f"""
WITH g AS (
  SELECT 'null_keys' AS check_name, (SELECT count(*) FROM ({NULL_KEY_VIOLATIONS_SQL})) AS violation_count
  UNION ALL SELECT 'duplicate_keys',
    (SELECT CAST(coalesce(sum(occurrences), 0) AS BIGINT) FROM ({DUPLICATE_KEYS_SQL}))
  UNION ALL SELECT 'orphans', (SELECT count(*) FROM ({ORPHAN_CHILDREN_SQL}))
  UNION ALL SELECT 'domain', (SELECT count(*) FROM ({DOMAIN_VIOLATIONS_SQL})))
SELECT check_name, violation_count, violation_count = 0 AS passed FROM g
"""
