"""Renovation estimates after the load: later changes, texts that no longer
agree with the stored amounts, and the profit left after renovating.

Changes are reduced to one row per estimate by aggregations that combine
inside each task, so an estimate that is restated very often adds one row per
task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.session import new_work_dir
from estatekit.sources.publish import write_once
from estatekit.sources.tables import ListingTables, read_tables

RESTATED = ("estimate_amount", "calculation_amount", "scope")

# A scope text prints both figures, each as a number with cents or 'nan'.
_FIGURE = r"(nan|-?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)\.[0-9]{2})"
SCOPE_TEXT = r"\AUnderwriting: \$%s, Calculation: \$%s\z" % (_FIGURE, _FIGURE)


def apply_rehab_updates(rehab: DataFrame, updates: DataFrame) -> DataFrame:
    """Every estimate with its latest restated figures and text.

    Each value takes the last non-null one among the row's changes, in order of
    (changed_at, change_id), however late a change arrived; without one it stays
    as stored. Re-sent changes count once.
    """
    latest = updates.filter(F.col("rehab_id").isNotNull()).groupBy("rehab_id").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("changed_at", "change_id", c)))[c].alias(f"_{c}")
          for c in RESTATED],
        F.countDistinct("change_id").alias("_changes"),
        F.max("changed_at").alias("last_changed"))
    return rehab.join(latest, F.col("id") == F.col("rehab_id"), "left").select(
        "id", "property_id", *[F.coalesce(f"_{c}", c).alias(c) for c in RESTATED],
        F.coalesce("_changes", F.lit(0)).cast("long").alias("changes"), "last_changed")


def scope_audit(rehab: DataFrame) -> DataFrame:
    """Estimates whose scope text prints another amount than the stored one.

    Missing and negative figures count as 0, since a load prints them but stores
    only positive ones; a difference of one cent is rounding.
    """
    def printed(figure: int) -> Column:
        text = F.regexp_extract("scope", SCOPE_TEXT, figure)
        return F.regexp_replace(text, ",", "").try_cast("decimal(38,2)")

    def differs(shown: str, stored: str) -> Column:
        shown, stored = [F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in (shown, stored)]
        return F.abs(shown - stored) > F.lit("0.01").cast("decimal(3,2)")

    return rehab.filter(F.col("scope").isNotNull()).select(
        "id", "property_id", "estimate_amount", printed(1).alias("printed_estimate"),
        "calculation_amount", printed(2).alias("printed_calculation"), "scope",
    ).filter(differs("printed_estimate", "estimate_amount")
             | differs("printed_calculation", "calculation_amount"))


def resale_margin(t: ListingTables) -> DataFrame:
    """Per property and distinct estimate: after-repair value less price and renovation.

    Values at or below 0 do not count; a property lacking one of the three is left out.
    """
    value, kind = F.col("estimated_value"), F.col("valuation_type")
    priced = t.valuations.filter((value > 0) & kind.isin("List Price", "After Repair Value")) \
        .groupBy("property_id").agg(
            F.max(F.when(kind == "List Price", value)).alias("list_price"),
            F.max(F.when(kind == "After Repair Value", value)).alias("arv")) \
        .filter(F.col("list_price").isNotNull() & F.col("arv").isNotNull())
    estimates = t.rehab.filter(F.col("estimate_amount") > 0) \
        .select("property_id", F.col("estimate_amount").alias("rehab_estimate")).distinct()
    cost = F.col("list_price") + F.col("rehab_estimate")
    margin = F.col("arv") - cost
    return priced.join(t.properties.select("property_id"), "property_id", "left_semi") \
        .join(estimates, "property_id").select(
            "property_id", "rehab_estimate", "list_price", "arv",
            margin.cast("decimal(14,2)").alias("margin"),
            (margin.cast("double") / cost.cast("double") * 100.0).alias("margin_pct"))


def _current_rehab(spark: SparkSession, folder: str) -> DataFrame:
    updates = spark.read.parquet(f"{folder}/rehab_updates.parquet")
    return apply_rehab_updates(read_tables(spark, folder).rehab, updates)


def apply_rehab_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the updated estimates to the shared folder and read them back."""
    current = _current_rehab(spark, folder)
    return spark.read.schema(current.schema).parquet(write_once(current, new_work_dir(spark, "rehab-updates")))


def rehab_scope_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return scope_audit(_current_rehab(spark, folder))


def renovation_resale_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    return resale_margin(read_tables(spark, folder))


# Reference SQL (DuckDB dialect) over views named like the stored tables.
APPLY_REHAB_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM rehab_updates)
SELECT r.id, r.property_id,
  coalesce((SELECT arg_max(estimate_amount, (changed_at, change_id)) FROM u
            WHERE rehab_id = r.id AND estimate_amount IS NOT NULL), r.estimate_amount) AS estimate_amount,
  coalesce((SELECT arg_max(calculation_amount, (changed_at, change_id)) FROM u
            WHERE rehab_id = r.id AND calculation_amount IS NOT NULL), r.calculation_amount) AS calculation_amount,
  coalesce((SELECT arg_max(scope, (changed_at, change_id)) FROM u
            WHERE rehab_id = r.id AND scope IS NOT NULL), r.scope) AS scope,
  (SELECT count(*) FROM u WHERE rehab_id = r.id) AS changes,
  (SELECT max(changed_at) FROM u WHERE rehab_id = r.id) AS last_changed
FROM rehab_records r
"""

REHAB_SCOPE_AUDIT_SQL = f"""
WITH p AS (
  SELECT *, TRY_CAST(replace(regexp_extract(scope, '{SCOPE_TEXT}', 1), ',', '') AS DECIMAL(38,2)) AS pe,
    TRY_CAST(replace(regexp_extract(scope, '{SCOPE_TEXT}', 2), ',', '') AS DECIMAL(38,2)) AS pc
  FROM ({APPLY_REHAB_UPDATES_SQL}) WHERE scope IS NOT NULL)
SELECT id, property_id, estimate_amount, pe AS printed_estimate,
  calculation_amount, pc AS printed_calculation, scope
FROM p
WHERE abs(greatest(coalesce(pe, 0), 0) - greatest(coalesce(estimate_amount, 0), 0)) > 0.01
   OR abs(greatest(coalesce(pc, 0), 0) - greatest(coalesce(calculation_amount, 0), 0)) > 0.01
"""

RENOVATION_RESALE_MARGIN_SQL = """
WITH v AS (
  SELECT property_id, max(estimated_value) FILTER (valuation_type = 'List Price') AS list_price,
    max(estimated_value) FILTER (valuation_type = 'After Repair Value') AS arv
  FROM valuation_records GROUP BY property_id)
SELECT DISTINCT p.property_id, r.estimate_amount AS rehab_estimate, v.list_price, v.arv,
  v.arv - v.list_price - r.estimate_amount AS margin,
  CAST(v.arv - v.list_price - r.estimate_amount AS DOUBLE)
    / CAST(v.list_price + r.estimate_amount AS DOUBLE) * 100.0 AS margin_pct
FROM property_records p JOIN v ON v.property_id = p.property_id
JOIN rehab_records r ON r.property_id = p.property_id
WHERE v.list_price > 0 AND v.arv > 0 AND r.estimate_amount > 0
"""
