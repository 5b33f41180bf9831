"""The whole verification run as one result: every section of the checks
and reports, one row per reported line.

Each report stays a DataFrame; its rows become JSON text under a section
and report name with their position in the report. The union runs as one
job. The property summary is written once, and the reports that use it read
the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.plans import reports as R
from estatekit.plans.summary import property_summary
from estatekit.session import written_once
from estatekit.sources.tables import ListingTables, dataset_path, read_tables


def _lines(section: str, report: str, df: DataFrame) -> DataFrame:
    order = Window.orderBy(F.col("_seq"))
    numbered = df.select(F.to_json(F.struct(*df.columns)).alias("line"),
                         F.monotonically_increasing_id().alias("_seq"))
    return numbered.select(F.lit(section).alias("section"), F.lit(report).alias("report"),
                           F.row_number().over(order).alias("position"), "line")


def verification_report(spark: SparkSession, t: ListingTables,
                        locations: dict[str, str] | None = None) -> DataFrame:
    """(section, report, position, line) for every line of the verification run.

    ``locations`` (table name to folder) lets the overview size each table
    with one file-system summary.
    """
    view = written_once(property_summary(t), "property-summary")
    parts = [
        ("overview", "table_overview", R.table_overview(spark, t, locations)),
        ("counts", "record_counts", R.record_counts(t)),
        ("integrity", "integrity_checks", R.integrity_checks(t)),
        ("samples", "property_sample", R.property_sample(t)),
        ("samples", "valuation_sample", R.valuation_sample(t)),
        ("analytics", "listing_cards", R.listing_cards(t, summary=view)),
        ("analytics", "properties_by_state", R.properties_by_state(t, summary=view)),
        ("analytics", "property_type_shares", R.property_type_shares(t)),
        ("analytics", "properties_by_decade", R.properties_by_decade(t)),
        ("valuation", "valuation_type_stats", R.valuation_type_stats(t)),
        ("valuation", "top_value_properties", R.top_value_properties(t, summary=view)),
        ("valuation", "best_rental_yields", R.best_rental_yields(t, summary=view)),
        ("rehab", "rehab_statistics", R.rehab_statistics(t)),
        ("rehab", "high_rehab_burden", R.high_rehab_burden(t, summary=view)),
        ("quality", "data_completeness", R.data_completeness(t)),
        ("quality", "summary_line", R.summary_line(t)),
    ]
    out = None
    for section, report, df in parts:
        lines = _lines(section, report, df)
        out = lines if out is None else out.unionByName(lines)
    return out


def verification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return verification_report(
        spark, t, {name: dataset_path(folder, name) for name, _ in t.named()})
