"""Reports and the summary view against reference SQL on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatekit.plans import reports as R
from estatekit.plans import summary as S
from estatekit.sources.tables import read_tables
from oracle import assert_same_rows, duck_connection

CASES = [
    ("property_summary", S.property_summary, S.PROPERTY_SUMMARY_SQL),
    ("record_counts", R.record_counts, R.RECORD_COUNTS_SQL),
    ("load_audit", R.load_audit, R.LOAD_AUDIT_SQL),
    ("integrity_checks", R.integrity_checks, R.INTEGRITY_CHECKS_SQL),
    ("property_sample", R.property_sample, R.PROPERTY_SAMPLE_SQL),
    ("valuation_sample", R.valuation_sample, R.VALUATION_SAMPLE_SQL),
    ("listing_cards", R.listing_cards, R.LISTING_CARDS_SQL),
    ("properties_by_state", R.properties_by_state, R.PROPERTIES_BY_STATE_SQL),
    ("top_value_properties", R.top_value_properties, R.TOP_VALUE_PROPERTIES_SQL),
    ("best_rental_yields", R.best_rental_yields, R.BEST_RENTAL_YIELDS_SQL),
    ("high_rehab_burden", R.high_rehab_burden, R.HIGH_REHAB_BURDEN_SQL),
    ("property_type_shares", R.property_type_shares, R.PROPERTY_TYPE_SHARES_SQL),
    ("properties_by_decade", R.properties_by_decade, R.PROPERTIES_BY_DECADE_SQL),
    ("valuation_type_stats", R.valuation_type_stats, R.VALUATION_TYPE_STATS_SQL),
    ("rehab_statistics", R.rehab_statistics, R.REHAB_STATISTICS_SQL),
    ("data_completeness", R.data_completeness, R.DATA_COMPLETENESS_SQL),
    ("summary_line", R.summary_line, R.SUMMARY_LINE_SQL),
    ("avg_list_price_by_state", R.avg_list_price_by_state, R.AVG_LIST_PRICE_BY_STATE_SQL),
    ("top_rehab_costs", R.top_rehab_costs, R.TOP_REHAB_COSTS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    result = build(read_tables(spark, folder))
    assert_same_rows(result, duck_connection(folder), sql)


def test_record_counts_are_ordered(spark, small):
    rows = R.record_counts(read_tables(spark, small)).collect()
    counts = [r.record_count for r in rows]
    assert counts == sorted(counts, reverse=True) and len(rows) == 4


def test_table_overview_lists_four_tables(spark, small):
    rows = R.table_overview(spark, read_tables(spark, small)).collect()
    assert [r.table_name for r in rows] == [
        "property_records", "hoa_records", "rehab_records", "valuation_records"]
    assert all(r.size_mb >= 0 for r in rows)


def test_text_sort_switch_ranks_short_money_text_first(spark):
    from estatekit.sources.tables import ListingTables
    # Made-up valuation rows for the test.
    vals = spark.createDataFrame(
        [(1, "a", "Zestimate", 900.0), (2, "b", "List Price", 1000000.0),
         (3, "c", "Redfin Estimate", 25000.0)],
        "id long, property_id string, valuation_type string, estimated_value double",
    ).withColumn("estimated_value", F.col("estimated_value").cast("decimal(12,2)"))
    empty = spark.createDataFrame([], "id long, property_id string")
    t = ListingTables(properties=empty, hoa=empty, rehab=empty, valuations=vals)
    numeric = [r.avg_value for r in R.valuation_type_stats(t).collect()]
    text = [r.avg_value for r in R.valuation_type_stats(t, sort_as_text=True).collect()]
    assert numeric == ["1,000,000", "25,000", "900"]
    assert text == ["900", "25,000", "1,000,000"]


def test_collation_groups_case_and_accent_variants(spark):
    from estatekit.sources.tables import ListingTables
    # Made-up properties for the test: one state spelled three ways.
    props = spark.createDataFrame(
        [(1, "a", "TX", "Condo"), (2, "b", "tx", "condo"), (3, "c", "Tx", "Condo"),
         (4, "d", "CA", "Land")],
        "id long, property_id string, state string, property_type string")
    vals = spark.createDataFrame([], "id long, property_id string, valuation_type string")
    t = ListingTables(properties=props, hoa=vals, rehab=vals, valuations=vals)
    exact = R.summary_line(t).first().summary_info
    folded = R.summary_line(t, collation="UNICODE_CI_AI").first().summary_info
    assert "across 4 states" in exact and "across 2 states" in folded
    shares = {r.property_type: r["count"] for r in
              R.property_type_shares(t, collation="UNICODE_CI_AI").collect()}
    assert shares == {"Condo": 3, "Land": 1}
