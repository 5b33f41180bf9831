"""Hand-derived edge cases of cleaning, normalization and display."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatekit.functions.display import location, whole_money
from estatekit.plans import normalize as N
from estatekit.plans import reports as R
from estatekit.plans.cleaning import clean_feed
from estatekit.schemas import FEED_SCHEMA, FEED_TEXT_COLUMNS
from estatekit.sources.tables import ListingTables

AT = N.RUN_LOADED_AT


def feed_of(spark, rows, drop=()):
    """Made-up feed lines for the test: each row is a dict of text fields."""
    out = []
    for line, values in enumerate(rows):
        full = {c: None for c in FEED_TEXT_COLUMNS}
        full.update(values)
        out.append((line, "listings_20240101.csv", dt.datetime(2024, 1, 1),
                    *[full[c] for c in FEED_TEXT_COLUMNS]))
    df = spark.createDataFrame(out, FEED_SCHEMA)
    return df.drop(*drop) if drop else df


def test_titles_missing_or_nan_are_dropped_and_kept_byte_for_byte(spark):
    feed = feed_of(spark, [{"property_title": t} for t in
                           ["", "nan", "N/A", "None", None, "A", "A ", "Oak St", "oak st"]])
    titles = sorted(r.property_title for r in clean_feed(feed).collect())
    assert titles == ["A", "A ", "Oak St", "oak st"]


@pytest.mark.parametrize("text,value", [
    (" 12 ", 12.0), ("1e3", 1000.0), ("1,200", None), ("$5", None), ("abc", None),
    ("1d", None), ("0x1p3", None), ("inf", None), ("1e999", None), (".5", 0.5),
    ("-3.", -3.0), ("+2", 2.0), (" 7\t", 7.0), ("NaN", None), ("Infinity", None),
])
def test_lenient_numbers(spark, text, value):
    feed = feed_of(spark, [{"property_title": "t", "list_price": text}])
    assert clean_feed(feed).first().list_price == value


@pytest.mark.parametrize("text,value", [
    (" None ", None), (" none ", "none"), (" N/A ", "N/A"), ("\tCity\n", "City"),
    ("N/A", None), ("   ", None), (" Town　", "Town"),
])
def test_trimmed_text_and_sentinels(spark, text, value):
    feed = feed_of(spark, [{"property_title": "t", "city": text}])
    assert clean_feed(feed).first().city == value


def test_range_guards_truncate_after_testing(spark):
    feed = feed_of(spark, [
        {"property_title": "a", "year_built": "1800", "bath": "0"},
        {"property_title": "b", "year_built": "1801", "bath": "0.5"},
        {"property_title": "c", "year_built": "1800.5", "bath": "2.5", "zip": "09915"},
    ])
    rows = {r.property_id: r for r in N.normalize_properties(clean_feed(feed), AT).collect()}
    assert (rows["a"].year_built, rows["a"].bathrooms) == (None, None)
    assert (rows["b"].year_built, rows["b"].bathrooms) == (1801, 0)
    assert (rows["c"].year_built, rows["c"].bathrooms) == (1800, 2)
    assert rows["c"].zip_code == "09915"


def test_first_line_wins_and_children_come_from_every_line(spark):
    feed = feed_of(spark, [
        {"property_title": "A", "city": None, "hoa": "100"},
        {"property_title": "A", "city": "Town", "hoa": "120"},
    ])
    clean = clean_feed(feed)
    props = N.normalize_properties(clean, AT).collect()
    assert len(props) == 1 and props[0].city is None
    assert N.normalize_hoa_details(clean, AT).count() == 2


def test_hoa_rows(spark):
    feed = feed_of(spark, [
        {"property_title": "zero", "hoa": "0"}, {"property_title": "neg", "hoa": "-5"},
        {"property_title": "none"}, {"property_title": "plain", "hoa": "120"},
        {"property_title": "tiny", "hoa": "0.004", "hoa_flag": "Yes"},
        {"property_title": "tie", "hoa": "10.125"},
    ])
    rows = {r.property_id: r for r in N.normalize_hoa_details(clean_feed(feed), AT).collect()}
    assert set(rows) == {"plain", "tiny", "tie"}
    assert (str(rows["plain"].dues), rows["plain"].frequency) == ("120.00", "Monthly")
    assert (str(rows["tiny"].dues), rows["tiny"].frequency) == ("0.00", "Yes")
    assert str(rows["tie"].dues) == "10.13"


def test_rehab_rows_and_scope_text(spark):
    feed = feed_of(spark, [
        {"property_title": "a", "rehab_calculation": "1234.5"},
        {"property_title": "b", "underwriting_rehab": "-5", "rehab_calculation": "10"},
        {"property_title": "c", "underwriting_rehab": "2.675"},
        {"property_title": "d", "underwriting_rehab": "-1", "rehab_calculation": "0"},
    ])
    rows = {r.property_id: r for r in
            N.normalize_rehab_estimates(clean_feed(feed), AT).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert (rows["a"].estimate_amount, str(rows["a"].calculation_amount), rows["a"].scope) == (
        None, "1234.50", "Underwriting: $nan, Calculation: $1,234.50")
    assert (rows["b"].estimate_amount, str(rows["b"].calculation_amount), rows["b"].scope) == (
        None, "10.00", "Underwriting: $-5.00, Calculation: $10.00")
    assert str(rows["c"].estimate_amount) == "2.68"
    assert rows["c"].scope == "Underwriting: $2.67, Calculation: $nan"


def test_absent_rehab_column_counts_as_zero(spark):
    feed = feed_of(spark, [{"property_title": "a", "underwriting_rehab": "10"}],
                   drop=("rehab_calculation",))
    rows = N.normalize_all(feed, N.RUN_AS_OF, AT)["rehab_estimates"].collect()
    assert [(str(r.estimate_amount), r.calculation_amount, r.scope) for r in rows] == [
        ("10.00", None, "Underwriting: $10.00, Calculation: $0.00")]
    both = feed_of(spark, [{"property_title": "a"}],
                   drop=("rehab_calculation", "underwriting_rehab"))
    assert N.normalize_all(both, N.RUN_AS_OF, AT)["rehab_estimates"].count() == 0


def test_valuations_keep_positive_values_in_column_then_line_order(spark):
    feed = feed_of(spark, [
        {"property_title": "a", "list_price": "100", "redfin_value": "90", "arv": "-1"},
        {"property_title": "b", "list_price": "0", "redfin_value": "80", "zestimate": "70"},
    ])
    rows = N.normalize_valuations(clean_feed(feed), N.RUN_AS_OF, AT).orderBy("id").collect()
    assert [(r.id, r.property_id, r.valuation_type) for r in rows] == [
        (1, "a", "Redfin Estimate"), (2, "b", "Redfin Estimate"), (3, "a", "List Price"),
        (4, "b", "Zestimate")]


def test_display_formats(spark):
    row = spark.createDataFrame([(1234.50, None, "LA", -1000.0)],
                                "v double, city string, state string, n double") \
        .select(whole_money(F.col("v").cast("decimal(12,2)")).alias("m"),
                location("city", "state").alias("loc"), whole_money("n").alias("neg")).first()
    assert (row.m, row.loc, row.neg) == ("1,235", None, "-1,000")


def test_yield_example_and_empty_statistics(spark):
    props = spark.createDataFrame(
        [(1, "p", "1 Main St", "Town", "TX", "75001", "Condo", 2000, 3, 2, 1200,
          dt.datetime(2025, 1, 1))],
        "id long, property_id string, address string, city string, state string, "
        "zip_code string, property_type string, year_built int, bedrooms int, "
        "bathrooms int, sqft_total int, created_at timestamp")
    vals = spark.createDataFrame(
        [(1, "p", "List Price", 100000.0), (2, "p", "Monthly Rent", 1000.0)],
        "id long, property_id string, valuation_type string, estimated_value double",
    ).withColumn("estimated_value", F.col("estimated_value").cast("decimal(12,2)"))
    hoa = spark.createDataFrame([], "id long, property_id string, dues decimal(10,2), "
                                    "frequency string")
    rehab = spark.createDataFrame([], "id long, property_id string, "
                                      "estimate_amount decimal(12,2), scope string")
    t = ListingTables(properties=props, hoa=hoa, rehab=rehab, valuations=vals)
    best = R.best_rental_yields(t).collect()
    assert [str(r.annual_yield_pct) for r in best] == ["12.00"]
    stats = R.rehab_statistics(t).collect()
    assert [(r.properties_with_rehab, r.avg_rehab_cost, r.total_rehab_cost)
            for r in stats] == [(0, None, None)]


def test_no_input_rows_give_empty_tables(spark):
    feed = spark.createDataFrame([], FEED_SCHEMA)
    tables = N.normalize_all(feed, N.RUN_AS_OF, AT)
    assert all(df.count() == 0 for df in tables.values())


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    from estatekit.plans import feed as FD
    from estatekit.sources.tables import read_feed
    from estatekit.streaming.daily_counts import running_counts

    def run():
        feed = read_feed(spark, small)
        clean = clean_feed(feed)
        return (
            sorted((tuple(r) for r in FD.late_rows(feed).collect()), key=repr),
            sorted((tuple(r) for r in running_counts(clean).collect()), key=repr),
            {r.created_at for r in N.normalize_hoa_details(clean, AT).collect()},
        )

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert before[2] == {dt.datetime(2025, 6, 29, 0, 0)}
