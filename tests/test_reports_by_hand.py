"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from estatekit.plans import quality, reports
from estatekit.plans.summary import property_summary
from estatekit.schemas import table_schema
from estatekit.sources.tables import ListingTables


def table(spark, name, rows):
    """A full table from rows that name only some of its columns."""
    schema = table_schema(name)
    for field in schema.fields:
        field.nullable = True
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def money(text):
    return Decimal(text)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up homes: "a" has two dues rows and two estimates, so four summary rows; "b" is there twice.
    home = {"address": "1 Elm St", "city": "Austin", "state": "TX", "property_type": "Condo"}
    properties = [
        home | {"id": 1, "property_id": "a"},
        home | {"id": 2, "property_id": "b"},
        home | {"id": 2, "property_id": "b"},
        home | {"id": 3, "property_id": "c", "state": "CA", "property_type": "Land", "address": ""},
        home | {"id": 4, "property_id": "d", "state": "CA", "property_type": None, "city": None},
    ]
    prices = {"a": "100000", "b": "400000", "c": "100000"}
    return ListingTables(
        properties=table(spark, "properties", properties),
        hoa=table(spark, "hoa_details", [
            {"id": 1, "property_id": "a", "dues": money("50"), "frequency": "Monthly"},
            {"id": 2, "property_id": "a", "dues": money("50"), "frequency": None},
            {"id": 3, "property_id": "a", "dues": money("50"), "frequency": None}]),
        rehab=table(spark, "rehab_estimates", [
            {"id": 1, "property_id": "a", "estimate_amount": money("25000"), "scope": "roof"},
            {"id": 2, "property_id": "a", "estimate_amount": money("12500"), "scope": "roof"},
            {"id": 3, "property_id": "b", "estimate_amount": money("80000"), "scope": "all"}]),
        valuations=table(spark, "valuations", [
            {"id": k, "property_id": p, "valuation_type": "List Price", "estimated_value": money(v)}
            for k, (p, v) in enumerate(prices.items())]))


def test_states_count_summary_rows_and_weigh_averages(tables):
    got = [tuple(r) for r in reports.properties_by_state(tables, min_count=2).collect()]
    # TX: four rows at 100,000 and one at 400,000.
    assert got == [("TX", 5, "160,000", None), ("CA", 2, "100,000", None)]


def test_type_shares_are_of_all_properties(tables):
    got = [tuple(r) for r in reports.property_type_shares(tables).collect()]
    assert got == [("Condo", 3, 60.0), ("Land", 1, 20.0)]


def test_completeness_counts_and_percents(tables):
    got = [tuple(r) for r in reports.data_completeness(tables).collect()]
    assert got == [
        ("Total Properties", 5, "100%"), ("Properties with Valuations", 3, "60.0%"),
        ("Properties with HOA Data", 3, "60.0%"), ("Properties with Rehab Data", 3, "60.0%"),
        ("Properties with Complete Address", 3, "60.0%")]


def test_rehab_burden_repeats_rows_as_the_summary_does(tables):
    got = [(r.property_id, r.rehab_cost, str(r.rehab_pct)) for r in reports.high_rehab_burden(tables, n=4).collect()]
    assert got == [("a", "25,000", "25.0"), ("a", "25,000", "25.0"), ("b", "80,000", "20.0"), ("a", "12,500", "12.5")]


@pytest.mark.parametrize("n", range(1, 9))
def test_first_rows_equal_those_of_the_whole_summary(tables, n):
    whole = property_summary(tables)
    for report in (reports.listing_cards, reports.top_value_properties, reports.high_rehab_burden):
        assert report(tables, n=n).collect() == report(tables, n=n, summary=whole).collect()


def test_values_beyond_their_column_sizes_are_listed(spark, tables):
    # Made-up values, each at its column's limit or one beyond it.
    t = ListingTables(
        properties=table(spark, "properties", [
            {"id": 1, "property_id": "p" * 255, "zip_code": "1" * 10, "state": "é" * 255},
            {"id": 2, "property_id": "p" * 256, "zip_code": "1" * 11, "pool": "x" * 51},
            {"id": None, "property_id": None, "property_type": "t" * 101}]),
        hoa=table(spark, "hoa_details", [{"id": 3, "property_id": "a", "dues": money("99999999.99"), "frequency": "f" * 51}]),
        rehab=tables.rehab, valuations=tables.valuations)
    got = {tuple(r) for r in quality.domain_violations(t).collect()}
    assert got == {("property_records", "property_id", 2), ("property_records", "zip_code", 2),
                   ("property_records", "pool", 2), ("property_records", "property_type", None),
                   ("hoa_records", "frequency", 3)}
    nulls = {tuple(r) for r in quality.null_key_violations(t).collect()}
    assert nulls == {("property_records", "id", None), ("property_records", "property_id", None)}
