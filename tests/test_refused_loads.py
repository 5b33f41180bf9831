"""Loads that would lose values or break a constraint leave the previous load published."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatekit.plans.load import run_load
from estatekit.plans.normalize import RUN_AS_OF, RUN_LOADED_AT
from estatekit.plans.quality import LoadRejected, publish_checked
from estatekit.sources import publish
from estatekit.sources.tables import ListingTables, read_feed, read_tables


def listing(feed, **values):
    """One line of the feed with a short title and the given values."""
    row = feed.filter("source_line IS NOT NULL").limit(1)
    given = {"property_title": "1 Elm St, Reno, NV 89501", "zip": "89501", "hoa": None, "list_price": "250000"} | values
    return row.select(*[F.lit(given[c]).cast("string").alias(c) if c in given else c for c in feed.columns])


@pytest.mark.parametrize("column,fits,too_large", [
    ("list_price", "9999999999.99", "12345678901"),
    ("hoa", "99999999.99", "3e9"),
    ("sqft_total", "2147483647", "2147483648"),
    ("rehab_calculation", "9999999999.99", "9999999999.999"),
])
def test_numbers_too_large_for_their_column_refuse_the_load(spark, small, scratch, column, fits, too_large):
    feed = read_feed(spark, small)
    run_load(spark, listing(feed, **{column: fits}), scratch, RUN_AS_OF, RUN_LOADED_AT)
    before = publish.published_version(spark, scratch)
    with pytest.raises(LoadRejected, match=f"{column}=1$"):
        run_load(spark, listing(feed, **{column: too_large}), scratch, RUN_AS_OF, RUN_LOADED_AT)
    assert publish.published_version(spark, scratch) == before


def test_a_strict_load_publishes_only_what_passes_the_gate(spark, small, scratch):
    feed = read_feed(spark, small)
    run_load(spark, listing(feed), scratch, RUN_AS_OF, RUN_LOADED_AT, strict=True)
    before = publish.published_version(spark, scratch)
    with pytest.raises(LoadRejected, match="domain="):
        run_load(spark, listing(feed, property_title="x" * 400), scratch, RUN_AS_OF, RUN_LOADED_AT, strict=True)
    assert before and publish.published_version(spark, scratch) == before


def test_stored_tables_are_published_only_without_violations(spark, small, scratch):
    t = read_tables(spark, small)
    sound = ListingTables(*[df.limit(0) for _, df in t.named()])
    assert all(r.passed for r in publish_checked(sound, scratch).collect())
    before = publish.published_version(spark, scratch)
    orphaned = ListingTables(t.properties.limit(0), t.hoa, t.rehab, t.valuations)
    assert not all(r.passed for r in publish_checked(orphaned, scratch).collect())
    assert before and publish.published_version(spark, scratch) == before
