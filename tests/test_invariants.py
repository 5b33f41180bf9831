"""Invariants of a load: dense unique ids, unique keys, no orphans, the same
tables after a repartition, and pivot of unpivot equal to the per-title
maximum of each column's positive values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatekit.plans import quality
from estatekit.plans.cleaning import clean_feed
from estatekit.plans.normalize import RUN_AS_OF, RUN_LOADED_AT, normalize_all
from estatekit.plans.valuations import valuation_pivot
from estatekit.schemas import VALUATION_LABELS
from estatekit.sources.tables import ListingTables, read_dataset

VALUE_NAMES = {"Redfin Estimate": "redfin_value", "List Price": "list_price",
               "Zestimate": "zestimate", "After Repair Value": "arv",
               "Monthly Rent": "monthly_rent"}


@pytest.fixture(scope="module", params=["small", "odd"])
def loaded(request, spark):
    folder = request.getfixturevalue(request.param)
    feed = read_dataset(spark, folder, "feed")
    return feed, normalize_all(feed, RUN_AS_OF, RUN_LOADED_AT)


def test_ids_are_dense_and_keys_unique(loaded):
    _, tables = loaded
    for name, df in tables.items():
        n = df.count()
        stats = df.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
        assert n == 0 or tuple(stats) == (1, n, n), name
    props = tables["properties"]
    assert props.select("property_id").distinct().count() == props.count()


def test_a_load_passes_the_gate(loaded):
    _, tables = loaded
    t = ListingTables(properties=tables["properties"], hoa=tables["hoa_details"],
                      rehab=tables["rehab_estimates"], valuations=tables["valuations"])
    gate = {r.check_name: r.violation_count for r in quality.load_gate(t).collect()}
    assert gate["null_keys"] == 0 and gate["duplicate_keys"] == 0 and gate["orphans"] == 0


def test_tables_do_not_depend_on_partitioning(loaded):
    feed, tables = loaded
    again = normalize_all(feed.repartition(11), RUN_AS_OF, RUN_LOADED_AT)
    for name, df in tables.items():
        other = again[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name


def test_pivot_of_unpivot_is_the_per_title_maximum(loaded):
    feed, tables = loaded
    vals = tables["valuations"]
    t = ListingTables(properties=tables["properties"], hoa=tables["hoa_details"],
                      rehab=tables["rehab_estimates"], valuations=vals)
    pivot = valuation_pivot(t)
    clean = clean_feed(feed)
    expected = clean.groupBy(F.col("property_title").alias("property_id")).agg(*[
        F.max(F.when(F.col(col) > 0, F.col(col))).cast("decimal(12,2)")
        .alias(VALUE_NAMES[vtype]) for col, vtype, _ in VALUATION_LABELS])
    has_any = " OR ".join(f"{c} IS NOT NULL" for c in VALUE_NAMES.values())
    expected = expected.filter(has_any)
    cols = ["property_id", *VALUE_NAMES.values()]
    got = pivot.select(*cols)
    want = expected.select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
