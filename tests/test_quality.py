"""Constraint checks, the load gate and table maintenance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatekit.functions.folding import fold_key_text
from estatekit.plans import maintenance as M
from estatekit.plans import quality as Q
from estatekit.sources import publish
from estatekit.sources.tables import ListingTables, read_feed, read_tables
from oracle import assert_same_rows, duck_connection

CASES = [
    ("null_key_violations", Q.null_key_violations, Q.NULL_KEY_VIOLATIONS_SQL),
    ("duplicate_keys", Q.duplicate_keys, Q.DUPLICATE_KEYS_SQL),
    ("domain_violations", Q.domain_violations, Q.DOMAIN_VIOLATIONS_SQL),
    ("orphan_children", Q.orphan_children, Q.ORPHAN_CHILDREN_SQL),
    ("strict_load_gate", Q.load_gate, Q.STRICT_LOAD_GATE_SQL),
    ("extended_schema_conform", lambda t: M.conform_extended(t.properties, M.RUN_LOADED_AT),
     M.CONFORM_EXTENDED_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_check_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(read_tables(spark, folder)), duck_connection(folder), sql)


def test_folded_collisions_match_brute_force(spark, odd):
    t = read_tables(spark, odd)
    keys = [r.property_id for r in t.properties.select("property_id").collect()]
    groups: dict[str, dict[str, int]] = {}
    for k in keys:
        if k is not None:
            groups.setdefault(fold_key_text(k), {}).setdefault(k, 0)
            groups[fold_key_text(k)][k] += 1
    want = {f: (len(v), sum(v.values())) for f, v in groups.items() if len(v) >= 2}
    got = {r.folded_key: (r.variants, r.row_count)
           for r in Q.folded_key_collisions(t).collect()}
    assert got == want


def test_fold_examples():
    assert fold_key_text("Oak St") == fold_key_text("oak st") == fold_key_text("Oak St ")
    assert fold_key_text("Café Road") == "cafe road"
    assert fold_key_text("STRASSE") == fold_key_text("straße")


def test_gate_refuses_damaged_tables(spark, small):
    t = read_tables(spark, small)
    damaged = ListingTables(
        properties=t.properties.filter(F.col("id") % 25 != 0),
        hoa=t.hoa, rehab=t.rehab, valuations=t.valuations)
    with pytest.raises(Q.LoadRejected):
        Q.enforce_gate(damaged)


def test_cascade_delete_counts_and_consistency(spark, odd, scratch):
    t = read_tables(spark, odd)
    counts = M.cascade_delete_published(spark, t, M.state_is("TX"), scratch)
    assert_same_rows(counts, duck_connection(odd), M.CASCADE_DELETE_TX_SQL)
    after = {name: publish.read_published(spark, scratch, name) for name, _ in t.named()}
    props = after["property_records"]
    assert props.filter(F.col("state") == "TX").count() == 0
    deleted = t.properties.filter(F.col("state") == "TX").select("property_id").distinct()
    for name in ("hoa_records", "rehab_records", "valuation_records"):
        assert after[name].join(deleted, "property_id").count() == 0


def test_upsert_matches_reference_and_is_idempotent(spark, small, scratch):
    t = read_tables(spark, small)
    feed = read_feed(spark, small)
    merged = M.upsert_published(spark, t.properties, feed, scratch)
    assert_same_rows(merged, duck_connection(small), M.FEED_UPSERT_PROPERTIES_SQL)
    again = M.upsert_properties(merged, M.latest_changes(feed))
    cols = list(M.UPSERT_COLUMNS)
    assert again.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    assert again.count() == merged.count()


def test_upsert_moves_updated_at_only_on_real_change(spark):
    import datetime as dt
    from estatekit.schemas import FEED_SCHEMA, FEED_TEXT_COLUMNS
    stamp = dt.datetime(2024, 1, 1)
    # Made-up property rows and feed lines for the test.
    target = spark.createDataFrame(
        [(1, "same", "1 A St", 2000, "Town", "TX", "75001", "Condo", 2, 1, 900, None, None,
          stamp, stamp),
         (2, "moved", "2 B St", 1990, "Town", "TX", "75001", "Condo", 3, 2, 1200, None, None,
          stamp, None)],
        "id long, property_id string, address string, year_built int, city string, "
        "state string, zip_code string, property_type string, bedrooms int, bathrooms int, "
        "sqft_total int, sqft_basement int, parking string, created_at timestamp, "
        "updated_at timestamp")

    def line(n, title, address, year, bed, bath, sqft, at):
        values = {c: None for c in FEED_TEXT_COLUMNS}
        values.update(property_title=title, address=address, year_built=year, city="Town",
                      state="TX", zip="75001", property_type="Condo", bed=bed, bath=bath,
                      sqft_total=sqft)
        return (n, "listings_20240601.csv", at, *[values[c] for c in FEED_TEXT_COLUMNS])

    june = dt.datetime(2024, 6, 1)
    feed = spark.createDataFrame([
        line(1, "same", "1 A St", "2000", "2", "1", "900", june),
        line(2, "moved", "2 B St", "1990", "3", "2", "1200", june),
        line(3, "moved", "9 New Rd", "1990", "3", "2", "1200", june + dt.timedelta(hours=1)),
        line(4, "fresh", "5 C St", "2010", "1", "1", "500", june + dt.timedelta(hours=2)),
    ], FEED_SCHEMA)
    merged = {r.property_id: r for r in
              M.upsert_properties(target, M.latest_changes(feed)).collect()}
    assert merged["same"].updated_at == stamp
    assert merged["moved"].address == "9 New Rd"
    assert merged["moved"].updated_at == june + dt.timedelta(hours=1)
    assert merged["fresh"].id == 3 and merged["fresh"].created_at == june + dt.timedelta(hours=2)
