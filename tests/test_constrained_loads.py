"""Loads that set refused rows apart, versions of relisted properties, the valuation
history and comparable properties.

All listings are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estatekit.plans import comparables, constrained, history, versions
from estatekit.plans.load import run_load
from estatekit.plans.normalize import RUN_AS_OF, RUN_LOADED_AT, normalize_valuations
from estatekit.plans.cleaning import clean_feed
from estatekit.schemas import FEED_SCHEMA, HOA_DETAILS, PROPERTIES, VALUATIONS
from estatekit.sources import publish
from estatekit.sources.tables import ListingTables
from oracle import assert_same_rows, duck_connection

CASES = [
    (constrained.constrained_listing_load_job, constrained.CONSTRAINED_LOAD_SQL),
    (versions.property_versions_job, versions.PROPERTY_VERSIONS_SQL),
    (history.valuation_history_load_job, history.VALUATION_HISTORY_LOAD_SQL),
    (comparables.comparable_properties_job, comparables.COMPARABLE_PROPERTIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def feed_of(spark, lines: list[dict]):
    """Feed lines with the given columns; source_line counts from 1 where not given."""
    start = dt.datetime(2025, 1, 1)
    rows = []
    for place, line in enumerate(lines, 1):
        number = line.get("source_line", place)
        given = {"source_line": number, "captured_at": start + dt.timedelta(hours=number)} | line
        rows.append(tuple(given.get(c) for c in FEED_SCHEMA.names))
    return spark.createDataFrame(rows, FEED_SCHEMA)


LINES = [
    {"property_title": "sound", "list_price": "100", "hoa": "99999999.99"},
    {"property_title": "big", "sqft_total": "3000000000", "list_price": "5", "zestimate": "6", "hoa": "7"},
    {"property_title": "big", "sqft_total": "1200", "list_price": "99999999999.5"},  # no second chance for the title
    {"property_title": "x" * 256, "list_price": "1"},
    {"property_title": "sound", "sqft_total": "4e9", "hoa": "99999999.999", "rehab_calculation": "-3"},  # a relisting's size isn't stored
    {"property_title": "zip", "zip": "12345678901", "underwriting_rehab": "12345678901"},
    {"property_title": None, "list_price": "1"},
]


def test_refused_rows_are_set_apart_with_their_full_values(spark, scratch):
    load = lambda: constrained.run_constrained_load(spark, feed_of(spark, LINES), scratch, RUN_AS_OF, RUN_LOADED_AT)
    report = {r[0]: tuple(r)[1:] for r in load().collect()}
    #                               candidates, oversized, orphaned, loaded
    assert report == {"properties": (4, 3, 0, 1), "hoa_details": (3, 1, 1, 1),
                      "rehab_estimates": (1, 1, 0, 0), "valuations": (5, 2, 2, 1)}
    refused = publish.read_published(spark, scratch, constrained.REFUSED).collect()
    of = {(r.table_name, r.source_line, r.reason): (r.columns, json.loads(r.row)) for r in refused}
    assert of["properties", 2, "oversized"][0] == ["sqft_total"] and of["properties", 2, "oversized"][1]["sqft_total"] == 3e9
    assert of["valuations", 3, "oversized"][1]["estimated_value"] == 99999999999.5
    assert of["hoa_details", 2, "orphaned"] == ([], {"property_id": "big", "dues": 7.0, "frequency": "Monthly"})
    kept = publish.read_published(spark, scratch, PROPERTIES).collect()
    assert [(r.id, r.property_id) for r in kept] == [(1, "sound")]

    assert {r[0]: tuple(r)[1:] for r in load().collect()} == report  # replaced, not doubled
    assert publish.read_published(spark, scratch, HOA_DETAILS).count() == 1


def test_refused_titles_are_stored_apart_for_the_child_tables(spark, scratch):
    paths = constrained.write_constrained_load(spark, feed_of(spark, LINES), scratch, "v", RUN_AS_OF, RUN_LOADED_AT)
    folder = paths[PROPERTIES].split(f"/{PROPERTIES}/")[0]
    stored = spark.read.parquet(f"{folder}/refused_properties/*")
    assert sorted(r.missing for r in stored.collect()) == ["big", "x" * 256, "zip"]


def test_a_stopped_constrained_load_goes_on(spark, scratch, monkeypatch):
    run = lambda: constrained.run_constrained_load(spark, feed_of(spark, LINES), scratch, RUN_AS_OF, RUN_LOADED_AT, run_id="one")
    write, written = publish.write_table, []

    def stops(spark, root, version, name, *args, **kwargs):
        if name == HOA_DETAILS and name not in written:
            written.append(name)
            raise RuntimeError("stopped")
        written.append(name)
        return write(spark, root, version, name, *args, **kwargs)

    monkeypatch.setattr(publish, "write_table", stops)
    with pytest.raises(RuntimeError):
        run()
    assert publish.published_version(spark, scratch) is None
    assert sum(r.loaded for r in run().collect()) == 3 and written.count(PROPERTIES) == 1
    before = len(written)
    assert sum(r.loaded for r in run().collect()) == 3 and len(written) == before


def test_numbers_that_are_not_stored_do_not_stop_a_load(spark, scratch):
    feed = feed_of(spark, [LINES[0], {"property_title": "sound", "sqft_total": "4e9", "year_built": "1e12"}])
    assert {r.table_name: r.record_count for r in run_load(spark, feed, scratch).collect()}["properties"] == 1


def test_amounts_that_do_not_fit_are_an_error_not_a_null(spark):
    feed = feed_of(spark, [{"property_title": "a", "list_price": "10000000000"}])
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        normalize_valuations(clean_feed(feed)).collect()


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_versions_are_runs_of_equal_lines_whatever_the_chunks(spark, width):
    hot = [("A", 1), ("A", 1), ("B", 1), ("B", 1), ("B", 1), ("B", 1), ("B", None), ("A", 1), ("A", 1), (None, 1), (None, 1)]
    lines = [{"property_title": "hot", "city": c, "bed": b and str(b), "source_line": 2 * i + 1} for i, (c, b) in enumerate(hot)]
    lines += lines[3:6] + [{"property_title": "other", "city": "A", "source_line": 4}]  # three lines re-sent
    got = versions.property_versions(feed_of(spark, lines), width).orderBy("property_id", "version").collect()
    assert [(r.property_id, r.version, r.city, r.bedrooms, r.first_line, r.last_line, r.lines, r.is_current) for r in got] == [
        ("hot", 1, "A", 1, 1, 3, 2, False), ("hot", 2, "B", 1, 5, 11, 4, False), ("hot", 3, "B", None, 13, 13, 1, False),
        ("hot", 4, "A", 1, 15, 17, 2, False), ("hot", 5, None, 1, 19, 21, 2, True), ("other", 1, "A", None, 4, 4, 1, True)]
    assert got[1].valid_from == dt.datetime(2025, 1, 1, 5)


def test_a_repeated_load_replaces_its_own_date_only(spark, scratch):
    stored = spark.createDataFrame(
        [(4, "a", dt.date(2025, 1, 1)), (9, "a", dt.date(2025, 2, 1)), (7, "b", None), (7, "b", None)],
        "id long, property_id string, valuation_date date").select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in history.HISTORY if f.name not in ("id", "property_id", "valuation_date")])
    first = history.start_history(spark, scratch, stored)
    old_files = publish.committed_tables(spark, scratch)
    feed = feed_of(spark, [{"property_title": "c", "list_price": "10", "zestimate": "20"}, {"property_title": "c", "list_price": "10"}])
    load = lambda day: history.load_valuations(spark, feed, scratch, day, "2025-02-01 00:00:00")

    rows = lambda df: sorted((r.id, r.property_id, str(r.valuation_date), r.estimated_value) for r in df.collect())
    once = rows(load("2025-02-01"))
    new = [(8, "c", "2025-02-01", Decimal(10)), (9, "c", "2025-02-01", Decimal(10)), (10, "c", "2025-02-01", Decimal(20))]
    assert once == [(4, "a", "2025-01-01", None), (7, "b", "None", None), (7, "b", "None", None), *new]
    assert rows(load(dt.date(2025, 2, 1))) == once
    assert len(rows(load("2025-03-01"))) == 9
    # Folders of other dates are taken over as they are, and the first history can still be read.
    now = publish.committed_tables(spark, scratch)
    assert now[f"{VALUATIONS}/2025-01-01"] == old_files[f"{VALUATIONS}/2025-01-01"]
    assert len(rows(history.read_history(spark, scratch, first))) == 4


def test_comparables_in_one_dense_place(spark):
    """Most properties share a place, many of them a size, and few are priced."""
    rng = random.Random(2)
    homes = [(i, f"p{i}", "Reno", "NV", "House", rng.choice([900, 900, 1000, 1010, 1300, 5000, rng.randrange(1, 9000)]))
             for i in range(1, 301)]
    homes += [(301, "lone", "Elko", "NV", "House", 900), (302, "none", None, "NV", "House", 900), (303, "p1", "Reno", "NV", "House", 1)]
    prices = {f"p{i}": Decimal(i) for i in range(1, 301) if rng.random() < 0.3} | {"lone": Decimal(1)}
    t = ListingTables(
        spark.createDataFrame(homes, "id long, property_id string, city string, state string, property_type string, sqft_total int"),
        None, None, spark.createDataFrame([(p, "List Price", v) for p, v in prices.items()],
                                          "property_id string, valuation_type string, estimated_value decimal(12,2)"))
    for n in (1, 5):
        want = []
        for i, p, city, *_, size in homes[:300]:
            near = sorted((abs(size - s), j, q) for j, q, c, *_, s in homes[:300] if q in prices and j != i)
            want += [(p, rank, q, gap, prices[q]) for rank, (gap, _, q) in enumerate(near[:n], 1)]
        assert sorted(map(tuple, comparables.comparable_properties(t, n).collect())) == sorted(want)
