"""Entity groups against a brute-force union-find, connected components on
long chains, approximate statistics against exact ones, the price model on
held-out rows and the verification report."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from estatekit.operators import components
from estatekit.operators.components import connected_components
from estatekit.plans import approx, entities, model, verification
from estatekit.plans.cleaning import clean_feed
from estatekit.sources.tables import read_feed, read_tables


def _fold(text):
    return re.sub(r"\s+", " ", text.lower()).strip()


def _brute_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for title, street, zip_code in rows:
        parent.setdefault(title, title)
        keys = ["t:" + _fold(title)]
        if street is not None and zip_code is not None:
            keys.append("a:" + _fold(street) + "\0" + _fold(zip_code))
        for k in keys:
            if k in first:
                union(first[k], title)
            else:
                first[k] = title
    comp = {t: find(t) for t in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {t: (c, sizes[c]) for t, c in comp.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_entity_groups_match_union_find(spark, request, which):
    feed = read_feed(spark, request.getfixturevalue(which))
    rows = [(r.property_title, r.street_address, r.zip) for r in
            clean_feed(feed).select("property_title", "street_address", "zip").collect()]
    want = _brute_groups(rows)
    got = {r.property_title: (r.group_key, r.group_size)
           for r in entities.listing_entity_groups(feed).collect()}
    assert got == want


def test_components_follow_long_chains(spark):
    # A chain of 300 nodes where node i and i+1 share link i, plus a separate pair.
    chain = [(f"n{i:04d}", f"k{i}") for i in range(300)] + \
            [(f"n{i + 1:04d}", f"k{i}") for i in range(299)]
    extra = [("z1", "other"), ("z2", "other")]
    edges = spark.createDataFrame(chain + extra, "node string, link string")
    result = {r.node: r.component for r in connected_components(edges).collect()}
    assert {result[f"n{i:04d}"] for i in range(300)} == {"n0000"}
    assert result["z1"] == result["z2"] == "z1"


def test_links_of_a_single_node_take_no_part_in_the_rounds(spark, monkeypatch):
    rows, write = {}, components.written_once

    def counted(df, purpose):
        written = write(df, purpose)
        rows.setdefault(purpose, written.count())
        return written

    monkeypatch.setattr(components, "written_once", counted)
    edges = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "3"), ("c", "3")], "node string, link string")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {"a": "a", "b": "a", "c": "c"}
    assert rows == {"shared-links": 1, "linked-nodes": 2, "labels": 2}


def test_components_count_their_nodes_once(spark):
    edges = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "1"), ("b", "2"), ("c", "3"), ("c", "3")], "node string, link string")
    assert {(r.node, r.component, r["size"]) for r in connected_components(edges).collect()} == \
        {("a", "a", 2), ("b", "a", 2), ("c", "c", 1)}


def test_approx_distinct_within_five_percent(spark, medium):
    feed = read_feed(spark, medium)
    clean = clean_feed(feed)
    exact = clean.agg(*[F.count_distinct(c).alias(c) for c in
                        ("property_title", "state", "city")]).first()
    est = approx.approx_distinct_summary(feed).first()
    for got, want in ((est.titles, exact.property_title), (est.states, exact.state),
                      (est.cities, exact.city)):
        assert abs(got - want) <= 0.05 * want


def test_approx_quantiles_within_one_percent_of_rank(spark, medium):
    feed = read_feed(spark, medium)
    result = approx.approx_price_quantiles_by_state(feed).collect()
    prices = {}
    for r in clean_feed(feed).filter((F.col("list_price") > 0) & F.col("state").isNotNull()) \
            .select("source_line", "state", "list_price").distinct().collect():
        prices.setdefault(r.state, []).append(r.list_price)
    assert {r.state for r in result} == set(prices)
    for r in result:
        values = sorted(prices[r.state])
        n = len(values)
        assert r.listings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_price_model_beats_the_mean_on_held_out_rows(spark, medium):
    t = read_tables(spark, medium)
    priced = model.priced_properties(t).withColumn("_fold", F.abs(F.hash("property_id")) % 5)
    train, held = priced.filter("_fold != 0"), priced.filter("_fold = 0")
    fitted = model.fit_price_model(train)
    scored = model.estimate_prices(fitted, held).select(
        F.log("list_price").alias("y"), "log_estimate").collect()
    mean = train.agg(F.avg(F.log("list_price"))).first()[0]
    rmse_model = math.sqrt(sum((r.y - r.log_estimate) ** 2 for r in scored) / len(scored))
    rmse_mean = math.sqrt(sum((r.y - mean) ** 2 for r in scored) / len(scored))
    assert rmse_model < rmse_mean


def test_underpriced_listings_flags_by_ratio(spark, small):
    rows = model.underpriced_listings(read_tables(spark, small)).collect()
    assert rows and all(r.flagged == (r.price_ratio <= 0.7) for r in rows)


def test_verification_report_has_every_section(spark, small):
    rows = verification.verification_report(spark, read_tables(spark, small)).collect()
    sections = {r.section for r in rows}
    assert sections == {"overview", "counts", "integrity", "samples", "analytics",
                        "valuation", "rehab", "quality"}
    counts = [r for r in rows if r.report == "record_counts"]
    assert [r.position for r in counts] == [1, 2, 3, 4]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_duplicate_listing_prices_match_brute_force(spark, request, which):
    feed = read_feed(spark, request.getfixturevalue(which))
    rows = clean_feed(feed).select("property_title", "street_address", "zip", "source_line",
                                   "list_price").collect()
    groups = _brute_groups([(r.property_title, r.street_address, r.zip) for r in rows])
    latest = {}
    for r in rows:
        if r.list_price is not None and r.list_price > 0:
            if r.property_title not in latest or r.source_line > latest[r.property_title][0]:
                latest[r.property_title] = (r.source_line, r.list_price)
    per_group = {}
    for title, (key, size) in groups.items():
        if size >= 2 and title in latest:
            per_group.setdefault(key, []).append(latest[title][1])
    want = {k: (len(v), len(set(v)), min(v), max(v)) for k, v in per_group.items()
            if len(set(v)) >= 2}
    got = {r.group_key: (r.priced_titles, r.distinct_prices, r.low_price, r.high_price)
           for r in entities.duplicate_listing_prices(feed).collect()}
    assert got == want
