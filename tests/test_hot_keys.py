"""Results stay whole and exact when one title holds a third of all lines."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from estatekit.operators.ids import with_dense_ids
from estatekit.plans import feed as FD
from estatekit.plans.cleaning import clean_feed
from estatekit.plans.normalize import RUN_LOADED_AT, normalize_properties
from estatekit.schemas import FEED_SCHEMA, FEED_TEXT_COLUMNS

HOT = "1 Hot Plaza, Bigtown, TX 75000"


def _feed_rows(n=3000, seed=7):
    """Made-up feed lines: every third line is the hot title, some lines are
    re-sent, prices repeat so that some consecutive lines do not change."""
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for line in range(n):
        title = HOT if line % 3 == 0 else f"{rng.randrange(400)} Elm St, Town, TX 7{line % 7}000"
        price = str(rng.choice([100000, 100000, 125000, 150000.5, 0, -1]))
        values = {c: None for c in FEED_TEXT_COLUMNS}
        values.update(property_title=title, list_price=price, city=" Town ", state="TX",
                      year_built=str(1950 + line % 60), bed=str(line % 5))
        row = (line, f"listings_{20240101 + line % 20}.csv", start + dt.timedelta(minutes=line),
               *[values[c] for c in FEED_TEXT_COLUMNS])
        rows.append(row)
        if line % 97 == 0:
            rows.append(row)
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def hot_feed(spark):
    return spark.createDataFrame(_feed_rows(), FEED_SCHEMA).repartition(8)


def _brute_changes(rows):
    by_line = {r[0]: r for r in rows}
    title_idx = 3
    price_idx = 3 + FEED_TEXT_COLUMNS.index("list_price")
    last = {}
    out = set()
    for line in sorted(by_line):
        r = by_line[line]
        try:
            price = float(r[price_idx])
        except (TypeError, ValueError):
            continue
        if not price > 0:
            continue
        title = r[title_idx]
        if title in last and last[title] != price:
            out.add((title, line, last[title], price))
        last[title] = price
    return out


@pytest.mark.parametrize("width", [5, 64, 1 << 16])
def test_price_changes_exact_under_a_hot_title(spark, hot_feed, width):
    got = {(r.property_title, r.source_line, r.old_price, r.new_price)
           for r in FD.list_price_changes(hot_feed, width=width).collect()}
    assert got == _brute_changes(_feed_rows())
    assert any(t == HOT for t, *_ in got)


def test_first_line_of_the_hot_title(spark, hot_feed):
    props = normalize_properties(clean_feed(hot_feed), RUN_LOADED_AT)
    hot = props.filter(F.col("property_id") == HOT).collect()
    assert len(hot) == 1 and hot[0].year_built == 1950
    ids = [r.id for r in props.orderBy("id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_repeated_titles_count_the_hot_title(spark, hot_feed):
    rows = {r.property_title: r for r in FD.repeated_titles(hot_feed).collect()}
    assert rows[HOT].lines == 1000 and rows[HOT].first_line == 0
    assert rows[HOT].last_line == 2997


def test_dense_ids_across_many_buckets(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("source_line"),
                                     (F.col("id") % 3).alias("k"))
    numbered = with_dense_ids(df, ["source_line"], [F.floor(F.col("source_line") / 37)])
    pairs = [(r.source_line, r.id) for r in numbered.orderBy("source_line").collect()]
    assert pairs == [(i, i + 1) for i in range(5000)]
