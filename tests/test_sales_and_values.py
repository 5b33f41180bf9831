"""Sale cycles, accuracy of estimates, repaired locations and the value index.

All listings and valuations are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest

from estatekit.operators.medians import grouped_median
from estatekit.plans import locations, sales, value_index
from estatekit.schemas import FEED_SCHEMA
from estatekit.sources.tables import ListingTables, read_tables
from oracle import assert_same_rows, duck_connection

CASES = [
    (sales.listing_sale_cycles_job, sales.LISTING_SALE_CYCLES_SQL),
    (sales.valuation_accuracy_job, sales.VALUATION_ACCURACY_SQL),
    (locations.complete_locations_job, locations.COMPLETE_LOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def listing(line: int, hour: int, title: str, status: str | None, price: str | None) -> tuple:
    given = {"source_line": line, "captured_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour),
             "property_title": title, "most_recent_status": status, "list_price": price}
    return tuple(given.get(c) for c in FEED_SCHEMA.names)


@pytest.mark.parametrize("chunk_seconds", [1800, 4 * 3600, 10 ** 9])
def test_cycles_do_not_depend_on_chunks(spark, chunk_seconds):
    lines = [listing(*x) for x in [
        (9, 0, "a", "Sold", None),                       # sold at first sight, without a price
        (2, 1, "a", "Active", "0"), (3, 2, "a", None, "120"), (4, 3, "a", "sold", "110"), (5, 4, "a", "Sold", "-1"),
        (6, 5, "a", "Sold", "90"),                       # the same sale, reported again
        (8, 6, "a", "Active", "200"), (7, 6, "a", "Sold", "150"),  # captured together: the smaller line comes first
        (1, 9, "b", "Active", None)]]
    got = sales.sale_cycles(spark.createDataFrame(lines + lines[2:5], FEED_SCHEMA), chunk_seconds)
    rows = sorted((r.property_title, r.cycle, r.started_at.hour, r.sold_at and r.sold_at.hour, r.lines, r.first_price, r.last_price)
                  for r in got.collect())
    assert rows == [("a", 1, 0, 0, 1, None, None), ("a", 2, 1, 4, 6, 120, 110), ("a", 3, 6, None, 1, 200, 200),
                    ("b", 1, 9, None, 1, None, None)]


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {"one": [3.5], "two": [1.0, 2.0], "ties": [7.0] * 5 + [1.0, 9.0], "apart": [0.0, 0.0, 1e9, 2e9],
              "many": [rng.expovariate(0.1) for _ in range(1001)], "close": [5 + rng.random() / 1e4 for _ in range(400)]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r.k: r.middle for r in grouped_median(df, ["k"], "v", "middle").collect()}
    assert got == {k: statistics.median(values) for k, values in groups.items()}


VALUATION = "property_id string, valuation_type string, valuation_date date, estimated_value decimal(12,2)"


def test_index_equals_a_fit_with_all_series_levels(spark, small):
    t = read_tables(spark, small)
    got = {(r.state, r.month): (r.observations, r.value_index) for r in value_index.home_value_index(t).collect()}
    con = duck_connection(small)
    rows = con.execute("""
        WITH v AS (SELECT property_id, valuation_type, valuation_date, max(estimated_value) AS value FROM valuation_records
          WHERE estimated_value > 0 AND valuation_date IS NOT NULL AND valuation_type <> 'Monthly Rent' GROUP BY ALL),
        p AS (SELECT property_id, arg_min(coalesce(state, ''), id) AS state FROM property_records GROUP BY 1)
        SELECT state, property_id || valuation_type, CAST(date_trunc('month', valuation_date) AS DATE), CAST(value AS DOUBLE)
        FROM v JOIN p USING (property_id) WHERE state <> ''
        QUALIFY count(DISTINCT date_trunc('month', valuation_date)) OVER (PARTITION BY property_id, valuation_type) > 1""").fetchall()
    want = {}
    for state in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == state]
        months, series = sorted({r[2] for r in own}), sorted({r[1] for r in own})
        fit = np.zeros((len(own), len(months) + len(series)))
        for i, (_, name, month, _) in enumerate(own):
            fit[i, months.index(month)] = fit[i, len(months) + series.index(name)] = 1
        levels = np.linalg.lstsq(fit, np.log([r[3] for r in own]), rcond=None)[0]
        reached, grew = {months[0]}, True
        while grew:
            near = {r[1] for r in own if r[2] in reached}
            wider = {r[2] for r in own if r[1] in near}
            reached, grew = reached | wider, not wider <= reached
        for i, month in enumerate(months):
            index = 100 * math.exp(levels[i] - levels[0]) if month in reached else None
            want[state, month] = (sum(r[2] == month for r in own), index)
    assert got.keys() == want.keys() and len(want) > 50
    for key, (observations, index) in want.items():
        assert got[key][0] == observations
        assert got[key][1] is None if index is None else math.isclose(got[key][1], index, rel_tol=1e-9), key


def test_index_follows_each_property_and_not_the_mix(spark):
    months = [dt.date(2024, m, 5) for m in (1, 2, 3, 5, 6)]
    readings = [("cheap", 0, 100), ("cheap", 1, 110), ("dear", 1, 5500), ("dear", 2, 6000), ("apart", 3, 10), ("apart", 4, 20), ("once", 2, 1)]
    t = ListingTables(
        spark.createDataFrame([(2, "cheap", "TX"), (1, "dear", "TX"), (5, "dear", "NV"), (3, "apart", "TX"), (4, "once", "TX")],
                              "id long, property_id string, state string"), None, None,
        spark.createDataFrame([(p, "Zestimate", months[m], Decimal(v)) for p, m, v in readings], VALUATION))
    got = {r.month.month: (r.observations, r.value_index and round(r.value_index, 6)) for r in value_index.home_value_index(t).collect()}
    assert got == {1: (1, 100), 2: (2, 110), 3: (1, 120), 5: (1, None), 6: (1, None)}


def test_ties_and_odd_postal_codes_in_locations(spark):
    rows = [("1", "75001", "Ada", "tx"), ("2", "75001-9", None, "TX"), ("3", "75002", None, None), ("4", "7500", None, "??"),
            ("5", None, None, None), ("6", "99999", None, None), ("7", "75001", "Bo", None)]
    df = spark.createDataFrame(rows, "property_id string, zip_code string, city string, state string")
    got = {r[0]: tuple(r)[2:] for r in locations.complete_locations(df).collect()}
    assert got == {"1": ("Ada", "TX", False, True), "2": ("Ada", "TX", True, False), "3": (None, "TX", False, True),
                   "4": (None, "??", False, False), "5": (None, None, False, False), "6": (None, None, False, False),
                   "7": ("Bo", "TX", False, True)}
