"""Feed analytics and valuation analytics against reference SQL."""

from __future__ import annotations

import pytest

from estatekit.plans import feed as FD
from estatekit.plans import market as M
from estatekit.plans import valuations as V
from estatekit.sources.tables import read_feed, read_tables
from oracle import assert_same_rows, duck_connection

FEED_CASES = [
    ("feed_column_profile", FD.feed_column_profile, FD.FEED_COLUMN_PROFILE_SQL),
    ("rejected_feed_rows", FD.rejected_rows, FD.REJECTED_FEED_ROWS_SQL),
    ("repeated_title_report", FD.repeated_titles, FD.REPEATED_TITLE_REPORT_SQL),
    ("resent_line_dedup", FD.resent_line_dedup, FD.RESENT_LINE_DEDUP_SQL),
    ("late_row_report", FD.late_rows, FD.LATE_ROW_REPORT_SQL),
    ("feed_batch_summary", FD.batch_summary, FD.FEED_BATCH_SUMMARY_SQL),
    ("list_price_changes", FD.list_price_changes, FD.LIST_PRICE_CHANGES_SQL),
    # Narrow chunks force many chunk boundaries inside every title.
    ("list_price_changes_narrow", lambda f: FD.list_price_changes(f, width=7),
     FD.LIST_PRICE_CHANGES_SQL),
]

TABLE_CASES = [
    ("valuation_history", V.valuation_history, V.VALUATION_HISTORY_SQL),
    ("valuation_pivot", V.valuation_pivot, V.VALUATION_PIVOT_SQL),
    ("valuation_source_spread", V.valuation_source_spread, V.VALUATION_SOURCE_SPREAD_SQL),
    ("state_value_trend", V.state_value_trend, V.STATE_VALUE_TREND_SQL),
    ("rehab_budget_by_state", V.rehab_budget_by_state, V.REHAB_BUDGET_BY_STATE_SQL),
    ("undervalued_properties", V.undervalued_properties, V.UNDERVALUED_PROPERTIES_SQL),
]


@pytest.mark.parametrize("name,build,sql", FEED_CASES, ids=[c[0] for c in FEED_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_feed_query_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(read_feed(spark, folder)), duck_connection(folder), sql)


@pytest.mark.parametrize("name,build,sql", TABLE_CASES, ids=[c[0] for c in TABLE_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_valuation_query_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(read_tables(spark, folder)), duck_connection(folder), sql)


def test_quarantine_writes_and_reads_back(spark, small, scratch):
    feed = read_feed(spark, small)
    stored = FD.quarantine_rejected(feed, scratch + "/quarantine")
    assert stored.count() == FD.rejected_rows(feed).count()


MARKET_CASES = [
    ("rent_yield_by_state", M.rent_yield_by_state, M.RENT_YIELD_BY_STATE_SQL),
    ("stale_valuations", lambda t: M.stale_valuations(t, M.RUN_AS_OF), M.STALE_VALUATIONS_SQL),
    ("hoa_monthly_dues", M.hoa_monthly_dues, M.HOA_MONTHLY_DUES_SQL),
]


@pytest.mark.parametrize("name,build,sql", MARKET_CASES, ids=[c[0] for c in MARKET_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_market_query_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(read_tables(spark, folder)), duck_connection(folder), sql)
