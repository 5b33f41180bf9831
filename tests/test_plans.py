"""Plan shape: built-in operators only, no all-pairs joins, pruned scans."""

from __future__ import annotations

import pytest

from estatekit.plans import (approx, cleaning, feed, maintenance, normalize, quality,
                             reports, summary, valuations)
from estatekit.sources.tables import read_feed, read_tables

TABLE_JOBS = {
    "summary": summary.property_summary,
    "record_counts": reports.record_counts,
    "integrity": reports.integrity_checks,
    "cards": reports.listing_cards,
    "by_state": reports.properties_by_state,
    "yields": reports.best_rental_yields,
    "burden": reports.high_rehab_burden,
    "shares": reports.property_type_shares,
    "decades": reports.properties_by_decade,
    "completeness": reports.data_completeness,
    "summary_line": reports.summary_line,
    "avg_by_state": reports.avg_list_price_by_state,
    "top_rehab": reports.top_rehab_costs,
    "gate": quality.load_gate,
    "history": valuations.valuation_history,
    "spread": valuations.valuation_source_spread,
    "trend": valuations.state_value_trend,
    "budget": valuations.rehab_budget_by_state,
    "undervalued": valuations.undervalued_properties,
}
FEED_JOBS = {
    "clean": cleaning.clean_listings,
    "properties": lambda f: normalize.normalize_properties(cleaning.clean_feed(f)),
    "valuations": lambda f: normalize.normalize_valuations(cleaning.clean_feed(f)),
    "profile": feed.feed_column_profile,
    "changes": feed.list_price_changes,
    "batches": feed.batch_summary,
    "late": feed.late_rows,
    "quantiles": approx.approx_price_quantiles_by_state,
    "upsert_changes": maintenance.latest_changes,
}

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(TABLE_JOBS))
def test_table_jobs_use_no_python_and_no_all_pairs_join(spark, small, name):
    plan = _plan(TABLE_JOBS[name](read_tables(spark, small)))
    assert not any(op in plan for op in ALL_PAIRS + PYTHON), plan


@pytest.mark.parametrize("name", sorted(FEED_JOBS))
def test_feed_jobs_use_no_python_and_no_all_pairs_join(spark, small, name):
    plan = _plan(FEED_JOBS[name](read_feed(spark, small)))
    assert not any(op in plan for op in ALL_PAIRS + PYTHON), plan


def test_folding_is_the_only_python_step(spark, small):
    plan = _plan(quality.folded_key_collisions(read_tables(spark, small)))
    assert plan.count("ArrowEvalPython") == 1


def test_scan_reads_only_the_columns_used(spark, small):
    df = cleaning.clean_listings(read_feed(spark, small)).select("source_line", "city")
    plan = _plan(df)
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "city" in read_schema and "property_title" in read_schema
    assert "list_price" not in read_schema and "address" not in read_schema


def test_filters_reach_the_scan(spark, small):
    plan = _plan(reports.avg_list_price_by_state(read_tables(spark, small)))
    assert "PushedFilters: [IsNotNull(valuation_type), EqualTo(valuation_type,List Price)" in plan
