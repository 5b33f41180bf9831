"""Command line: run the load or any folder job.

    python -m estatekit list
    python -m estatekit load --feed-folder IN --target ROOT [--as-of D] [--loaded-at T]
    python -m estatekit run JOB --folder IN --out PATH [--format parquet|csv|show]

With spark-submit, pass this file as the application and the same
arguments after it. The session comes from ``build_session`` unless one is
already active. Outputs go to a new path (an existing one is an error),
never over earlier results.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from estatekit.plans import (approx, cleaning, comparables, constrained, entities, export,
                             feed, history, load, maintenance, market, model, normalize,
                             quality, renovation, reports, summary, valuations, verification,
                             versions)
from estatekit.session import build_session
from estatekit.sources.tables import read_feed

# Folder jobs by name: each reads the tables of a folder and returns a frame.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "clean_listings": cleaning.clean_listings_job,
    "normalize_properties": normalize.normalize_properties_job,
    "normalize_hoa_details": normalize.normalize_hoa_details_job,
    "normalize_rehab_estimates": normalize.normalize_rehab_estimates_job,
    "normalize_valuations": normalize.normalize_valuations_job,
    "constrained_load": constrained.constrained_listing_load_job,
    "property_versions": versions.property_versions_job,
    "valuation_history_load": history.valuation_history_load_job,
    "comparable_properties": comparables.comparable_properties_job,
    "property_summary": summary.property_summary_job,
    "record_counts": reports.record_counts_job,
    "load_audit": reports.load_audit_job,
    "table_overview": reports.table_overview_job,
    "integrity_checks": reports.integrity_checks_job,
    "property_sample": reports.property_sample_job,
    "valuation_sample": reports.valuation_sample_job,
    "listing_cards": reports.listing_cards_job,
    "properties_by_state": reports.properties_by_state_job,
    "property_type_shares": reports.property_type_shares_job,
    "properties_by_decade": reports.properties_by_decade_job,
    "valuation_type_stats": reports.valuation_type_stats_job,
    "top_value_properties": reports.top_value_properties_job,
    "best_rental_yields": reports.best_rental_yields_job,
    "rehab_statistics": reports.rehab_statistics_job,
    "high_rehab_burden": reports.high_rehab_burden_job,
    "data_completeness": reports.data_completeness_job,
    "summary_line": reports.summary_line_job,
    "avg_list_price_by_state": reports.avg_list_price_by_state_job,
    "top_rehab_costs": reports.top_rehab_costs_job,
    "null_key_violations": quality.null_key_violations_job,
    "duplicate_keys": quality.duplicate_keys_job,
    "folded_key_collisions": quality.folded_key_collisions_job,
    "domain_violations": quality.domain_violations_job,
    "orphan_children": quality.orphan_children_job,
    "load_gate": quality.strict_load_gate_job,
    "extended_conform": maintenance.extended_schema_conform_job,
    "feed_column_profile": feed.feed_column_profile_job,
    "repeated_titles": feed.repeated_title_report_job,
    "resent_line_dedup": feed.resent_line_dedup_job,
    "late_rows": feed.late_row_report_job,
    "batch_summary": feed.feed_batch_summary_job,
    "list_price_changes": feed.list_price_changes_job,
    "valuation_history": valuations.valuation_history_job,
    "valuation_pivot": valuations.valuation_pivot_job,
    "valuation_source_spread": valuations.valuation_source_spread_job,
    "state_value_trend": valuations.state_value_trend_job,
    "rehab_budget_by_state": valuations.rehab_budget_by_state_job,
    "undervalued_properties": valuations.undervalued_properties_job,
    "rent_yield_by_state": market.rent_yield_by_state_job,
    "stale_valuations": market.stale_valuations_job,
    "hoa_monthly_dues": market.hoa_monthly_dues_job,
    "apply_rehab_updates": renovation.apply_rehab_updates_job,
    "rehab_scope_audit": renovation.rehab_scope_audit_job,
    "renovation_resale_margin": renovation.renovation_resale_margin_job,
    "approx_distinct_summary": approx.approx_distinct_summary_job,
    "approx_price_quantiles": approx.approx_price_quantiles_by_state_job,
    "entity_groups": entities.listing_entity_groups_job,
    "duplicate_listing_prices": entities.duplicate_listing_prices_job,
    "list_price_model": model.list_price_model_job,
    "verification_report": verification.verification_report_job,
    "listing_csv_export": export.listing_csv_export_job,
}


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estatekit", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the folder jobs")
    run_load = sub.add_parser("load", help="load a feed into four published tables")
    run_load.add_argument("--feed-folder", required=True)
    run_load.add_argument("--target", required=True)
    run_load.add_argument("--as-of")
    run_load.add_argument("--loaded-at")
    run_load.add_argument("--strict", action="store_true", help="publish only if the load gate passes")
    run = sub.add_parser("run", help="run a folder job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--folder", required=True)
    run.add_argument("--out")
    run.add_argument("--format", choices=["parquet", "csv", "show"], default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session()
    if args.command == "load":
        counts = load.run_load(spark, read_feed(spark, args.feed_folder), args.target,
                               args.as_of, args.loaded_at, strict=args.strict)
        counts.show(truncate=False)
        return 0
    result = JOBS[args.job](spark, args.folder)
    if args.format == "show":
        result.show(50, truncate=False)
    elif not args.out:
        parser.error("--out is required unless --format show")
    elif args.format == "csv":
        result.write.mode("errorifexists").option("header", "true").csv(args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
