"""The load job: feed in, four typed tables out, published together.

The job checks its input before touching any table, writes the columns it
needs of the cleaned feed once to the version's folder, builds the four tables
from there (parent first) and only then commits the version, so readers see
either the previous load or the new one. A lost executor costs only the tasks
it was running. A feed that would store a number too large for its column is refused
before the first of the four tables is written; ``constrained.run_constrained_load``
sets such rows apart instead.

A run can be restarted with the same ``run_id``: tables (the cleaned rows
included) that a stopped attempt logged as finished are kept, the rest are written again to new
attempt folders (nothing is overwritten), and the ids come out the same
because numbering is a pure function of the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.numbers import int_above, positive, to_cents
from estatekit.operators.dedup import keep_first
from estatekit.plans.cleaning import clean_feed, require_title
from estatekit.plans.normalize import (RUN_AS_OF, RUN_LOADED_AT, Day, Instant, resolve_clock,
                                      NORMALIZE_HOA_DETAILS_SQL, NORMALIZE_PROPERTIES_SQL,
                                      NORMALIZE_REHAB_ESTIMATES_SQL,
                                      NORMALIZE_VALUATIONS_SQL, normalize_all)
from estatekit.plans.quality import LoadRejected, enforce_gate
from estatekit.schemas import LOAD_TABLES, VALUATION_LABELS
from estatekit.session import file_status, new_work_dir
from estatekit.sources import publish
from estatekit.sources.tables import ListingTables, read_feed

# Numbers the load stores: integers above a floor, and positive amounts.
INTEGER_FLOORS = {"year_built": 1800, "bed": 0, "bath": 0, "sqft_total": 0, "sqft_basement": 0}
AMOUNTS = ("hoa", "underwriting_rehab", "rehab_calculation", *[column for column, *_ in VALUATION_LABELS])
TEXTS = ("property_title", "address", "city", "state", "zip", "property_type", "parking", "hoa_flag")
#: Where a version keeps the cleaned rows its tables are built from.
CLEANED = "cleaned_feed"


def run_identity(feed: DataFrame, as_of, loaded_at) -> str:
    """A stable run id for one input and one set of parameters.

    A file counts by name, length and modification time, so a replaced feed is
    a new run.
    """
    files = []
    for name in sorted(feed.inputFiles()):
        status = file_status(feed.sparkSession, name)
        files.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    text = "\n".join(files + [str(as_of), str(loaded_at)])
    return "run-" + hashlib.sha1(text.encode()).hexdigest()[:16]


def audit_counts(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """(table_name, record_count) of the four tables of a published load."""
    paths = publish.committed_tables(spark, root, version)
    parts = [spark.read.parquet(paths[name])
             .agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(name).alias("table_name"), "record_count")
             for name in LOAD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refuse_oversized(clean: DataFrame) -> None:
    """Raise ``LoadRejected``, naming columns and counts, if a stored number does not fit its column.

    Amounts are stored from every cleaned line, property attributes only from
    the first line of each title.
    """
    def count(rows: DataFrame, stored: dict[str, Column]) -> dict[str, int]:
        return rows.agg(*[F.count_if((F.col(c) > INTEGER_FLOORS.get(c, 0)) & kept.isNull()).alias(c)
                          for c, kept in stored.items()]).first().asDict()

    integers = {c: int_above(c, floor) for c, floor in INTEGER_FLOORS.items()}
    amounts = {c: to_cents(positive(c), 10 if c == "hoa" else 12) for c in AMOUNTS}
    found = count(clean, integers | amounts)
    if any(found[c] for c in integers):
        found |= count(keep_first(clean, ["property_title"], "source_line", list(integers)), integers)
    oversized = [f"{c}={n}" for c, n in found.items() if n]
    if oversized:
        raise LoadRejected("load refused, numbers too large for their column: " + ", ".join(oversized))


def load_columns(feed: DataFrame) -> DataFrame:
    """The feed's cleaned rows with the columns a load needs."""
    return clean_feed(feed).select("source_line", *TEXTS, *INTEGER_FLOORS, *AMOUNTS)


def cleaned_once(feed: DataFrame, written: Callable[[str, DataFrame], str]) -> DataFrame:
    """The cleaned columns a load needs, written once with the version's tables."""
    rows = load_columns(feed)
    return feed.sparkSession.read.schema(rows.schema).parquet(written(CLEANED, rows))


def run_load(spark: SparkSession, feed: DataFrame, root: str,
             as_of: Day = None, loaded_at: Instant = None,
             run_id: str | None = None, strict: bool = False, cleaned: bool = False) -> DataFrame:
    """Load the feed into the four tables under ``root`` and report the counts.

    With ``run_id`` the run resumes a stopped attempt of the same id (tables
    it logged as finished are kept); without it every run writes a fresh
    version. With ``strict`` the written tables must also pass the load gate
    (keys, references, column sizes); otherwise the previous load stays published.
    With ``cleaned`` the feed is a stored result of ``load_columns``.
    """
    require_title(feed)
    as_of, loaded_at = resolve_clock(as_of, loaded_at)
    version = run_id or publish.new_version()
    if run_id and publish.is_stored(spark, root, version):
        if publish.published_version(spark, root) != version:  # another load came between
            publish.commit_version(spark, root, version, publish.committed_tables(spark, root, version))
        return audit_counts(spark, root, version)
    written = publish.version_writer(spark, root, version, resume=run_id is not None)
    clean = feed if cleaned else cleaned_once(feed, written)
    refuse_oversized(clean)
    paths = {name: written(name, df)
             for name, df in normalize_all(feed, as_of, loaded_at, clean=clean).items()}
    if strict:
        enforce_gate(ListingTables(*[spark.read.parquet(paths[name]) for name in LOAD_TABLES]))
    publish.commit_version(spark, root, version, paths)
    return audit_counts(spark, root, version)


def listing_load_full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed of ``folder`` into a fresh published location."""
    root = new_work_dir(spark, "listing-load")
    return run_load(spark, read_feed(spark, folder), root, RUN_AS_OF, RUN_LOADED_AT)


def listing_load_restartable(spark: SparkSession, feed: DataFrame, root: str,
                             as_of: Day, loaded_at: Instant) -> DataFrame:
    """Run (or resume) the load under the run id of this input and parameters.

    The run date and load time are required: a restart must repeat them.
    """
    return run_load(spark, feed, root, as_of, loaded_at,
                    run_id=run_identity(feed, as_of, loaded_at))


# Reference SQL (DuckDB dialect): rows each table of a load over the view
# listing_feed holds, with the fixed run clock of the folder jobs.
LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS record_count FROM ({sql}) AS t"
    for name, sql in (("properties", NORMALIZE_PROPERTIES_SQL),
                      ("hoa_details", NORMALIZE_HOA_DETAILS_SQL),
                      ("rehab_estimates", NORMALIZE_REHAB_ESTIMATES_SQL),
                      ("valuations", NORMALIZE_VALUATIONS_SQL)))
