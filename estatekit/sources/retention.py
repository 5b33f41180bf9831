"""Removing loads that no reader or restart can still need.

Every load writes new folders, so storage grows until old loads are removed. A
process that loads again and again calls ``expire_loads`` after each load. It
deletes only table folders that the same process wrote, each by the unique name it
got when it was written; loads of other processes are left and reported as 'expired'.
The logs, a few short rows per load, stay.

A reader that needs a load for longer takes a lease on it (``hold``). Expiry first
marks a load, then looks for leases, then deletes. A reader first writes its lease,
then looks for a mark. So whichever comes first, no load is deleted under a reader
that got its lease.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.schemas import LOAD_TABLES
from estatekit.session import path_exists
from estatekit.sources import publish

LEASES = T.StructType([T.StructField("reader", T.StringType()), T.StructField("version", T.StringType()),
                       T.StructField("until", T.TimestampType()), T.StructField("written_at", T.TimestampType())])
MARKS = T.StructType([T.StructField("version", T.StringType()), T.StructField("marked_at", T.TimestampType())])

CURRENT, KEPT, IN_USE, REMOVED, EXPIRED = "current", "kept", "in_use", "removed", "expired"


class LoadExpired(LookupError):
    """The load was removed, or is about to be."""


def _log(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def leased_versions(spark: SparkSession, root: str) -> set[str]:
    """Versions with a reader whose lease was neither given back nor ran out."""
    log = publish.read_log(spark, _log(root, "readers"), LEASES)
    if log is None:
        return set()
    last = log.groupBy("reader", "version").agg(F.max_by("until", "written_at").alias("until"))
    return {r.version for r in last.filter(F.col("until") > F.lit(_now())).select("version").distinct().collect()}


def _marked(spark: SparkSession, root: str) -> set[str]:
    """Versions marked for removal and not published again since."""
    log = publish.read_log(spark, _log(root, "expiries"), MARKS)
    if log is None:
        return set()
    again = {c.version: c.committed_at for c in publish.commits(spark, root)}
    marks = log.groupBy("version").agg(F.max("marked_at").alias("at")).collect()
    return {m.version for m in marks if m.version not in again or again[m.version] <= m.at}


@contextmanager
def hold(spark: SparkSession, root: str, version: str | None = None,
         lease: dt.timedelta = dt.timedelta(days=1)) -> Iterator[str]:
    """Keep a load (the published one by default) readable inside a ``with`` block.

    The lease ends with the block, or after ``lease`` if the reader is lost.
    """
    version = version or publish.published_version(spark, root)
    reader = uuid.uuid4().hex

    def until(end: dt.datetime) -> None:
        publish.append_log(spark, _log(root, "readers"), LEASES, (reader, version, end, None))

    until(_now() + lease)
    try:
        if version in _marked(spark, root) or not publish.is_stored(spark, root, version):
            raise LoadExpired(f"load {version} was removed")
        yield version
    finally:
        until(_now())


def expire_loads(spark: SparkSession, root: str, keep: int = 3,
                 stopped_after: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Remove old loads and what stopped runs left; return one row per complete load.

    The newest ``keep`` loads stay, and so does every load with a reader. Tables
    of a run that published nothing count as left behind once they were begun
    longer than ``stopped_after`` ago, which must exceed the time one load takes.
    Running it again changes nothing.
    """
    if keep < 1:
        raise ValueError("the current load always stays, so keep must be 1 or more")
    loads = sorted(publish.commits(spark, root), key=lambda c: (c.committed_at, c.version), reverse=True)
    old = {c.version for c in loads[keep:]}
    for version in sorted(old - leased_versions(spark, root) - _marked(spark, root)):
        publish.append_log(spark, _log(root, "expiries"), MARKS, (version, None))
    in_use = leased_versions(spark, root)  # read again, now that new readers see the marks

    needed = {path for c in loads if c.version not in old - in_use for path in c.tables.values()}
    unneeded = {path for c in loads if c.version in old - in_use for path in c.tables.values()}
    complete = {c.version for c in loads}
    for table in publish.tables_written_here(root):
        left_behind = table.version not in complete and _now() - table.begun > stopped_after
        working_copy = table.version in old - in_use  # rows that a load kept for its own steps
        if table.path not in needed and (table.path in unneeded or left_behind or working_copy):
            publish.delete_written_here(spark, table)

    rows, counts = [], []
    for place, load in enumerate(loads):
        stored = all(path_exists(spark, path) for path in load.tables.values())
        status = CURRENT if place == 0 else KEPT if place < keep else IN_USE if load.version in in_use \
            else EXPIRED if stored else REMOVED
        rows.append((load.version, load.committed_at, status))
        counts += [spark.read.parquet(load.tables[name]).agg(F.count("*").alias("record_count")).select(
            F.lit(load.version).alias("version"), "record_count") for name in LOAD_TABLES if stored and name in load.tables]
    report = spark.createDataFrame(rows, "version string, committed_at timestamp, status string")
    if not counts:
        return report.withColumn("record_count", F.lit(0).cast("long"))
    totals = reduce(DataFrame.union, counts).groupBy("version").agg(F.sum("record_count").alias("record_count"))
    return report.join(totals, "version", "left").select(
        "version", "committed_at", "status", F.coalesce("record_count", F.lit(0)).alias("record_count"))
