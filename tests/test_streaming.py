"""Streaming jobs end equal to their batch counterparts, in any batching,
and resume from saved progress."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.operators.dedup import drop_copies, keep_first
from estatekit.plans import load
from estatekit.plans.cleaning import clean_feed
from estatekit.plans.normalize import RUN_AS_OF, RUN_LOADED_AT, normalize_all
from estatekit.sources import publish
from estatekit.sources.tables import read_dataset
from estatekit.streaming.alerts import stream_new_listing_alerts
from estatekit.streaming.daily_counts import stream_daily_state_counts
from estatekit.streaming.feed_stream import staged_paths
from estatekit.streaming.load import stream_listing_load


def _stage(spark, folder, source, files=6):
    feed = read_dataset(spark, folder, "feed")
    feed.repartition(files, "batch_name").write.parquet(source)
    return feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def staged(spark, small, scratch):
    source = os.path.join(scratch, "source")
    feed = _stage(spark, small, source)
    return feed, source, os.path.join(scratch, "run")


def test_stream_load_equals_batch_load(spark, staged):
    feed, source, run = staged
    counts = {r.table_name: r.record_count
              for r in stream_listing_load(spark, source, run, RUN_AS_OF, RUN_LOADED_AT,
                                                       max_files_per_trigger=2).collect()}
    expected = normalize_all(feed, RUN_AS_OF, RUN_LOADED_AT)
    for name, df in expected.items():
        stored = publish.read_published(spark, os.path.join(run, "tables"), name)
        assert counts[name] == df.count()
        assert _same(stored, df)


def test_a_stream_load_cleans_each_row_once(spark, staged, monkeypatch):
    _, source, run = staged
    cleaned, columns = [], load.load_columns
    monkeypatch.setattr(load, "load_columns", lambda feed: cleaned.append(feed.count()) or columns(feed))
    stream_listing_load(spark, source, run, RUN_AS_OF, RUN_LOADED_AT, max_files_per_trigger=2)
    assert sum(cleaned) == spark.read.parquet(source).count()


def test_alerts_once_per_title_with_first_line(spark, staged):
    feed, source, run = staged
    got = stream_new_listing_alerts(spark, source, run, max_files_per_trigger=2)
    clean = clean_feed(feed).select("property_title", "source_line", "captured_at", "city",
                                    "state", "list_price")
    want = keep_first(clean, ["property_title"], "source_line").select(
        "property_title", F.col("source_line").alias("first_line"), "captured_at", "city",
        "state", "list_price")
    assert _same(got, want)


def _rows(df):
    return {(r.capture_day, r.state): (r.lines, r.avg_list_price) for r in df.collect()}


def test_daily_counts_equal_batch_counts(spark, staged):
    feed, source, run = staged
    got = _rows(stream_daily_state_counts(spark, source, run, max_files_per_trigger=2))
    lines = drop_copies(clean_feed(feed).select("source_line", "captured_at", "state",
                                                "list_price"), "source_line")
    want = _rows(lines.groupBy(F.to_date("captured_at").alias("capture_day"), "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.when(F.col("list_price") > 0, F.col("list_price"))).alias("avg_list_price")))
    assert got.keys() == want.keys()
    for key, (n, avg) in want.items():
        assert got[key][0] == n
        assert (avg is None and got[key][1] is None) or abs(got[key][1] - avg) <= 1e-6 * avg


def test_daily_counts_resume_and_count_each_line_once(spark, small, scratch):
    feed = read_dataset(spark, small, "feed")
    source = os.path.join(scratch, "source")
    run = os.path.join(scratch, "run")
    parts = feed.withColumn("_half", F.abs(F.hash("batch_name")) % 2)
    parts.filter("_half = 0").drop("_half").write.parquet(os.path.join(source, "a"))
    stream_daily_state_counts(spark, os.path.join(source, "*"), run)
    # The second delivery re-sends every line of the first one as well.
    feed.write.parquet(os.path.join(source, "b"))
    got = stream_daily_state_counts(spark, os.path.join(source, "*"), run)
    lines = clean_feed(feed).select("source_line").distinct().count()
    assert got.agg(F.sum("lines")).first()[0] == lines


def test_alerts_resume_from_saved_progress(spark, small, scratch):
    feed = read_dataset(spark, small, "feed")
    source = os.path.join(scratch, "source")
    run = os.path.join(scratch, "run")
    parts = feed.withColumn("_half", F.abs(F.hash("batch_name")) % 2)
    parts.filter("_half = 0").drop("_half").write.parquet(os.path.join(source, "a"))
    first = stream_new_listing_alerts(spark, os.path.join(source, "*"), run)
    first_count = first.count()
    parts.filter("_half = 1").drop("_half").write.parquet(os.path.join(source, "b"))
    second = stream_new_listing_alerts(spark, os.path.join(source, "*"), run)
    clean = clean_feed(feed)
    assert second.count() == clean.select("property_title").distinct().count()
    assert second.count() >= first_count
    assert second.groupBy("property_title").count().filter("count > 1").count() == 0


def test_stream_load_resumes_and_ends_equal_to_batch(spark, small, scratch):
    feed = read_dataset(spark, small, "feed")
    source = os.path.join(scratch, "source")
    run = os.path.join(scratch, "run")
    parts = feed.withColumn("_half", F.abs(F.hash("batch_name")) % 2)
    parts.filter("_half = 0").drop("_half").write.parquet(os.path.join(source, "a"))
    stream_listing_load(spark, os.path.join(source, "*"), run, RUN_AS_OF, RUN_LOADED_AT)
    parts.filter("_half = 1").drop("_half").write.parquet(os.path.join(source, "b"))
    counts = {r.table_name: r.record_count for r in stream_listing_load(
        spark, os.path.join(source, "*"), run, RUN_AS_OF, RUN_LOADED_AT).collect()}
    expected = normalize_all(feed, RUN_AS_OF, RUN_LOADED_AT)
    for name, df in expected.items():
        assert counts[name] == df.count()
        assert _same(publish.read_published(spark, os.path.join(run, "tables"), name), df)


def test_alerts_are_raised_once_and_corrected_by_late_lines(spark, small, scratch):
    """Made-up deliveries: what each batch raises, without looking at earlier alerts."""
    feed = read_dataset(spark, small, "feed").limit(1)
    source, run = os.path.join(scratch, "source"), os.path.join(scratch, "run")

    def deliver(name, *lines):
        rows = [feed.select(*[F.lit({"source_line": n, "property_title": t, "city": c}.get(k)).cast(feed.schema[k].dataType).alias(k)
                              if k in ("source_line", "property_title", "city") else F.col(k) for k in feed.columns]) for n, t, c in lines]
        reduce(DataFrame.unionAll, rows).coalesce(1).write.parquet(os.path.join(source, name))
        stream_new_listing_alerts(spark, os.path.join(source, "*"), run)
        newest = max(staged_paths(spark, os.path.join(run, "alerts")))
        return sorted((r.property_title, r.source_line, r.city) for r in spark.read.parquet(newest).collect())

    assert deliver("a", (10, "x", "A"), (12, "x", "B"), (11, "y", "C")) == [("x", 10, "A"), ("y", 11, "C")]
    assert deliver("b", (10, "x", "A"), (13, "y", "D"), (14, "z", "E")) == [("z", 14, "E")]
    assert deliver("c", (3, "y", "F"), (14, "z", "E")) == [("y", 3, "F")]
