"""The load job: publishing, reruns, restarts and input checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from estatekit.plans import load
from estatekit.plans.cleaning import MissingTitleColumn, clean_feed
from estatekit.plans.normalize import RUN_AS_OF, RUN_LOADED_AT, normalize_all
from estatekit.schemas import LOAD_TABLES
from estatekit.sources import publish
from estatekit.sources.tables import read_feed


def _counts(df):
    return {r.table_name: r.record_count for r in df.collect()}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_refresh_publishes_the_normalized_tables(spark, small, scratch):
    feed = read_feed(spark, small)
    counts = _counts(load.run_load(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT))
    expected = normalize_all(feed, RUN_AS_OF, RUN_LOADED_AT)
    assert set(counts) == set(LOAD_TABLES)
    for name in LOAD_TABLES:
        stored = publish.read_published(spark, scratch, name)
        assert counts[name] == stored.count()
        assert _same(stored, expected[name])


def test_rerun_replaces_instead_of_appending(spark, small, scratch):
    feed = read_feed(spark, small)
    first = _counts(load.run_load(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT))
    second = _counts(load.run_load(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT))
    assert first == second


def test_missing_title_column_fails_before_any_write(spark, small, scratch):
    feed = read_feed(spark, small).drop("property_title")
    with pytest.raises(MissingTitleColumn):
        load.run_load(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT)
    assert not os.path.exists(os.path.join(scratch, "loads"))
    assert publish.published_version(spark, scratch) is None


def test_input_without_kept_rows_gives_zero_counts(spark, small, scratch):
    feed = read_feed(spark, small).withColumn("property_title", F.lit("nan"))
    assert set(_counts(load.run_load(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT)).values()) == {0}


def test_restart_after_a_stop_equals_one_uninterrupted_run(spark, small, scratch):
    feed = read_feed(spark, small)
    run_id = load.run_identity(feed, RUN_AS_OF, RUN_LOADED_AT)
    previous = load.run_load(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT)
    before = publish.published_version(spark, scratch)
    # A stopped attempt: only the first two tables were written, nothing committed.
    tables = normalize_all(feed, RUN_AS_OF, RUN_LOADED_AT, clean=clean_feed(feed))
    publish.write_version(spark, scratch, run_id, {k: tables[k] for k in LOAD_TABLES[:2]})
    assert publish.published_version(spark, scratch) == before
    counts = _counts(load.listing_load_restartable(spark, feed, scratch,
                                                   RUN_AS_OF, RUN_LOADED_AT))
    assert counts == _counts(previous)
    assert publish.published_version(spark, scratch) == run_id
    for name in LOAD_TABLES:
        assert _same(publish.read_published(spark, scratch, name), tables[name])


@pytest.mark.parametrize("extended", [False, True])
def test_create_tables_publishes_typed_empty_tables(spark, scratch, extended):
    from estatekit.schemas import table_schema
    publish.create_tables(spark, scratch, extended=extended)
    for name in LOAD_TABLES:
        stored = publish.read_published(spark, scratch, name)
        assert stored.count() == 0
        assert [(f.name, f.dataType) for f in stored.schema.fields] == [
            (f.name, f.dataType) for f in table_schema(name, extended).fields]


def test_load_output_matches_declared_core_schema(spark, small):
    from estatekit.schemas import table_schema
    tables = normalize_all(read_feed(spark, small), RUN_AS_OF, RUN_LOADED_AT)
    for name, df in tables.items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in table_schema(name).fields]
