"""Emptying database tables, a price model on messy categories, and loads stopped midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatekit.plans import load, model
from estatekit.plans.normalize import RUN_AS_OF, RUN_LOADED_AT
from estatekit.schemas import LOAD_TABLES
from estatekit.sources import publish
from estatekit.sources.jdbc import clear_tables
from estatekit.sources.tables import read_feed


class Recorder:
    """A stand-in for a JDBC connection that notes what it is asked to do."""

    def __init__(self):
        self.calls = []

    def setAutoCommit(self, on):
        self.calls.append(f"autocommit {on}")

    def createStatement(self):
        return self

    def executeUpdate(self, sql):
        self.calls.append(sql)

    def commit(self):
        self.calls.append("commit")


def test_children_are_emptied_before_their_parent():
    connection = Recorder()
    clear_tables(connection, ["parent", "first_child", "second_child"])
    assert connection.calls == ["autocommit False", "DELETE FROM second_child",
                                "DELETE FROM first_child", "DELETE FROM parent", "commit"]


def test_rare_categories_share_a_feature(spark):
    # Made-up homes: every other one has a misspelled state of its own.
    rows = spark.range(10_000).select(
        F.col("id").cast("string").alias("property_id"),
        F.when(F.col("id") % 2 == 0, "TX").otherwise(F.concat(F.lit("TX"), "id")).alias("state"),
        F.lit("Condo").alias("property_type"),
        *[F.lit(3).alias(c) for c in model.NUMERIC_FEATURES],
        *[(F.col("id") + 1000).cast("double").alias(c) for c in model.VALUE_FEATURES],
        (F.col("id") + 1000).cast("double").alias("list_price"))
    scored = model.estimate_prices(model.fit_price_model(rows), rows)
    size = len(scored.select("features").first().features)
    assert size <= 2 * (len(model.NUMERIC_FEATURES) + len(model.VALUE_FEATURES)) + 2 * (model.MOST_CATEGORIES + 2)
    assert scored.filter("log_estimate IS NULL").count() == 0


@pytest.fixture(scope="module")
def expected(spark, small):
    tables = load.normalize_all(read_feed(spark, small).filter("source_line < 40"), RUN_AS_OF, RUN_LOADED_AT)
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


@pytest.mark.parametrize("stop", range(1, 5))
def test_a_load_stopped_after_any_table_resumes(spark, small, scratch, monkeypatch, expected, stop):
    feed = read_feed(spark, small).filter("source_line < 40")
    write, names = publish.write_table, []

    def failing(spark, root, version, name, df, log_progress=True):
        if len(names) == stop:
            raise RuntimeError("stopped")
        names.append(name)
        return write(spark, root, version, name, df, log_progress)

    monkeypatch.setattr(publish, "write_table", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        load.listing_load_restartable(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT)
    assert publish.published_version(spark, scratch) is None
    finished, stop = list(names), -1
    load.listing_load_restartable(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT)
    assert sorted(names) == sorted([load.CLEANED, *LOAD_TABLES]) and names[:len(finished)] == finished
    for name in LOAD_TABLES:
        assert sorted(map(str, publish.read_published(spark, scratch, name).collect())) == expected[name]
