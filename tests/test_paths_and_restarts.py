"""Paths on a default file system other than the local one, and repeated runs."""

from __future__ import annotations

import os

from estatekit.plans.load import listing_load_restartable, run_identity, run_load
from estatekit.plans.normalize import RUN_AS_OF, RUN_LOADED_AT
from estatekit.session import path_exists
from estatekit.sources import publish
from estatekit.sources.tables import read_feed


def test_paths_are_looked_up_where_spark_writes_them(spark, scratch):
    os.makedirs(f"{scratch}/shared/there")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    default = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.paths.link./mounted", f"file://{scratch}/shared")
    conf.set("fs.defaultFS", "viewfs://paths/")
    try:
        assert path_exists(spark, "/mounted/there") and not path_exists(spark, "/mounted/gone")
        assert path_exists(spark, f"file://{scratch}/shared/there")
    finally:
        conf.set("fs.defaultFS", default)


def test_an_older_run_becomes_the_published_one_again(spark, small, scratch):
    feed = read_feed(spark, small)
    first = listing_load_restartable(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT)
    version = publish.published_version(spark, scratch)
    run_load(spark, feed.limit(50), scratch, RUN_AS_OF, RUN_LOADED_AT)
    assert publish.published_version(spark, scratch) != version
    again = listing_load_restartable(spark, feed, scratch, RUN_AS_OF, RUN_LOADED_AT)
    assert publish.published_version(spark, scratch) == version
    assert sorted(first.collect()) == sorted(again.collect())


def test_a_replaced_file_is_a_new_run(spark, scratch):
    names = []
    for rows in (10, 2000):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/feed-{rows}")
        part = next(f for f in os.listdir(f"{scratch}/feed-{rows}") if f.endswith(".parquet"))
        os.replace(f"{scratch}/feed-{rows}/{part}", f"{scratch}/feed.parquet")
        names.append(run_identity(spark.read.parquet(f"{scratch}/feed.parquet"), RUN_AS_OF, RUN_LOADED_AT))
    assert names[0] != names[1]
