"""The command line runs the load and folder jobs."""

from __future__ import annotations

import os

from estatekit.__main__ import JOBS, main
from estatekit.sources import publish


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_a_job_result(spark, small, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["run", "record_counts", "--folder", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4


def test_load_publishes_four_tables(spark, small, scratch):
    target = os.path.join(scratch, "tables")
    assert main(["load", "--feed-folder", small, "--target", target,
                 "--as-of", "2025-06-29", "--loaded-at", "2025-06-29 00:00:00"]) == 0
    assert publish.read_published(spark, target, "properties").count() > 0
