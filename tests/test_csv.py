"""CSV reading and writing: quoting, line breaks, white space and nulls."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from estatekit.plans.export import export_clean_listings
from estatekit.plans.cleaning import clean_listings
from estatekit.sources.csv import NoListingFolder, read_listing_csv, write_listing_csv
from estatekit.sources.tables import read_feed

SCHEMA = T.StructType([
    T.StructField("source_line", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("property_title", T.StringType()),
    T.StructField("city", T.StringType()),
])

# Made-up listing rows for the test, with awkward text on purpose.
ROWS = [
    (1, dt.datetime(2024, 1, 2, 3, 4, 5, 678901), '12 Oak St, Town, TX 75001', " Town\t"),
    (2, dt.datetime(2024, 5, 6, 7, 8, 9, 1), 'The "Big" House', "line one\nline two"),
    (3, dt.datetime(2024, 7, 1, 0, 0, 0, 0), "N/A", None),
    (4, dt.datetime(2024, 7, 1, 0, 0, 0, 5), "  padded  ", "NULL"),
    (5, None, None, ""),
]


def test_round_trip_keeps_text_and_applies_tokens(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    folder = os.path.join(scratch, "files")
    write_listing_csv(df, folder)
    back = {r.source_line: r for r in read_listing_csv(
        spark, [os.path.join(scratch, "absent"), folder], SCHEMA).collect()}
    assert back[1].property_title == '12 Oak St, Town, TX 75001'
    assert back[1].city == " Town\t"
    assert back[1].captured_at == ROWS[0][1]
    assert back[2].property_title == 'The "Big" House'
    assert back[2].city == "line one\nline two"
    assert back[3].property_title is None and back[3].city is None
    assert back[4].property_title == "  padded  " and back[4].city is None
    assert back[5].captured_at is None and back[5].property_title is None
    assert back[5].city is None
    assert len(back) == 5


def test_no_candidate_folder_is_an_error(spark, scratch):
    with pytest.raises(NoListingFolder):
        read_listing_csv(spark, [os.path.join(scratch, "a"), os.path.join(scratch, "b")])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_reads_back_unchanged(spark, request, which, scratch):
    feed = read_feed(spark, request.getfixturevalue(which))
    back = export_clean_listings(feed, os.path.join(scratch, "export"))
    rows = clean_listings(feed)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
