"""The cleaned rows and the four load tables against reference SQL."""

from __future__ import annotations

import pytest

from estatekit.plans import cleaning, normalize
from estatekit.sources.tables import read_feed
from oracle import assert_same_rows, duck_connection

CLOCK = (normalize.RUN_AS_OF, normalize.RUN_LOADED_AT)
AT = normalize.RUN_LOADED_AT

CASES = [
    ("clean_listings", lambda feed: cleaning.clean_listings(feed), cleaning.CLEAN_LISTINGS_SQL),
    ("properties", lambda feed: normalize.normalize_properties(cleaning.clean_feed(feed), AT),
     normalize.NORMALIZE_PROPERTIES_SQL),
    ("hoa_details", lambda feed: normalize.normalize_hoa_details(cleaning.clean_feed(feed), AT),
     normalize.NORMALIZE_HOA_DETAILS_SQL),
    ("rehab_estimates", lambda feed: normalize.normalize_rehab_estimates(cleaning.clean_feed(feed), AT),
     normalize.NORMALIZE_REHAB_ESTIMATES_SQL),
    ("valuations", lambda feed: normalize.normalize_valuations(cleaning.clean_feed(feed), *CLOCK),
     normalize.NORMALIZE_VALUATIONS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    result = build(read_feed(spark, folder))
    assert_same_rows(result, duck_connection(folder), sql)


def test_defaults_use_one_clock_for_the_whole_run(spark, small):
    tables = normalize.normalize_all(read_feed(spark, small))
    stamps = {r[0] for name in tables for r in
              tables[name].select("created_at").distinct().collect()}
    assert len(stamps) == 1
