"""Property tests: lenient numbers against the rule written in plain Python,
and money text against Python's own two-decimal formatting."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatekit.functions.display import money_text
from estatekit.functions.numbers import finite, parse_plain_number
from estatekit.functions.text import WHITE_SPACE_CHARS, strip_white_space

PLAIN = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def expected_number(text):
    core = text.strip(WHITE_SPACE_CHARS)
    if not PLAIN.fullmatch(core):
        return None
    value = float(core)
    return value if math.isfinite(value) else None


number_like = st.text(alphabet="0123456789+-.eE ,$dxNaIif\t ", max_size=12)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(number_like, min_size=1, max_size=300))
def test_lenient_numbers_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    stripped = df.select("i", strip_white_space("t").alias("s"))
    parsed = stripped.select("i", parse_plain_number("s").alias("v")) \
        .select("i", finite("v").alias("v"))
    got = {r.i: r.v for r in parsed.collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_number(text), repr(text)


@SETTINGS
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False),
                min_size=1, max_size=300))
def test_money_text_matches_python_formatting(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.m for r in df.select("i", money_text("v").alias("m")).collect()}
    for i, v in enumerate(values):
        assert got[i] == f"{v:,.2f}", repr(v)


def test_money_text_of_null_is_nan(spark):
    row = spark.range(1).select(money_text(F.lit(None).cast("double")).alias("m")).first()
    assert row.m == "nan"
