"""Cleaning of the raw listing feed.

Every text column first loses its null tokens. Rows whose title is then
null or 'nan' are dropped (the title is otherwise kept byte for byte).
Thirteen columns become lenient doubles, six text attributes are trimmed of
Unicode white space and cleared of sentinel values, and ``hoa_flag`` is kept
as read. The whole step is one narrow projection and filter inside
whole-stage code generation; Catalyst prunes the scan to the columns a
caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.numbers import NUMBER_CORE, finite, parse_plain_number
from estatekit.functions.text import null_if_in, null_tokens, strip_white_space
from estatekit.schemas import (FEED_TEXT_COLUMNS, MISSING_TITLE, NULL_TOKENS,
                               NUMERIC_COLUMNS, TRIMMED_COLUMNS)
from estatekit.sources.tables import read_feed

# Columns of the cleaned listing rows, in output order.
CLEAN_LISTING_COLUMNS = (
    ("source_line", "property_title", "address", "city", "state", "zip",
     "property_type", "parking", "hoa_flag") + NUMERIC_COLUMNS
)


class MissingTitleColumn(ValueError):
    """The feed has no property_title column, so no row can be keyed."""


def require_title(feed: DataFrame) -> None:
    if "property_title" not in feed.columns:
        raise MissingTitleColumn("the listing feed has no property_title column")


def _missing(name: str) -> Column:
    kind = "double" if name in NUMERIC_COLUMNS else "string"
    return F.lit(None).cast(kind).alias(name)


def title_kept(title: Column) -> Column:
    """True when a token-cleared title keeps its row."""
    return title.isNotNull() & (title != F.lit(MISSING_TITLE))


def clean_feed(feed: DataFrame) -> DataFrame:
    """All feed columns cleaned, rows without a usable title dropped.

    Keeps ``source_line``, ``batch_name`` and ``captured_at`` as they are;
    extra attributes (``street_address`` and the others no load reads) only
    lose their null tokens. Columns absent from the input come out null.

    The work runs as three stacked projections (strip, parse, guards) so
    each value is stripped and matched once; Catalyst keeps them apart
    rather than duplicate an expensive expression, and all three share one
    whole-stage code generation span.
    """
    require_title(feed)
    present = set(feed.columns)
    passthrough = [c for c in ("source_line", "batch_name", "captured_at") if c in present]

    def first(name: str) -> Column:
        if name not in present:
            return _missing(name)
        raw = null_tokens(F.col(name))
        if name in NUMERIC_COLUMNS or name in TRIMMED_COLUMNS:
            return strip_white_space(raw).alias(name)
        return raw.alias(name)

    def second(name: str) -> Column:
        if name in NUMERIC_COLUMNS:
            return parse_plain_number(name).alias(name)
        return F.col(name)

    def third(name: str) -> Column:
        if name in NUMERIC_COLUMNS:
            return finite(name).alias(name)
        if name in TRIMMED_COLUMNS:
            return null_if_in(name).alias(name)
        return F.col(name)

    stage1 = feed.select(*passthrough, *[first(c) for c in FEED_TEXT_COLUMNS]) \
        .filter(title_kept(F.col("property_title")))
    stage2 = stage1.select(*passthrough, *[second(c) for c in FEED_TEXT_COLUMNS])
    return stage2.select(*passthrough, *[third(c) for c in FEED_TEXT_COLUMNS])


def clean_listings(feed: DataFrame) -> DataFrame:
    """The cleaned listing rows in their published column order."""
    return clean_feed(feed).select(*CLEAN_LISTING_COLUMNS)


def clean_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listing rows of the feed stored in ``folder``."""
    return clean_listings(read_feed(spark, folder))


# Reference SQL (DuckDB dialect) for the cleaned rows, over a view named
# listing_feed. The same rules as above, written as plain SQL expressions.
def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


SQL_TOKENS = ", ".join(_sql_text(t) for t in NULL_TOKENS)
SQL_WHITE_SPACE = r"[\x{09}-\x{0D}\x{85}\p{Z}]"


def sql_untokened(col: str) -> str:
    return f"(CASE WHEN {col} IN ({SQL_TOKENS}) THEN NULL ELSE {col} END)"


def _sql_number(col: str) -> str:
    core = f"regexp_extract({sql_untokened(col)}, '^{SQL_WHITE_SPACE}*({NUMBER_CORE}){SQL_WHITE_SPACE}*$', 1)"
    value = f"TRY_CAST(NULLIF({core}, '') AS DOUBLE)"
    return f"(CASE WHEN isinf({value}) THEN NULL ELSE {value} END)"


def _sql_trimmed(col: str) -> str:
    stripped = f"regexp_replace({sql_untokened(col)}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')"
    return f"(CASE WHEN {stripped} IN ('nan', 'NaN', 'None', '') THEN NULL ELSE {stripped} END)"


def _sql_cleaned(col: str) -> str:
    if col in NUMERIC_COLUMNS:
        return f"{_sql_number(col)} AS {col}"
    if col in TRIMMED_COLUMNS:
        return f"{_sql_trimmed(col)} AS {col}"
    return f"{sql_untokened(col)} AS {col}"


CLEAN_FEED_SQL = (
    "SELECT source_line, batch_name, captured_at, "
    + ", ".join(_sql_cleaned(c) for c in FEED_TEXT_COLUMNS)
    + " FROM listing_feed WHERE "
    + f"{sql_untokened('property_title')} IS NOT NULL "
    + f"AND {sql_untokened('property_title')} <> 'nan'"
)

CLEAN_LISTINGS_SQL = (
    f"SELECT {', '.join(CLEAN_LISTING_COLUMNS)} FROM ({CLEAN_FEED_SQL}) AS clean"
)
