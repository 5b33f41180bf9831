"""Feed analytics: column profile, rejected rows, repeats, late lines,
per-file summaries and list-price changes.

All of these read the raw feed once. Wide profiles are one global
aggregation (partial per task, then one row), groupings aggregate map-side,
and ordered comparisons within a title use the chunked lag of
``operators.sequence`` so one hot title never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.display import utc_midnight_micros
from estatekit.functions.numbers import NUMBER_CORE, PLAIN_NUMBER
from estatekit.functions.text import null_tokens, strip_white_space
from estatekit.operators.dedup import drop_copies
from estatekit.operators.sequence import with_previous
from estatekit.plans.cleaning import (CLEAN_FEED_SQL, SQL_TOKENS, SQL_WHITE_SPACE,
                                      clean_feed, sql_untokened, title_kept)
from estatekit.schemas import FEED_TEXT_COLUMNS, NULL_TOKENS, NUMERIC_COLUMNS
from estatekit.session import new_work_dir
from estatekit.sources.tables import read_feed

# Chunk width over feed lines for ordered comparisons within a title.
LINE_CHUNK = 1 << 16


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Per text column: rows, nulls, null tokens, blanks and unparsed numbers.

    Each row is unpivoted inside its task to (column, value) pairs, every
    value is stripped and tested once, and a grouped count per column
    (combined map-side to one row per column and task) gives the profile.
    """
    pairs = feed.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.lit(c in NUMERIC_COLUMNS).alias("numeric"))
        for c in FEED_TEXT_COLUMNS])))
    stripped = pairs.select("column_name", "value", "numeric",
                            strip_white_space("value").alias("stripped"))
    value, text = F.col("value"), F.col("stripped")
    is_token = value.isin(list(NULL_TOKENS))
    parses = text.rlike(PLAIN_NUMBER) & (F.abs(text.try_cast("double")) < F.lit(float("inf")))
    flags = stripped.select(
        "column_name", "numeric",
        value.isNull().alias("is_null"),
        is_token.alias("is_token"),
        (~is_token & (text == "")).alias("is_blank"),
        (~is_token & ~F.coalesce(parses, F.lit(False))).alias("is_unparsed"))
    counts = flags.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_count"),
        F.count(F.when(F.col("is_token"), 1)).alias("token_count"),
        F.count(F.when(F.col("is_blank"), 1)).alias("blank_count"),
        F.count(F.when(F.col("is_unparsed"), 1)).alias("_unparsed"),
        F.max("numeric").alias("_numeric"))
    return counts.select(
        "column_name", "total", "null_count", "token_count", "blank_count",
        F.when(F.col("_numeric"), F.col("_unparsed")).alias("unparsed_count"))


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Feed rows the cleaning drops, each with the reason."""
    title = null_tokens(F.col("property_title"))
    return feed.filter(~F.coalesce(title_kept(title), F.lit(False))).select(
        "source_line", "batch_name", "property_title",
        F.when(title.isNull(), F.lit("missing_title")).otherwise(F.lit("nan_title"))
        .alias("reason"))


def quarantine_rejected(feed: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows to a quarantine table and read it back."""
    rejected_rows(feed).write.mode("errorifexists").parquet(path)
    return feed.sparkSession.read.parquet(path)


def repeated_titles(feed: DataFrame) -> DataFrame:
    """Titles on two or more distinct feed lines, with first and last line."""
    clean = clean_feed(feed).select("property_title", "source_line", "list_price")
    groups = clean.groupBy("property_title").agg(
        F.count_distinct("source_line").alias("lines"),
        F.min("source_line").alias("first_line"),
        F.max("source_line").alias("last_line"),
        F.count_distinct("list_price").alias("price_values"))
    return groups.filter(F.col("lines") >= 2)


def resent_line_dedup(feed: DataFrame) -> DataFrame:
    """One row per source line with the number of copies delivered."""
    cols = feed.select("source_line", "batch_name", "captured_at", "property_title",
                       "list_price")
    return drop_copies(cols, "source_line", count_col="copies").select(
        "source_line", "batch_name", "captured_at", "property_title", "list_price", "copies")


def delivery_day(batch_name: Column) -> Column:
    """The yyyymmdd date in a 'listings_yyyymmdd.csv' file name."""
    digits = F.regexp_extract(batch_name, r"listings_([0-9]{8})\.csv", 1)
    return F.try_to_date(digits, "yyyyMMdd")


def late_rows(feed: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Per delivery file: lines captured more than ``lag_hours`` before its day."""
    day = delivery_day(F.col("batch_name"))
    lag_micros = utc_midnight_micros(day) - F.unix_micros(F.col("captured_at"))
    late = feed.select("batch_name", "source_line", day.alias("delivery_day"),
                       lag_micros.alias("_lag")) \
        .filter(F.col("_lag") > F.lit(lag_hours * 3600 * 1_000_000))
    return late.groupBy("batch_name", "delivery_day").agg(
        F.count_distinct("source_line").alias("late_lines"),
        F.floor(F.max("_lag") / F.lit(3600 * 1_000_000)).cast("long").alias("max_lag_hours"))


def batch_summary(feed: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct lines, rejected rows, titles, capture span."""
    title = null_tokens(F.col("property_title"))
    kept = F.coalesce(title_kept(title), F.lit(False))
    return feed.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_line").alias("lines"),
        F.count(F.when(~kept, 1)).alias("rejected"),
        F.count_distinct(F.when(kept, F.col("property_title"))).alias("titles"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"))


def list_price_changes(feed: DataFrame, width: int = LINE_CHUNK) -> DataFrame:
    """Every change of a title's positive list price from one line to the next.

    Re-sent copies need no separate removal: a copy sorts next to its twin,
    compares equal to it and so never reports a change.
    """
    priced = clean_feed(feed).filter(F.col("list_price") > 0) \
        .select("source_line", "property_title", "captured_at", "list_price")
    prev = with_previous(priced, ["property_title"], "source_line", ["list_price"], width)
    changed = prev.filter(F.col("prev_list_price").isNotNull()
                          & (F.col("prev_list_price") != F.col("list_price")))
    return changed.select(
        "property_title", "source_line", "captured_at",
        F.col("prev_list_price").alias("old_price"),
        F.col("list_price").alias("new_price"),
        ((F.col("list_price") - F.col("prev_list_price")) / F.col("prev_list_price")
         * F.lit(100.0)).alias("change_pct"))


def feed_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_column_profile(read_feed(spark, folder))


def rejected_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_rejected(read_feed(spark, folder), new_work_dir(spark, "quarantine"))


def repeated_title_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_titles(read_feed(spark, folder))


def resent_line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return resent_line_dedup(read_feed(spark, folder))


def late_row_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows(read_feed(spark, folder))


def feed_batch_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return batch_summary(read_feed(spark, folder))


def list_price_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return list_price_changes(read_feed(spark, folder))


# Reference SQL (DuckDB dialect) over a view named listing_feed.
def _sql_profile(col: str) -> str:
    token = f"{col} IN ({SQL_TOKENS})"
    blank = f"regexp_replace({col}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g') = ''"
    if col in NUMERIC_COLUMNS:
        core = f"regexp_extract({col}, '^{SQL_WHITE_SPACE}*({NUMBER_CORE}){SQL_WHITE_SPACE}*$', 1)"
        value = f"TRY_CAST(NULLIF({core}, '') AS DOUBLE)"
        parsed = f"({value} IS NOT NULL AND NOT isinf({value}))"
        unparsed = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({token}) AND NOT {parsed})"
    else:
        unparsed = "CAST(NULL AS BIGINT)"
    return (f"SELECT '{col}' AS column_name, count(*) AS total, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {token}) AS token_count, "
            f"count(*) FILTER (WHERE NOT ({token}) AND {blank}) AS blank_count, "
            f"{unparsed} AS unparsed_count FROM listing_feed")


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(_sql_profile(c) for c in FEED_TEXT_COLUMNS)

_SQL_TITLE = sql_untokened("property_title")
_SQL_KEPT = f"({_SQL_TITLE} IS NOT NULL AND {_SQL_TITLE} <> 'nan')"

REJECTED_FEED_ROWS_SQL = f"""
SELECT source_line, batch_name, property_title,
  CASE WHEN {_SQL_TITLE} IS NULL THEN 'missing_title' ELSE 'nan_title' END AS reason
FROM listing_feed WHERE NOT coalesce({_SQL_KEPT}, false)
"""

REPEATED_TITLE_REPORT_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL})
SELECT property_title, count(DISTINCT source_line) AS lines, min(source_line) AS first_line,
  max(source_line) AS last_line, count(DISTINCT list_price) AS price_values
FROM clean GROUP BY property_title HAVING count(DISTINCT source_line) >= 2
"""

RESENT_LINE_DEDUP_SQL = """
SELECT source_line, any_value(batch_name) AS batch_name, any_value(captured_at) AS captured_at,
  any_value(property_title) AS property_title, any_value(list_price) AS list_price,
  count(*) AS copies
FROM listing_feed GROUP BY source_line
"""

LATE_ROW_REPORT_SQL = """
WITH f AS (
  SELECT batch_name, source_line,
    CAST(strptime(regexp_extract(batch_name, 'listings_([0-9]{8})\\.csv', 1), '%Y%m%d') AS DATE)
      AS delivery_day, captured_at FROM listing_feed),
l AS (
  SELECT *, epoch_us(CAST(delivery_day AS TIMESTAMP)) - epoch_us(CAST(captured_at AS TIMESTAMP))
    AS lag FROM f)
SELECT batch_name, delivery_day, count(DISTINCT source_line) AS late_lines,
  CAST(floor(max(lag) / 3600000000) AS BIGINT) AS max_lag_hours
FROM l WHERE lag > 24 * 3600000000 GROUP BY batch_name, delivery_day
"""

FEED_BATCH_SUMMARY_SQL = f"""
SELECT batch_name, count(*) AS rows, count(DISTINCT source_line) AS lines,
  count(*) FILTER (WHERE NOT coalesce({_SQL_KEPT}, false)) AS rejected,
  count(DISTINCT CASE WHEN coalesce({_SQL_KEPT}, false) THEN property_title END) AS titles,
  min(captured_at) AS first_captured, max(captured_at) AS last_captured
FROM listing_feed GROUP BY batch_name
"""

LIST_PRICE_CHANGES_SQL = f"""
WITH clean AS ({CLEAN_FEED_SQL}),
lines AS (
  SELECT source_line, any_value(property_title) AS property_title,
    any_value(captured_at) AS captured_at, any_value(list_price) AS list_price
  FROM clean WHERE list_price > 0 GROUP BY source_line),
prev AS (
  SELECT *, lag(list_price) OVER (PARTITION BY property_title ORDER BY source_line) AS old_price
  FROM lines)
SELECT property_title, source_line, captured_at, old_price, list_price AS new_price,
  (list_price - old_price) / old_price * 100.0 AS change_pct
FROM prev WHERE old_price IS NOT NULL AND old_price <> list_price
"""
