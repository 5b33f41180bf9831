"""Alerts for listing titles the first time they appear in the feed stream.

The smallest line of every title is a streaming aggregation, kept by Spark in its
state store. A micro-batch so costs what its own titles cost, however long the
stream has run, and a hot title is combined inside each task. With every line goes
the time of its micro-batch. A title raises an alert when its smallest line came
with the present batch: because the title is new, or because an earlier line arrives
late and corrects the alert. Re-sent and later lines raise nothing.

Alerts are staged and logged per batch id, so a replayed batch (which Spark gives
its first time again) stores the same alerts, counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.plans.cleaning import clean_feed
from estatekit.streaming.feed_stream import feed_stream, run_to_end, stage_batch, staged_paths

ALERT_FIELDS = ("source_line", "captured_at", "city", "state", "list_price")


def raised_alerts(lines: DataFrame) -> DataFrame:
    """Of a stream of cleaned lines, the titles of each batch with their smallest line
    so far, and whether that line came with the batch."""
    timed = lines.withColumn("batch_time", F.current_timestamp())  # one value for a whole batch
    first = timed.groupBy("property_title").agg(
        F.min(F.struct("source_line", "batch_time", *ALERT_FIELDS[1:])).alias("first"),
        F.max("batch_time").alias("now"))
    return first.select("property_title", *[F.col(f"first.{c}").alias(c) for c in ALERT_FIELDS],
                        (F.col("first.batch_time") == F.col("now")).alias("raised"))


def stream_new_listing_alerts(spark: SparkSession, source_dir: str, root: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Run the alert stream over all files now in ``source_dir``; return one
    row per title with its first line."""
    alerts = f"{root.rstrip('/')}/alerts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stage_batch(spark, batch.filter("raised").drop("raised"), alerts, batch_id)

    clean = clean_feed(feed_stream(spark, source_dir, max_files_per_trigger)) \
        .select("property_title", *ALERT_FIELDS)
    writer = (raised_alerts(clean).writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    run_to_end(writer, "new_listing_alerts")
    return current_alerts(spark, alerts)


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per alerted title with its smallest line so far."""
    paths = staged_paths(spark, alerts)
    if not paths:
        return spark.createDataFrame(
            [], "property_title string, first_line bigint, captured_at timestamp, "
                "city string, state string, list_price double")
    first = spark.read.parquet(*paths).groupBy("property_title").agg(F.min(F.struct(*ALERT_FIELDS)).alias("first"))
    return first.select("property_title", F.col("first.source_line").alias("first_line"),
                        *[F.col(f"first.{c}").alias(c) for c in ALERT_FIELDS[1:]])
