"""Running counts of feed lines per capture day and state.

Spark's state store holds the numbers of the lines seen and the running totals, so
a micro-batch costs what its own lines cost, however long the stream has run.
Re-sent copies are first dropped inside each task, so that one line repeated very
often doesn't fill the task that keeps its number. No watermark is used: late lines
count in their capture day and none is dropped.

Each batch stages the totals it changed under its batch id; the newest totals of a
day and state count. A replayed batch is staged again and counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.functions.display import utc_day
from estatekit.plans.cleaning import clean_feed
from estatekit.streaming.feed_stream import feed_stream, run_to_end, stage_batch, staged_paths

LINES = "source_line long, capture_day date, state string, list_price double"


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first = np.unique(batch.column("source_line").to_numpy(), return_index=True)
        yield batch.take(pa.array(first))


def running_counts(lines: DataFrame) -> DataFrame:
    """Per (capture_day, state): distinct lines, and sum and count of their positive prices."""
    price = F.when(F.col("list_price") > 0, F.col("list_price"))
    once = lines.select("source_line", utc_day("captured_at").alias("capture_day"), "state", "list_price") \
        .mapInArrow(_without_copies, LINES).dropDuplicates(["source_line"])
    return once.groupBy("capture_day", "state").agg(
        F.count("*").alias("lines"), F.sum(price).alias("price_sum"), F.count(price).alias("price_count"))


def stream_daily_state_counts(spark: SparkSession, source_dir: str, root: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Run the counting stream over all files now in ``source_dir``."""
    totals = f"{root.rstrip('/')}/totals"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stage_batch(spark, batch.withColumn("batch_id", F.lit(batch_id).cast("long")), totals, batch_id)

    clean = clean_feed(feed_stream(spark, source_dir, max_files_per_trigger))
    writer = (running_counts(clean).writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    run_to_end(writer, "daily_state_counts")
    return current_counts(spark, totals)


def current_counts(spark: SparkSession, totals: str) -> DataFrame:
    """The newest counts and average positive list price of every day and state."""
    paths = staged_paths(spark, totals)
    if not paths:
        return spark.createDataFrame(
            [], "capture_day date, state string, lines bigint, avg_list_price double")
    newest = spark.read.parquet(*paths).groupBy("capture_day", "state").agg(
        F.max_by(F.struct("lines", "price_sum", "price_count"), "batch_id").alias("total"))
    return newest.select("capture_day", "state", "total.lines",
                         F.try_divide("total.price_sum", "total.price_count").alias("avg_list_price"))
