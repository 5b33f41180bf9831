"""The listing feed read as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.schemas import FEED_SCHEMA
from estatekit.sources.publish import append_log, read_log, write_once


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """New feed files under ``source_dir`` as a streaming DataFrame."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def run_to_end(writer, name: str) -> None:
    """Process everything available now, then stop; re-raises stream errors."""
    query = writer.trigger(availableNow=True).queryName(name).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Log of staged micro-batches: one row per finished write of a batch.
BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


def stage_batch(spark: SparkSession, batch: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch to a new folder and log it.

    A replayed batch writes a new folder and a new log row; readers take the
    latest row per batch, so each batch counts once and no file is replaced.
    """
    path = write_once(batch, f"{folder.rstrip('/')}/batch-{batch_id:012d}")
    append_log(spark, f"{folder.rstrip('/')}/log", BATCH_LOG_SCHEMA, (batch_id, path, None))
    return path


def staged_paths(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """Folders of the staged batches (one per batch id, below ``before`` if given)."""
    log = read_log(spark, f"{folder.rstrip('/')}/log", BATCH_LOG_SCHEMA)
    if log is None:
        return []
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    latest = log.groupBy("batch_id").agg(
        F.max_by("path", "written_at").alias("path")).collect()
    return [r.path for r in latest]
