"""Continuous load of the listing feed into the four published tables.

Each micro-batch is first cleaned, staged as Parquet and logged under its batch
id (a batch replayed after a failure is staged again and counted once), then the
four tables are rebuilt from every staged row and published as one version named
after the batch. No row is cleaned again for later batches. Because ids and first lines depend on the whole feed order, a late
line can renumber later rows; rebuilding from the staged rows keeps the
result equal to a batch load of the same input, in any batching. The
checkpoint keeps stream progress, so a restart neither loses nor repeats
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatekit.plans import load
from estatekit.plans.normalize import Day, Instant, resolve_clock
from estatekit.schemas import FEED_SCHEMA
from estatekit.sources import publish
from estatekit.streaming.feed_stream import feed_stream, run_to_end, stage_batch, staged_paths


def staged_rows(spark: SparkSession, staged: str) -> DataFrame:
    """All cleaned rows staged so far, each micro-batch once."""
    none = load.load_columns(spark.createDataFrame([], FEED_SCHEMA))
    paths = staged_paths(spark, staged)
    return spark.read.schema(none.schema).parquet(*paths) if paths else none


def stream_listing_load(spark: SparkSession, source_dir: str, root: str,
                        as_of: Day = None, loaded_at: Instant = None,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over all files now in ``source_dir``; report the final counts."""
    as_of, loaded_at = resolve_clock(as_of, loaded_at)
    staged = f"{root.rstrip('/')}/staged"
    tables = f"{root.rstrip('/')}/tables"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stage_batch(spark, load.load_columns(batch), staged, batch_id)
        load.run_load(spark, staged_rows(spark, staged), tables, as_of, loaded_at,
                      run_id=f"stream-batch-{batch_id:012d}", cleaned=True)

    writer = (feed_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(each_batch)
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    run_to_end(writer, "listing_load")
    if publish.published_version(spark, tables) is None:
        load.run_load(spark, spark.createDataFrame([], FEED_SCHEMA), tables, as_of, loaded_at)
    return load.audit_counts(spark, tables)
