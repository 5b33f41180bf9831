"""Dense surrogate ids 1..n in a global order, without a single-partition sort.

Rows are grouped into ordered buckets whose size is bounded (for example a
fixed-width range of the feed line number). Rows are numbered inside each
bucket by a window partitioned on the bucket, and each bucket adds the
number of rows in all earlier buckets. Only the per-bucket counts (one row
per bucket) are ever combined in one place, and they are joined back with a
normal join, so Spark broadcasts them only when their measured size is
small and sort-merges them otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width over a dense line number: about a million lines per
# bucket keeps each numbering task bounded at any scale.
DEFAULT_LINE_BUCKET = 1 << 20


def line_bucket(col: str | Column, width: int = DEFAULT_LINE_BUCKET) -> Column:
    """Fixed-width range bucket of a non-negative line number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def with_dense_ids(df: DataFrame, order: Sequence[str | Column],
                   buckets: Sequence[Column], id_col: str = "id",
                   start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering rows ``start``.. in the order ``order``.

    ``buckets`` must be non-decreasing along ``order`` (every row of a lower
    bucket comes before every row of a higher one) and bound the rows each
    bucket holds. Ties in ``order`` get distinct ids in an unspecified order.
    """
    bucket_names = [f"_bucket{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(buckets, bucket_names)])

    counts = tagged.groupBy(*bucket_names).count()
    before = (Window.orderBy(*bucket_names)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        *bucket_names,
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"),
    )

    within = Window.partitionBy(*bucket_names).orderBy(*order)
    numbered = tagged.withColumn("_rank", F.row_number().over(within))
    joined = numbered.join(offsets, bucket_names, "inner")
    return joined.withColumn(
        id_col, (F.col("_offset") + F.col("_rank") + F.lit(start - 1)).cast("long")
    ).drop("_offset", "_rank", *bucket_names)
