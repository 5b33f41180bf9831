"""Previous-row values within a group, safe for hot groups.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, which fails when one key holds a large share of the data. Here a
key's rows are cut into chunks of a fixed width of the order column. ``lag``
runs per (key, chunk); the first row of a chunk takes the last row of the
nearest earlier non-empty chunk of the same key, found from a per-chunk
summary (one row per chunk) with a second, much smaller window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: str,
                  values: Sequence[str], width: int,
                  order_value: Column | None = None,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value on the previous
    row of the same ``keys`` in ``order`` (null on a key's first row).

    Rows of a key tied on ``order`` must be identical copies (a copy then
    sees its twin as the previous row). ``order_value`` is a non-negative
    numeric form of ``order`` used for chunking (default: ``order`` itself);
    ``width`` is the chunk width on that scale. Keys must not be null.
    """
    ordinal = order_value if order_value is not None else F.col(order)
    chunked = df.withColumn("_chunk", F.floor(ordinal / F.lit(width)).cast("long"))

    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(order)
    lagged = chunked.select(
        "*",
        F.lag(F.col(order)).over(in_chunk).isNull().alias("_chunk_first"),
        *[F.lag(F.col(v)).over(in_chunk).alias(f"_lag_{v}") for v in values],
    )

    last = chunked.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_last"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(*keys, "_chunk", F.lag("_last").over(by_chunk).alias("_carry"))

    joined = lagged.join(carry, [*keys, "_chunk"], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("_chunk_first"), F.col(f"_carry.{v}"))
           .otherwise(F.col(f"_lag_{v}")).alias(prefix + v) for v in values],
    )
    return out
