"""Keep-first and copy removal, as aggregations with map-side combine.

Both run as one aggregation, so a hot key (one title on a third of all
lines) is reduced inside every map task before the shuffle and never
gathers its rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``.

    Rows tied on ``order`` within a key must be identical (copies); which
    copy is kept then does not matter.
    """
    cols = [c for c in (columns or df.columns) if c not in keys and c != order]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in cols])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order] + cols])


def drop_copies(df: DataFrame, key: str, count_col: str | None = None) -> DataFrame:
    """One row per ``key`` where rows equal on ``key`` are identical copies.

    Copies are identical in every column, so grouping by all columns gives
    one group per key; that runs as a hash aggregation (no per-task sort)
    and combines copies map-side. With ``count_col``, also report how many
    rows carried each key.
    """
    columns = [key] + [c for c in df.columns if c != key]
    if count_col:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
    return df.select(*columns).distinct()
