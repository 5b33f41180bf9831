"""Labelled unpivot (wide value columns to long rows) and max-pivot back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_unpivot(df: DataFrame, keep: Sequence[str],
                     labels: Sequence[tuple[str, ...]],
                     label_names: Sequence[str], value_name: str = "value",
                     order_name: str = "label_order") -> DataFrame:
    """One row per input row and label: ``keep`` columns, the label fields,
    the label's 1-based position as ``order_name`` and the column's value.

    ``labels`` holds (source_column, label field values...). Absent source
    columns are skipped. A narrow step: no shuffle.
    """
    present = [lab for lab in labels if lab[0] in df.columns]
    entries = [
        F.struct(
            F.lit(pos).alias(order_name),
            *[F.lit(v).alias(n) for v, n in zip(lab[1:], label_names)],
            F.col(lab[0]).alias(value_name),
        )
        for pos, lab in enumerate(present, start=1)
    ]
    if not entries:
        empty = df.select(*keep, F.lit(0).alias(order_name),
                          *[F.lit(None).cast("string").alias(n) for n in label_names],
                          F.lit(None).cast("double").alias(value_name))
        return empty.limit(0)
    return df.select(*keep, F.inline(F.array(*entries)))


def max_pivot(df: DataFrame, key: str | Sequence[str], label_col: str,
              value_col: str, outputs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key with, for each (label, output name), the largest
    value among the key's rows of that exact label (null when none).

    Rows of other labels still make their key appear. Partial aggregation
    runs before the shuffle, so a hot key stays cheap.
    """
    keys = [key] if isinstance(key, str) else list(key)
    label = F.col(label_col)
    value = F.col(value_col)
    aggs: list[Column] = [
        F.max(F.when(label == F.lit(lab), value)).alias(name) for lab, name in outputs
    ]
    return df.groupBy(*keys).agg(*aggs)
