"""Exact medians of groups of any size.

Spark's own exact median keeps all distinct values of a group in one task. Here
values are counted in narrow slots first, which says in which slot a group's
middle lies, and only the values of that slot are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS_PER_UNIT = 1000


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """One row per ``keys`` with the median of ``value`` as ``name``.

    Values are doubles of 0 or more, and neither they nor the keys are null. For an even number it is
    the mean of the middle two. ``df`` is read twice. Slots are as wide as a
    thousandth of 1 + value, so a group has some ten thousand of them at most.
    """
    slotted = df.select(*keys, F.col(value).alias("_value"),
                        F.floor(F.log1p(value) * SLOTS_PER_UNIT).alias("_slot"))
    group = Window.partitionBy(*keys)
    slots = slotted.groupBy(*keys, "_slot").agg(F.count("*").alias("_rows")).select(
        *keys, "_slot", "_rows", F.sum("_rows").over(group).alias("_all"),
        (F.sum("_rows").over(group.orderBy("_slot")) - F.col("_rows")).alias("_before"))
    # Places of the middle two, counted from 1; they are the same for an odd number.
    slots = slots.withColumn("_low", F.expr("(_all + 1) div 2")).withColumn("_high", F.expr("_all div 2 + 1"))
    ends = F.col("_before") + F.col("_rows")
    middle = slots.filter((F.col("_before") < F.col("_high")) & (ends >= F.col("_low"))).drop("_rows", "_all")

    values = slotted.join(middle, [*keys, "_slot"]).groupBy(*keys, "_slot", "_before", "_low", "_high", "_value") \
        .agg(F.count("*").alias("_rows"))
    last = F.col("_before") + F.sum("_rows").over(Window.partitionBy(*keys, "_slot").orderBy("_value"))
    placed = values.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_rows") + 1)

    def at(place: str):
        return F.max(F.when(F.col(place).between(F.col("_first"), F.col("_last")), F.col("_value")))

    return placed.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias(name))
