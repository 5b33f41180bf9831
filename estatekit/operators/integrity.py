"""Constraint checks as distributed jobs: each returns its violations.

Parquet tables hold no primary keys, foreign keys, NOT NULL or size limits,
so each declared constraint becomes a query that lists the offending rows.
Duplicate checks aggregate with map-side combine; orphan checks are anti
joins, which adaptive execution splits when one key is hot.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_violations(df: DataFrame, table: str, rules: Mapping[str, Column],
                   id_col: str = "id") -> DataFrame:
    """(table_name, column_name, id) for each column whose rule a row breaks.

    ``rules`` gives the condition that marks each column's value as wrong. All
    of a table's rules are checked in one scan.
    """
    broken = F.array_compact(F.array(*[F.when(wrong, F.lit(c)) for c, wrong in rules.items()]))
    return df.filter(reduce(or_, rules.values())).select(
        F.lit(table).alias("table_name"), F.explode(broken).alias("column_name"),
        F.col(id_col).cast("long").alias("id"))


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, column_name, key_value, occurrences) of repeated non-null values."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") >= 2).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"), "occurrences")


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key equals no parent key, byte for byte."""
    return child.filter(F.col(key).isNotNull()).join(
        parent.select(key), key, "left_anti")


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
