"""A price index of homes from repeated valuations of the same property.

A mean over all valuations moves when other properties are valued. Here each
property and valuation type has a level of its own, and only what changes within
it from month to month moves the index: ln(value) = series level + month level,
fitted by least squares.

The series levels, of which there are as many as properties, are eliminated
first. What is left per state is one equation per month, summed by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.plans.valuations import valuation_history
from estatekit.sources.tables import ListingTables, read_tables

RENT = "Monthly Rent"


def _linked_months(linked: np.ndarray) -> np.ndarray:
    """Which months a chain of series leads to from the first one."""
    reached = np.zeros(len(linked), bool)
    reached[0] = True
    while True:
        wider = reached | linked[reached].any(axis=0)
        if (wider == reached).all():
            return reached
        reached = wider


def solve_months(cells: pd.DataFrame) -> pd.DataFrame:
    """Index of one state from its summed equations (a row per pair of months)."""
    months = np.sort(cells["month"].unique())
    row, column = np.searchsorted(months, cells["month"]), np.searchsorted(months, cells["other"])
    weights = np.zeros((len(months), len(months)))
    weights[row, column] = cells["weight"]
    own = cells[row == column].sort_values("month")

    reached = _linked_months(weights != 0)
    free = np.flatnonzero(reached)[1:]  # the first month's level is 0
    levels = np.full(len(months), np.nan)
    levels[0] = 0.0
    if len(free):
        levels[free] = np.linalg.solve(weights[np.ix_(free, free)], own["target"].to_numpy()[free])
    index = pd.Series(100 * np.exp(levels)).astype(object)
    return pd.DataFrame({"state": cells["state"].iloc[0], "month": months, "observations": own["observations"].to_numpy(),
                         "value_index": index.where(reached, None)})


def home_value_index(t: ListingTables) -> DataFrame:
    """One row per state and month: valuations that count, and the index (100 in the state's first month).

    A property's valuations count if they lie in two months or more. Its state is
    that of its row with the smallest id. The index is null where no chain of
    properties valued in both months leads back to the first month.
    """
    observed = valuation_history(t).filter(F.col("valuation_type") != RENT)
    monthly = observed.groupBy("property_id", "valuation_type", F.trunc("valuation_date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(F.ln(F.col("value").cast("double"))).alias("logs"))
    # A series holds one entry per month, so its list stays short.
    series = monthly.groupBy("property_id", "valuation_type").agg(
        F.collect_list(F.struct("month", "n", "logs")).alias("months"), F.sum("n").alias("all_n"), F.sum("logs").alias("all_logs")) \
        .filter(F.size("months") >= 2)
    states = t.properties.filter(F.col("property_id").isNotNull()).groupBy("property_id") \
        .agg(F.min(F.struct("id", "state")).alias("first")).select("property_id", F.col("first.state").alias("state")) \
        .filter(F.col("state") != "")

    one = series.join(states, "property_id").select("state", "months", "all_n", "all_logs", F.explode("months").alias("at"))
    pairs = one.select("state", "all_n", "all_logs", "at", F.explode("months").alias("other"))
    same = F.col("at.month") == F.col("other.month")
    shared = F.col("at.n") * F.col("other.n") / F.col("all_n")
    cells = pairs.groupBy("state", F.col("at.month").alias("month"), F.col("other.month").alias("other")).agg(
        F.sum(F.when(same, F.col("at.n") - shared).otherwise(-shared)).alias("weight"),
        F.sum(F.when(same, F.col("at.logs") - F.col("at.n") * F.col("all_logs") / F.col("all_n"))).alias("target"),
        F.sum(F.when(same, F.col("at.n"))).alias("observations"))
    return cells.groupBy("state").applyInPandas(
        solve_months, "state string, month date, observations bigint, value_index double")


def home_value_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return home_value_index(read_tables(spark, folder))
