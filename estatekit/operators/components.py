"""Connected components of a bipartite node-link graph, on DataFrames.

Nodes that share a link value are connected; components are closed under
chains of any length. Each round (1) takes, per link, the smallest label of
its nodes, (2) gives each node the smallest label over its links, and
(3) jumps every label to its own label's label, which halves chain lengths.
Every step is a grouped minimum (combined map-side, so a hot link stays
cheap) or an equi-join on a key with one row per value on one side, which
adaptive execution splits when a component is huge. Links that only one node
has connect nothing and take no part in the rounds, nor do nodes without any
other link: such a node is a component of its own. Shared links are looked up by
their hash, which is shorter; a link taken for a shared one by accident changes
nothing. Each round is written to the session's work folder, so lineage
stays short and a lost executor only repeats the current round. Rounds
continue until no label changes: there is no cap that could cut a long chain
short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.session import written_once


def connected_components(edges: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """(node, component, size): the smallest node of the component, and its number of nodes.

    ``edges`` holds (node, link) pairs, which may repeat; nodes with no link are
    not listed. Node values must be non-null and comparable.
    """
    given = edges.select(F.col(node).alias("n"), F.col(link).alias("k")) \
        .filter(F.col("n").isNotNull() & F.col("k").isNotNull())
    hashed = given.withColumn("h", F.xxhash64("k"))
    shared = written_once(hashed.groupBy("h").agg(F.min("n").alias("first"), F.max("n").alias("last"))
                          .filter(F.col("first") != F.col("last")).select("h"), "shared-links")
    pairs = written_once(hashed.join(shared, "h").select("n", "k").distinct(), "linked-nodes")
    labels = written_once(pairs.select("n").distinct().withColumn("label", F.col("n")), "labels")

    while True:
        per_link = pairs.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
        per_node = pairs.join(per_link, "k").groupBy("n").agg(F.min("kl").alias("nl"))
        spread = labels.join(per_node, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"))
        target = spread.select(F.col("n").alias("t"), F.col("label").alias("tl"))
        jumped = written_once(spread.join(target, spread["label"] == target["t"], "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("tl"), F.col("label"))).alias("label")), "labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "n") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return given.select("n").distinct().join(labels.join(sizes, "label"), "n", "left").select(
        F.col("n").alias(node), F.coalesce("label", "n").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))
