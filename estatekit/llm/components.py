"""Connected components of very large link tables, where one node may hold most links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.llm.work import staged

#: Links that a task brings together at a time.
TOGETHER = 1 << 20


def local_components(node: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and for each the smallest node it is connected to."""
    names, places = np.unique(np.concatenate((node, link)), return_inverse=True)
    a, b = places[:len(node)], places[len(node):]
    label = np.arange(len(names))
    while len(apart := np.flatnonzero(label[a] != label[b])):
        one, other = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]
    return names, names[label]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by shorter ones: from every node to the smallest it is connected to here."""
    waiting: list[pa.RecordBatch] = []

    def together() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        node, first = local_components(table.column("node").to_numpy(), table.column("link").to_numpy())
        return pa.RecordBatch.from_pydict({"node": node, "link": first})

    for batch in batches:
        waiting.append(batch)
        if sum(len(b) for b in waiting) >= TOGETHER:
            yield together()
            waiting = []
    if waiting:
        yield together()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of links node - link between long values, named by the component's smallest node.

    Tasks first join the links they hold. Then each round gives every link's end
    the smallest label of its nodes, every node the smallest of its ends, and at
    last that label's own label. Labels only fall, so their sum tells when nothing
    changed. Each joined side is a written table: Spark then splits the rows of a
    node that very many others are linked with.
    """
    edges = staged(links.select("node", "link").mapInArrow(_stars, "node long, link long"), "links")
    labels = staged(edges.groupBy("node").agg(F.min("link").alias("component")), "labels")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        by_link = staged(edges.join(labels, "node").groupBy("link").agg(F.min("component").alias("component")), "labels")
        by_node = staged(edges.join(by_link, "link").groupBy("node").agg(F.min("component").alias("component")), "labels")
        onward = by_node.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = staged(by_node.join(onward, "component").select("node", F.col("next").alias("component")), "labels")
