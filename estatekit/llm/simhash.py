"""Near duplicates by SimHash fingerprints, found by multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half of the text's
3-word shingles, repeats included, each hashed with XXH64. Texts are linked when
their fingerprints differ in at most 3 bits:

1. A fingerprint has two segments of 32 bits. Of 3 differing bits at most one lies
   in one of the two segments, so each segment's table is asked for the segment
   itself and for all values one bit away. Two values one bit apart have an odd and
   an even number of set bits, so only odd ones ask for their neighbours.
2. Tasks send these lookups as packed arrays, one row per batch and partition. A
   partition sorts what it gets, and compares whole fingerprints only where a looked
   up value is held by some fingerprint.
3. Of each group of equal lookups only the links of a spanning forest are returned,
   never all pairs. A group beyond ``GROUP`` fingerprints is cut into blocks, and
   Spark compares each two blocks in a task of its own.

Equal fingerprints are one node throughout, so copies cost one entry per batch.

Words are separated by ASCII white space, with A-Z folded. Fewer than 3 words make
one shingle. A text without words (or null) has fingerprint zero, and is linked like
any other. A text is read whole, however long. Each row counts by itself, also where
ids repeat; a null id stays null unless a link leads to a smaller one. An empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.components import connected
from estatekit.llm.work import read_table, staged

SHINGLE = 3
SEED = 42
DIFFERENT = 3
HALF = 32
#: Fingerprints with equal lookups that one task compares.
GROUP = 1 << 14
FLUSH = 1 << 21
#: Bit 0 of each byte of a 64-bit value.
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(part: tx.Slice, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of a slice, and each row's bounds."""
    found = tx.words(part, tx.LOWER)
    data = tx.LOWER[part.data]
    # Words move together, so that one space parts them and a shingle is one piece of the text.
    length = found.ends - found.starts
    end = np.cumsum(length + 1) - 1
    start = end - length
    joined = np.full(int(end[-1]) + 1 if len(end) else 0, 32, dtype=np.uint8)
    shift = np.repeat(found.starts - start, length)
    place = np.arange(len(shift)) + np.repeat(np.arange(len(length)), length)
    joined[place] = data[place + shift]
    count = np.diff(found.bounds)
    shingles = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(shingles)))
    first = np.repeat(found.bounds[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    last = np.minimum(first + n, np.repeat(found.bounds[1:], shingles)) - 1
    body, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(body[a:b], SEED) for a, b in zip(start[first].tolist(), end[last].tolist())]
    return np.array(hashes, dtype=np.uint64), bounds


def majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row the bits set in over half of its hashes."""
    rows = len(bounds) - 1
    out = np.zeros(rows, dtype=np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    # Eight bits are counted at once, one per byte, in runs too short to overflow.
    begin, size = bounds[filled], np.diff(bounds)[filled]
    runs = -(-size // 255)
    first = np.cumsum(runs) - runs
    at = np.repeat(begin, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first, runs))
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & LANES, at)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        often = np.ascontiguousarray((2 * counts > size[:, None]).astype(np.uint8))
        out[filled] |= often.view(np.uint64).ravel() << np.uint64(bit)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(part.first, part.rows),
                "node": tx.signed(majority(*shingle_hashes(part)))})


def lookups(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (table and segment value, fingerprint, held) entries: held ones are in the table, others ask it."""
    keys, owners, held = [], [], []
    low = np.uint64((1 << HALF) - 1)
    for table in (0, 1):
        own = prints >> np.uint64(HALF * table) & low
        odd = np.flatnonzero(np.bitwise_count(own) & 1)
        near = own[odd][:, None] ^ (np.uint64(1) << np.arange(HALF, dtype=np.uint64))
        for values, owner in ((own, prints), (near.ravel(), np.repeat(prints[odd], HALF))):
            keys.append(tx.mix(values + (np.uint64(table) << np.uint64(HALF))))
            owners.append(owner)
            held.append(np.full(len(values), values is own))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(held)


def _send(partitions: int):
    """Lookups of distinct fingerprints as packed arrays, one row per partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.unique(batch.column("node").to_numpy().view(np.uint64))
            for at in range(0, len(prints), FLUSH // HALF):
                keys, owners, held = lookups(prints[at:at + FLUSH // HALF])
                # The highest bit of the key tells held entries from asking ones.
                keys = keys >> np.uint64(1) | held.astype(np.uint64) << np.uint64(63)
                to = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(partitions)
                order = np.argsort(to, kind="stable")
                parts, first = np.unique(to[order], return_index=True)
                cuts = list(zip(first, np.append(first[1:], len(order))))
                yield pa.RecordBatch.from_pydict({
                    "part": parts.astype(np.int32),
                    "keys": pa.array([keys[order[a:b]].tobytes() for a, b in cuts], pa.binary()),
                    "prints": pa.array([owners[order[a:b]].tobytes() for a, b in cuts], pa.binary())})

    return run


def forest(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints which chains of small differences connect."""
    left = np.unique(prints)
    ends: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    while len(left):
        waiting, left = [left[:1]], left[1:]
        while waiting and len(left):
            group = waiting.pop()
            for at in group:
                near = np.bitwise_count(left ^ at) <= DIFFERENT
                if near.any():
                    ends.append(left[near])
                    starts.append(np.full(len(ends[-1]), at))
                    waiting.append(ends[-1])
                    left = left[~near]
    if not ends:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate(ends), np.concatenate(starts)


def _found(node: np.ndarray, link: np.ndarray, group: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "node": tx.signed(node), "link": tx.signed(link),
        "grp": pa.nulls(len(node), pa.int64()) if group is None else tx.signed(group)})


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints with equal lookups; members of large groups are passed on."""
    got = [[np.frombuffer(x.as_buffer(), np.uint64) for c in ("keys", "prints") for x in batch.column(c)] for batch in batches]
    keys = np.concatenate([np.zeros(0, np.uint64), *(x for own in got for x in own[:len(own) // 2])])
    prints = np.concatenate([np.zeros(0, np.uint64), *(x for own in got for x in own[len(own) // 2:])])
    held, keys = keys >> np.uint64(63), keys & np.uint64((1 << 63) - 1)
    tables = np.unique(keys[held > 0])
    if not len(tables):
        return
    asked = tables[np.minimum(np.searchsorted(tables, keys), len(tables) - 1)] == keys
    keys, prints = keys[asked], prints[asked]
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (prints[1:] != prints[:-1])))  # one entry per batch so far
    keys, prints = keys[new], prints[new]
    begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.append(begin, len(keys)))

    for n in np.unique(size[(size > 1) & (size <= 8)]):
        groups = prints[begin[size == n][:, None] + np.arange(n)]
        for a in range(n):
            for b in range(a):
                near = np.bitwise_count(groups[:, a] ^ groups[:, b]) <= DIFFERENT
                yield _found(groups[near, a], groups[near, b])
    for at in np.flatnonzero(size > 8):
        members = prints[begin[at]:begin[at] + size[at]]
        if len(members) <= GROUP:
            yield _found(*forest(members))
        else:
            yield _found(members, members, np.full(len(members), keys[begin[at]]))


def _two_blocks(table: pa.Table) -> pa.Table:
    node, link = forest(table.column("node").to_numpy().view(np.uint64))
    return pa.table({"node": tx.signed(node), "link": tx.signed(link)})


def links(prints: DataFrame) -> DataFrame:
    """(node, link) pairs of distinct fingerprints that connect all near ones."""
    spark = prints.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = staged(prints.mapInArrow(_send(partitions), "part int, keys binary, prints binary")
                 .repartition(partitions, "part").mapInArrow(_meet, "node long, link long, grp long"), "near-fingerprints")
    large = met.filter("grp is not null")
    blocks = large.groupBy("grp").agg(F.ceil(F.count("*") * 2 / GROUP).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    compared = large.join(blocks, "grp").select("grp", "node", F.explode(pairs).alias("task")) \
        .groupBy("grp", "task").applyInArrow(_two_blocks, "node long, link long")
    return met.filter("grp is null").select("node", "link").unionAll(compared).distinct()


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (hexadecimal) and component_id.

    ``component_id`` is the smallest doc_id that links lead to, itself included.
    """
    docs = staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(_fingerprints, "doc_id long, node long"), "fingerprints")
    smallest = staged(docs.groupBy("node").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    component = connected(links(smallest.select("node")))
    named = smallest.join(component, "node", "left").select(
        "node", "smallest", F.coalesce("component", "node").alias("component"))
    first = staged(named.groupBy("component").agg(F.min("smallest").alias("component_id")), "first-documents")
    # Both sides are read from storage, so that Spark can split what many documents share.
    of_print = staged(named.join(first, "component").select("node", "component_id"), "fingerprint-groups")
    return docs.join(of_print, "node").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of the folder's ``documents``."""
    return similar_fingerprints(read_table(spark, folder))
