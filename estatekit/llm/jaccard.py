"""Exact Jaccard join of documents on word n-grams by prefix filtering.

A set of n tokens with a similarity of at least 0.8 to another one lacks at most
n / 5 of its tokens there. So with all tokens in one fixed order, two similar sets
share at least m of their first n / 5 + m tokens, and only these have to be listed:

1. Phrases that very many documents share come last in that order, the other tokens
   stand in the order of their hashes. Which phrases are frequent is read from a
   bounded sample of the documents. It only decides how many unlike documents are
   compared: any order finds every similar pair.
2. Tasks send the listed tokens as packed arrays, one row per batch and partition.
   Each partition sorts its tokens and links documents of like size with an equal
   one to the smallest of them; no pairs within a group are listed. Documents with
   fewer than m listed tokens in common with others have no partner and leave here.
3. Documents connected by such candidates are compared exactly: first each with
   the first of its group, which settles most; then only the documents left over
   with all others of the group, in blocks of bounded size.

Equal sets are one node throughout, so exact copies cost one entry per batch.

Words are separated by ASCII white space, with A-Z folded. Fewer words than n
make one token; a text without words (or null) is linked with nothing. Each row
counts by itself; rows that share a doc_id report the same smallest doc_id only
if they are linked. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.components import connected
from estatekit.llm.work import read_table, set_aside, staged, told_apart

SHINGLE = 5
TOKEN_BITS = 52
ROWS_PER_SLICE = 1 << (64 - TOKEN_BITS)
MASK = np.uint64((1 << TOKEN_BITS) - 1)
FLUSH = 1_000_000
#: Listed tokens that are sorted together in one task.
SORTED_TOGETHER = 1 << 21
#: Documents, about, in which frequent tokens are counted, and how many of them hold one.
SAMPLE = 1 << 14
FREQUENT = 3
#: Tokens in one side of a block that is compared in one task.
BLOCK_TOKENS = 1 << 21


def similar(common: np.ndarray, r: np.ndarray, s: np.ndarray) -> np.ndarray:
    return (common > 0) & (5 * common >= 4 * (r + s - common))


def shingle_sets(part: tx.Slice, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of each row of a slice, in order, and each row's bounds."""
    found = tx.words(part, tx.LOWER)
    windows, first = tx.ngrams(found, n)
    count = np.diff(found.bounds)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = tx.run_hashes(tx.prefix_sums(found.hashes), found.bounds[short], found.bounds[short + 1])
    row = np.concatenate((found.row[first], short)).astype(np.uint64)
    keys = np.unique(row << np.uint64(TOKEN_BITS) | np.concatenate((windows, whole)) >> np.uint64(64 - TOKEN_BITS))
    return keys & MASK, np.searchsorted(keys >> np.uint64(TOKEN_BITS), np.arange(part.rows + 1))


def set_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tx.mix(tokens), dtype=np.uint64)))
    return tx.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def listed_tokens(sizes: np.ndarray) -> np.ndarray:
    """How many of its first tokens a set lists."""
    return sizes // 5 + 1 + sizes // 10


def least_shared(sizes: np.ndarray) -> np.ndarray:
    """How many of them a similar set lists too, which may have a fifth fewer tokens."""
    return 1 + (4 * sizes + 4) // 5 // 10


def signatures(tokens: np.ndarray, bounds: np.ndarray,
               frequent: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the listed tokens of all sets, the row of each, and how many a similar set shares.

    The tokens of a set are in ascending order; those in ``frequent`` (ascending too) come last.
    """
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    rare = np.ones(len(tokens), dtype=bool)
    if len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] != tokens
    before = np.concatenate(([0], np.cumsum(rare)))
    first = before[bounds[:-1]]
    earlier = before[:-1] - first[row]
    place = np.where(rare, earlier, (before[bounds[1:]] - first)[row] + np.arange(len(tokens)) - bounds[row] - earlier)
    listed = place < listed_tokens(sizes)[row]
    return tx.mix(tokens[listed]), row[listed], least_shared(sizes)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.slices(batch.column("text"), most_rows=ROWS_PER_SLICE):
            yield pa.RecordBatch.from_pydict({"token": shingle_sets(part)[0].view(np.int64)})


def frequent_tokens(docs: DataFrame, rows: int) -> np.ndarray:
    """Tokens that several documents of a sample of bounded size hold, in ascending order."""
    sample = docs.select("text").sample(fraction=min(1.0, SAMPLE / max(1, rows)), seed=1)
    found = sample.mapInArrow(_tokens, "token long").groupBy("token").count() \
        .filter(F.col("count") >= FREQUENT).select("token").toArrow()
    return np.sort(found.column("token").to_numpy()).view(np.uint64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.slices(batch.column("text"), most_rows=ROWS_PER_SLICE):
            tokens, bounds = shingle_sets(part)
            rows = batch.slice(part.first, part.rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "text_key": rows.column("text_key"),
                "n_shingles": np.diff(bounds), "key": tx.signed(set_keys(tokens, bounds))})


def _pack(hashes: np.ndarray, keys: np.ndarray, sizes: np.ndarray, partitions: int) -> pa.RecordBatch:
    """One row per partition: its hashes, and the runs of them that belong to one set."""
    to = hashes % np.uint64(partitions)
    order = np.argsort(to.astype(np.uint32), kind="stable")
    to, short, keys = to[order], (hashes[order] >> np.uint64(32)).astype(np.uint32), keys[order]
    more = (hashes[order] >> np.uint64(24)).astype(np.uint8)
    sizes = sizes[order].astype(np.uint32)
    parts, first = np.unique(to, return_index=True)
    ends = np.append(first[1:], len(to))
    columns: dict[str, list[bytes]] = {"hashes": [], "more": [], "keys": [], "runs": [], "sizes": []}
    for a, b in zip(first, ends):
        own = keys[a:b]
        begin = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        columns["hashes"].append(short[a:b].tobytes())
        columns["more"].append(more[a:b].tobytes())
        columns["keys"].append(own[begin].tobytes())
        columns["sizes"].append(sizes[a:b][begin].tobytes())
        columns["runs"].append(np.diff(np.append(begin, b - a)).astype(np.uint32).tobytes())
    return pa.RecordBatch.from_pydict({"part": pa.array(parts.astype(np.int32), pa.int32()),
                                       **{k: pa.array(v, pa.binary()) for k, v in columns.items()}})


def _signatures(partitions: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        size = 0
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in tx.slices(batch.column("text"), most_rows=ROWS_PER_SLICE):
                tokens, bounds = shingle_sets(part)
                keys = set_keys(tokens, bounds)
                new = np.zeros(len(keys), dtype=bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= ~np.isin(keys, seen) & (np.diff(bounds) > 0)
                seen = np.concatenate((seen, keys[new]))
                n = np.diff(bounds)
                tokens, bounds = tokens[np.repeat(new, n)], np.concatenate(([0], np.cumsum(n[new])))
                hashes, row, _ = signatures(tokens, bounds, frequent)
                waiting.append((hashes, keys[new][row], n[new][row]))
                size += len(hashes)
                if size > FLUSH:
                    yield _pack(*map(np.concatenate, zip(*waiting)), partitions)
                    waiting, size, seen = [], 0, np.zeros(0, np.uint64)
        if size:
            yield _pack(*map(np.concatenate, zip(*waiting)), partitions)

    return run


def repeated(values: np.ndarray) -> np.ndarray:
    """Places of the values that occur more than once, in the values' order."""
    order = np.argsort(values, kind="stable")
    again = np.concatenate((values[order][1:] == values[order][:-1], [False]))[:len(order)]
    return order[again | np.concatenate(([False], again[:-1]))[:len(order)]]


def _collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every set to the smallest one of like size that lists the same token (that one too).

    Hashes have 40 bits: with fewer, the sets that agree by accident grow with the
    square of the input and join unlike documents to one huge group.
    """
    arrays: dict[str, list[np.ndarray]] = {"hashes": [], "more": [], "keys": [], "sizes": []}
    for batch in batches:
        for h, more, k, sizes, runs in zip(*(batch.column(c) for c in ("hashes", "more", "keys", "sizes", "runs"))):
            runs = np.frombuffer(runs.as_buffer(), np.uint32)
            arrays["hashes"].append(np.frombuffer(h.as_buffer(), np.uint32))
            arrays["more"].append(np.frombuffer(more.as_buffer(), np.uint8))
            arrays["keys"].append(np.repeat(np.frombuffer(k.as_buffer(), np.uint64), runs))
            arrays["sizes"].append(np.repeat(np.frombuffer(sizes.as_buffer(), np.uint32), runs))
    if not arrays["hashes"]:
        return
    h, more, k, n = (np.concatenate(arrays.pop(c)) for c in tuple(arrays))
    order = repeated(h)
    h, k, n = h[order].astype(np.uint64) << np.uint64(8) | more[order], k[order], n[order].astype(np.int64)
    order = repeated(h)
    if not len(order):
        return
    h, k, n = h[order], k[order], n[order]
    order = np.lexsort((n, h))
    h, k, n = h[order], k[order], n[order]
    # Where the next larger set is over a quarter larger, no set beyond is similar to one before.
    begin = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (4 * n[1:] > 5 * n[:-1]))))
    times = np.diff(np.append(begin, len(h)))
    center, last = np.minimum.reduceat(k, begin), np.maximum.reduceat(k, begin)
    several = np.repeat(center != last, times)  # copies of one set in several batches are no pair
    if not several.any():
        return
    k, center, n, h = k[several], np.repeat(center, times)[several], n[several], h[several]
    order = np.lexsort((h, center, k))
    k, center, n, h = k[order], center[order], n[order], h[order]
    new = np.concatenate(([True], (k[1:] != k[:-1]) | (center[1:] != center[:-1])))
    once = new | np.concatenate(([True], h[1:] != h[:-1]))
    first = np.flatnonzero(new)
    yield pa.RecordBatch.from_pydict({
        "node": tx.signed(k[first]), "link": tx.signed(center[first]),
        "hits": np.add.reduceat(once.astype(np.int64), first), "needed": least_shared(n[first])})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.slices(batch.column("text"), most_rows=ROWS_PER_SLICE):
            tokens, bounds = shingle_sets(part)
            rows = batch.slice(part.first, part.rows)
            # An id may stand for several texts: keep the one that was asked for.
            right = np.flatnonzero(tx.signed(set_keys(tokens, bounds)) == rows.column("node").to_numpy())
            rows = rows.take(pa.array(right))
            yield pa.RecordBatch.from_pydict({
                "grp": rows.column("grp"), "node": rows.column("node"), "n": np.diff(bounds)[right],
                "tokens": pa.array([tokens[bounds[r]:bounds[r + 1]].tobytes() for r in right], pa.binary())})


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flags = []
        for a, b in zip(batch.column("tokens"), batch.column("center")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            flags.append(bool(similar(np.int64(common), len(a), len(b))))
        yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in ("grp", "node", "n")},
                                          "settled": pa.array(flags, pa.bool_())})


def _links(table: pa.Table) -> pa.Table:
    """Links within one block that connect documents not connected before.

    Left-over documents are compared with every document of the block through an
    inverted index; settled ones start as one connected group.
    """
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("tokens")]
    node, settled = table.column("node").to_numpy(), table.column("settled").to_numpy()
    size = np.array([len(s) for s in sets])
    everything = np.concatenate(sets)
    order = np.argsort(everything, kind="stable")
    everything, owner = everything[order], np.repeat(np.arange(len(sets)), size)[order]
    label = np.where(settled, -1, np.arange(len(sets)))
    found = []
    for q in np.flatnonzero(~settled):
        low, high = (np.searchsorted(everything, sets[q], side=s) for s in ("left", "right"))
        n = high - low
        hits = owner[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        partners = np.flatnonzero(similar(np.bincount(hits, minlength=len(sets)), size, size[q]))
        groups, where = np.unique(label[partners], return_index=True)
        if len(groups) > 1 or (len(groups) == 1 and groups[0] != label[q]):
            found += [(node[q], node[partners[w]]) for g, w in zip(groups, where) if g != label[q]]
            label[np.isin(label, groups)] = label[q] = groups.min()
    return pa.table({"node": pa.array([a for a, _ in found], pa.int64()), "link": pa.array([b for _, b in found], pa.int64())})


def _left_over(judged: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that documents unlike the first of their group have with the others."""
    block = F.greatest(F.lit(1), F.ceil(F.col("size") / BLOCK_TOKENS)).cast("int")
    sizes = judged.groupBy("grp").agg(F.sum(F.when(F.col("settled"), F.col("n")).otherwise(0)).alias("sure"),
                                      F.sum(F.when(~F.col("settled"), F.col("n")).otherwise(0)).alias("size")) \
        .filter(F.col("size") > 0).withColumn("open_blocks", block) \
        .withColumn("size", F.col("sure")).withColumn("sure_blocks", block).select("grp", "open_blocks", "sure_blocks")
    rows = judged.join(staged(sizes, "group-sizes"), "grp")  # written, so that Spark can split a large group
    own = F.pmod(F.xxhash64("node"), F.when(F.col("settled"), F.col("sure_blocks")).otherwise(F.col("open_blocks")))
    # Written too: few columns, so that Spark knows when the tokens can stay where they are.
    rows = staged(rows.withColumn("own", own.cast("int")), "unsettled-groups")
    across_open = F.sequence(F.lit(0), F.col("open_blocks") - 1)
    task = F.when(F.col("settled"), F.transform(across_open, lambda o: F.struct(
        F.lit(True).alias("sure"), o.alias("a"), F.col("own").alias("b")))).otherwise(F.concat(
            F.transform(F.sequence(F.lit(0), F.col("sure_blocks") - 1), lambda s: F.struct(
                F.lit(True).alias("sure"), F.col("own").alias("a"), s.alias("b"))),
            F.transform(across_open, lambda o: F.struct(
                F.lit(False).alias("sure"), F.least(F.col("own"), o).alias("a"), F.greatest(F.col("own"), o).alias("b")))))
    return rows.join(sets.select("node", "tokens"), "node").select("grp", "node", "settled", "tokens", F.explode(task).alias("task")) \
        .groupBy("grp", "task").applyInArrow(_links, "node long, link long")


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, text_key.

    ``component_id`` is the smallest doc_id that links lead to, itself included.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sizes = staged(docs.mapInArrow(_sizes, "doc_id long, text_key long, n_shingles long, key long"), "shingle-sizes")

    rows, tokens = sizes.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    # Few partitions: each one reports on its own the tokens that two sets share.
    partitions = max(spark.sparkContext.defaultParallelism, int(listed_tokens(tokens)) // SORTED_TOGETHER + 1)
    shared = docs.select("text").mapInArrow(
        _signatures(partitions, frequent_tokens(docs, rows)),
        "part int, hashes binary, more binary, keys binary, runs binary, sizes binary") \
        .repartition(partitions, "part").mapInArrow(_collide, "node long, link long, hits long, needed long")
    # A set has at most as many links as listed tokens, so its links fit in one row.
    partnered = staged(shared.groupBy("node").agg(
        F.sum("hits").alias("hits"), F.min("needed").alias("needed"), F.collect_set("link").alias("links"))
        .filter(F.col("hits") >= F.col("needed")).select("node", "links"), "partnered-documents")
    # Sets that only connect others have no partner. The smallest of those left serves as the group's first.
    groups = connected(partnered.select("node", F.explode("links").alias("link")))
    groups = staged(groups.join(partnered.select("node"), "node"), "candidate-groups")
    firsts = staged(groups.groupBy("component").agg(F.min("node").alias("grp"), F.count("*").alias("members"))
                    .filter("members > 1").select("component", "grp"), "first-candidates")
    groups = groups.join(firsts, "component").select("node", "grp")

    first = sizes.filter(F.col("n_shingles") > 0).groupBy("key").agg(F.min("doc_id").alias("id"))
    # Written, so that Spark knows its size and moves the texts only where it is large.
    wanted = staged(groups.join(first, F.col("node") == F.col("key")).select("id", "node", "grp"), "candidate-documents")
    asked, _ = told_apart(docs, F.col("doc_id"), wanted.select("id"))
    sets = staged(asked.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("grp", "node", "text")
                  .mapInArrow(_sets, "grp long, node long, n long, tokens binary"), "candidate-sets")
    centers = sets.filter(F.col("node") == F.col("grp")).select("grp", F.col("tokens").alias("center"))
    judged = staged(sets.join(centers, "grp").mapInArrow(
        _settle, "grp long, node long, n long, settled boolean"), "settled-sets")

    links = judged.filter("settled").select("node", F.col("grp").alias("link")).unionAll(_left_over(judged, sets))
    nodes = connected(links)
    marked = sizes.join(nodes, F.when(F.col("n_shingles") > 0, F.col("key")) == F.col("node"), "left") \
        .withColumn("label", F.when(F.col("n_shingles") > 0, F.coalesce("component", "key")))
    smallest = staged(marked.filter(F.col("label").isNotNull()).groupBy(F.col("label").alias("of"))
                      .agg(F.min("doc_id").alias("smallest")), "first-documents")
    return marked.join(smallest, F.col("label") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "text_key")


def keep_one_each(documents: DataFrame) -> DataFrame:
    """The documents without those that a document of smaller id is linked to."""
    gone = staged(similar_documents(documents).filter(F.col("doc_id") != F.col("component_id"))
                  .select(F.col("doc_id").alias("_gone"), F.col("text_key").alias("_gone_text")).distinct(), "near-copies")
    packed, restored = set_aside(documents, "doc_id", "text")
    doubtful, sure = told_apart(packed, F.col("doc_id").cast("long"), gone.select("_gone"))
    return restored(sure.unionAll(doubtful.join(gone, (F.col("doc_id").cast("long") == F.col("_gone"))
                                                & (F.xxhash64("text") == F.col("_gone_text")), "left_anti")))


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(read_table(spark, folder)).drop("text_key")
