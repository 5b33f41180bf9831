"""Finding benchmark items inside documents by greedy string tiling.

Two texts are tiled by repeatedly taking the longest run of words that both
still have free, until no run of ``MIN_TILE`` words is left. Runs are found by
comparing rolling hashes (running Karp-Rabin), and the share of an item's words
under tiles is its coverage. Tiles may lie in any order, so a passage whose
sentences were moved around is found as well as a literal one.

Only pairs that share enough word sequences are tiled. The sequences of the
benchmark first set bits in a map of fixed size, which every scan task gets;
what passes it is joined exactly. The map's size does not depend on the data.

Words are separated by ASCII white space and compared with A-Z folded. Items
with fewer than ``MIN_TILE`` words and null texts never match. Repeated items
and documents are reported for each of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.work import read_table, set_aside, staged

MIN_TILE = 5
#: Share of an item's words that a document must hold.
COVERAGE = 0.6
MAP_BITS = 23


def free_windows(sums: np.ndarray, used: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``size`` words without a marked word."""
    if len(used) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    marked = np.concatenate(([0], np.cumsum(used)))
    starts = np.flatnonzero(marked[size:] == marked[:-size])
    return starts, tx.run_hashes(sums, starts, starts + size)


def tiles(item: np.ndarray, text: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: (start in item, start in text, length)."""
    sums = tx.prefix_sums(item), tx.prefix_sums(text)
    used = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    found, size = [], min(len(item), len(text))
    while size >= least:
        (a, ha), (b, hb) = (free_windows(s, u, size) for s, u in zip(sums, used))
        order = np.argsort(hb, kind="stable")
        at = np.searchsorted(hb[order], ha)
        hit = at < len(hb)
        hit[hit] = hb[order[at[hit]]] == ha[hit]
        if not hit.any():
            # The longest common run is shorter: halve the search length, then close in on it.
            low, high = least, size - 1
            while low <= high:
                middle = (low + high) // 2
                ha, hb = (free_windows(s, u, middle)[1] for s, u in zip(sums, used))
                if np.isin(ha, hb).any():
                    low = middle + 1
                else:
                    high = middle - 1
            size = high
            continue
        for i in np.flatnonzero(hit):
            start = int(a[i])
            if used[0][start:start + size].any():
                continue
            k = int(at[i])
            while k < len(hb) and hb[order[k]] == ha[i]:
                other = int(b[order[k]])
                if not used[1][other:other + size].any():
                    used[0][start:start + size] = used[1][other:other + size] = True
                    found.append((start, other, size))
                    break
                k += 1
    return found


def _seeds(least: int, allowed: np.ndarray | None):
    """Distinct word sequences of each text; with ``allowed`` only those whose bit is set."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                found = tx.words(part, tx.LOWER)
                h, first = tx.ngrams(found, least)
                row = found.row[first]
                if allowed is not None:
                    bit = h & np.uint64((1 << MAP_BITS) - 1)
                    passed = (allowed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    h, row = h[passed], row[passed]
                take = pa.array(row + part.first)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(take), "key": batch.column("key").take(take),
                    "seed": tx.signed(h), "n": pa.array(np.diff(found.bounds)[row], pa.int64())})

    return seeds


def _tile(coverage: float, least: int):
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, item_id, text, item in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "item_id", "text", "item"))):
                pair = [tx.words(next(tx.slices(pa.array([x]), len(x) * 4 + 1)), tx.LOWER).hashes for x in (item, text)]
                found = tiles(*pair, least)
                covered = sum(n for *_, n in found) / max(1, len(pair[0]))
                if covered >= coverage:
                    rows.append((doc, item_id, covered, len(found), sorted((b, b + n) for _, b, n in found), key))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([r[0] for r in rows], pa.int64()), "text_key": pa.array([r[5] for r in rows], pa.int64()),
                "item_id": pa.array([r[1] for r in rows], pa.int64()),
                "coverage": pa.array([r[2] for r in rows], pa.float64()), "n_tiles": pa.array([r[3] for r in rows], pa.int64()),
                "word_spans": pa.array([[{"start": a, "end": b} for a, b in r[4]] for r in rows],
                                       pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return tile


def find_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      least: int = MIN_TILE) -> DataFrame:
    """(doc_id, text_key, item_id, coverage, n_tiles, word_spans) for each item that a document holds."""
    schema = "id long, key long, seed long, n long"
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    texts = items.groupBy("key").agg(F.min("text").alias("text"))
    seeds = staged(texts.select(F.lit(0).cast("long").alias("id"), "key", "text").mapInArrow(
        _seeds(least, None), schema).groupBy("id", "key", "seed", "n").agg(F.count(F.lit(1)).alias("times")), "benchmark-seeds")
    # At most 2**MAP_BITS rows, whatever the benchmark's size.
    bits = seeds.select(F.col("seed").bitwiseAND((1 << MAP_BITS) - 1).alias("bit")).distinct().toPandas()["bit"]
    allowed = np.zeros(1 << MAP_BITS, dtype=np.uint8)
    allowed[bits.to_numpy(dtype=np.int64)] = 1
    allowed = np.packbits(allowed, bitorder="little")

    docs = documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    held = docs.mapInArrow(_seeds(least, allowed), schema).select("id", F.col("key").alias("doc_key"), "seed").distinct()
    # Covering so many words with tiles takes at least one shared sequence for every ``least`` of them,
    # counted as often as the item repeats it.
    pairs = held.join(seeds.select("seed", "key", "n", "times"), "seed").groupBy("id", "doc_key", "key") \
        .agg(F.sum("times").alias("shared"), F.max("n").alias("n")) \
        .filter(F.col("shared") * least >= F.least(coverage * F.col("n"), F.lit(4.0 * least)))
    pairs = staged(pairs, "contaminated-pairs")
    with_text = docs.withColumnRenamed("key", "own_key").join(
        pairs.select(F.col("id").alias("pair_id"), "doc_key", "key"),
        F.col("id").eqNullSafe(F.col("pair_id")) & (F.col("own_key") == F.col("doc_key")))
    return with_text.join(texts.withColumnRenamed("text", "item"), "key") \
        .join(items.select(F.col("id").alias("item_id"), "key"), "key") \
        .select(F.col("id").alias("doc_id"), F.col("own_key").alias("text_key"), "item_id", "text", "item") \
        .mapInArrow(_tile(coverage, least),
                    "doc_id long, text_key long, item_id long, coverage double, n_tiles long, "
                    "word_spans array<struct<start:bigint,end:bigint>>")


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    found = staged(find_contaminated(documents, benchmark).select(
        F.col("doc_id").alias("_found"), F.col("text_key").alias("_found_text")).distinct(), "contaminated")
    packed, restored = set_aside(documents, "doc_id", "text")
    return restored(packed.join(found, F.col("doc_id").cast("long").eqNullSafe(F.col("_found"))
                                & (F.xxhash64("text") == F.col("_found_text")), "left_anti"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with each item and its coverage."""
    return find_contaminated(read_table(spark, folder), read_table(spark, folder, "benchmark")).drop("text_key")
