"""Ranked lexical search over all documents with hashed max-sketches.

The index holds one row per document: its number of terms, its distinct terms with
their counts, and a sketch. Terms are hashed to the sketch's coordinates, and each
coordinate keeps the largest count. A term's impact on a document's score grows with
its count alone, so looking up a query's terms there gives a limit that the true
score can't exceed. A sketch has at least four coordinates per distinct term.

A search reads the index in tasks:

1. Document frequencies of the queries' terms are counted over the whole index.
2. The sketches of many documents are looked up for all queries at once, which is one
   matrix product. For each query, documents are then scored exactly from their terms
   in descending order of their limits, until the next limit is below the score of the
   k-th best so far.
3. The best of all tasks are merged in two steps, so that no task gets too many rows.

Queries are taken in blocks of bounded size, and only those reach the driver.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z folded; they
are compared by 64-bit hashes. Texts are read whole, however long. A null text has no
terms, and a document without terms is never found. Repeated documents each count.
Equal query rows count once; rows that share an id but not the text are ranked apart.
Queries without terms, and any query on an empty table, return no rows. Null ids are
returned as such, after others of equal score. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.work import read_table, staged

IS_TERM = np.zeros(256, dtype=bool)
IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: The largest count a sketch tells apart; it stands for all larger ones too.
MOST = 255
#: Coordinates of a sketch per distinct term, at least.
ROOM = 4
#: Sketch cells looked up at once.
CELLS = 1 << 22
#: Text bytes of the queries that are searched for together.
QUERY_BYTES = 1 << 22
#: Parts in which the tasks' results are merged first.
MERGED = 256
LAST = np.iinfo(np.int64).max

INDEX = "doc_id long, length long, sketch binary, terms binary, counts binary"


def terms(part: tx.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice in order, and each row's bounds."""
    starts, ends = tx.edges(IS_TERM[part.data], part.bounds)
    hashes = tx.run_hashes(tx.prefix_sums(tx.BYTE_VALUES[tx.LOWER][part.data]), starts, ends)
    return hashes, np.searchsorted(starts, part.bounds)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            hashes, bounds = terms(part)
            row = np.repeat(np.arange(part.rows), np.diff(bounds))
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            new = np.flatnonzero(np.concatenate((np.ones(min(1, len(row)), bool), (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))))
            count = np.diff(np.append(new, len(row)))
            hashes, row = hashes[new], row[new]
            distinct = np.searchsorted(row, np.arange(part.rows + 1))
            size = 1 << np.ceil(np.log2(np.maximum(ROOM * np.diff(distinct), 64))).astype(np.int64)
            cells = np.concatenate(([0], np.cumsum(size)))
            sketch = np.zeros(cells[-1], dtype=np.uint8)
            at = cells[row] + (hashes & (size[row] - 1).astype(np.uint64)).astype(np.int64)
            np.maximum.at(sketch, at, np.minimum(count, MOST).astype(np.uint8))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(part.first, part.rows), "length": np.diff(bounds),
                "sketch": _packed(sketch, cells), "terms": _packed(hashes, distinct),
                "counts": _packed(count.astype(np.uint32), distinct)})


def build_index(documents: DataFrame) -> DataFrame:
    """The index of (doc_id, text) rows, written to shared storage."""
    return staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index, INDEX),
                  "search-index")


@dataclass
class Queries:
    """The distinct terms of some queries, and how often each query holds each of its terms."""

    vocabulary: np.ndarray
    #: For each query the places of its terms in the vocabulary, and their weights.
    places: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        found = []
        for part in tx.slices(pa.array(texts, pa.string())):
            hashes, bounds = terms(part)
            found += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
        vocabulary = np.unique(np.concatenate([h for h, _ in found]))
        return cls(vocabulary, [np.searchsorted(vocabulary, h) for h, _ in found], [n for _, n in found])


def _frequencies(vocabulary: np.ndarray):
    """Per task: documents holding each term, then documents with terms, then all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint64)
            place = np.minimum(np.searchsorted(vocabulary, held), len(vocabulary) - 1)
            total[:-2] += np.bincount(place[vocabulary[place] == held], minlength=len(vocabulary))
            length = batch.column("length").to_numpy()
            total[-2:] += np.count_nonzero(length), length.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": used, "total": total[used]})

    return run


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return np.int64(1_000_000_000) * count // np.maximum(1000 * count + 12 * norm, 1)


class _Best:
    """The k best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must reach to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search(queries: Queries, k: int, documents: int, length: int):
    vocabulary = queries.vocabulary

    def norms(sizes: np.ndarray) -> np.ndarray:
        return np.array([75 + 25 * n * documents // length for n in sizes.tolist()], dtype=np.int64)

    def limits(sketches: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """For all documents (rows) and queries what the score can reach at most."""
        cell = (vocabulary & np.uint64(sketches.shape[1] - 1)).astype(np.int64)
        used, column = np.unique(cell, return_inverse=True)
        weights = np.zeros((len(used), len(queries.places)))
        for q, (place, weight) in enumerate(zip(queries.places, queries.weights)):
            np.add.at(weights[:, q], column[place], weight)
        count = sketches[:, used].astype(np.int64)
        high = np.where(count == MOST, 1_000_000, impact(count, norm[:, None]))
        return high.astype(np.float64) @ weights  # whole numbers below 2**53: no rounding

    def rescore(best: list[_Best], rows: pa.RecordBatch, limit: np.ndarray, norm: np.ndarray) -> None:
        """Score documents exactly, those of the highest limits first."""
        ids = rows.column("doc_id").fill_null(LAST).to_numpy()
        held = rows.column("terms").to_pylist()
        row = np.repeat(np.arange(len(held)), [len(h) // 8 for h in held])
        held = np.frombuffer(b"".join(held), np.uint64)
        count = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint32).astype(np.int64)
        place = np.minimum(np.searchsorted(vocabulary, held), len(vocabulary) - 1)
        known = vocabulary[place] == held
        # The entry in front keeps the table from being empty.
        keys, count = np.append(-1, (row * len(vocabulary) + place)[known]), np.append(0, count[known])
        for q in np.flatnonzero(limit.max(axis=0) >= [b.least for b in best]):
            order, step = np.argsort(-limit[:, q], kind="stable"), k
            while len(order) and limit[order[0], q] >= best[q].least:
                now, order = order[:step], order[step:]
                now = now[limit[now, q] >= best[q].least]
                wanted = now[:, None] * len(vocabulary) + queries.places[q]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                times = np.where(keys[at] == wanted, count[at], 0)
                best[q].add((impact(times, norm[now, None]) * queries.weights[q]).sum(axis=1), ids[now])
                step *= 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries.places]
        for batch in batches:
            sizes = batch.column("sketch").to_pylist()
            sizes = np.array([len(s) for s in sizes])
            filled = batch.column("length").to_numpy() > 0
            for size in np.unique(sizes):
                same = np.flatnonzero((sizes == size) & filled)
                for at in range(0, len(same), max(1, CELLS // int(size))):
                    rows = batch.take(pa.array(same[at:at + max(1, CELLS // int(size))]))
                    norm = norms(rows.column("length").to_numpy())
                    limit = limits(np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, size), norm)
                    open_ = np.flatnonzero((limit >= [b.least for b in best]).any(axis=1))
                    if len(open_):
                        rescore(best, rows.take(pa.array(open_)), limit[open_], norm[open_])
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]).astype(np.int32),
            "doc_id": pa.array(ids, mask=ids == LAST), "score": np.concatenate([b.scores for b in best])})

    return run


def _ranked(found: DataFrame, k: int, *keys) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each (item_id, text) query: item_id, rank, doc_id, score.

    Equal scores are ranked by ascending doc_id; only scores above 0 count.
    """
    spark = index.sparkSession
    asked = queries.select(F.col("item_id"), "text").filter("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    result = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        texts = Queries.of([r.text for r in rows]) if rows else None
        if texts is None or not len(texts.vocabulary):
            continue
        totals = dict(index.select("terms", "length").mapInArrow(_frequencies(texts.vocabulary), "place long, total long")
                      .groupBy("place").agg(F.sum("total")).collect())
        known, length = (totals.get(len(texts.vocabulary) + i, 0) for i in (0, 1))
        if not known:
            continue
        weight = np.array([math.floor(1000 * math.log((2 * known + 2) / (2 * totals.get(p, 0) + 1)))
                           for p in range(len(texts.vocabulary))], dtype=np.int64)
        texts.weights = [n * weight[p] for p, n in zip(texts.places, texts.weights)]
        found = index.mapInArrow(_search(texts, k, known, length), "query int, doc_id long, score long")
        found = _ranked(found, k, "query", F.pmod(F.xxhash64("doc_id"), F.lit(MERGED)))
        names = spark.createDataFrame([(q, r.item_id) for q, r in enumerate(rows)],
                                      f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        result = result.unionByName(_ranked(found.drop("rank"), k, "query").join(F.broadcast(names), "query")
                                    .select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each item of the folder's ``benchmark``."""
    return search(build_index(read_table(spark, folder)), read_table(spark, folder, "benchmark"))
