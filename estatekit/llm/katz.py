"""Scoring texts with a Katz back-off bigram model of the corpus.

A word after another has its Good-Turing discounted bigram probability if the
pair was seen; otherwise it backs off to the word's own probability, times a
weight that makes each context's probabilities sum to exactly 1. A word that was
never seen backs off once more, to one event for all unknown words. A text is
its words and one end; the end of a text is also the context of the next start.

Counts live in tables partitioned by hash. A task does not load the model: per
block of texts it sends its distinct words, and later its distinct word pairs,
to the partitions that count them. Each partition adds up all blocks and answers
every block in the order it asked. Answers are stored per block in shared
storage, where the task that scans the block again finds them. So what moves
grows with the texts, and no task ever holds the whole vocabulary.

The pairs of all learned words are counted, however rare. The more tokens there
are, the more partitions count them, so that none outgrows its task. Words are
separated by ASCII white space, A-Z folded.

The texts are read once: their blocks are written with their numbers, and later steps
read those, so it doesn't matter how Spark splits the files, or whether a task runs
again. A block holds about a million tokens, or one longer text. Each row is a text of
its own; a null text has only its end. Rows with ``learn`` false or null are
scored but not counted. With nothing to learn from, only unknown words exist.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.work import read_table, shared_folder, staged

#: Counts up to this one are discounted; larger ones are trusted.
DISCOUNTED = 5
BLOCK_TOKENS = 1_000_000
#: Learned tokens whose pairs one partition counts, on average.
PART_TOKENS = 500_000
END = np.uint64(0x5851F42D4C957F2D)
#: Packed texts; ``sizes`` and ``learn`` have one entry per text.
BLOCKS = "block long, doc_ids array<long>, sizes binary, learn binary, words binary, tokens binary"
#: ``detail`` holds the numbers given to words, or the totals of pairs' contexts.
ANSWER = "block long, part int, counts binary, detail binary, totals array<long>"
TOTALS = -1


def squeeze(values: np.ndarray) -> bytes:
    """Compress numbers with all their lowest bytes first, then the next ones, and so on."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return len(planes.ravel()).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueeze(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def ascending(values: np.ndarray) -> bytes:
    """Compress ascending numbers by their steps."""
    return squeeze(np.diff(values, prepend=np.uint64(0)))


def from_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(packed, np.uint64), dtype=np.uint64)


@dataclass
class Block:
    number: int
    doc_ids: pa.Array
    bounds: np.ndarray  # of each text's tokens, its end included
    words: np.ndarray  # distinct hashes, ascending
    tokens: np.ndarray  # index into words
    learn: np.ndarray  # per token

    def pairs(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of learned words (code, learned count), and which pair each of ``at`` is."""
        before = np.concatenate((np.searchsorted(self.words, [END]), self.tokens[:-1]))
        known = counts > 0
        at = np.flatnonzero(known[before] & known[self.tokens])
        codes, where = np.unique(before[at].astype(np.int64) * len(self.words) + self.tokens[at], return_inverse=True)
        learned = np.bincount(where, self.learn[at], len(codes)).astype(np.uint32)
        return codes, learned, at, where


def _packed(number: int, ids: list, found: list[tx.Words], learn: np.ndarray) -> pa.RecordBatch:
    hashes = np.concatenate([np.insert(f.hashes, f.bounds[1:], END) for f in found])
    sizes = np.concatenate([np.diff(f.bounds) for f in found]) + 1
    words, tokens = np.unique(hashes, return_inverse=True)
    return pa.RecordBatch.from_pydict({
        "block": [number], "doc_ids": pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())),
        "sizes": [squeeze(sizes.astype(np.int64))], "learn": [(learn > 0).tobytes()],
        "words": [ascending(words)], "tokens": [squeeze(tokens.astype(np.int32))]})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbered blocks of tokens."""
    number = TaskContext.get().partitionId() << 24
    for batch in batches:
        ids, found, learn, size = [], [], [], 0
        flags = batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False).astype(np.float64)
        for part in tx.slices(batch.column("text")):
            found.append(tx.words(part, tx.LOWER))
            ids.append(batch.column("doc_id").slice(part.first, part.rows))
            learn.append(flags[part.first:part.first + part.rows])
            size += len(found[-1].hashes)
            if size >= BLOCK_TOKENS:
                yield _packed(number, ids, found, np.concatenate(learn))
                ids, found, learn, size, number = [], [], [], 0, number + 1
        if found:
            yield _packed(number, ids, found, np.concatenate(learn))
            number += 1


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for number, ids, sizes, learn, words, tokens in zip(*batch.columns):
            sizes = unsqueeze(sizes.as_py(), np.int64)
            learned = np.frombuffer(learn.as_py(), bool)
            yield Block(number.as_py(), ids.values, np.concatenate(([0], np.cumsum(sizes))), from_steps(words.as_py()),
                        unsqueeze(tokens.as_py(), np.int32), np.repeat(learned, sizes))


def _cuts(words: np.ndarray, partitions: int) -> list[tuple[int, int, int]]:
    """(partition, first, end) of ascending hashes dealt out by range."""
    part = (words >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
    names, first = np.unique(part, return_index=True)
    return list(zip(names.tolist(), first.tolist(), np.append(first[1:], len(words)).tolist()))


def discounts(totals: np.ndarray) -> np.ndarray:
    """Good-Turing factors of the counts 0..DISCOUNTED+1 (the last stands for all larger ones).

    ``totals[r]`` is how many events were seen r times. Where these are too few or
    too uneven for the estimate, half a count is taken off instead.
    """
    out = np.ones(DISCOUNTED + 2)
    r = np.arange(1, DISCOUNTED + 1)
    n = np.maximum(totals.astype(np.float64), 1e-9)
    tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
    with np.errstate(all="ignore"):
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    usable = np.isfinite(factors) & (factors > 0) & (factors < 1) & (totals[r] > 0) & (totals[r + 1] > 0)
    out[1:-1] = np.where(usable, factors, (r - 0.5) / r)
    return out


@dataclass
class Unigrams:
    total: int
    distinct: int
    factors: np.ndarray
    unknown: float

    @classmethod
    def of(cls, totals: np.ndarray, total: int, distinct: int) -> Unigrams:
        factors = discounts(totals)
        r = np.arange(1, DISCOUNTED + 1)
        lost = float(((1 - factors[r]) * r * totals[r]).sum())
        if lost <= 0:  # no rare words at all: set half a count aside
            factors, lost = factors * (1 - 0.5 / max(total, 1)), 0.5
        return cls(total, distinct, factors, lost / total if total else 1.0)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        seen = self.factors[np.minimum(counts, DISCOUNTED + 1)] * counts / max(self.total, 1)
        return np.where(counts > 0, seen, self.unknown)


def _histogram(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:DISCOUNTED + 2].tolist()


def _answers(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
    names = [c.split()[0] for c in ANSWER.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _by_part(batches: Iterator[pa.RecordBatch]) -> list[tuple[int, list[dict]]]:
    """What blocks ask of each part; several parts can meet in one task."""
    parts: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            parts.setdefault(row["part"], []).append(row)
    return sorted(parts.items())


def _ask_words(partitions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            learned = np.bincount(block.tokens, block.learn, len(block.words)).astype(np.uint32)
            cuts = _cuts(block.words, partitions)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, *_ in cuts], pa.int32()), "block": pa.array([block.number] * len(cuts), pa.int64()),
                "words": [ascending(block.words[a:b]) for _, a, b in cuts],
                "learned": [squeeze(learned[a:b]) for _, a, b in cuts]})

    return run


def _count_words(partitions: int):
    """Answer each block with its words' counts, and a short number of each learned word for its pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_part(batches):
            words = [from_steps(r["words"]) for r in rows]
            distinct, where = np.unique(np.concatenate(words), return_inverse=True)
            counts = np.bincount(where, np.concatenate([unsqueeze(r["learned"], np.uint32) for r in rows])).astype(np.uint32)
            known = counts > 0
            numbers = np.where(known, np.cumsum(known) * partitions + part, 0).astype(np.uint64)
            ends = np.cumsum([len(w) for w in words])
            for r, w, end in zip(rows, words, ends):
                own = where[end - len(w):end]
                yield _answers([(r["block"], part, squeeze(counts[own]), squeeze(numbers[own]), None)])
            yield _answers([(TOTALS, part, None, None, [int(counts.sum()), int((counts > 0).sum()), *_histogram(counts)])])

    return run


def _ask_pairs(partitions: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts, detail = answers(folder, block.number, len(block.words))
            numbers = np.concatenate(detail)
            codes, learned, _, _ = block.pairs(counts)
            if not len(codes):
                continue
            before, after = np.divmod(codes, len(block.words))
            own = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
            runs = np.diff(np.append(own, len(codes)))
            ends = np.append(own, len(codes))
            for p, a, b in _cuts(block.words[before[own]], partitions):
                span = slice(ends[a], ends[b])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p], pa.int32()), "block": pa.array([block.number], pa.int64()),
                    "contexts": [ascending(numbers[before[own[a:b]]])], "runs": [squeeze(runs[a:b].astype(np.uint32))],
                    "words": [squeeze(numbers[after[span]])], "counts": [squeeze(counts[after[span]].astype(np.uint32))],
                    "learned": [squeeze(learned[span])]})

    return run


def _count_pairs(unigrams: Unigrams):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_part(batches):
            asked = [from_steps(r["contexts"]) for r in rows]
            words = [unsqueeze(r["words"], np.uint64) for r in rows]

            def joined(column: str) -> np.ndarray:
                return np.concatenate([unsqueeze(r[column], np.uint32) for r in rows])

            contexts, context = np.unique(np.concatenate(asked), return_inverse=True)
            of = np.repeat(context, joined("runs"))
            pairs, first, where = np.unique(tx.mix(np.concatenate(words) + contexts[of] * np.uint64(0x9E3779B97F4A7C15)),
                                            return_index=True, return_inverse=True)
            counts = np.bincount(where, joined("learned")).astype(np.int64)
            # Of each context: how many words followed it r times, the sum of larger counts, and the words' own probability.
            capped = np.minimum(counts, DISCOUNTED + 1)
            table = np.zeros((len(contexts), DISCOUNTED + 3))
            owner = of[first]
            np.add.at(table, (owner, capped), np.where(capped > DISCOUNTED, counts, 1))
            own = unigrams.probability(joined("counts")[first].astype(np.int64))
            table[:, -1] = np.bincount(owner, own * (counts > 0), len(contexts))
            at = to = 0
            for r, w, c in zip(rows, words, asked):
                yield _answers([(r["block"], part, squeeze(counts[where[at:at + len(w)]].astype(np.uint32)),
                                 squeeze(table[context[to:to + len(c)]].T.ravel().view(np.uint64)), None)])
                at, to = at + len(w), to + len(c)
            yield _answers([(TOTALS, part, None, None, [0, 0, *_histogram(counts)])])

    return run


def answers(folder: str, block: int, expected: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The stored answers to one block, in the order it asked: counts, and each part's details."""
    import pyarrow.parquet as pq
    from pyarrow.fs import FileSelector, FileSystem

    files, path = FileSystem.from_uri(f"{folder}/block={block}")
    rows = []
    for info in files.get_file_info(FileSelector(path, allow_not_found=True)):
        if info.base_name.endswith(".parquet"):
            with files.open_input_file(info.path) as source:
                rows += pq.ParquetFile(source).read(columns=["part", "counts", "detail"]).to_pylist()
    rows.sort(key=lambda r: r["part"])
    counts = np.concatenate([np.zeros(0, np.int64), *[unsqueeze(r["counts"], np.uint32) for r in rows]]).astype(np.int64)
    if len(counts) != expected:
        raise RuntimeError(f"block {block} asked for {expected} counts and got {len(counts)}")
    return counts, [unsqueeze(r["detail"], np.uint64) for r in rows]


def _score(words_folder: str, pairs_folder: str, unigrams: Unigrams, factors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts, _ = answers(words_folder, block.number, len(block.words))
            base = np.log10((counts + 0.1) / (unigrams.total + 0.1 * (unigrams.distinct + 1)))
            own = unigrams.probability(counts)
            before = np.concatenate((np.searchsorted(block.words, [END]), block.tokens[:-1]))
            codes, _, at, where = block.pairs(counts)
            seen, detail = answers(pairs_folder, block.number, len(codes))
            weight = np.ones(len(block.words))
            scale = np.ones(len(block.words))
            if len(codes):
                contexts = np.concatenate([d.view(np.float64).reshape(DISCOUNTED + 3, -1) for d in detail], axis=1).T
                asked = np.unique(codes // len(block.words))
                r = np.arange(1, DISCOUNTED + 1)
                total = np.maximum(counts[asked], 1)
                mass = (contexts[:, r] @ (factors[r] * r) + contexts[:, DISCOUNTED + 1]) / total
                most = 1 - 0.5 / (total + 1)
                scale[asked] = np.where(mass > most, most / np.maximum(mass, 1e-300), 1)
                weight[asked] = (1 - mass * scale[asked]) / (1 - contexts[:, -1])
            chance = weight[before] * own[block.tokens]
            hit = seen[where] > 0
            context = before[at[hit]]
            times = seen[where[hit]]
            chance[at[hit]] = scale[context] * factors[np.minimum(times, DISCOUNTED + 1)] * times / counts[context]
            starts = block.bounds[:-1]
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.doc_ids, "n_tokens": np.diff(block.bounds),
                "n_known": np.add.reduceat((counts[block.tokens] > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base[block.tokens], starts),
                "score": np.add.reduceat(np.log10(chance), starts)})

    return run


def _stored(asked: DataFrame, count, folder: str, partitions: int) -> np.ndarray:
    """Count what blocks ask for, store the answers by block, and return the corpus totals."""
    asked.repartition(partitions, "part").mapInArrow(count, ANSWER) \
        .repartition(partitions, "block").write.partitionBy("block").parquet(folder)
    totals = asked.sparkSession.read.schema(ANSWER).parquet(folder).filter(F.col("block") == TOTALS)
    row = totals.agg(*[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(DISCOUNTED + 4)]).first()
    return np.array(row, dtype=np.int64)


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score, train_tokens) of every text.

    Scores are log10 probabilities: ``score`` of the back-off model and
    ``base_score`` of single words with 0.1 added to every count.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = shared_folder(spark, "language-model")
    texts = staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn.alias("learn"))
                   .mapInArrow(_pack, BLOCKS), "text-blocks")

    asked = texts.mapInArrow(_ask_words(partitions), "part int, block long, words binary, learned binary")
    totals = _stored(asked, _count_words(partitions), f"{folder}/words", partitions)
    unigrams = Unigrams.of(totals[2:], int(totals[0]), int(totals[1]))
    # A multiple, so that each of these parts lies within one part of the words and its numbers ascend.
    partitions *= 1 + unigrams.total // (partitions * PART_TOKENS)
    asked = texts.mapInArrow(_ask_pairs(partitions, f"{folder}/words"), "part int, block long, contexts binary, runs binary, "
                                                                        "words binary, counts binary, learned binary")
    factors = discounts(_stored(asked, _count_pairs(unigrams), f"{folder}/pairs", partitions)[2:])
    return texts.mapInArrow(_score(f"{folder}/words", f"{folder}/pairs", unigrams, factors),
                            "doc_id long, n_tokens long, n_known long, base_score double, score double") \
        .withColumn("train_tokens", F.lit(unigrams.total).cast("long"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10, F.lit(0)) == 0

    return score_texts(read_table(spark, folder), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
