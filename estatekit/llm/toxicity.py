"""Toxicity scores from averaged subword embeddings and a softmax.

A text is the bag of its words and of the 4- and 5-byte sequences inside them,
word edges included. Each falls into one of ``BUCKETS`` rows of an embedding
table; the weighted average of a text's rows goes through a linear softmax with
the labels 0 and 1. Table and softmax are trained together in numpy. A
misspelling or a new ending that was never seen still shares most sequences
with the words it came from.

Features that fewer texts of label 0 hold weigh more in the average, so a few words
count in a long text. Training uses at most ``SAMPLE`` labelled rows of each
label, chosen by a hash of their doc_id, and at most ``SAMPLE_BYTES`` of text in
all; the driver's memory is bounded by these two. Every document is scored.

A null or empty text has no features and gets the score of the bias. Rows whose
label or doc_id is null are not learned from. With no labelled rows, or with one
label only, every score is the share of that label among the rows (0 if none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.work import read_table

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
SAMPLE = 4000
SAMPLE_BYTES = 48_000_000
DIMENSIONS = 4
EPOCHS = 14
FOLDS = 5
#: Features of fewer training texts are left out: they would be learned by heart.
LEAST_TEXTS = 5
#: Every text also holds neutral weight, as a share of the median text's; short texts need more proof.
NEUTRAL = 0.3
DECAY = 1e-5

#: Letters with A-Z folded; everything else in ASCII separates words.
LETTERS = np.where((tx.LOWER >= 97) & (tx.LOWER <= 122) | (np.arange(256) >= 128), tx.LOWER, 32).astype(np.uint8)


def features(part: tx.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and subwords of a slice, and where each row's begin."""
    data = np.insert(LETTERS[part.data], part.bounds, 32)
    bounds = part.bounds + np.arange(len(part.bounds))
    inside = data != 32
    sums, held = tx.prefix_sums(tx.BYTE_VALUES[data]), np.concatenate(([0], np.cumsum(inside)))
    starts, ends = tx.edges(inside, np.array([0, len(data)]))
    found, at = [tx.run_hashes(sums, starts, ends)], [starts]
    for n in (4, 5):
        if len(data) >= n:
            whole = np.flatnonzero(held[n - 1:-1] - held[1:-n + 1] == n - 2)
            found.append(tx.run_hashes(sums, whole, whole + n))
            at.append(whole)
    place, buckets = np.concatenate(at), np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)
    order = np.argsort(place, kind="stable")
    return buckets[order].astype(np.int64), np.searchsorted(place[order], bounds)


@dataclass
class Model:
    """What scoring needs of the trained table: each bucket's weight and its part of the logit."""

    weight: np.ndarray
    logit: np.ndarray
    bias: float
    neutral: float

    def scores(self, part: tx.Slice) -> np.ndarray:
        buckets, bounds = features(part)
        total = np.concatenate(([0.0], np.cumsum(self.weight[buckets], dtype=np.float64)))
        logits = np.concatenate(([0.0], np.cumsum((self.weight * self.logit)[buckets], dtype=np.float64)))
        mean = np.diff(logits[bounds]) / (np.diff(total[bounds]) + self.neutral)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Model:
    """Fit table and softmax by Adam on mini-batches; both labels weigh the same."""
    if len(labels) == 0 or labels.min() == labels.max():
        share = float(labels.mean()) if len(labels) else 0.0
        return Model(np.ones(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), 60 * share - 30, 1.0)
    ids, counts, sizes = [], [], []
    for part in tx.slices(texts):
        buckets, bounds = features(part)
        row = np.repeat(np.arange(part.rows), np.diff(bounds))
        keys, times = np.unique(row << BUCKET_BITS | buckets, return_counts=True)
        ids.append((keys & (BUCKETS - 1)).astype(np.int32))
        counts.append(times.astype(np.float32))
        sizes.append(np.bincount(keys >> BUCKET_BITS, minlength=part.rows))
    idx, val, sizes = np.concatenate(ids), np.concatenate(counts), np.concatenate(sizes)
    del ids, counts  # as large as the arrays made of them
    ends = np.cumsum(sizes)
    held_by = np.bincount(idx, minlength=BUCKETS)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    # Squared inverse document frequency among texts of label 0, so that no share of label 1 hides its own words.
    usual = np.bincount(idx[(labels == 0)[row]], minlength=BUCKETS)
    weight = np.where(held_by >= LEAST_TEXTS, np.log(((labels == 0).sum() + 1) / (usual + 1)) ** 2 + 1e-3, 0).astype(np.float32)
    val *= weight[idx]
    total = np.bincount(row, val, len(sizes))
    neutral = NEUTRAL * float(np.median(total)) + 1e-3
    val /= (total + neutral).astype(np.float32)[row]

    rng = np.random.default_rng(seed)
    table = (rng.standard_normal((BUCKETS, DIMENSIONS)) / 10).astype(np.float32)
    soft = rng.standard_normal(DIMENSIONS).astype(np.float32)  # difference of the two labels' rows
    state = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in (("table", table), ("soft", soft), ("bias", np.zeros(1)))}
    bias, step = np.zeros(1), 0
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    def adam(name: str, value: np.ndarray, slope: np.ndarray, rate: float) -> None:
        first, second = state[name]
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)

    batches = max(1, len(labels) // 256, min(20, len(labels) // 16))  # few rows still get enough steps
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), batches):
            step += 1
            n = sizes[rows]
            pick = np.repeat(ends[rows] - np.cumsum(n), n) + np.arange(n.sum())
            of, f, v = np.repeat(np.arange(len(rows)), n), idx[pick], val[pick]
            logit = np.bincount(of, (table @ soft)[f] * v, len(rows)) + bias
            miss = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]) * balance[rows] / len(rows)
            pull = np.bincount(f, miss[of] * v, BUCKETS).astype(np.float32)
            adam("soft", soft, pull @ table, 0.02)
            adam("table", table, pull[:, None] * soft + DECAY * table, 0.05)
            adam("bias", bias, np.array([miss.sum()]), 0.02)
    return Model(weight, (table @ soft).astype(np.float32), float(bias[0]), neutral)


def fold(doc_id: Column, folds: int = FOLDS) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_rows(documents: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """At most ``sample`` rows of each label (text, label), in an order set by doc_id alone."""
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    order = F.xxhash64("doc_id")
    chosen = known.filter(F.col("label") == 1).orderBy(order, "doc_id").limit(sample) \
        .unionAll(known.filter(F.col("label") == 0).orderBy(order, "doc_id").limit(sample))
    return documents.select("doc_id", "text").join(chosen, "doc_id")


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE,
        sample_bytes: int = SAMPLE_BYTES) -> Model:
    """A model of at most ``sample`` labelled texts per label and ``sample_bytes`` bytes in all.

    Texts longer than a hundredth of ``sample_bytes`` aren't learned from (all are
    scored). Rows are taken in an order of their own, so partitions don't matter.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = training_rows(documents, labels, label, sample) \
        .filter(size <= sample_bytes // 100).select("text", "label", size.alias("size"), "doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text", "label")
    texts, known, left = [], [], sample_bytes
    for row in rows.toLocalIterator():
        left -= row.size
        if left < 0:
            break
        texts.append(row.text)
        known.append(row.label)
    return train(pa.array(texts, pa.string()), np.array(known, dtype=np.int64))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every document: how likely its label is 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(part.first, part.rows),
                    "score": pa.array(shared.value.scores(part), pa.float64())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, score double")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    documents, labels = read_table(spark, folder), read_table(spark, folder, "labels")
    model = fit(documents, labels.filter(fold(F.col("doc_id")) != 0))
    return score(documents, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
