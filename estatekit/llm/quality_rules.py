"""Quality rules: text statistics and boilerplate lines counted across documents.

A line that many different documents of one host carry is boilerplate. Lines
are normalised (A-Z folded, digits made equal, spacing ignored), hashed, and
counted by the distinct documents of the host that hold them. Copies of one
text count as a single document, so a text that was copied often is not taken
for boilerplate. Copies are told by their 8-word windows: the smallest hash must
be equal in each of several orders, since documents with one large block in
common often share a single smallest one. Lines above both limits are removed; a document that they made up almost entirely is
rejected.

Each row is a document of its own, also with repeated or null ids. A null text
has no words and fails the base rules; a null host is a host of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.work import read_table, set_aside, staged

WINDOW = 8
#: Orders in which the smallest window hashes of copies are equal.
ORDERS = 3
#: A line is boilerplate when more documents of its host hold it than both limits allow.
MOST_DOCUMENTS = 10
MOST_SHARE = 0.005
#: Share of its words that a document may lose to boilerplate.
MOST_LOST = 0.8

NORMAL = tx.LOWER.copy()
NORMAL[48:58] = 48
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(sums[bounds])


def measure(part: tx.Slice) -> dict[str, np.ndarray | list]:
    data, rows = part.data, part.rows
    found, normal = tx.words(part), tx.words(part, NORMAL)
    spaces = tx.IS_SPACE[data]
    out = {"n_words": np.diff(found.bounds), "n_symbols": per_row(SYMBOLS[data], part.bounds),
           "word_chars": per_row(~spaces & ((data & 0xC0) != 0x80), part.bounds)}

    # Lines that hold a word, with their first and last words.
    starts, ends = tx.edges(data != 10, part.bounds)
    first, last = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    used = last > first
    starts, ends, first, last = starts[used], ends[used], first[used], last[used]
    row = np.searchsorted(part.bounds, starts, side="right") - 1
    salt = tx.mix(np.arange(1, rows + 1, dtype=np.uint64))
    exact = tx.run_hashes(tx.prefix_sums(tx.BYTE_VALUES[data]), starts, ends) ^ salt[row]
    originals = row[np.unique(exact, return_index=True)[1]]
    out["n_dup_lines"] = np.bincount(row, minlength=rows) - np.bincount(originals, minlength=rows)
    out["lines"] = tx.signed(tx.run_hashes(tx.prefix_sums(normal.hashes), first, last))
    out["line_words"], out["line_bounds"] = last - first, np.searchsorted(row, np.arange(rows + 1))

    # Words inside windows that the same text repeats.
    windows, at = tx.ngrams(found, WINDOW)
    of = found.row[at]
    _, where, times = np.unique(windows ^ salt[of], return_inverse=True, return_counts=True)
    repeated = at[times[where] > 1]
    change = np.zeros(len(found.hashes) + WINDOW + 1, dtype=np.int64)
    change[repeated] += 1
    change[repeated + WINDOW] -= 1
    out["n_repeat_words"] = per_row(np.cumsum(change)[:len(found.hashes)] > 0, found.bounds)

    # What copies of a text have in common: the smallest window hashes, or all words of a short text.
    body = tx.run_hashes(tx.prefix_sums(found.hashes), found.bounds[:-1], found.bounds[1:])
    if len(at):
        held, begin = np.unique(of, return_index=True)
        body[held] = 0
        for order in range(1, ORDERS + 1):
            body[held] = tx.mix(body[held] + np.minimum.reduceat(tx.mix(windows + np.uint64(order)), begin))
    out["body"] = tx.signed(body)
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            got, rows = measure(part), batch.slice(part.first, part.rows)
            lists = {k: pa.ListArray.from_arrays(pa.array(got["line_bounds"], pa.int32()), pa.array(got[k], pa.int64()))
                     for k in ("lines", "line_words")}
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "host": rows.column("host"), "text_key": rows.column("text_key"),
                **{k: pa.array(got[k], pa.int64()) for k in (*STATS, "body")}, **lists})


def judge(documents: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS,
          most_share: float = MOST_SHARE, most_lost: float = MOST_LOST) -> DataFrame:
    """One row per document: doc_id, statistics, base_failed, kept, boilerplate_words, boilerplate_lines, host, text_key.

    ``boilerplate_lines`` numbers the document's lines that hold a word, from 0; null if it has none to remove.
    ``text_key`` is a hash of the text: the verdict is the same for every row
    with equal text and host.
    """
    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                             F.xxhash64("text").alias("text_key"), "text")
    columns = "doc_id long, host string, text_key long, " + ", ".join(f"{k} long" for k in (*STATS, "body"))
    docs = staged(given.mapInArrow(_measure, f"{columns}, lines array<long>, line_words array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "quality-lines")

    lines = docs.select("row", "host", "body", F.posexplode(F.arrays_zip("lines", "line_words")).alias("at", "line")) \
        .select("row", "host", "body", "at", "line.*")
    hosts = docs.select("host", "body").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    frequent = lines.select("host", "lines", "body").distinct().groupBy("host", "lines") \
        .agg(F.count(F.lit(1)).alias("held_by")).filter(F.col("held_by") > most_documents) \
        .join(hosts, "host").filter(F.col("held_by") > most_share * F.col("documents")).select("host", "lines")
    lost = lines.join(frequent, ["host", "lines"]).groupBy("row").agg(
        F.sum("line_words").alias("lost"), F.collect_set("at").alias("boilerplate_lines"))

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost_words = F.coalesce(F.col("lost"), F.lit(0))
    return docs.join(lost, "row", "left").select(
        "doc_id", *STATS, failed.alias("base_failed"),
        (~failed & (lost_words <= most_lost * F.col("n_words"))).alias("kept"),
        lost_words.alias("boilerplate_words"), "boilerplate_lines", "host", "text_key")


def without_lines(text: str, gone: list[int]) -> str:
    """The text without some of its lines, counting only lines that hold a word."""
    left, at, gone = [], 0, set(gone)
    for line in text.split("\n"):
        holds_word = bool(line.strip(" \t\v\f\r"))
        if not (holds_word and at in gone):
            left.append(line)
        at += holds_word
    return "\n".join(left)


def _remove_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {n: batch.column(n) for n in batch.schema.names if n not in ("text", "_gone")}
        yield pa.RecordBatch.from_pydict(columns | {
            "text": tx.rewritten(batch.column("text"), batch.column("_gone"), without_lines)})


def keep_good(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns and without boilerplate lines."""
    # Written, so that Spark knows its size and moves the texts only where it is large.
    changed = staged(judge(documents, host).filter(~F.col("kept") | F.col("boilerplate_lines").isNotNull())
                     .groupBy(F.col("host").alias("_host"), F.col("text_key").alias("_text"))
                     .agg(F.min("kept").alias("_kept"), F.first("boilerplate_lines").alias("_gone")), "changed-texts")
    packed, restored = set_aside(documents, host, "text")
    left = packed.join(changed, (F.coalesce(F.col(host).cast("string"), F.lit("")) == F.col("_host"))
                          & (F.xxhash64("text") == F.col("_text")), "left") \
        .filter(F.coalesce("_kept", F.lit(True))).drop("_host", "_text", "_kept")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in packed.schema.fields if f.name != "text"]
    return restored(left.mapInArrow(_remove_lines, ", ".join([*columns, "text string"])))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return judge(read_table(spark, folder)).drop("boilerplate_lines", "host", "text_key")
