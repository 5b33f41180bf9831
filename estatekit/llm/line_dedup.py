"""Removing passages of several lines that other documents hold too.

Every two consecutive lines are looked up by their hash. Where a pair occurs
again, anywhere in the corpus, both its lines are removed except for the first
occurrence (by doc_id, then position). A longer passage is a run of such pairs,
so it goes from its first line to its last, whatever stands around it. A pair
that overlaps its own first occurrence, as in a run of equal lines, stays. A
single line never counts as a passage. Lines without a byte are skipped.

Hashes only propose repeats. Before anything is removed, the smallest and the
largest bytes of each proposed group are compared: they are equal only if all
its pairs are. Groups that fail this are left alone.

``copies_whole``: for use before near duplicates are dropped. A near copy cut to
its few own lines would no longer be recognised as one. So a text stays whole if
it is similar, by the same measure, to the one document of smaller id that holds
most of its repeated lines, in whichever form that one goes on. All others are cut.

A null or empty text has no pairs. Rows with equal doc_id and text are one
document and are treated alike. Other columns are carried through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import jaccard
from estatekit.llm import text as tx
from estatekit.llm.work import read_table, set_aside, staged

PAIR = ("start", "end", "next", "hash")


def line_pairs(part: tx.Slice) -> tuple[np.ndarray, ...]:
    """Row, start, end, start of the line after and hash of every two consecutive lines."""
    starts, ends = tx.edges(part.data != 10, part.bounds)
    row = np.searchsorted(part.bounds, starts, side="right") - 1
    first = np.flatnonzero(row[1:] == row[:-1])
    after = np.minimum(np.append(starts, len(part.data))[first + 2], part.bounds[row[first] + 1])
    sums = tx.prefix_sums(tx.BYTE_VALUES[part.data])
    return row[first], starts[first], ends[first + 1], after, tx.run_hashes(sums, starts[first], ends[first + 1])


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            row, start, end, following, h = line_pairs(part)
            base = part.bounds[row]
            yield pa.RecordBatch.from_pydict({
                "_id": batch.column("_id").take(pa.array(row + part.first)),
                "_key": batch.column("_key").take(pa.array(row + part.first)),
                "start": start - base, "end": end - base, "next": following - base, "hash": tx.signed(h)})


def without(text: str, gone: list[tuple[int, int]]) -> str:
    """The text without some spans of its bytes."""
    body = text.encode()
    edges = [0, *(x for span in gone for x in span), len(body)]
    return b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def _cut(wrong: set[int]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = [joined([(s["start"], s["next"]) for s in spans.as_py() or () if s["hash"] not in wrong])
                    for spans in batch.column("_repeats")]
            spans = pa.array([g or None for g in gone], pa.list_(pa.list_(pa.int64())))
            columns = {n: batch.column(n) for n in batch.schema.names if n not in ("_repeats", "text")}
            yield pa.RecordBatch.from_pydict(columns | {
                "text": tx.rewritten(batch.column("text"), spans, without),
                "_removed": pa.array([len(g) for g in gone], pa.int64())})

    return cut


def _similar(one: str, other: str) -> bool:
    tokens, bounds = jaccard.shingle_sets(next(tx.slices(pa.array([one, other]), len(one + other) * 4 + 1)))
    r, s = tokens[:bounds[1]], tokens[bounds[1]:]
    return bool(jaccard.similar(np.int64(len(np.intersect1d(r, s, assume_unique=True))), len(r), len(s)))


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take back the whole text where it is similar to every form of its source."""
    for batch in batches:
        texts, removed = [], []
        for text, whole, n, forms in zip(*(batch.column(c).to_pylist() for c in ("text", "_whole", "_removed", "_forms"))):
            keep = bool(forms) and all(_similar(whole, form) for form in forms)
            texts.append(whole if keep else text)
            removed.append(0 if keep else n)
        columns = {n: batch.column(n) for n in batch.schema.names if n not in ("text", "_whole", "_removed", "_forms")}
        yield pa.RecordBatch.from_pydict(columns | {
            "text": pa.array(texts, pa.string()), "_removed": pa.array(removed, pa.int64())})


def _schema(df: DataFrame, *without: str) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in ("text", *without)]
    return ", ".join([*kept, "text string", "_removed long"])


def remove_repeated_passages(documents: DataFrame, copies_whole: bool = False, count: str | None = "n_removed") -> DataFrame:
    """The documents with repeated passages cut from ``text``, and how many in column ``count`` (if named)."""
    documents, restored = set_aside(documents, "doc_id", "text")
    key = F.xxhash64("text")
    found = staged(documents.select(F.col("doc_id").alias("_id"), key.alias("_key"), "text")
                   .mapInArrow(_pairs, f"_id {documents.schema['doc_id'].dataType.simpleString()}, _key long, "
                                        "start long, end long, next long, hash long"), "line-pairs")
    place = F.struct(F.col("_id"), F.col("_key"), F.col("start"), F.col("end"))
    # Written, so that Spark can split the rows of a pair that very many texts hold.
    groups = staged(found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("final"))
                    .filter(~F.col("first").eqNullSafe(F.col("final"))), "repeated-hashes")
    overlaps = F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_key") == F.col("first._key")) \
        & (F.col("start") < F.col("first.end"))
    held = found.join(groups, "hash")
    if copies_whole:
        held = staged(held, "repeated-pairs")
    repeats = held.groupBy("_id", "_key").agg(
        F.collect_set(F.struct(*PAIR)).alias("_all"),
        F.collect_set(F.when(~overlaps, F.struct(*PAIR))).alias("_repeats"))
    if copies_whole:
        # The document of smaller id that holds most of a text's repeated lines.
        sources = staged(held.filter(F.col("first._id") < F.col("_id"))
                         .groupBy("_id", "_key", F.col("first._id").alias("id"), F.col("first._key").alias("key"))
                         .agg(F.sum(F.col("end") - F.col("start")).alias("shared"))
                         .groupBy("_id", "_key").agg(F.max(F.struct("shared", "id", "key")).alias("_source")), "passage-sources")
        asked = sources.select(F.col("_source.id").alias("_id"), F.col("_source.key").alias("_key")).distinct() \
            .withColumn("_asked", F.lit(True))
        repeats = repeats.join(sources, ["_id", "_key"], "left").join(asked, ["_id", "_key"], "left")
    marked = documents.join(
        repeats, F.col("doc_id").eqNullSafe(F.col("_id")) & (key == F.col("_key")), "left").drop("_id")
    marked = staged(marked if copies_whole else marked.drop("_key"), "marked-passages")

    # Byte comparison: equal hashes with different bytes are practically absent, so this list is empty or tiny.
    body = F.encode("text", "UTF-8")
    bodies = marked.filter(F.col("_all").isNotNull()).select(body.alias("body"), F.explode("_all").alias("c")).select(
        F.col("c.hash").alias("hash"), F.substring("body", F.col("c.start").cast("int") + 1,
                                                   (F.col("c.end") - F.col("c.start")).cast("int")).alias("bytes"))
    wrong = bodies.groupBy("hash").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high")) \
        .filter(F.col("low") != F.col("high"))
    wrong = {r.hash for r in wrong.select("hash").collect()}
    marked = marked.drop("_all")
    if copies_whole:
        marked = marked.withColumn("_whole", F.when(F.col("_source").isNotNull(), F.col("text")))
    cut = marked.mapInArrow(_cut(wrong), _schema(marked, "_repeats"))
    counted = [F.col("_removed").alias(count)] if count else []
    columns = [*documents.columns, "_removed"]
    if not copies_whole:
        return restored(cut, *counted)

    cut = staged(cut, "cut-passages")
    forms = staged(cut.filter("_asked").groupBy(F.col("doc_id").alias("_of"), F.col("_key").alias("_of_key")).agg(
        F.min(F.array_compact(F.array("text", "_whole"))).alias("_forms")), "source-texts")
    copies = cut.filter(F.col("_source").isNotNull()).join(
        forms, (F.col("_source.id") == F.col("_of")) & (F.col("_source.key") == F.col("_of_key")), "left") \
        .select(*columns, "_whole", "_forms")
    return restored(cut.filter(F.col("_source").isNull()).select(*columns).unionByName(
        copies.mapInArrow(_choose, _schema(copies, "_whole", "_forms", "_removed")).select(*columns)), *counted)


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its remaining text and how many passages it lost."""
    return remove_repeated_passages(read_table(spark, folder).select("doc_id", "text"), count="n_removed_chunks")
