"""Removing every byte that a long repeated string covers, exactly.

A string of ``length`` bytes is a repeat if the same bytes start anywhere else,
in another document or the same one; overlaps count. What is decided is judged
on the texts as given. Strings never cross documents.

Suffix sorting everything would spend its time on text that occurs once. Two
exact steps first reduce the corpus to the places where sorting decides:

1. Each string has an anchor: of its ``GRAM``-byte sequences the one with the
   smallest hash. Equal strings have equal anchors at the same distance, so
   strings whose anchor occurs once are unique, and where the whole surrounding
   of an anchor occurs again all its strings repeat.
2. In the other surroundings (where copies begin, end or differ), 32
   neighbouring strings at a time share all but their outermost bytes. The
   shared part becomes one symbol. A repeat is then a common substring of 32
   symbols in a text that is about a sixth as long.

These short texts are joined and their suffix array is built by linear grouping
(``suffix_array``). Neighbours with a long enough common prefix are repeats. If
one shared part is so frequent that it is dealt to several tasks, each task
reports one hash per distinct string, and those are counted across tasks.

A null or empty text stays empty. Each row is a document of its own, so equal
rows repeat each other. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import text as tx
from estatekit.llm.work import read_table, staged

LENGTH = 400
GRAM = 40
STEP = 32
POSITION = np.uint64((1 << 28) - 1)
#: Short texts per task, and per task of one shared part.
TASK_ROWS = 4_000
PART_ROWS = 2_000


def lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """Group of each suffix by its longest Lyndon prefix, and its previous smaller suffix.

    Groups are named by their first place in the suffix array. They are taken in
    descending order: each member looks back for the nearest suffix of a lower
    group, and suffixes found so move up within their own group, the further the
    more members of this group follow them directly.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, previous, sizes = [0] * n, [0] * n, [-1] * n, [0] * n
    start = 0
    for k, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = k
        place[i], group[i] = k, start
        sizes[start] += 1
    end = n
    while end:
        start = group[order[end - 1]]
        followers: dict[int, int] = {}
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                followers[j] = followers.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in followers.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for (_, old), members in sorted(moves.items()):
            size = sizes[old]
            if size == len(members):
                continue
            to = old + size
            for j in members:
                to -= 1
                other, at = order[to], place[j]
                order[at], place[other] = other, at
                order[to], place[j] = j, to
            for j in members:
                group[j] = to
            sizes[old], sizes[to] = size - len(members), len(members)
        end = start
    return group, previous


def suffix_array(text: Sequence[int]) -> list[int]:
    """Suffix array of a text whose last symbol is its unique smallest.

    Within a group, suffixes are ordered by what follows their Lyndon prefix.
    Going through the array upwards, each suffix hands the next place of its group
    to the one before it, and on along the previous-smaller pointers.
    """
    group, previous = lyndon_groups(text)
    n = len(text)
    free, done, out = list(range(n)), [False] * n, [-1] * n
    out[0] = n - 1
    done[n - 1] = True
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not done[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            done[j] = True
            j = previous[j]
    return out


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, equal where the ``length`` symbols from there are equal."""
    order = np.array(suffix_array(text.tolist()))
    wanted = np.zeros(len(text), dtype=bool)
    wanted[starts] = True
    order = order[wanted[order]]
    # Neighbours agree if all their symbols do.
    same = np.ones(len(order) - 1, dtype=bool)
    for k in range(length):
        same &= text[order[1:] + k] == text[order[:-1] + k]
    number = np.zeros(len(text), dtype=np.int64)
    number[order] = np.concatenate(([0], np.cumsum(~same)))
    return number[starts]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                n = len(part.data)
                if n < length:
                    continue
                sums = tx.prefix_sums(tx.BYTE_VALUES[part.data])
                at = np.arange(n - GRAM + 1)
                grams = tx.run_hashes(sums, at, at + GRAM)
                anchor = sliding_minimum((grams & ~POSITION) | at.astype(np.uint64), length - GRAM + 1) & POSITION
                ends = np.repeat(part.bounds[1:], np.diff(part.bounds))[:len(anchor)]
                start = np.flatnonzero(np.arange(len(anchor)) + length <= ends)
                if not len(start):
                    continue
                own = anchor[start].astype(np.int64)
                new = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1))))
                low, high, own = start[new], start[np.append(new[1:], len(start)) - 1], own[new]
                around = tx.mix(tx.run_hashes(sums, low, high + length) + (own - low).astype(np.uint64))
                row = np.searchsorted(part.bounds, low, side="right") - 1
                base = part.bounds[row]
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").take(pa.array(row + part.first)),
                    "low": (low - base).astype(np.int32), "high": (high - base).astype(np.int32),
                    "anchor": (own - base).astype(np.int32), "gram": tx.signed(grams[own]), "around": tx.signed(around)})

    return run


def _shared_parts(length: int):
    """Cut surroundings into groups of neighbouring strings: their common part, and what differs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, places in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "places"))):
                body = text.encode()
                for p in places:
                    top = p["anchor"] - (p["anchor"] - p["high"]) // STEP * STEP
                    while top >= p["low"]:
                        bottom = top - STEP + 1
                        first, last = max(p["low"], bottom), min(p["high"], top)
                        common = hashlib.blake2b(body[top:bottom + length], digest_size=8).digest()
                        rows.append((key, int.from_bytes(common, "little", signed=True), first, last - first + 1,
                                     body[first:top], body[bottom + length:last + length]))
                        top -= STEP
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            names = ["key", "common", "first", "starts", "left", "right"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    return run


FOUND = "key long, first int, last int, seen long"


def _repeats(table: pa.Table) -> pa.Table:
    """Starts that repeat within a task; of shared parts dealt to several tasks also one hash per string."""
    rows = table.select(["key", "common", "first", "starts", "left", "right", "tasks"]).to_pylist()
    symbols = {c: 256 + k for k, c in enumerate({r["common"] for r in rows})}
    text, starts, owner = [], [], []
    end = 256 + len(symbols)
    for k, r in enumerate(rows):
        starts += range(len(text), len(text) + r["starts"])
        owner += [k] * r["starts"]
        text += r["left"]
        text.append(symbols[r["common"]])
        text += r["right"]
        text.append(end + k)
    text.append(-1)
    text, starts, owner = np.array(text), np.array(starts), np.array(owner)
    number = equal_strings(text, starts, STEP)
    times = np.bincount(number)[number]
    first_of_row = np.concatenate(([0], np.cumsum([r["starts"] for r in rows])[:-1]))
    place = np.arange(len(starts)) - first_of_row[owner] + np.array([r["first"] for r in rows])[owner]
    key = np.array([r["key"] for r in rows])[owner]
    sure = times > 1
    dealt = np.array([r["tasks"] for r in rows])[owner] > 1
    one_each = np.zeros(len(starts), dtype=bool)
    one_each[np.unique(number, return_index=True)[1]] = True
    open_ = np.flatnonzero(dealt & one_each)
    values = tx.BYTE_VALUES[text[starts[open_][:, None] + np.arange(STEP)] & 255] if len(open_) else np.zeros((0, STEP), np.uint64)
    common = np.array([r["common"] for r in rows])[owner[open_]].view(np.uint64) if len(open_) else np.zeros(0, np.uint64)
    # The shared part's symbol differs between tasks; its place in the string and its hash do not.
    spot = np.array([len(r["left"]) for r in rows])[owner[open_]] - (np.arange(len(starts)) - first_of_row[owner])[open_]
    if len(open_):
        values[np.arange(len(open_)), spot] = common
    seen = np.zeros(len(open_), np.uint64)
    for column in values.T:
        seen = tx.mix(seen * np.uint64(0x9E3779B97F4A7C15) + column)
    keys = [int(k) if not s else None for k, s in zip(key[open_], sure[open_])]
    # Neighbouring repeats of one short text are one row.
    begin, end = tx.edges(sure, np.append(first_of_row, len(starts)))
    return pa.table({
        "key": pa.array([*key[begin].tolist(), *keys], pa.int64()),
        "first": pa.array([*place[begin].tolist(), *place[open_].tolist()], pa.int32()),
        "last": pa.array([*place[end - 1].tolist(), *place[open_].tolist()], pa.int32()),
        "seen": pa.array([*[None] * len(begin), *tx.signed(seen).tolist()], pa.int64())})


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            body, kept, at, runs = (text or "").encode(), [], 0, 0
            covered = -1
            for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
                if low > covered:
                    kept.append(body[at:low])
                    runs += 1
                covered = max(covered, high)
                at = covered
            kept.append(body[at:])
            kept = b"".join(kept)
            rows.append((len(body), len(body) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), **{n: pa.array(c, pa.int64()) for n, c in zip(("n_bytes", "n_removed", "n_spans"), columns)},
            "kept_sha256": pa.array(columns[3], pa.string()), "kept": pa.array(columns[4], pa.binary())})


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the bytes ``kept``."""
    # Sides that are aggregates on the join key are written first: Spark then splits a hot key's rows over tasks.
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), "text")
    anchors = staged(docs.select("key", "text").mapInArrow(
        _anchors(length), "key long, low int, high int, anchor int, gram long, around long"), "anchors")
    again = staged(anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram"), "repeated-grams")
    repeated = staged(anchors.join(again, "gram"), "repeated-anchors")

    around = staged(repeated.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "low", "high", "anchor")).alias("one")), "surroundings")
    whole = repeated.join(around.filter("n > 1").select("gram", "around"), ["gram", "around"]) \
        .select("key", "low", (F.col("high") + length).alias("high"))
    mixed = around.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("gram")
    places = staged(around.join(mixed, "gram").select("one.*").groupBy("key")
                    .agg(F.collect_list(F.struct("low", "high", "anchor")).alias("places")), "places")
    parts = staged(docs.select("key", "text").join(places, "key").mapInArrow(
        _shared_parts(length), "key long, common long, first int, starts int, left binary, right binary"), "shared-parts")

    common = staged(parts.groupBy("common").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                    .select("common", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("tasks")), "common-parts")
    parts = staged(parts.join(common, "common"), "repeated-parts")
    tasks = max(partitions, parts.count() // TASK_ROWS + 1)
    deal = F.pmod(F.xxhash64("common", F.pmod(F.xxhash64("key", "first"), F.col("tasks"))), F.lit(tasks))
    found = staged(parts.withColumn("task", deal).repartition(tasks, "task").groupBy("task").applyInArrow(_repeats, FOUND), "repeated-starts")
    dealt = found.filter("seen IS NOT NULL")
    elsewhere = staged(dealt.groupBy("seen").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seen"), "seen-elsewhere")
    starts = found.filter("seen IS NULL").select("key", "first", "last") \
        .unionAll(dealt.filter("key IS NOT NULL").join(elsewhere, "seen").select("key", "first", "last"))
    spans = staged(whole.unionAll(starts.select("key", "first", F.col("last") + length))
                   .groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("spans")), "spans")
    return docs.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def suffix_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeats(read_table(spark, folder)).drop("kept")
