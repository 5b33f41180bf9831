"""Packing documents into fixed windows of tokens by minimum bin slack.

A document first fills whole windows by itself; only what is left, shorter
than a window, has to be combined. Those pieces are planned by length alone:
the number of pieces of each length is a histogram of at most ``window - 1``
entries, however many documents there are. For each window, a subset-sum
search over bitsets picks the remaining lengths that fill it best, the
largest one always included, and the choice is repeated as often as the
counts allow. If a window still has slack, one more piece is cut to fill it
and its tail goes back to the histogram. The very last tokens go to windows
whose sizes are powers of two, which need no padding either.

Executors then place every piece from its rank among the pieces of its
length. Ranks come from counters inside each task plus one row of counts per
task and length, so no length's pieces ever meet in one task.

Each row is a document of its own (also with a repeated or null id); a null
text is empty and still ends with the separator id.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.llm.tokenizer import default_tokenizer, encoder
from estatekit.llm.work import read_table, staged

WINDOW = 1024
SEPARATOR_ID = 0
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths with the largest sum up to ``room``.

    Bit s of a reach is set when some choice sums to s; going back through
    the reaches of each length gives how often it was taken.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        if length > room or not counts[length]:
            continue
        steps.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            reach = wider
        if reach >> room:
            break
    left, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


class Plan:
    """Where each piece goes, by its length and its rank among equal lengths."""

    def __init__(self, counts: dict[int, int], window: int = WINDOW, first_sequence: int = 0):
        self.window, self.sequence = window, first_sequence
        self.left = {n: c for n, c in counts.items() if c}
        self.used = dict.fromkeys(range(1, window), 0)
        self.made = dict.fromkeys(range(1, window), 0) | dict(counts)
        #: length: first ranks, and (taken per window, sequence, offset, tokens taken, rank of the tail).
        self.rules: dict[int, tuple[list[int], list[tuple]]] = {}
        while self.left:
            self._fill()

    def _rule(self, length: int, times: int, each: int, offset: int, take: int) -> None:
        first, tail = self.used[length], -1
        if take < length:
            rest = length - take
            tail = self.made[rest]
            self.made[rest] += times * each
            self.left[rest] = self.left.get(rest, 0) + times * each
        ranks, rules = self.rules.setdefault(length, ([], []))
        ranks.append(first)
        rules.append((each, self.sequence, offset, take, tail))
        self.used[length] += times * each
        self.left[length] -= times * each
        if not self.left[length]:
            del self.left[length]

    def _fill(self) -> None:
        largest = max(self.left)
        others = dict(self.left)
        others[largest] -= 1
        chosen = best_fill(others, self.window - largest)
        chosen[largest] = chosen.get(largest, 0) + 1
        slack = self.window - sum(n * c for n, c in chosen.items())
        spare = [n for n, c in self.left.items() if n > slack and c > chosen.get(n, 0)] if slack else []
        if slack and not spare:  # nothing else is left: end with powers of two
            self._finish(chosen)
            return
        cut = max(spare, key=lambda n: (self.left[n], n)) if slack else 0
        times = min(self.left[n] // (chosen.get(n, 0) + (n == cut)) for n in {*chosen} | ({cut} if cut else set()))
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            self._rule(length, times, each, offset, length)
            offset += length * each
        if cut:
            self._rule(cut, times, 1, offset, slack)
        self.sequence += times

    def _finish(self, chosen: dict[int, int]) -> None:
        total = sum(n * c for n, c in chosen.items())
        size, offset = 1 << (total.bit_length() - 1), 0
        while self.left:
            length = max(self.left)
            take = min(length, size - offset)
            self._rule(length, 1, 1, offset, take)
            offset, total = offset + take, total - take
            if offset == size and total:
                self.sequence, size, offset = self.sequence + 1, 1 << (total.bit_length() - 1), 0
        self.sequence += 1

    def place(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """(sequence, offset, tokens) of a piece, in the order of its tokens."""
        while length:
            ranks, rules = self.rules[length]
            k = bisect_right(ranks, rank) - 1
            each, sequence, offset, take, tail = rules[k]
            times, slot = divmod(rank - ranks[k], each)
            yield sequence + times, offset + slot * length, take
            length, rank = length - take, tail + rank - ranks[k]


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW,
         separator_id: int = SEPARATOR_ID, keep_words: bool = True) -> DataFrame:
    """One row per piece: document, its part of the ids, and its place in a sequence.

    Python workers remember the ids of words for their next task. Without
    ``keep_words`` they free that memory after each task, for what runs next.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([separator_id], dtype=tokens.dtype).tobytes()
        seen, full_before = np.zeros(window, dtype=np.int64), 0
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("full_crcs", "rest", "rest_length", "rank", "full_before")}
            for packed in tokens.encode(batch.column("text").to_pylist()):
                ids = np.frombuffer(packed + end, dtype=tokens.dtype)
                full, rest = divmod(len(ids), window)
                rows["full_crcs"].append([crc(ids[k * window:(k + 1) * window]) for k in range(full)])
                rows["rest"].append(ids[full * window:].tobytes())
                rows["rest_length"].append(rest)
                rows["rank"].append(int(seen[rest]))
                rows["full_before"].append(full_before)
                seen[rest] += 1
                full_before += full
            n = len(rows["rest"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pa.array([part] * n, pa.int32()),
                "id_bytes": pa.array([tokens.dtype.itemsize] * n, pa.int32()),
                "full_crcs": pa.array(rows["full_crcs"], pa.list_(pa.int64())),
                "rest": pa.array(rows["rest"], pa.binary()),
                **{k: pa.array(rows[k], pa.int64()) for k in ("rest_length", "rank", "full_before")}})
        if not keep_words:
            tokens.cache = {}

    pieces = staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, part int, id_bytes int, full_crcs array<long>, rest binary, "
                "rest_length long, rank long, full_before long"), "packed-pieces")
    # A row per task and length, and one per task for its whole windows.
    tallies = staged(pieces.groupBy("part", "rest_length").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size("full_crcs")).alias("full")), "packed-tallies")
    histogram = {r.rest_length: r.n for r in tallies.groupBy("rest_length").agg(F.sum("n").alias("n")).collect()}
    whole = tallies.agg(F.coalesce(F.sum("full"), F.lit(0))).first()[0]
    histogram.pop(0, None)
    plan = Plan(histogram, window, first_sequence=whole)

    by_part = tallies.groupBy("part").agg(F.sum("full").alias("full"))
    full_offsets = by_part.select("part", (F.sum("full").over(Window.orderBy("part")) - F.col("full")).alias("full_offset"))
    ranks = Window.partitionBy("rest_length").orderBy("part")
    offsets = tallies.select("part", "rest_length", (F.sum("n").over(ranks) - F.col("n")).alias("rank_offset")) \
        .join(full_offsets, "part")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                crcs, rest = row["full_crcs"], np.frombuffer(row["rest"], dtype=f"<u{row['id_bytes']}")
                start, total = len(crcs) * window, len(crcs) * window + len(rest)
                sequence = row["full_offset"] + row["full_before"]
                out += [(row["doc_id"], k * window, window, c, total, sequence + k, 0) for k, c in enumerate(crcs)]
                at = 0
                for sequence, offset, take in plan.place(len(rest), row["rank"] + row["rank_offset"]):
                    out.append((row["doc_id"], start + at, take, crc(rest[at:at + take]), total, sequence, offset))
                    at += take
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out
                                             else [pa.array([], pa.int64())] * len(names), names=names)

    return pieces.join(offsets, ["part", "rest_length"]).mapInArrow(place, PIECES)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    return pack(read_table(spark, folder), default_tokenizer())
