"""Exact k-means over vectors stored in blocks along a Hilbert curve.

1. Components become integers, floor(1024 * x). Vectors of another length, or
   with a null or non-finite component, take no part.
2. Vectors are sorted along a Hilbert curve through a coarse grid, so that
   neighbours in space are mostly neighbours in the table, and stored in blocks
   with a zone map: the smallest and largest value of every component.
3. In each round a block first drops the centroids that can't be the nearest of
   any point in its box. For centroids a and b the difference of the squared
   distances to x is linear in x, so its least value over a box is exact. If one
   centroid is left, the block's stored sum is counted and no vector is looked
   at. Otherwise the vectors are compared with the remaining centroids at once.
4. Tasks return sums and counts per centroid, which Spark adds up; the driver
   holds the centroids only.

All arithmetic is exact, so the result doesn't depend on partitions or on the
order of rows. How many centroids a block can drop depends on the data: clustered
vectors leave few, while directions spread evenly over many dimensions leave all.

The first centroids are the vectors whose ids have the smallest hashes; repeated
ids are told apart by their vectors. With fewer vectors than centroids there are
fewer centroids, and without vectors the result is empty. A null id hashes as an
empty text. Components beyond 2**27 after scaling are refused with an error, as
squared distances would not fit in 64 bits. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm.work import read_table, staged

SCALE = 1024
LARGEST = 1 << 27
#: Vectors in one block.
BLOCK = 128
#: Bits of each component in the Hilbert curve's grid.
GRID_BITS = 4


def _integers(size: int):
    """Usable vectors as packed 32-bit integers, with their sum of squares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), size), False))
            x = pc.list_flatten(batch.column("vector")).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(x).all(axis=1)
            x = np.floor(x[good] * SCALE)
            if len(x) and np.abs(x).max() > LARGEST:
                raise ValueError(f"vector components beyond {LARGEST // SCALE} are not supported")
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").filter(pa.array(good)),
                "vector": pa.array([v.tobytes() for v in x.astype(np.int32)], pa.binary()),
                "power": (x * x).sum(axis=1)})

    return run


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows), as big-endian bytes.

    The usual transposed form: rotations undone from the highest bit down, then a
    Gray code over all components; their bits are read level by level.
    """
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for i in range(len(x)):
            high = (x[i] >> np.uint32(level) & np.uint32(1)).astype(bool)
            swap = np.where(high, np.uint32(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    x ^= flip
    levels = np.stack([x >> np.uint32(level) & np.uint32(1) for level in range(bits - 1, -1, -1)])
    return np.packbits(levels.reshape(-1, levels.shape[2]).T.astype(np.uint8), axis=1)


def _unpack(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, size)


def _along_curve(size: int, spread: float):
    """Add each vector's place on the curve; three times ``spread`` either way covers the grid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unpack(batch.column("vector"), size)
            cells = np.clip((x / spread + 3) / 6 * (1 << GRID_BITS), 0, (1 << GRID_BITS) - 1)
            keys = hilbert_keys(cells.astype(np.uint32), GRID_BITS)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                "place": pa.array([k.tobytes() for k in keys], pa.binary())})

    return run


def _blocks(size: int):
    """One row per block of neighbours: ids, vectors, zone map and sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unpack(batch.column("vector"), size)
            parts = [slice(a, a + BLOCK) for a in range(0, len(x), BLOCK)]
            ids = batch.column("vec_id").to_pylist()
            packed = {"vectors": [x[p].tobytes() for p in parts],
                      "low": [x[p].min(axis=0).tobytes() for p in parts],
                      "high": [x[p].max(axis=0).tobytes() for p in parts],
                      "total": [x[p].sum(axis=0, dtype=np.int64).tobytes() for p in parts]}
            yield pa.RecordBatch.from_pydict({"ids": pa.array([ids[p] for p in parts], pa.list_(pa.int64())),
                                              **{k: pa.array(v, pa.binary()) for k, v in packed.items()}})

    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be the nearest of some point in the box.

    A centroid goes if the one nearest to the box's centre is nearer to every
    point, or as near and of smaller number.
    """
    twice = low.astype(np.int64) + high
    best = int(((2.0 * centroids - twice) ** 2).sum(axis=1).argmin())
    apart = centroids - centroids[best]
    # |x-c|^2 - |x-b|^2 = (c-b).(c+b-2x), least at a corner of the box.
    ends = np.where(apart > 0, high, low).astype(np.int64)
    least = (apart * (centroids + centroids[best] - 2 * ends)).sum(axis=1)
    return np.flatnonzero((least < 0) | ((least == 0) & (np.arange(len(centroids)) <= best)))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of its nearest centroid (the smaller of equals) and the squared distance."""
    largest = int(max(np.abs(x).max(), np.abs(centroids).max(), 1))
    # Below 2**53 sums of doubles are exact, and their products much faster.
    kind = np.float64 if 4 * x.shape[1] * largest ** 2 < 1 << 53 else np.int64
    x, c = x.astype(kind), centroids.astype(kind)
    squared = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
    which = squared.argmin(axis=1)
    return which, squared[np.arange(len(x)), which].astype(np.int64)


def _sums(centroids: np.ndarray):
    """Per task: for each centroid the sum of every component, and the number of vectors as one more."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            for low, high, total, vectors in zip(*(batch.column(c) for c in ("low", "high", "total", "vectors"))):
                left = candidates(np.frombuffer(low.as_buffer(), np.int32),
                                  np.frombuffer(high.as_buffer(), np.int32), centroids)
                x = np.frombuffer(vectors.as_buffer(), np.int32).reshape(-1, size)
                if len(left) == 1:
                    sums[left[0], :size] += np.frombuffer(total.as_buffer(), np.int64)
                    sums[left[0], size] += len(x)
                    continue
                of = left[nearest(x, centroids[left])[0]]
                for c in np.unique(of):
                    sums[c, :size] += x[of == c].sum(axis=0, dtype=np.int64)
                    sums[c, size] += np.count_nonzero(of == c)
        used = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, size + 1).astype(np.int32),
            "component": np.tile(np.arange(size + 1, dtype=np.int32), len(used)), "total": sums[used].ravel()})

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, low, high, vectors in zip(*(batch.column(c) for c in ("ids", "low", "high", "vectors"))):
                left = candidates(np.frombuffer(low.as_buffer(), np.int32),
                                  np.frombuffer(high.as_buffer(), np.int32), centroids)
                x = np.frombuffer(vectors.as_buffer(), np.int32).reshape(-1, centroids.shape[1])
                of, distance = nearest(x, centroids[left])
                yield pa.RecordBatch.from_pydict({"vec_id": ids.values, "cluster": left[of].astype(np.int32),
                                                  "distance": distance})

    return run


def stored_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks along the curve, written once for all rounds."""
    spread = max(((vectors.agg(F.avg("power")).first()[0] or 0) / size) ** 0.5, 1.0)
    placed = vectors.select("vec_id", "vector").mapInArrow(
        _along_curve(size, spread), "vec_id long, vector binary, place binary")
    # The id's hash divides a place that very many equal vectors share.
    return staged(placed.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place").mapInArrow(
        _blocks(size), "ids array<long>, vectors binary, low binary, high binary, total binary"), "vector-blocks")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3) -> DataFrame:
    """Assign (vec_id, vector) rows to ``k`` centroids after ``rounds`` updates.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256, the hash of the cluster's centroid.
    """
    spark = vectors.sparkSession
    rows = staged(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
                  .mapInArrow(_integers(size), "vec_id long, vector binary, power double"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first], dtype=np.int64).reshape(-1, size)
    described = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{described}, cluster_inertia long, inertia long, centroid_sha256 string")

    blocks = stored_blocks(rows, size)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster int, component int, total long") \
            .groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect()
        totals = {(r.cluster, r.component): r.total for r in sums}
        for cluster in {c for c, _ in totals}:
            centroids[cluster] = [totals[cluster, i] // totals[cluster, size] for i in range(size)]

    found = staged(blocks.mapInArrow(_assigned(centroids), described), "assigned-vectors")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, own in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def centroid_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the folder's ``embeddings``."""
    return cluster_vectors(read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
