"""Token ids in length-delimited binary files with a separate offset index.

Every document is one record::

    uint32 length of the payload | uint32 masked checksum of those 4 bytes
    payload: the ids, little-endian unsigned integers of 2 or 4 bytes
    uint32 masked checksum of the payload

Checksums are CRC-32, rotated and shifted by a constant so that a checksum
stored in data that is itself checked does not disturb the outer one. The
index is a Parquet table with each record's file and byte offset: readers can
take records in any order with one seek each.

Documents are written in ascending doc_id (nulls first, equal ids by text),
one file per range of ids. A task writes to a file of its own name and reports
it in the index, which Spark commits once; files of failed attempts are named nowhere.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatekit.llm.tokenizer import default_tokenizer, encoder
from estatekit.llm.work import read_table, shared_folder

END_ID = 2
INDEX = "doc_id long, part int, file string, id_bytes int, position long, n_tokens long, start long"
HEADER_SIZE, FOOTER_SIZE = 8, 4


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<I", len(payload))
    return struct.pack("<II", len(payload), masked(length)) + payload + struct.pack("<I", masked(payload))


def read_record(source) -> bytes:
    """The payload at the current position of an open file; ValueError if it is damaged."""
    head = source.read(HEADER_SIZE)
    if len(head) < HEADER_SIZE or masked(head[:4]) != struct.unpack("<II", head)[1]:
        raise ValueError("damaged record length")
    length = struct.unpack("<II", head)[0]
    body = source.read(length + FOOTER_SIZE)
    if len(body) < length + FOOTER_SIZE or masked(body[:length]) != struct.unpack("<I", body[length:])[0]:
        raise ValueError("damaged record")
    return body[:length]


def write_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write every document's ids and ``end_id`` under ``folder``; return the index.

    ``start`` is the number of ids in all records before this one.
    """
    spark = documents.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        tokens = encoder(tokenizer)
        end = np.array([end_id], dtype=tokens.dtype).tobytes()
        part, name = TaskContext.get().partitionId(), f"{folder}/records-{uuid.uuid4().hex}.bin"
        files, path = FileSystem.from_uri(name)
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        position = start = 0
        with files.open_output_stream(path) as out:
            for batch in batches:
                sizes = []
                for ids in tokens.encode(batch.column("text").to_pylist()):
                    out.write(frame(ids + end))
                    sizes.append(len(ids) + len(end))
                sizes = np.array(sizes, dtype=np.int64)
                whole, counts = sizes + HEADER_SIZE + FOOTER_SIZE, sizes // tokens.dtype.itemsize
                n = len(sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "part": pa.array([part] * n, pa.int32()),
                    "file": pa.array([name] * n, pa.string()),
                    "id_bytes": pa.array([tokens.dtype.itemsize] * n, pa.int32()),
                    "position": position + np.cumsum(whole) - whole,
                    "n_tokens": counts, "start": start + np.cumsum(counts) - counts})
                position, start = position + int(whole.sum()), start + int(counts.sum())

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/local-index")
    index = spark.read.schema(INDEX).parquet(f"{folder}/local-index")
    # One row per file: its ids before all others of higher ranges.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    index.join(before, "part").withColumn("start", F.col("start") + F.col("before")).drop("before") \
        .write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records back: doc_id, start, n_tokens, ids_crc32.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        name, source = None, None
        for batch in batches:
            counts, sums = [], []
            for file, size, position in zip(*(batch.column(c).to_pylist() for c in ("file", "id_bytes", "position"))):
                if file != name:
                    files, path = FileSystem.from_uri(file)
                    name, source = file, files.open_input_file(path)
                source.seek(position)
                ids = np.frombuffer(read_record(source), dtype=f"<u{size}")
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "start": batch.column("start"),
                "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    files = max(1, index.agg(F.count_distinct("part")).first()[0])
    return index.repartition(files, "file").sortWithinPartitions("file", "position") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_records_job(spark: SparkSession, folder: str) -> DataFrame:
    target = shared_folder(spark, "token-records")
    return read_records(write_records(read_table(spark, folder), target, default_tokenizer()))
