"""Reading the text tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import estatekit
from estatekit.session import new_work_dir, write_parquet


#: Different marks of keys, at most so many rows when all are sent to every task.
MARKS = 1 << 21
#: Bytes of rows that a Python worker gets at a time, unless the session sets another size.
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Give all steps the same Python workers, and texts to them a few MB at a time.

    Spark starts workers anew when their environment changes, and the old ones keep
    their memory for a while. Its own limit for a batch is 64 MB, of which each task
    holds several copies outside the heap. A size that was set for the session stays.
    """
    # Python workers then find the package also when it runs from a source folder.
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(estatekit.__file__))))
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def set_aside(documents: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """All columns but ``used`` in one column ``others``, and a function that restores them.

    An operator's own columns then never clash with the given ones. The function
    takes the changed frame and further columns to add.
    """
    names = {c: c if c in used else f"others.c{i}" for i, c in enumerate(documents.columns)}
    others = [F.col(f"`{c}`").alias(place[7:]) for c, place in names.items() if c not in used]
    packed = documents.select(*used, F.struct(F.lit(True).alias("row"), *others).alias("others"))
    return packed, lambda df, *more: df.select(*[F.col(place).alias(c) for c, place in names.items()], *more)


def told_apart(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``keys`` (one column), and those whose key is not.

    Every key has one of ``MARKS`` marks, and only the marks of ``keys`` are sent to
    all tasks. A join that follows then moves the texts of the first part alone.
    """
    def mark(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(MARKS))

    marks = F.broadcast(keys.select(mark(F.col(keys.columns[0])).alias("_mark")).distinct())
    return tuple(rows.join(marks, mark(key) == F.col("_mark"), how) for how in ("left_semi", "left_anti"))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    Work behind it is not repeated by later steps, and a lost executor only
    costs the tasks it was running.
    """
    prepare_workers(df.sparkSession)
    path = new_work_dir(df.sparkSession, purpose)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder as a full URI that tasks can open with pyarrow."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_work_dir(spark, purpose))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(path).toString()
