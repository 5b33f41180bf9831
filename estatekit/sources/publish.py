"""Publishing a set of tables together, with readers never seeing a mix.

Layout under a root folder::

    root/loads/<version>/<table>/attempt-<id>/   Parquet files of one write
    root/loads/<version>/progress/               log: table -> finished attempt
    root/commits/                                log: one row per published load

Every write goes to a new attempt folder and never replaces files. After a
table's write finishes, one progress row names its folder. After all of a
load's tables are written, one commit row names the version and its table
folders. Readers take the newest committed version, so until the commit is
written they keep seeing the complete previous load. A stopped run's
folders, never logged, are never read. Publishing deletes nothing;
``retention.expire_loads`` removes loads that are no longer needed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.schemas import LOAD_TABLES, table_schema
from estatekit.session import path_exists, write_parquet

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
])
PROGRESS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


class WrittenTable(NamedTuple):
    """A table folder that this process made, and when it began to write it."""

    version: str
    path: str
    begun: dt.datetime


#: Folders made by ``write_once`` in this process, with their times.
_made_here: dict[str, dt.datetime] = {}


def _root(root: str) -> str:
    return root.rstrip("/")


def new_version() -> str:
    """A version name that sorts by creation time and is unique."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, folder: str) -> str:
    """Write a frame to a new attempt folder under ``folder``; return its path."""
    path = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    _made_here[path] = dt.datetime.now(dt.timezone.utc)
    write_parquet(df, path)
    return path


def tables_written_here(root: str) -> list[WrittenTable]:
    """Table folders under ``root`` that this process wrote, or began to, and didn't delete."""
    start = f"{_root(root)}/loads/"
    return [WrittenTable(path[len(start):].split("/")[0], path, begun)
            for path, begun in _made_here.items() if path.startswith(start)]


def delete_written_here(spark: SparkSession, table: WrittenTable) -> None:
    """Delete one table folder that this process made; any other is an error."""
    if table.path not in _made_here:
        raise PermissionError(f"{table.path} was not written by this process")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _made_here[table.path]


def append_log(spark: SparkSession, log: str, schema: T.StructType, values: tuple) -> None:
    """Append one row to an append-only Parquet log (a null timestamp means now)."""
    cols = []
    for field, value in zip(schema.fields, values):
        if isinstance(field.dataType, T.TimestampType) and value is None:
            cols.append(F.current_timestamp().alias(field.name))
        elif isinstance(field.dataType, T.MapType):
            keys = F.array(*[F.lit(k) for k in value]).cast("array<string>")
            vals = F.array(*[F.lit(v) for v in value.values()]).cast("array<string>")
            cols.append(F.map_from_arrays(keys, vals).alias(field.name))
        else:
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    spark.range(1).select(*cols).write.mode("append").parquet(log)


def read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame | None:
    """An append-only log, or None before its first row."""
    if not path_exists(spark, log):
        return None
    return spark.read.schema(schema).parquet(log)


def progress_log(root: str, version: str) -> str:
    return f"{_root(root)}/loads/{version}/progress"


def finished_tables(spark: SparkSession, root: str, version: str) -> dict[str, str]:
    """Tables of a version whose write finished and that are still stored, with their folders."""
    log = read_log(spark, progress_log(root, version), PROGRESS_SCHEMA)
    if log is None:
        return {}
    return {r.table: r.path for r in log.orderBy("written_at").collect() if path_exists(spark, r.path)}


def write_table(spark: SparkSession, root: str, version: str, name: str,
                df: DataFrame, log_progress: bool = True) -> str:
    """Write one table of a version; log it as finished for a later resume."""
    path = write_once(df, f"{_root(root)}/loads/{version}/{name}")
    if log_progress:
        append_log(spark, progress_log(root, version), PROGRESS_SCHEMA, (name, path, None))
    return path


def version_writer(spark: SparkSession, root: str, version: str,
                   resume: bool) -> Callable[[str, DataFrame], str]:
    """A function that writes a table of a version and returns its folder.

    With ``resume`` it keeps the tables that a stopped attempt at the same version finished.
    """
    done = finished_tables(spark, root, version) if resume else {}
    return lambda name, df: done[name] if name in done else write_table(
        spark, root, version, name, df, log_progress=resume)


def write_version(spark: SparkSession, root: str, version: str,
                  tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Write every table of one load, in order; return their folders."""
    return {name: write_table(spark, root, version, name, df) for name, df in tables.items()}


def commit_version(spark: SparkSession, root: str, version: str,
                   paths: Mapping[str, str]) -> None:
    """Make a written version the published one."""
    append_log(spark, f"{_root(root)}/commits", COMMIT_SCHEMA, (version, None, dict(paths)))


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
            version: str | None = None) -> str:
    """Write all tables, then commit them as one new published version."""
    version = version or new_version()
    commit_version(spark, root, version, write_version(spark, root, version, tables))
    return version


def _commit(spark: SparkSession, root: str, version: str | None):
    log = read_log(spark, f"{_root(root)}/commits", COMMIT_SCHEMA)
    if log is None:
        return None
    if version is not None:
        log = log.filter(F.col("version") == version)
    latest = log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect()
    return latest[0] if latest else None


def published_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version, or None before the first commit."""
    commit = _commit(spark, root, None)
    return commit.version if commit else None


def commits(spark: SparkSession, root: str) -> list[Row]:
    """The last commit of every version that was ever published (one short row per load)."""
    log = read_log(spark, f"{_root(root)}/commits", COMMIT_SCHEMA)
    if log is None:
        return []
    return log.groupBy("version").agg(F.max("committed_at").alias("committed_at"),
                                      F.max_by("tables", "committed_at").alias("tables")).collect()


def is_stored(spark: SparkSession, root: str, version: str) -> bool:
    """True if a version was published and all its tables are still there."""
    commit = _commit(spark, root, version)
    return commit is not None and all(path_exists(spark, path) for path in commit.tables.values())


def committed_tables(spark: SparkSession, root: str,
                     version: str | None = None) -> dict[str, str]:
    """Table folders of the published (or a given committed) version."""
    commit = _commit(spark, root, version)
    if commit is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return dict(commit.tables)


def read_published(spark: SparkSession, root: str, table: str,
                   version: str | None = None) -> DataFrame:
    """Read one table of the published (or a given committed) version."""
    return spark.read.parquet(committed_tables(spark, root, version)[table])


def create_tables(spark: SparkSession, root: str, extended: bool = False) -> str:
    """Create (or replace, for readers) the four tables, typed and empty,
    published together as one version."""
    empty = {name: spark.createDataFrame([], table_schema(name, extended))
             for name in LOAD_TABLES}
    return publish(spark, root, empty)
