"""Folders of stored tables, on any file system that Spark reads.

Only folders that this process wrote are ever removed. What an earlier process
left is named by the caller's reports, for whoever runs the warehouse to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_written: set[str] = set()


def _opened(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _opened(spark, path)
    return bool(fs.exists(folder))


def mounted(spark: SparkSession, path: str) -> str | None:
    """The folder's plain path if it is on a mounted disk, which tasks can write without Spark."""
    fs, folder = _opened(spark, path)
    uri = fs.makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, folder = _opened(spark, path)
    if not fs.exists(folder):
        fs.mkdirs(folder)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder another place on the same file system; nothing happens if there is no such folder."""
    fs, folder = _opened(spark, path)
    if not fs.exists(folder):
        return
    target = _opened(spark, to)[1]
    if fs.exists(target) or not fs.rename(folder, target):
        raise OSError(f"could not move {path} to {to}")
    if any(written in _written for written in (path, path.rsplit("/", 1)[0], path.rsplit("/", 2)[0])):
        _written.add(to)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if there is no such folder."""
    fs, folder = _opened(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(folder) if entry.isDirectory())


def read(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """A Parquet table split into any number of folders.

    Spark lists every folder in a task of its own, which takes far longer than
    the listing when a table has a folder per run. Here each task lists many.
    """
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, str(max(32, 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, before)


def write_new(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a table to a folder that does not exist yet, and remember it as written here."""
    df.write.partitionBy(*partition_by).parquet(path)
    _written.add(path)


def written_here(path: str) -> None:
    """Remember a folder that this process has just written."""
    _written.add(path)


def remove_unneeded(spark: SparkSession, paths: list[str]) -> list[str]:
    """Remove those of the folders that this process wrote; returns the others, which stay."""
    others = []
    for path in paths:
        if path in _written:
            fs, folder = _opened(spark, path)
            fs.delete(folder, True)
            _written.discard(path)
        else:
            others.append(path)
    return others
