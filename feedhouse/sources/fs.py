"""Small file-system helpers through Spark's Hadoop configuration.

They look at folders (existence, listing, markers), so any scheme Spark can
reach works here too.  Tasks that handle single files reach them through Arrow.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path (other schemes unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def arrow_path(path: str):
    """Arrow's file system for ``path``, and the path in it."""
    from pyarrow import fs as pafs
    remote = "://" in path and not path.startswith("file:")
    return pafs.FileSystem.from_uri(path if remote else "file://" + local_path(path))


@contextmanager
def many_paths(spark: SparkSession):
    """Readers made inside look up their paths in a few tasks for each core, not in one for each path."""
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, before)


def glob_parents(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders holding files that match ``pattern`` (one listing call)."""
    fs, p = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [s.getPath().getParent().getName() for s in found]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files that match ``pattern``."""
    fs, p = _fs_and_path(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or ()]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
