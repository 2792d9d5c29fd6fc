"""Tables and files: the named Parquet tables of a data folder, appending
batches by column name, and manifests of stored files with their digests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import digest


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The scan is lazy: Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates; a column missing
    from a batch is null there. Columns appear in first-seen order."""
    if not batches:
        raise ValueError("no batches to append")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def file_manifest(spark: SparkSession, path: str, algorithms: Sequence[str] = ("md5",),
                  recursive: bool = True) -> DataFrame:
    """One row per file under ``path`` (any Hadoop URI or glob): ``path``,
    ``size``, ``mtime`` and one lower-case hex digest column per algorithm.

    Files are read in parallel by the binary-file source, so digests are
    computed on the executors; the result has the shape the sync planner
    (:func:`gleaner.operators.reconcile.sync_plan`) compares.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(path)
    read = files.select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("mtime"),
                        *[digest(F.col("content"), alg).alias(alg.lower()) for alg in algorithms])
    # File scans skip zero-byte files; they come from the listing instead, with
    # the digests of empty content.
    empty = zero_byte_files(spark, path, recursive)
    if not empty:
        return read
    rows = spark.createDataFrame(empty, "path string, size bigint, mtime timestamp")
    return read.unionByName(rows.select(
        "path", "size", "mtime", *[digest(F.lit(""), alg).alias(alg.lower()) for alg in algorithms]))


def zero_byte_files(spark: SparkSession, path: str, recursive: bool) -> list[tuple]:
    """(path, 0, mtime) of the zero-byte files under ``path`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(conf)
    out = []
    folders = [status.getPath() for status in fs.globStatus(pattern) or []]
    while folders:
        # Without block locations: for those a local file system starts a process per file.
        listed = fs.listStatus(folders.pop())
        for i in range(len(listed)):
            f = listed[i]
            if recursive and f.isDirectory():
                folders.append(f.getPath())
            elif f.getLen() == 0 and f.isFile() and not f.getPath().getName().startswith((".", "_")):
                mtime = dt.datetime.fromtimestamp(f.getModificationTime() / 1000, dt.timezone.utc)
                out.append((f.getPath().toString(), 0, mtime))
    return out
