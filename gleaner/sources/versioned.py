"""A keyed table kept as committed Parquet versions, merged idempotently.

Each merge reads the newest committed version, unions the new rows, keeps the
winning row per key with one partial-aggregating ``max_by`` / ``min_by``, and
writes the result to a new, uniquely named folder. The merge commits by
appending one entry to the table's commit log (a small JSON table under
``_log``) after the data is fully written, so a run stopped half-way leaves
an unlogged folder that readers ignore, and the next run simply writes a
newer version: nothing is lost, doubled or overwritten. Merging the same rows
again, in any order or in any batches, yields the same table because the
winner is defined by a total order on the rows, not by arrival. One writer at
a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "version bigint, folder string"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The table's commit log (empty before the first merge)."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{path.rstrip('/')}/_log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """(version, data folder) of the newest committed version, or None."""
    row = read_log(spark, path).orderBy(F.col("version").desc()).limit(1).collect()
    return (row[0]["version"], row[0]["folder"]) if row else None


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest committed version, or an empty table with ``schema``."""
    current = current_version(spark, path)
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{current[1]}")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                   earliest: bool = False) -> DataFrame:
    """One row per ``key``: the row with the largest (or, with ``earliest``, the
    smallest) ``order`` tuple. A partial aggregate, so a hot key is reduced
    map-side before the shuffle."""
    cols = df.columns
    pick = F.min_by if earliest else F.max_by
    best = df.groupBy(*key).agg(pick(F.struct(*[F.col(f"`{c}`") for c in cols]),
                                     F.struct(*[o if isinstance(o, Column) else F.col(o) for o in order])
                                     ).alias("_best"))
    return best.select(*[F.col("_best").getField(c).alias(c) for c in cols])


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str],
                 order: Sequence[str | Column], earliest: bool = False) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``path`` and return the new
    version. ``order`` columns decide which row of a key wins (largest, or
    smallest with ``earliest``); they may be expressions over the table's
    columns and must make the order total up to equal rows."""
    root = path.rstrip("/")
    current = current_version(spark, root)
    base = (spark.read.schema(updates.schema).parquet(f"{root}/{current[1]}") if current
            else spark.createDataFrame([], updates.schema))
    merged = latest_per_key(base.unionByName(updates), key, order, earliest)
    version = (current[0] + 1) if current else 1
    folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(version, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_log")
    return spark.read.schema(updates.schema).parquet(f"{root}/{folder}")
