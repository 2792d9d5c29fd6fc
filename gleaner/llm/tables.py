"""Reading corpus tables and writing working tables between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.session import work_dir

# ASCII white space: the space and the characters 0x09 to 0x0D.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Cuts the lineage: several later steps read one stored result, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, columns: list[str], function: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``function`` over Arrow batches: it gets one Python list per column
    of ``columns`` and yields output rows as tuples in the order of ``schema``.

    Output is cut into batches of at most 5,000 rows, so a batch of long texts
    never has to be held twice as a whole.
    """
    names_types = [(f.name, f.dataType) for f in _schema_fields(schema)]
    names = [n for n, _ in names_types]
    types = [_arrow_type(t) for _, t in names_types]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in function(*(batch.column(i).to_pylist() for i in range(len(columns)))):
                rows.append(row)
                if len(rows) >= 5000:
                    yield to_batch(rows, names, types)
                    rows = []
        if rows:
            yield to_batch(rows, names, types)

    return df.select(*columns).mapInArrow(run, schema)


def to_batch(rows: list[tuple], names: list[str], types: list[Any]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _schema_fields(schema: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(schema).fields


def _arrow_type(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(data_type)


def highest_scores(found: DataFrame, keys: list[str], tie: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for every combination of
    ``keys``, with their ``rank``; equal scores go by ``tie``, nulls last.

    Ranks within groups of tasks first, so that no key's rows meet in one place.
    """
    ranked = found.withColumn("_tasks", F.spark_partition_id() % 256)
    for within in ([*keys, "_tasks"], keys):
        best = Window.partitionBy(*within).orderBy(F.desc("score"), F.asc_nulls_last(tie))
        ranked = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.drop("_tasks")


def keep_listed(docs: DataFrame, kept: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` occurs in ``kept``; null keys match null."""
    listed = kept.select(F.col(key).alias("_listed_key"))
    return docs.join(listed, docs[key].eqNullSafe(listed["_listed_key"]), "left_semi")
