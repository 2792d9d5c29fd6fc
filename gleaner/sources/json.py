"""JSON records: reading arrays of objects, ragged keys, and JSON-per-row output."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.json_text import json_records
from gleaner.sources.tables import zero_byte_files


def json_records_scan(spark: SparkSession, path: str,
                      schema: T.StructType | str | None = None,
                      multiline: bool = True) -> DataFrame:
    """Read JSON records: a file holding an array of objects, or one object.

    ``multiline=False`` reads JSON Lines instead, which splits across tasks.
    Keys absent from a record read as null.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in ``folder`` (any Hadoop URI) as a row: ``file_name``,
    whether it is ``readable``, ``n_records``, the records' ``keys`` and, if
    readable, its ``text``.

    A readable file is one valid JSON text in UTF-8: an object, or an array of
    objects that may be empty. All others, also files of zero bytes, are listed
    and never stop the run.
    """
    files = spark.read.format("binaryFile").load(folder)
    name = F.element_at(F.split("path", "/"), -1)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file_name, content in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    text = content.decode()
                    rows.append((file_name, True, *json_records(text), text))
                except ValueError:
                    rows.append((file_name, False, None, None, None))
            types = [pa.string(), pa.bool_(), pa.int64(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)],
                                             names=["file_name", "readable", "n_records", "keys", "text"])

    schema = "file_name string, readable boolean, n_records bigint, keys array<string>, text string"
    read = files.select(name.alias("file_name"), "content").mapInArrow(described, schema)
    # File scans skip files of zero bytes.
    empty = [(path.rsplit("/", 1)[-1], False, None, None, None) for path, *_ in zero_byte_files(spark, folder, recursive=False)]
    return read.union(spark.createDataFrame(empty, schema)) if empty else read


@F.pandas_udf(T.LongType())
def count_records(texts: pd.Series) -> pd.Series:
    """How many records each text holds: the items of an array of objects, or 1
    for an object. Null for null and for texts that are no JSON records."""
    def count(text: str | None) -> int | None:
        try:
            return None if text is None else json_records(text)[0]
        except ValueError:
            return None
    return pd.Series([count(text) for text in texts], dtype="Int64")


def records_to_table(df: DataFrame, col: str, fields: list[str] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Turn a column of JSON object text into columns, one per key.

    With ``fields`` the output columns are exactly those keys. Without, the key
    union is discovered with one distributed ``explode(map_keys)`` + distinct
    (only the distinct key names reach the driver). Absent keys are null; an
    empty object is still a row. Values are text; nested values are compact JSON.
    """
    keep = keep or []
    parsed = F.from_json(F.col(col), T.MapType(T.StringType(), T.StringType()))
    if fields is None:
        keys = (df.select(F.explode(F.map_keys(parsed)).alias("k"))
                .distinct().orderBy("k").collect())
        fields = [r["k"] for r in keys]
    with_map = df.select(*keep, parsed.alias("_record"))
    return with_map.select(*keep, *[F.try_element_at("_record", F.lit(k)).alias(k) for k in fields])


def row_json(columns: list[str] | None = None, df: DataFrame | None = None) -> Column:
    """A JSON object text of the given columns (all of ``df`` by default), nulls kept."""
    cols = columns if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def json_records_sink(df: DataFrame, path: str | None = None, mode: str = "errorifexists",
                      key_columns: list[str] | None = None) -> DataFrame:
    """Serialise each row as one JSON object text, keeping null fields.

    Returns ``key_columns`` plus ``json``; when ``path`` is given, also writes
    the objects as JSON Lines text there (one object per line).
    """
    out = df.select(*(key_columns or []), row_json(df=df).alias("json"))
    if path is not None:
        out.select("json").write.mode(mode).text(path)
    return out
