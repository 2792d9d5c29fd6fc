"""Headed CSV in and out, with pandas-style missing-value tokens.

Spark's CSV defaults differ quietly from what an analyst expects: a quoted
empty string reads back as null, writers trim white space, and a single
``NA`` turns a numeric column into text. These functions read every field as
text, turn the missing-value tokens into nulls, and only then cast to the
declared (or inferred) types, so a dirty token never poisons a whole column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The strings pandas' read_csv treats as missing by default (its public
# na_values list), in pandas' own order.
PANDAS_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Stands for "no null marker": with it, an unquoted empty field reads as null
# and a quoted empty field ("") reads as the empty string, so the token list
# alone decides what is missing.
_NO_NULL_MARKER = "\u0000gleaner-null\u0000"

# Types tried, in order, when no schema is given.
_INFERENCE_ORDER = (T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType())


def _reader(spark: SparkSession, multiline: bool):
    return (spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("nullValue", _NO_NULL_MARKER)
            .option("mode", "PERMISSIVE"))


def _null_tokens(c: Column, tokens: Iterable[str]) -> Column:
    tokens = list(tokens)
    return F.when(c.isin(tokens), F.lit(None)).otherwise(c) if tokens else c


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             missing_tokens: Iterable[str] = PANDAS_MISSING_TOKENS,
             multiline: bool = False) -> DataFrame:
    """Read headed CSV at ``path`` (a file, folder or glob on any Hadoop URI).

    Fields are read as text, ``missing_tokens`` become null, then each column is
    cast to ``schema`` (by position, names taken from the schema). Without a
    schema, each column gets the first of bigint, double, boolean, timestamp
    that every non-missing value casts to, else string; that costs one
    aggregate over the file. NaN in a double column becomes null, as missing.
    ``multiline`` allows quoted newlines but makes each file one split.
    """
    tokens = tuple(missing_tokens)
    if schema is not None:
        target = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in target.fields])
        raw = _reader(spark, multiline).schema(text_schema).csv(path)
        return raw.select([_typed(_null_tokens(F.col(f"`{f.name}`"), tokens), f.dataType).alias(f.name)
                           for f in target.fields])
    raw = _reader(spark, multiline).csv(path)
    cleaned = raw.select([_null_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in raw.columns])
    return cleaned.select([_typed(F.col(f"`{c}`"), t).alias(c)
                           for c, t in infer_text_types(cleaned).items()])


def _typed(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return c
    out = c.try_cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        out = F.nanvl(out, F.lit(None).cast(data_type))
    return out


def infer_text_types(df: DataFrame) -> dict[str, T.DataType]:
    """Narrowest type per text column, decided by one aggregate of cast failures."""
    checks = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        for i, t in enumerate(_INFERENCE_ORDER):
            checks.append(F.count_if(col.isNotNull() & col.try_cast(t).isNull()).alias(f"{i}:{c}"))
        checks.append(F.count(col).alias(f"n:{c}"))
    row = df.agg(*checks).first().asDict()
    types: dict[str, T.DataType] = {}
    for c in df.columns:
        chosen: T.DataType = T.StringType()
        if row[f"n:{c}"]:
            for i, t in enumerate(_INFERENCE_ORDER):
                if row[f"{i}:{c}"] == 0:
                    chosen = t
                    break
        types[c] = chosen
    return types


def object_csv_scan(spark: SparkSession, bucket_uri: str, name: str,
                    schema: T.StructType | str | None = None,
                    missing_tokens: Iterable[str] = PANDAS_MISSING_TOKENS) -> DataFrame:
    """Read the CSV object ``name`` in the bucket (or folder) ``bucket_uri``.

    Any Hadoop file-system URI works (``s3a://``, ``gs://``, ``hdfs://``,
    ``file://``); ``name`` may hold a glob.
    """
    return csv_scan(spark, f"{bucket_uri.rstrip('/')}/{name.lstrip('/')}", schema, missing_tokens, multiline=True)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV (a folder of parts), no index column.

    White space is kept, quotes are doubled, null is an empty field and the
    empty string is ``""``, so :func:`csv_scan` with ``missing_tokens=("",)``
    reads the same values back. Timestamps keep microseconds and their offset.
    """
    (df.write.mode(mode)
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))
