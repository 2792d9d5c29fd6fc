"""Stored HTTP responses: accept or reject them, and flatten JSON record bodies.

A collector that fetches pages or API results one at a time is replaced by a
table of stored responses; these functions process that table in parallel and
never fail a run on a bad response: rejects are a second output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ingest_responses(df: DataFrame, status: str = "status", ok: int = 200,
                     error: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split responses into ``(accepted, rejects)``.

    ``accepted`` holds rows whose status equals ``ok`` (and, with an ``error``
    column, no transport error); ``rejects`` holds the rest with a ``reason``:
    the error text when there is one, else ``'status N'`` (``'status missing'``
    when the status is null). The two filters are complementary and null-safe,
    so the outputs partition the input.
    """
    is_ok = F.coalesce(F.col(status) == F.lit(ok), F.lit(False))
    status_reason = F.concat(F.lit("status "), F.coalesce(F.col(status).cast("string"), F.lit("missing")))
    reason = status_reason
    if error is not None:
        is_ok = is_ok & F.col(error).isNull()
        reason = F.coalesce(F.col(error).cast("string"), status_reason)
    return df.filter(is_ok), df.filter(~is_ok).withColumn("reason", reason)


def triage_flags(df: DataFrame, status: str = "status", ok: int = 200) -> DataFrame:
    """One row per response with ``accepted`` and ``reason`` (null when accepted)."""
    is_ok = F.coalesce(F.col(status) == F.lit(ok), F.lit(False))
    return df.withColumn("accepted", is_ok).withColumn(
        "reason", F.when(is_ok, F.lit(None).cast("string")).otherwise(
            F.concat(F.lit("status "), F.coalesce(F.col(status).cast("string"), F.lit("missing")))))


# Marks a number that was put in quotes; a character for private use.
_MARK = "\ue000"
# Everything up to the next number outside of strings.
_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?[0-9][0-9.eE+-]*+)"


def record_array_schema(fields: list[str]) -> T.ArrayType:
    """Array of records whose listed keys are all read as text."""
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def flatten_json_records(df: DataFrame, body: str, fields: list[str],
                         keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Explode JSON record bodies into ``(records, invalid)``.

    A body is an array of objects, or one object (read as a one-element array).
    ``records`` has ``keep`` columns, ``record_index`` (zero-based position in
    the body) and one text column per field: JSON strings as is, numbers as
    their literal, nested objects as compact JSON with keys in input order,
    absent keys and JSON null as null. Other keys are ignored. ``invalid``
    lists the ``keep`` columns of bodies that are null or not such JSON.
    The parse runs once per row inside the JVM; no Python is involved.
    """
    text = F.regexp_replace(F.col(body), r"\A[ \t\n\r]+", "")
    # As a member of an object the whole body must be one value: nothing may follow it.
    one = F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    whole = F.concat(F.lit('{"r":'), one, F.lit("}"))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = lambda column, schema: F.from_json(column, T.StructType([T.StructField("r", schema)]), options)["r"]
    # Spark reprints numbers (1.50 as 1.5), so they are read as marked strings.
    # What is no number only shows before.
    is_valid = read(whole, record_array_schema(fields)).isNotNull()
    quoted = F.regexp_replace(whole, _BEFORE_NUMBER + _NUMBER, f'$1"{_MARK}$2"')
    parsed = df.select(*keep, F.when(is_valid, read(quoted, record_array_schema(fields))).alias("_records"))
    as_written = lambda value: F.regexp_replace(F.regexp_replace(value, f'"{_MARK}([^"]*)"', "$1"), f"\\A{_MARK}", "")
    invalid = parsed.filter(F.col("_records").isNull()).select(*keep)
    records = (parsed.filter(F.col("_records").isNotNull())
               .select(*keep, F.posexplode("_records").alias("record_index", "_r"))
               .select(*keep, F.col("record_index").cast("int").alias("record_index"),
                       *[as_written(F.col("_r")[f]).alias(f) for f in fields]))
    return records, invalid
