"""Long-running operations: durations, waiter status, ordering and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.times import parse_rfc3339
from gleaner.operators import columns
from gleaner.operators.ordering import ordered_index
from gleaner.operators.profile import exact_percentiles
from gleaner.sources.tables import read_table


def operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-running operations table."""
    return read_table(spark, data_dir, "operations")


def with_elapsed(df: DataFrame) -> DataFrame:
    """Add ``elapsed_seconds`` (floored; null when a time is missing or invalid)
    and its readable ``label``."""
    return columns.elapsed_time(df, "start_time", "end_time", "elapsed_seconds", "label")


def operation_elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole seconds each operation took and a readable label (``2 hours``)."""
    return with_elapsed(operations(spark, data_dir)).select("op_id", "elapsed_seconds", "label")


# RFC 3339 with a mandatory zone, as a DuckDB check.
_DUCK_RFC3339 = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'"


def _duck_instant(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, {_DUCK_RFC3339}) THEN try_cast({col} AS TIMESTAMPTZ) END)"


ELAPSED_SECONDS_SQL = f"""
WITH e AS (SELECT op_id, floor((epoch_us({_duck_instant('end_time')}) - epoch_us({_duck_instant('start_time')})) / 1000000.0)::BIGINT AS s
           FROM operations)
SELECT op_id, s AS elapsed_seconds,
       CASE WHEN s IS NULL THEN NULL
            WHEN s < 60 THEN s::VARCHAR || ' second' || CASE WHEN s <> 1 THEN 's' ELSE '' END
            WHEN s < 3600 THEN floor(s / 60)::BIGINT::VARCHAR || ' minute' || CASE WHEN floor(s / 60) <> 1 THEN 's' ELSE '' END
            WHEN s < 86400 THEN floor(s / 3600)::BIGINT::VARCHAR || ' hour' || CASE WHEN floor(s / 3600) <> 1 THEN 's' ELSE '' END
            ELSE floor(s / 86400)::BIGINT::VARCHAR || ' day' || CASE WHEN floor(s / 86400) <> 1 THEN 's' ELSE '' END END AS label
FROM e
"""


def waiter_rules() -> list:
    """Waiter status rules in order, first match wins: not done -> WAITING; no
    error -> SUCCESS; error 4 (deadline exceeded) -> TIMEOUT; else FAILURE."""
    return [
        (~F.coalesce(F.col("done"), F.lit(False)), "WAITING"),
        (F.col("error_code").isNull(), "SUCCESS"),
        (F.col("error_code") == 4, "TIMEOUT"),
    ]


def operation_status_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operation's waiter status derived from ``done`` and ``error_code``."""
    df = operations(spark, data_dir).select("op_id", "done", "error_code")
    return columns.classify_rows(df, "waiter_status", waiter_rules(), "FAILURE").select("op_id", "waiter_status")


WAITER_STATUS_SQL = """
SELECT op_id, CASE WHEN done IS NOT TRUE THEN 'WAITING' WHEN error_code IS NULL THEN 'SUCCESS'
                   WHEN error_code = 4 THEN 'TIMEOUT' ELSE 'FAILURE' END AS waiter_status
FROM operations
"""


def operations_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations by op_type, then start instant descending (missing last),
    then op_id; ``position`` is the row's zero-based place in that order."""
    df = operations(spark, data_dir).select("op_id", "op_type", parse_rfc3339(F.col("start_time")).alias("start_utc"))
    order = [F.col("op_type").asc_nulls_last(), F.col("start_utc").desc_nulls_last(), F.col("op_id").asc()]
    return ordered_index(df, order, out="position").select("op_id", "op_type", "start_utc", "position")


OPERATIONS_ORDER_SQL = f"""
SELECT op_id, op_type, {_duck_instant('start_time')} AS start_utc,
       (row_number() OVER (ORDER BY op_type, {_duck_instant('start_time')} DESC NULLS LAST, op_id) - 1)::BIGINT AS position
FROM operations
"""


def operation_duration_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50 / p90 / p99 of finished operations' durations per op_type."""
    df = with_elapsed(operations(spark, data_dir)).filter(
        (F.col("status") == "DONE") & (F.col("elapsed_seconds") >= 0))
    return exact_percentiles(df, "elapsed_seconds", [0.5, 0.9, 0.99], ["op_type"], ["p50", "p90", "p99"])


DURATION_PERCENTILES_SQL = f"""
WITH e AS (SELECT op_type, status,
                  floor((epoch_us({_duck_instant('end_time')}) - epoch_us({_duck_instant('start_time')})) / 1000000.0)::BIGINT AS s
           FROM operations)
SELECT op_type, count(*) AS n, quantile_cont(s, 0.5) AS p50, quantile_cont(s, 0.9) AS p90, quantile_cont(s, 0.99) AS p99
FROM e WHERE status = 'DONE' AND s >= 0 GROUP BY op_type
"""
