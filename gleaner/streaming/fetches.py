"""Streaming ingest of stored API responses into a records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.plans.fetches import RECORD_FIELDS, fetched_records
from gleaner.session import work_dir
from gleaner.streaming.common import file_stream, foreach_batch, read_batches, run_available, table_files, table_schema, write_batch

RECORD_SCHEMA = "fetch_id bigint, record_index int, " + ", ".join(f"{c} string" for c in RECORD_FIELDS)
SIDE_SCHEMA = "fetch_id bigint, status int, reason string"


def _ingest_batch(batch: DataFrame, batch_id: int, records_table: str, side_table: str) -> None:
    records, invalid, rejects = fetched_records(batch)
    write_batch(records, records_table, batch_id)
    side = rejects.unionByName(invalid.select("fetch_id", F.lit(200).alias("status"),
                                              F.lit("invalid body").alias("reason")))
    write_batch(side, side_table, batch_id)


def stream_fetch_records(spark: SparkSession, source: str, records_table: str, side_table: str,
                         checkpoint: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten newly stored responses into ``records_table``; rejected responses
    and invalid bodies go to ``side_table``. Returns the records so far."""
    fetches = file_stream(spark, source, table_schema(spark, source, glob), glob, max_files_per_trigger)
    run_available(fetches.writeStream.foreachBatch(foreach_batch(
        lambda df, i: _ingest_batch(df, i, records_table, side_table))), checkpoint)
    return read_batches(spark, records_table, RECORD_SCHEMA).select(*[c.split()[0] for c in RECORD_SCHEMA.split(", ")])


def fetch_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored-response table read as a stream into a records table."""
    out_dir = out_dir or work_dir(spark, "fetch-records-stream")
    source, glob = table_files(spark, data_dir, "registration_fetches")
    return stream_fetch_records(spark, source, f"{out_dir}/records", f"{out_dir}/side", f"{out_dir}/_checkpoint", glob)
