"""Streaming extraction of startup cards from newly stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators.markup import extract_cards
from gleaner.plans.pages import ok_pages
from gleaner.session import work_dir
from gleaner.streaming.common import file_stream, foreach_batch, read_batches, run_available, table_files, table_schema, write_batch

CARD_SCHEMA = "page_id bigint, card_index int, name string"
REJECT_SCHEMA = "page_id bigint, url string, status int, reason string"


def _extract_batch(batch: DataFrame, batch_id: int, cards_table: str, rejects_table: str) -> None:
    good, rejects = ok_pages(batch)
    write_batch(extract_cards(good.select("page_id", "html")).select("page_id", "card_index", "name"),
                cards_table, batch_id)
    write_batch(rejects, rejects_table, batch_id)


def stream_cards(spark: SparkSession, source: str, cards_table: str, rejects_table: str, checkpoint: str,
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the cards of newly stored pages to ``cards_table`` and non-200
    pages to ``rejects_table``. Returns the cards so far."""
    pages = file_stream(spark, source, table_schema(spark, source, glob), glob, max_files_per_trigger)
    run_available(pages.writeStream.foreachBatch(foreach_batch(
        lambda df, i: _extract_batch(df, i, cards_table, rejects_table))), checkpoint)
    return read_batches(spark, cards_table, CARD_SCHEMA).select("page_id", "card_index", "name")


def page_stream_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored-page table read as a stream into a cards table."""
    out_dir = out_dir or work_dir(spark, "page-cards-stream")
    source, glob = table_files(spark, data_dir, "listing_pages")
    return stream_cards(spark, source, f"{out_dir}/cards", f"{out_dir}/rejects", f"{out_dir}/_checkpoint", glob)
