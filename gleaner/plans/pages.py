"""Stored startup-directory pages: the scraper job, card positions and
fields, page digests, changes between re-fetches, and a name directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.markup import STARTUP_CARD, extract_cards, html_extract_fields
from gleaner.operators.ordering import ordered_index
from gleaner.operators.reconcile import content_digest
from gleaner.session import broadcast_if_small, run_concurrently, work_dir
from gleaner.sources.csv import csv_scan, csv_sink
from gleaner.sources.responses import ingest_responses
from gleaner.sources.tables import read_table

CARD_CSV_SCHEMA = "page_id bigint, card_index int, name string"

log = logging.getLogger(__name__)


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored startup-directory pages, every fetch of every URL."""
    return read_table(spark, data_dir, "listing_pages")


def ok_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pages to parse, rejects)``: status-200 pages with html, and the
    non-200 pages with their status and a reason."""
    accepted, rejects = ingest_responses(pages)
    return accepted.filter(F.col("html").isNotNull()), rejects.select("page_id", "url", "status", "reason")


def scrape_job(spark: SparkSession, pages: DataFrame, out_dir: str) -> dict:
    """Stored pages to startup names, with every output written under ``out_dir``:
    ``rejects`` (non-200 pages and status), ``cards`` (headed CSV of page_id,
    card_index, name, no index column). Returns the tables and ``n_cards``."""
    good, rejects = ok_pages(pages)
    cards = extract_cards(good.select("page_id", "html")).select("page_id", "card_index", "name")
    run_concurrently(lambda: rejects.write.parquet(f"{out_dir}/rejects"),
                     lambda: csv_sink(cards, f"{out_dir}/cards"))
    saved = csv_scan(spark, f"{out_dir}/cards", CARD_CSV_SCHEMA, missing_tokens=(), multiline=True)
    rejected = spark.read.parquet(f"{out_dir}/rejects")
    n_cards = saved.count()
    for row in rejected.groupBy("status").count().orderBy("status").collect():
        log.warning("skipped %d stored pages with status %s", row["count"], row["status"])
    log.info("collected %d startup cards into %s/cards", n_cards, out_dir)
    return {"cards": saved, "rejects": rejected, "n_cards": n_cards}


def startup_card_scrape(spark: SparkSession, data_dir: str, out_dir: str | None = None, location: str | None = None) -> DataFrame:
    """The scraper job end to end: one row per startup card with its name,
    saved as CSV; rejected pages and the card count are reported. ``location``
    limits the job to the directory pages of one location."""
    out_dir = out_dir or work_dir(spark, "startup-cards")
    pages = listing_pages(spark, data_dir)
    if location is not None:
        pages = pages.filter(F.col("location") == location)
    return scrape_job(spark, pages, out_dir)["cards"]


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of every status-200 page with all extracted fields."""
    good, _ = ok_pages(listing_pages(spark, data_dir))
    return extract_cards(good.select("page_id", "html"))


def startup_card_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card's position on its page, featured flag and data-id."""
    return page_cards(spark, data_dir).select("page_id", "card_index", "featured", "data_id")


def startup_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, location and first tag of every card."""
    return page_cards(spark, data_dir).select("page_id", "card_index", "name", "location", "first_tag")


def page_content_digest(spark: SparkSession, data_dir: str, algorithms=("md5", "sha256")) -> DataFrame:
    """MD5 and SHA-256 of every stored page's html (null html gives null)."""
    return content_digest(listing_pages(spark, data_dir).select("page_id", "html"), "html", algorithms).drop("html")


PAGE_DIGEST_SQL = "SELECT page_id, md5(html) AS md5, sha256(html) AS sha256 FROM listing_pages"


def page_rescrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names added or removed between consecutive successful fetches of a URL."""
    pages = listing_pages(spark, data_dir)
    fetches = pages.filter(F.col("status") == 200).select("url", "page_id", "fetched_at")
    # Fetch order per URL from distributed positions (a URL fetched very often
    # still spans many tasks); consecutive fetches meet by an equi-join on
    # (url, position - 1).
    numbered = ordered_index(fetches, [F.col("fetched_at").asc(), F.col("page_id").asc()], ["url"], out="pos")
    prev = numbered.select(F.col("url").alias("p_url"), F.col("pos").alias("p_pos"),
                           F.col("page_id").alias("prev_page"))
    pairs = numbered.join(prev, (F.col("url") == F.col("p_url")) & (F.col("p_pos") == F.col("pos") - 1)).select(
        "url", "page_id", "fetched_at", "prev_page")
    good, _ = ok_pages(pages)
    names = (extract_cards(good.select("page_id", "html"))
             .filter(F.col("name").isNotNull()).select("page_id", "name").distinct())
    later = pairs.join(names, "page_id")
    earlier = pairs.join(names.withColumnRenamed("page_id", "prev_page"), "prev_page")
    added = later.join(names.withColumnRenamed("page_id", "prev_page"), ["prev_page", "name"], "left_anti")
    removed = earlier.join(names, ["page_id", "name"], "left_anti")
    cols = ["url", "page_id", "fetched_at", "name"]
    return (added.select(*cols, F.lit("added").alias("change"))
            .unionByName(removed.select(*cols, F.lit("removed").alias("change"))))


def startup_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on the latest successful fetch of each URL: how many cards carry
    each name, on how many URLs, and the first such URL."""
    pages = listing_pages(spark, data_dir)
    latest = latest_successful_pages(pages)
    # One row per URL: broadcast after a size check, so the pages (with their
    # html) are cut to the latest fetches without being shuffled.
    chosen = pages.join(broadcast_if_small(latest), ["page_id", "url"], "left_semi")
    good, _ = ok_pages(chosen)
    cards = extract_cards(good.select("page_id", "html")).join(latest, "page_id")
    named = cards.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("n_cards"),
                                     F.countDistinct("url").alias("n_urls"),
                                     F.min("url").alias("first_url"))


def latest_successful_pages(pages: DataFrame) -> DataFrame:
    """Per URL, its latest status-200 fetch (largest fetched_at, ties to the
    larger page_id): ``url`` and ``page_id``."""
    return (pages.filter(F.col("status") == 200)
            .groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))


def startup_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags on the latest successful fetch of each URL: how many cards carry
    each tag (a card counts once per tag) and on how many URLs it appears."""
    pages = listing_pages(spark, data_dir)
    latest = latest_successful_pages(pages)
    good, _ = ok_pages(pages.join(broadcast_if_small(latest), ["page_id", "url"], "left_semi"))
    cards = html_extract_fields(good, "html", STARTUP_CARD, {"tags": "ul.tags li[]"}, ["page_id", "url"])
    tags = cards.select("url", "page_id", "card_index", F.explode(F.array_distinct("tags")).alias("tag"))
    return tags.filter(F.col("tag") != "").groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_cards"), F.countDistinct("url").alias("n_urls"))
