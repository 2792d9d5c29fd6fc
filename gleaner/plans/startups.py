"""Scraped startups by location and beside the registered business locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import collapse_whitespace, strip_whitespace
from gleaner.functions.times import is_blank, parse_local_datetime
from gleaner.operators.markup import extract_cards
from gleaner.plans.pages import latest_successful_pages, listing_pages, ok_pages
from gleaner.plans.registrations import current_order, registrations
from gleaner.session import work_dir
from gleaner.sources.versioned import latest_per_key


def folded_name(name: Column) -> Column:
    """A name for matching: lower case, white space collapsed and trimmed."""
    return F.lower(collapse_whitespace(name))


def startup_registration_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startups on the latest successful fetch of each URL, and the current
    business locations registered under the same name."""
    pages = listing_pages(spark, data_dir)
    latest, _ = ok_pages(pages.join(latest_successful_pages(pages), ["page_id", "url"], "left_semi"))
    startups = (extract_cards(latest.select("page_id", "html")).select(folded_name(F.col("name")).alias("name"))
                .filter("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("n_cards")))

    versions = registrations(spark, data_dir).select("location_id", "dba_name", "naic_code", "location_start_date",
                                                     "location_end_date", "data_as_of", "loaded_at", "record_id")
    code = strip_whitespace(F.col("naic_code"))
    registered = (latest_per_key(versions, ["location_id"], current_order())
                  .groupBy(folded_name(F.col("dba_name")).alias("name"))
                  .agg(F.count(F.lit(1)).alias("n_locations"),
                       F.count_if(is_blank(F.col("location_end_date"))).alias("n_open"),
                       # Industry codes are a short fixed list.
                       F.array_sort(F.collect_set(F.when(code != "", code))).alias("naic_codes"),
                       F.min(parse_local_datetime(F.col("location_start_date"))).alias("first_start")))
    return startups.join(registered, "name", "left").select(
        "name", "n_cards", F.coalesce("n_locations", F.lit(0)).cast("bigint").alias("n_locations"),
        F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
        F.coalesce("naic_codes", F.array().cast("array<string>")).alias("naic_codes"), "first_start")


def scrape_location_summary(spark: SparkSession, data_dir: str, location: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Pages known, pages never retrieved and startups collected per location,
    or for one ``location``.

    Every failed fetch is written to ``failed`` under ``out_dir`` with its page
    number and status.
    """
    pages = listing_pages(spark, data_dir)
    if location is not None:
        pages = pages.filter(F.col("location") == location)
    out_dir = out_dir or work_dir(spark, "location-summary")
    (pages.filter(~F.col("status").eqNullSafe(200)).select("location", "page_no", "url", "fetched_at", "status")
     .write.parquet(f"{out_dir}/failed"))

    fetched = F.when(F.col("status") == 200, F.col("page_id"))
    known = pages.groupBy("location", "url").agg(F.max_by(fetched, F.when(fetched.isNotNull(), F.struct("fetched_at", "page_id"))).alias("page_id"))
    latest = pages.join(known.select("page_id").dropna(), "page_id", "left_semi").filter("html is not null")
    cards = extract_cards(latest.select("page_id", "html")).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_cards"))
    return known.join(cards, "page_id", "left").groupBy("location").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(F.col("page_id").isNull()).alias("n_failed"),
        F.coalesce(F.sum("n_cards"), F.lit(0)).cast("bigint").alias("n_startups"))
