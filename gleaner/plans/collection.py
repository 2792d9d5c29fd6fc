"""How collecting went: requests, failures and records of every collector by day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.times import utc_date
from gleaner.operators.markup import STARTUP_CARD, html_extract_cards
from gleaner.plans.fetches import fetches
from gleaner.plans.pages import listing_pages, ok_pages
from gleaner.session import work_dir
from gleaner.sources.json import count_records

log = logging.getLogger(__name__)

COUNTS = ["n_requests", "n_failed", "n_unusable", "n_records"]


def _requests(df: DataFrame, collector: str, usable, n_records) -> DataFrame:
    """One row of counts per request: a reply is failed, unusable or brings records."""
    ok = F.col("status").eqNullSafe(F.lit(200))
    return df.select(F.lit(collector).alias("collector"), "day", F.lit(1).alias("n_requests"), (~ok).cast("int").alias("n_failed"),
                     (ok & ~usable).cast("int").alias("n_unusable"), F.coalesce(n_records, F.lit(0)).cast("bigint").alias("n_records"))


def collection_days(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Counts per collector and UTC day that had requests, from stored API
    ``responses`` and directory ``pages``. Repeated requests count each time."""
    bodies = responses.select(utc_date(F.col("requested_at")).alias("day"), "status",
                              count_records(F.when(F.col("status") == 200, F.col("body"))).alias("found"))
    api = _requests(bodies, "api", F.col("found").isNotNull(), F.col("found"))
    dated = pages.withColumn("day", utc_date(F.col("fetched_at")))
    directory = _requests(dated, "directory", F.col("html").isNotNull(), F.lit(0))
    cards = html_extract_cards(ok_pages(dated)[0], "html", STARTUP_CARD, ["day"]).select(
        F.lit("directory").alias("collector"), "day", *[F.lit(int(c == "n_records")).alias(c) for c in COUNTS])
    return (api.unionByName(directory).unionByName(cards).groupBy("collector", "day")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS]))


def collection_daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests made, requests failed, unusable replies and records collected,
    per collector and day; days without requests between the first and the last
    are rows of zeros. Logs the total number of records of each collector."""
    path = f"{out_dir or work_dir(spark, 'collection-report')}/days"
    collection_days(fetches(spark, data_dir), listing_pages(spark, data_dir)).write.parquet(path)
    days = spark.read.parquet(path)
    for row in days.groupBy("collector").agg(F.sum("n_records").alias("total")).orderBy("collector").collect():
        log.warning("%s collected %d records", row.collector, row.total)
    calendar = days.groupBy("collector").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return calendar.join(days, ["collector", "day"], "left").select("collector", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
