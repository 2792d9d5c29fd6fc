"""How industry sectors of business locations grow, and how long their locations last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions.text import strip_whitespace
from gleaner.functions.times import parse_local_datetime
from gleaner.plans.registrations import current_order, duck_blank, duck_local, registrations, with_dates
from gleaner.sources.tables import read_table
from gleaner.sources.versioned import latest_per_key


def dated_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current locations with ``sector``, ``location_start``, ``location_end``
    (null while open) and ``seen``, the time their row describes.

    Locations without a usable start, with an unreadable end or with an end
    before the start are left out.
    """
    versions = registrations(spark, data_dir).select(
        "location_id", "naic_code", "location_start_date", "location_end_date", "data_as_of", "loaded_at", "record_id")
    current = with_dates(latest_per_key(versions, ["location_id"], current_order()))
    usable = current.filter(F.col("location_start").isNotNull() & ~F.col("end_failed")
                            & (F.col("location_end").isNull() | (F.col("location_end") >= F.col("location_start"))))
    codes = read_table(spark, data_dir, "industry_codes").select(F.col("naic_code").alias("_code"), "sector")
    return usable.join(codes, strip_whitespace(F.col("naic_code")) == F.col("_code"), "left").select(
        "sector", "location_start", "location_end", parse_local_datetime(F.col("data_as_of")).alias("seen"))


def sector_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations opened, closed and open at year's end per sector and year,
    from the sector's first year to the last year of any sector."""
    one, none = F.lit(1), F.lit(0)
    events = F.array(F.struct(F.year("location_start").alias("year"), one.alias("opened"), none.alias("closed")),
                     F.struct(F.year("location_end").alias("year"), none.alias("opened"), one.alias("closed")))
    changes = (dated_locations(spark, data_dir).select("sector", F.inline(events)).filter("year is not null")
               .groupBy("sector", "year").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    # From here on there is one row per sector and year with a change.
    by_year = Window.partitionBy("sector").orderBy("year")
    last = F.max("year").over(Window.partitionBy(F.lit(0)))
    spans = changes.select("*", F.sum(F.col("opened") - F.col("closed")).over(by_year).alias("open_at_end"),
                           F.coalesce(F.lead("year").over(by_year) - 1, last).alias("until"))
    rows = spans.select("*", F.explode(F.sequence("year", "until")).alias("shown"))
    in_year = lambda c: F.when(F.col("shown") == F.col("year"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
    return rows.select("sector", F.col("shown").alias("year"), in_year("opened"), in_year("closed"), "open_at_end")


_DATED_LOCATIONS = f"""
cur AS (SELECT * FROM registrations QUALIFY row_number() OVER (
  PARTITION BY location_id ORDER BY {duck_local('data_as_of')} DESC NULLS LAST, loaded_at DESC, record_id DESC) = 1),
l AS (SELECT ic.sector, {duck_local('location_start_date')} AS s, {duck_local('location_end_date')} AS e,
             {duck_local('data_as_of')} AS seen
      FROM cur LEFT JOIN industry_codes ic ON regexp_replace(cur.naic_code, '^\\s+|\\s+$', '', 'g') = ic.naic_code
      WHERE {duck_local('location_start_date')} IS NOT NULL
        AND ({duck_blank('location_end_date')} OR {duck_local('location_end_date')} >= {duck_local('location_start_date')}))
"""

SECTOR_GROWTH_SQL = f"""
WITH {_DATED_LOCATIONS},
     f AS (SELECT sector, min(year(s)) AS first FROM l GROUP BY sector),
     y AS (SELECT sector, unnest(range(first, (SELECT max(year(coalesce(e, s))) FROM l) + 1)) AS year FROM f)
SELECT y.sector, y.year::INTEGER AS year, count(*) FILTER (WHERE year(s) = y.year) AS opened,
       count(*) FILTER (WHERE year(e) = y.year) AS closed,
       count(*) FILTER (WHERE year(s) <= y.year AND (e IS NULL OR year(e) > y.year)) AS open_at_end
FROM y JOIN l ON l.sector IS NOT DISTINCT FROM y.sector GROUP BY ALL
"""


def sector_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated share of a sector's locations that outlast each year of age
    (Kaplan-Meier): open locations count as long as they were observed.

    A year of age is 365 days.
    """
    until = F.coalesce("location_end", "seen")
    days = F.extract(F.lit("DAY"), until - F.col("location_start"))
    ages = (dated_locations(spark, data_dir).filter(until >= F.col("location_start"))
            .groupBy("sector", F.floor(days / 365).cast("int").alias("last_age"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("location_end").alias("ended")))
    # From here on there is one row per sector and age that some location reached last.
    by_age = Window.partitionBy("sector").orderBy("last_age")
    older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    younger = by_age.rowsBetween(Window.unboundedPreceding, -1)
    steps = (ages.select("*", F.sum("n").over(older).alias("at_risk"),
                         (F.coalesce(F.lag("last_age").over(by_age), F.lit(-1)) + 1).alias("from_age"))
             .withColumn("stay", 1 - F.col("ended") / F.col("at_risk"))
             .withColumn("before", F.coalesce(F.product("stay").over(younger), F.lit(1.0))))
    rows = steps.select("*", F.explode(F.sequence("from_age", "last_age")).alias("age"))
    at_last = F.col("age") == F.col("last_age")
    return rows.select("sector", "age", "at_risk", F.when(at_last, F.col("ended")).otherwise(F.lit(0)).cast("bigint").alias("closed"),
                       F.when(at_last, F.col("before") * F.col("stay")).otherwise(F.col("before")).alias("survival"))


SECTOR_SURVIVAL_SQL = f"""
WITH {_DATED_LOCATIONS},
     o AS (SELECT sector, e IS NOT NULL AS ended, floor(epoch(coalesce(e, seen) - s) / 86400 / 365)::INTEGER AS reached
           FROM l WHERE coalesce(e, seen) >= s),
     m AS (SELECT sector, max(reached) AS oldest FROM o GROUP BY sector),
     a AS (SELECT sector, unnest(range(oldest + 1)) AS age FROM m),
     c AS (SELECT a.sector, a.age::INTEGER AS age, count(*) FILTER (WHERE reached >= a.age) AS at_risk,
                  count(*) FILTER (WHERE reached = a.age AND ended) AS closed
           FROM a JOIN o ON o.sector IS NOT DISTINCT FROM a.sector GROUP BY ALL)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY sector ORDER BY age) AS survival FROM c
"""
