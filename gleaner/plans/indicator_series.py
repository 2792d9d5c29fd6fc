"""Derived chart data of the country indicators: gap-free series and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.plans.indicators import MEASURES, indicators


def finite(value: Column) -> Column:
    """``value`` as a double, null where it is missing, NaN or infinite."""
    value = value.cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def country_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey year for every country; values missing between two known
    neighbours lie on the straight line between them.

    ``estimated`` names the measures filled this way. Before the first and
    after the last known value a measure stays null.
    """
    measures = sorted(MEASURES)
    known = indicators(spark, data_dir).select("country", "year", *[finite(F.col(m)).alias(m) for m in measures])
    # The list of survey years is one short array.
    years = known.agg(F.collect_set("year")).scalar()
    grid = known.select("country").distinct().select("country", F.explode(years).alias("year"))
    full = known.unionByName(grid, allowMissingColumns=True).groupBy("country", "year").agg(
        *[F.max(m).alias(m) for m in measures])

    by_year = Window.partitionBy("country").orderBy("year")
    earlier = by_year.rowsBetween(Window.unboundedPreceding, -1)
    later = by_year.rowsBetween(1, Window.unboundedFollowing)
    for m in measures:
        point = F.when(F.col(m).isNotNull(), F.struct("year", F.col(m).alias("value")))
        full = full.withColumns({f"{m}_before": F.last(point, ignorenulls=True).over(earlier),
                                 f"{m}_after": F.first(point, ignorenulls=True).over(later)})

    def between(m: str) -> Column:
        a, b = F.col(f"{m}_before"), F.col(f"{m}_after")
        return a["value"] + (b["value"] - a["value"]) * (F.col("year") - a["year"]) / (b["year"] - a["year"])

    filled = F.array_compact(F.array(*[F.when(F.col(m).isNull() & between(m).isNotNull(), F.lit(m)) for m in measures]))
    return full.select("country", "year", *[F.coalesce(F.col(m), between(m)).alias(m) for m in ("pop", "lifeExp", "gdpPercap")],
                       filled.alias("estimated"))


def _gap_fill_sql() -> str:
    names = sorted(MEASURES)
    value = lambda m: f"max(CASE WHEN isfinite({m}::DOUBLE) THEN {m}::DOUBLE END) AS {m}"
    near = lambda m: (f"(SELECT max_by({{'y': k.year, 'v': k.{m}}}, k.year) FROM k WHERE k.country IS NOT DISTINCT FROM g.country "
                      f"AND k.year < g.year AND k.{m} IS NOT NULL) AS {m}_a, "
                      f"(SELECT min_by({{'y': k.year, 'v': k.{m}}}, k.year) FROM k WHERE k.country IS NOT DISTINCT FROM g.country "
                      f"AND k.year > g.year AND k.{m} IS NOT NULL) AS {m}_b")
    line = lambda m: f"({m}_a.v + ({m}_b.v - {m}_a.v) * (year - {m}_a.y) / ({m}_b.y - {m}_a.y))"
    return f"""
WITH k AS (SELECT country, year, {', '.join(map(value, names))} FROM indicators GROUP BY country, year),
     g AS (SELECT * FROM (SELECT DISTINCT country FROM k), (SELECT DISTINCT year FROM k)),
     n AS (SELECT g.*, k.* EXCLUDE (country, year), {', '.join(map(near, names))}
           FROM g LEFT JOIN k ON k.country IS NOT DISTINCT FROM g.country AND k.year = g.year)
SELECT country, year, {', '.join(f'coalesce({m}, {line(m)}) AS {m}' for m in ('pop', 'lifeExp', 'gdpPercap'))},
       list_filter([{', '.join(f"CASE WHEN {m} IS NULL AND {line(m)} IS NOT NULL THEN '{m}' END" for m in names)}],
                   lambda x: x IS NOT NULL) AS estimated
FROM n
"""


COUNTRY_SERIES_SQL = _gap_fill_sql()


def indicator_year_bins(spark: SparkSession, data_dir: str, year: int = 2007, measure: str = "lifeExp",
                        width: float = 5.0) -> DataFrame:
    """Histogram of a measure in a year: rows per bin. Bin edges are whole
    multiples of ``width``; a value on an edge belongs to the bin it starts."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    if not width > 0:
        raise ValueError("width must be positive")
    values = indicators(spark, data_dir).filter(F.col("year") == year).select(finite(F.col(measure)).alias("value")).dropna()
    edge = lambda number: number * F.lit(float(width))
    number = F.floor(F.col("value") / float(width))
    # Division may round a value next to an edge across it.
    number = (F.when(F.col("value") < edge(number), number - 1)
              .when(F.col("value") >= edge(number + 1), number + 1).otherwise(number))
    return values.groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        edge(F.col("number")).alias("bin_start"), edge(F.col("number") + 1).alias("bin_end"), "n_rows")


LIFE_EXPECTANCY_BINS_2007_SQL = """
SELECT floor(lifeExp / 5) * 5 AS bin_start, floor(lifeExp / 5) * 5 + 5 AS bin_end, count(*) AS n_rows
FROM indicators WHERE year = 2007 AND isfinite(lifeExp) GROUP BY ALL
"""
