"""Country-indicator dashboard: the bar, line, scatter and table views and
their selections, plus the save-and-reload step as headed CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators import charts, profile
from gleaner.operators.ordering import page_rows
from gleaner.session import work_dir
from gleaner.sources.csv import csv_scan, csv_sink, object_csv_scan
from gleaner.sources.json import row_json
from gleaner.sources.tables import read_table

INDICATORS_SCHEMA = ("country string, continent string, year bigint, pop bigint, "
                     "lifeExp double, gdpPercap double")
INDICATOR_COLUMNS = ["country", "continent", "year", "pop", "lifeExp", "gdpPercap"]
MEASURES = ("lifeExp", "pop", "gdpPercap")
# Strings that mean "missing" when the indicator table is read back from CSV.
INDICATOR_CSV_MISSING = ("", "NA", "NaN", "null")


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country indicator table."""
    return read_table(spark, data_dir, "indicators")


def land_indicators_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Write the indicator table as headed CSV and return the folder."""
    folder = folder or work_dir(spark, "indicators-csv")
    csv_sink(indicators(spark, data_dir), folder)
    return folder


def continent_indicator_mean(spark: SparkSession, data_dir: str, year: int = 2007,
                             measure: str = "lifeExp", csv_folder: str | None = None) -> DataFrame:
    """Bar chart data: the unweighted mean of one indicator per continent for one year.

    The indicator table is landed as headed CSV (or read from ``csv_folder``)
    and read back with its declared schema, empty fields and NA / NaN / null
    reading as missing; then one partial + final aggregate per continent.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    folder = csv_folder or land_indicators_csv(spark, data_dir)
    table = csv_scan(spark, folder, INDICATORS_SCHEMA, INDICATOR_CSV_MISSING, multiline=True)
    return charts.group_avg(table.filter(F.col("year") == F.lit(year)), "continent", measure)


CONTINENT_MEAN_LIFE_EXPECTANCY_2007_SQL = """
SELECT continent,
       avg(CASE WHEN isnan(lifeExp) THEN NULL ELSE lifeExp END) AS mean_value,
       count(CASE WHEN isnan(lifeExp) THEN NULL ELSE lifeExp END) AS n_values
FROM indicators WHERE year = 2007 GROUP BY continent
"""


# Stands for "no country chosen yet": the chart then shows the first country.
FIRST_COUNTRY = "<first country>"


def country_population_trend(spark: SparkSession, data_dir: str, country: str | None = FIRST_COUNTRY) -> DataFrame:
    """Line chart data: (year, pop) rows of one country, ordered by year.

    By default the first country in binary order is chosen by a one-row
    aggregate joined back (a broadcast of exactly one row). A null (cleared)
    or unknown country gives no rows.
    """
    df = indicators(spark, data_dir)
    if country is None:
        return charts.line_series(df.filter(F.lit(False)), "year", "pop")
    if country is FIRST_COUNTRY:
        first = df.agg(F.min("country").alias("_chosen"))
        picked = df.join(F.broadcast(first), F.col("country") == F.col("_chosen")).drop("_chosen")
        return charts.line_series(picked, "year", "pop")
    return charts.line_series(df.filter(F.col("country") == F.lit(country)), "year", "pop")


FIRST_COUNTRY_POPULATION_SQL = """
SELECT year, pop FROM indicators
WHERE country = (SELECT min(country) FROM indicators)
"""


def country_dropdown_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct country name, in binary order."""
    return profile.distinct_values(indicators(spark, data_dir), "country").orderBy("country")


COUNTRY_OPTIONS_SQL = "SELECT DISTINCT country FROM indicators ORDER BY country"


def indicator_table_page(spark: SparkSession, data_dir: str, page: int = 0, page_size: int = 10) -> DataFrame:
    """One zero-based page of the indicator grid sorted by country, then year."""
    return page_rows(indicators(spark, data_dir), ["country", "year"], page, page_size)


INDICATOR_FIRST_PAGE_SQL = """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY country, year) - 1)::BIGINT AS row_position, *
  FROM indicators) WHERE row_position < 10
"""


def indicator_scatter_series(spark: SparkSession, data_dir: str, year: int = 2007) -> DataFrame:
    """Scatter data: GDP per head (x) against life expectancy (y) for one year,
    one series per continent, each point carrying country and population."""
    df = indicators(spark, data_dir).filter(
        (F.col("year") == F.lit(year)) & charts.usable(F.col("gdpPercap")) & charts.usable(F.col("lifeExp")))
    return charts.scatter_series(df, "gdpPercap", "lifeExp", "continent", ["country", "pop"],
                                 [F.col("country").asc(), F.col("pop").asc_nulls_last()])


SCATTER_SERIES_2007_SQL = """
SELECT continent AS series,
       (row_number() OVER (PARTITION BY continent ORDER BY country, pop NULLS LAST) - 1)::INTEGER AS point_index,
       gdpPercap AS x, lifeExp AS y, country, pop
FROM indicators
WHERE year = 2007 AND gdpPercap IS NOT NULL AND lifeExp IS NOT NULL
  AND NOT isnan(gdpPercap) AND NOT isnan(lifeExp)
"""


def indicator_box_select(spark: SparkSession, data_dir: str,
                         x_range: tuple[float, float] | None = (1000.0, 10000.0),
                         y_range: tuple[float, float] | None = (50.0, 70.0)) -> DataFrame:
    """Rows inside a rectangle on (gdpPercap, lifeExp); bounds inclusive."""
    return charts.select_box(indicators(spark, data_dir), "gdpPercap", "lifeExp", x_range, y_range)


BOX_SELECTION_SQL = """
SELECT * FROM indicators
WHERE gdpPercap BETWEEN 1000 AND 10000 AND lifeExp BETWEEN 50 AND 70
  AND NOT isnan(gdpPercap) AND NOT isnan(lifeExp)
"""

DEFAULT_LASSO = ((500.0, 40.0), (20000.0, 60.0), (20000.0, 80.0), (500.0, 75.0))


def indicator_lasso_select(spark: SparkSession, data_dir: str,
                           polygon: Sequence[tuple[float, float]] = DEFAULT_LASSO) -> DataFrame:
    """Rows whose (gdpPercap, lifeExp) is inside a polygon (even-odd rule)."""
    sel = charts.select_lasso(indicators(spark, data_dir), "gdpPercap", "lifeExp", polygon)
    return sel.select("country", "year", "gdpPercap", "lifeExp")


def _lasso_sql(polygon: Sequence[tuple[float, float]]) -> str:
    terms = []
    for i, (ax, ay) in enumerate(polygon):
        bx, by = polygon[(i + 1) % len(polygon)]
        terms.append(
            f"(CASE WHEN (({ay!r} > lifeExp) <> ({by!r} > lifeExp)) AND "
            f"gdpPercap < {ax!r} + (lifeExp - {ay!r}) * ({bx!r} - {ax!r}) / ({by!r} - {ay!r}) "
            f"THEN 1 ELSE 0 END)")
    return ("SELECT country, year, gdpPercap, lifeExp FROM indicators WHERE gdpPercap IS NOT NULL "
            "AND lifeExp IS NOT NULL AND NOT isnan(gdpPercap) AND NOT isnan(lifeExp) AND ("
            + " + ".join(terms) + ") % 2 = 1")


LASSO_SELECTION_SQL = _lasso_sql(DEFAULT_LASSO)

# Hover positions used when none are given: three near the data, one far away.
DEFAULT_PROBES = ((1, 1000.0, 50.0), (2, 5000.0, 65.0), (3, 30000.0, 78.0), (4, 500000.0, 10.0))


def indicator_hover_lookup(spark: SparkSession, data_dir: str,
                           probes: Sequence[tuple[int, float, float]] | DataFrame = DEFAULT_PROBES,
                           radius: float = 250.0) -> DataFrame:
    """Resolve hover or click positions to the nearest (gdpPercap, lifeExp)
    point within ``radius``; ties go to the smallest (country, year)."""
    if not isinstance(probes, DataFrame):
        probes = spark.createDataFrame([(int(i), float(x), float(y)) for i, x, y in probes],
                                       "probe_id bigint, px double, py double")
    return charts.nearest_points(indicators(spark, data_dir), probes, "gdpPercap", "lifeExp",
                                 ["country", "year"], radius)


NEAREST_POINT_SQL = """
WITH probes(probe_id, px, py) AS (
  VALUES (1::BIGINT, 1000.0::DOUBLE, 50.0::DOUBLE), (2, 5000.0, 65.0), (3, 30000.0, 78.0), (4, 500000.0, 10.0)),
pts AS (SELECT country, year, gdpPercap AS x, lifeExp AS y FROM indicators
        WHERE gdpPercap IS NOT NULL AND lifeExp IS NOT NULL AND NOT isnan(gdpPercap) AND NOT isnan(lifeExp)),
d AS (SELECT probe_id, country, year, sqrt((x - px) * (x - px) + (y - py) * (y - py)) AS distance
      FROM probes CROSS JOIN pts),
best AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, country, year) AS rn
         FROM d WHERE distance <= 250.0)
SELECT p.probe_id, b.country, b.year, b.distance
FROM probes p LEFT JOIN best b ON p.probe_id = b.probe_id AND b.rn = 1
"""


def indicator_selection_toggle(spark: SparkSession, data_dir: str, year: int = 2007,
                               min_life_exp: float = 70.0, min_gdp: float = 10000.0) -> DataFrame:
    """Shift-click toggle of a selection of (country, year) points: the current
    selection is life expectancy >= ``min_life_exp``, the clicked set GDP per
    head >= ``min_gdp``, both in ``year``; the result is their symmetric difference."""
    df = indicators(spark, data_dir).filter(F.col("year") == F.lit(year))
    current = charts.usable(F.col("lifeExp")) & (F.col("lifeExp") >= min_life_exp)
    clicked = charts.usable(F.col("gdpPercap")) & (F.col("gdpPercap") >= min_gdp)
    return charts.toggle_where(df, current, clicked, ["country", "year"])


SELECTION_TOGGLE_SQL = """
WITH s AS (SELECT DISTINCT country, year FROM indicators
           WHERE year = 2007 AND NOT isnan(lifeExp) AND lifeExp >= 70),
     c AS (SELECT DISTINCT country, year FROM indicators
           WHERE year = 2007 AND NOT isnan(gdpPercap) AND gdpPercap >= 10000)
(SELECT * FROM s EXCEPT SELECT * FROM c) UNION ALL (SELECT * FROM c EXCEPT SELECT * FROM s)
"""


def indicators_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of year, pop, lifeExp and gdpPercap."""
    return profile.describe_numeric(indicators(spark, data_dir), ["year", "pop", "lifeExp", "gdpPercap"])


def _describe_sql() -> str:
    parts = []
    for c in ("year", "pop", "lifeExp", "gdpPercap"):
        v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        parts.append(f"SELECT '{c}' AS column_name, {v} AS v FROM indicators")
    return ("WITH v AS (" + " UNION ALL ".join(parts) + ") SELECT column_name, count(v) AS count, "
            "avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
            "quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
            "FROM v GROUP BY column_name")


INDICATOR_NUMERIC_SUMMARY_SQL = _describe_sql()


def indicators_csv_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the indicator table as headed CSV to a fresh folder and read it back
    with the table's schema. NaN comes back as null (it is written as missing)."""
    df = indicators(spark, data_dir)
    clean = df.select("country", "continent", "year", "pop",
                      *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("lifeExp", "gdpPercap")])
    folder = folder or work_dir(spark, "indicators-roundtrip")
    csv_sink(clean, folder)
    return csv_scan(spark, folder, INDICATORS_SCHEMA, missing_tokens=(), multiline=True)


INDICATORS_WITHOUT_NAN_SQL = """
SELECT country, continent, year, pop,
       CASE WHEN isnan(lifeExp) THEN NULL ELSE lifeExp END AS lifeExp,
       CASE WHEN isnan(gdpPercap) THEN NULL ELSE gdpPercap END AS gdpPercap
FROM indicators
"""


# Spark setting that names the bucket (any file-system URI) holding published CSV objects.
BUCKET_CONF = "spark.gleaner.bucketUri"
# Strings that mean "missing" in a published CSV object.
OBJECT_CSV_MISSING = ("", "NA")


def publish_bucket_csv(spark: SparkSession, name: str = "indicators.csv",
                       schema: str = INDICATORS_SCHEMA, bucket_uri: str | None = None) -> DataFrame:
    """Read the CSV object ``name`` from the configured bucket with a declared
    schema and publish each row as a JSON object text (null fields kept).

    The bucket comes from the ``spark.gleaner.bucketUri`` setting unless given.
    """
    bucket = bucket_uri or spark.conf.get(BUCKET_CONF, None)
    if not bucket:
        raise ValueError(f"set {BUCKET_CONF} to the bucket that holds {name}")
    table = object_csv_scan(spark, bucket, name, schema, OBJECT_CSV_MISSING)
    return table.select(row_json(df=table).alias("json"))
