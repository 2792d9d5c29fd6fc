"""Registered business locations: typed dates, filters, profiles, the current
row per location, validation, sector counts and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import collapse_whitespace, strip_whitespace
from gleaner.functions.times import is_blank, local_parse_failed, parse_local_datetime
from gleaner.operators import profile
from gleaner.operators.filters import filter_after, filter_prefix
from gleaner.session import work_dir
from gleaner.sources.json import json_records_sink
from gleaner.sources.tables import read_table
from gleaner.sources.versioned import latest_per_key, merge_latest

REGISTRATION_COLUMNS = ["record_id", "location_id", "dba_name", "naic_code", "naic_code_description",
                        "location_start_date", "location_end_date", "city", "business_zip",
                        "data_as_of", "loaded_at"]


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered business locations, every field as the service returns it."""
    return read_table(spark, data_dir, "registrations")


def with_dates(df: DataFrame) -> DataFrame:
    """Add typed ``location_start`` / ``location_end``, ``start_year`` and the
    ``start_failed`` / ``end_failed`` flags (present text that does not parse)."""
    start, end = F.col("location_start_date"), F.col("location_end_date")
    return df.withColumns({
        "location_start": parse_local_datetime(start),
        "location_end": parse_local_datetime(end),
        "start_failed": local_parse_failed(start),
        "end_failed": local_parse_failed(end),
    }).withColumn("start_year", F.year("location_start"))


def registration_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed start and end times and start year per registration, with flags
    for text that is present but unparseable."""
    df = with_dates(registrations(spark, data_dir))
    return df.select("record_id", "location_start", "location_end", F.col("start_year").cast("int"),
                     "start_failed", "end_failed")


_DUCK_LOCAL = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$'"


def duck_local(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, {_DUCK_LOCAL}) THEN try_cast({col} AS TIMESTAMP) END)"


def duck_blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '\\s*'))"


REGISTRATION_DATES_SQL = f"""
SELECT record_id, {duck_local('location_start_date')} AS location_start,
       {duck_local('location_end_date')} AS location_end,
       year({duck_local('location_start_date')})::INTEGER AS start_year,
       NOT {duck_blank('location_start_date')} AND {duck_local('location_start_date')} IS NULL AS start_failed,
       NOT {duck_blank('location_end_date')} AND {duck_local('location_end_date')} IS NULL AS end_failed
FROM registrations
"""


def registrations_started_after(spark: SparkSession, data_dir: str,
                                after: str = "2018-01-01T00:00:00") -> DataFrame:
    """Registrations whose parsed start is strictly later than ``after`` (no zone)."""
    df = registrations(spark, data_dir).select(
        "record_id", parse_local_datetime(F.col("location_start_date")).alias("location_start"))
    return filter_after(df, "location_start", F.lit(after).cast("timestamp_ntz"))


STARTED_AFTER_2018_SQL = f"""
SELECT record_id, {duck_local('location_start_date')} AS location_start FROM registrations
WHERE {duck_local('location_start_date')} > TIMESTAMP '2018-01-01 00:00:00'
"""


def registrations_prefix_filter(spark: SparkSession, data_dir: str, prefix: str = "51") -> DataFrame:
    """Registrations whose raw industry code starts with ``prefix``."""
    return filter_prefix(registrations(spark, data_dir), "naic_code", prefix).select(
        "record_id", "location_id", "naic_code")


PREFIX_51_SQL = "SELECT record_id, location_id, naic_code FROM registrations WHERE starts_with(naic_code, '51')"


def naic_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null industry code as stored, ordered by the code."""
    return profile.value_counts(registrations(spark, data_dir), "naic_code")


NAIC_COUNTS_SQL = """
SELECT naic_code, count(*) AS n_rows FROM registrations WHERE naic_code IS NOT NULL
GROUP BY naic_code ORDER BY naic_code
"""


def registrations_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, only columns that have some."""
    return profile.null_counts(registrations(spark, data_dir))


def _null_counts_sql() -> str:
    parts = [f"SELECT {i}::INTEGER AS position, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM registrations"
             for i, c in enumerate(REGISTRATION_COLUMNS)]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE null_count > 0"


NULL_COUNTS_SQL = _null_counts_sql()


def registrations_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, Spark type, non-null count and total rows per column."""
    return profile.schema_profile(registrations(spark, data_dir))


_SPARK_TYPES = {"record_id": "bigint", "loaded_at": "timestamp"}


def _schema_profile_sql() -> str:
    parts = [f"SELECT {i}::INTEGER AS position, '{c}' AS column_name, '{_SPARK_TYPES.get(c, 'string')}' AS data_type, "
             f"count(\"{c}\") AS non_null, count(*) AS total_rows FROM registrations"
             for i, c in enumerate(REGISTRATION_COLUMNS)]
    return " UNION ALL ".join(parts)


SCHEMA_PROFILE_SQL = _schema_profile_sql()


def registrations_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct count, most frequent value and its count per text column."""
    return profile.describe_categorical(registrations(spark, data_dir))


def _describe_categorical_sql() -> str:
    text_cols = [c for c in REGISTRATION_COLUMNS if c not in _SPARK_TYPES]
    parts = [f"SELECT '{c}' AS column_name, \"{c}\" AS v FROM registrations" for c in text_cols]
    names = ", ".join(f"('{c}')" for c in text_cols)
    return f"""
WITH v AS ({' UNION ALL '.join(parts)}),
     c AS (SELECT column_name, v, count(*) AS cnt FROM v WHERE v IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, v) AS rn FROM c),
     s AS (SELECT column_name, sum(cnt)::BIGINT AS count, count(*) AS n_unique,
                  max(CASE WHEN rn = 1 THEN v END) AS top, max(CASE WHEN rn = 1 THEN cnt END) AS freq
           FROM r GROUP BY column_name)
SELECT n.column_name, coalesce(s.count, 0) AS count, coalesce(s.n_unique, 0) AS n_unique, s.top,
       coalesce(s.freq, 0) AS freq
FROM (VALUES {names}) n(column_name) LEFT JOIN s ON n.column_name = s.column_name
"""


DESCRIBE_CATEGORICAL_SQL = _describe_categorical_sql()


def current_order(df: DataFrame | None = None):
    """Winning order of record versions: latest data_as_of (as a time), then
    later loaded_at, then larger record_id."""
    return [parse_local_datetime(F.col("data_as_of")), F.col("loaded_at"), F.col("record_id")]


def upsert_current(spark: SparkSession, table_path: str, versions: DataFrame) -> DataFrame:
    """Merge record versions into the current table at ``table_path`` (one row per
    location_id); idempotent, order-free, late versions win only if newer."""
    return merge_latest(spark, table_path, versions.select(*REGISTRATION_COLUMNS), ["location_id"], current_order())


def registration_current_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The current registrations table after merging every loaded record version."""
    table_path = table_path or work_dir(spark, "registrations-current")
    return upsert_current(spark, table_path, registrations(spark, data_dir)).select(
        "location_id", *[c for c in REGISTRATION_COLUMNS if c != "location_id"])


CURRENT_REGISTRATIONS_SQL = f"""
SELECT location_id, record_id, dba_name, naic_code, naic_code_description, location_start_date,
       location_end_date, city, business_zip, data_as_of, loaded_at
FROM registrations QUALIFY row_number() OVER (
  PARTITION BY location_id ORDER BY {duck_local('data_as_of')} DESC NULLS LAST, loaded_at DESC, record_id DESC) = 1
"""


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: sorted distinct validation failures of each row."""
    start, end = F.col("location_start_date"), F.col("location_end_date")
    s, e = parse_local_datetime(start), parse_local_datetime(end)
    checks = F.array(
        F.when(local_parse_failed(start), F.lit("bad_start_date")),
        F.when(local_parse_failed(end), F.lit("bad_end_date")),
        F.when(is_blank(F.col("naic_code")), F.lit("missing_naic_code")),
        F.when(s.isNotNull() & e.isNotNull() & (e < s), F.lit("end_before_start")))
    return df.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(checks))))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: rows without reasons, and rows with them."""
    tagged = quarantine_reasons(df)
    return (tagged.filter(F.size("reasons") == 0).drop("reasons"),
            tagged.filter(F.size("reasons") > 0))


def registration_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate registrations, write clean rows and quarantined rows (with
    reasons) as two tables, and return the quarantined ``record_id, reasons``."""
    out_dir = out_dir or work_dir(spark, "registrations-validated")
    clean, held = split_quarantine(registrations(spark, data_dir))
    clean.write.parquet(f"{out_dir}/clean")
    held.write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").select("record_id", "reasons")


QUARANTINE_SQL = f"""
WITH r AS (SELECT record_id, list_sort(list_distinct(list_filter([
    CASE WHEN NOT {duck_blank('location_start_date')} AND {duck_local('location_start_date')} IS NULL THEN 'bad_start_date' END,
    CASE WHEN NOT {duck_blank('location_end_date')} AND {duck_local('location_end_date')} IS NULL THEN 'bad_end_date' END,
    CASE WHEN {duck_blank('naic_code')} THEN 'missing_naic_code' END,
    CASE WHEN {duck_local('location_end_date')} < {duck_local('location_start_date')} THEN 'end_before_start' END],
    lambda x: x IS NOT NULL))) AS reasons FROM registrations)
SELECT record_id, reasons FROM r WHERE len(reasons) > 0
"""


def active_registrations_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current locations per industry sector and how many are still open.

    The industry lookup is a fixed small table; the planner broadcasts it by
    its measured file size.
    """
    versions = registrations(spark, data_dir).select(
        "location_id", "naic_code", "location_end_date", "data_as_of", "loaded_at", "record_id")
    current = latest_per_key(versions, ["location_id"], current_order())
    codes = read_table(spark, data_dir, "industry_codes").select(
        F.col("naic_code").alias("_code"), "sector")
    joined = current.select(strip_whitespace(F.col("naic_code")).alias("_key"), "location_end_date").join(
        codes, F.col("_key") == F.col("_code"), "left")
    return joined.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_if(is_blank(F.col("location_end_date"))).alias("n_open"))


SECTOR_COUNTS_SQL = f"""
WITH cur AS (SELECT * FROM registrations QUALIFY row_number() OVER (
  PARTITION BY location_id ORDER BY {duck_local('data_as_of')} DESC NULLS LAST, loaded_at DESC, record_id DESC) = 1)
SELECT ic.sector, count(*) AS n_locations, count(*) FILTER (WHERE {duck_blank('cur.location_end_date')}) AS n_open
FROM cur LEFT JOIN industry_codes ic ON regexp_replace(cur.naic_code, '^\\s+|\\s+$', '', 'g') = ic.naic_code
GROUP BY ic.sector
"""


def json_records_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every registration as a JSON object text (null fields kept), written one
    object per line to a folder and returned with its record_id."""
    out_dir = out_dir or work_dir(spark, "registrations-json")
    json_records_sink(registrations(spark, data_dir), out_dir)
    # Return exactly what was written, keyed by the record_id inside each object.
    written = spark.read.text(out_dir)
    return written.select(F.get_json_object("value", "$.record_id").cast("bigint").alias("record_id"),
                          F.col("value").alias("json"))


def normalized_city(city):
    """City spelling folded for grouping: white space collapsed and trimmed, lower case."""
    return F.lower(collapse_whitespace(city))


def registrations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current business locations per city, with city spellings that differ
    only in case or spacing folded together: how many locations, how many are
    still open, and how many raw spellings were folded."""
    versions = registrations(spark, data_dir).select(
        "location_id", "city", "location_end_date", "data_as_of", "loaded_at", "record_id")
    current = latest_per_key(versions, ["location_id"], current_order())
    return current.groupBy(normalized_city(F.col("city")).alias("city")).agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_if(is_blank(F.col("location_end_date"))).alias("n_open"),
        F.countDistinct(F.col("city")).alias("n_spellings"))


_DUCK_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

CITY_COUNTS_SQL = f"""
WITH cur AS (SELECT * FROM registrations QUALIFY row_number() OVER (
  PARTITION BY location_id ORDER BY {duck_local('data_as_of')} DESC NULLS LAST, loaded_at DESC, record_id DESC) = 1)
SELECT lower(regexp_replace(regexp_replace(city, '{_DUCK_SPACE}', ' ', 'g'), '^ | $', '', 'g')) AS city,
       count(*) AS n_locations, count(*) FILTER (WHERE {duck_blank('location_end_date')}) AS n_open,
       count(DISTINCT city) AS n_spellings
FROM cur GROUP BY 1
"""
