"""The history of every registered business location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions.times import parse_local_datetime
from gleaner.plans.registrations import duck_local, registrations
from gleaner.session import work_dir
from gleaner.sources.versioned import merge_latest

DATA_COLUMNS = ["dba_name", "naic_code", "naic_code_description", "location_start_date", "location_end_date", "city", "business_zip"]


def extend_versions(spark: SparkSession, table_path: str, loaded: DataFrame) -> DataFrame:
    """Merge ``loaded`` registrations into the table of all versions at ``table_path``.

    Keeps one version per location and time of its data, the one loaded last,
    so loads may come late, twice or in any order. Versions without a usable
    time are left out.
    """
    versions = loaded.select("location_id", parse_local_datetime(F.col("data_as_of")).alias("as_of"),
                             "record_id", "loaded_at", *DATA_COLUMNS).filter("as_of is not null")
    return merge_latest(spark, table_path, versions, ["location_id", "as_of"], ["loaded_at", "record_id"])


def location_periods(versions: DataFrame) -> DataFrame:
    """Which data of a location were valid from when to when: one row per version
    that differs from the one before, with the ``changed`` columns (none for the
    first). ``valid_to`` is null for the current data.
    """
    in_time = Window.partitionBy("location_id").orderBy("as_of")
    before = F.lag(F.struct(*DATA_COLUMNS)).over(in_time)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_before").getField(c)), F.lit(c)) for c in sorted(DATA_COLUMNS)]))
    changes = (versions.withColumn("_before", before)
               .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed))
               .filter(F.col("_before").isNull() | (F.size("changed") > 0)))
    return changes.select("location_id", F.col("as_of").alias("valid_from"), F.lead("as_of").over(in_time).alias("valid_to"),
                          "record_id", *DATA_COLUMNS, "changed")


def registration_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """What was known of every business location from when to when, and what each
    change altered. With a ``table_path``, later loads extend the same history."""
    table_path = table_path or work_dir(spark, "registration-versions")
    return location_periods(extend_versions(spark, table_path, registrations(spark, data_dir)))


_DIFFERING = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in sorted(DATA_COLUMNS))

REGISTRATION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT *, {duck_local('data_as_of')} AS as_of FROM registrations WHERE {duck_local('data_as_of')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, as_of ORDER BY loaded_at DESC, record_id DESC) = 1),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(struct_pack({', '.join(f'{c} := {c}' for c in DATA_COLUMNS)})) OVER w AS before
  FROM versions WINDOW w AS (PARTITION BY location_id ORDER BY as_of)),
changes AS (
  SELECT *, CASE WHEN place = 1 THEN []::VARCHAR[] ELSE list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) END AS changed FROM compared)
SELECT location_id, as_of AS valid_from, lead(as_of) OVER (PARTITION BY location_id ORDER BY as_of) AS valid_to,
       record_id, {', '.join(DATA_COLUMNS)}, changed
FROM changes WHERE place = 1 OR len(changed) > 0
"""
