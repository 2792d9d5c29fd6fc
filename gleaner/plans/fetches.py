"""Stored open-data API responses: triage, record flattening, the end-to-end
yearly count of information-sector locations, and batch appends."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.times import parse_local_datetime
from gleaner.operators import profile
from gleaner.operators.nested import flatten_json_text
from gleaner.session import run_concurrently, work_dir
from gleaner.sources.csv import csv_sink
from gleaner.sources.json import json_record_files
from gleaner.sources.responses import flatten_json_records, ingest_responses
from gleaner.sources.tables import read_table, union_batches

log = logging.getLogger(__name__)

# The keys of an open-data registration record, in the service's order.
RECORD_FIELDS = ["location_id", "dba_name", "naic_code", "naic_code_description", "location_start_date",
                 "location_end_date", "city", "business_zip", "supervisor_district", "location"]


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored responses of the open-data service."""
    return read_table(spark, data_dir, "registration_fetches")


def fetch_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored response: accepted (status 200) or rejected with
    ``'status N'``; the accepted and rejected outputs partition the table."""
    accepted, rejects = ingest_responses(fetches(spark, data_dir).select("fetch_id", "status"))
    return (accepted.select("fetch_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
            .unionByName(rejects.select("fetch_id", F.lit(False).alias("accepted"), "reason")))


TRIAGE_SQL = """
SELECT fetch_id, status = 200 AS accepted, CASE WHEN status = 200 THEN NULL ELSE 'status ' || status::VARCHAR END AS reason
FROM registration_fetches
"""


def fetched_records(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(records, invalid, rejects)`` from stored responses: records of status-200
    bodies, the fetch_ids of 200 bodies that are not JSON records, and the
    non-200 responses with their status."""
    accepted, rejects = ingest_responses(df.select("fetch_id", "status", "body"))
    records, invalid = flatten_json_records(accepted, "body", RECORD_FIELDS, ["fetch_id"])
    return records, invalid, rejects.select("fetch_id", "status", "reason")


def _report_invalid(invalid: DataFrame, path: str) -> None:
    """Store the fetch_ids of unusable bodies under ``path`` and log their number."""
    invalid.write.parquet(path)
    n_invalid = invalid.sparkSession.read.schema(invalid.schema).parquet(path).count()
    if n_invalid:
        log.warning("%d response bodies are not valid JSON; their fetch_ids are in %s", n_invalid, path)


def response_leaf_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value in the stored responses, whatever a service returned: one row
    per leaf with its path, type and value as written, for responses of any
    status. Bodies that are not valid JSON are stored and logged."""
    path = work_dir(spark, "response-leaves")
    flatten_json_text(fetches(spark, data_dir), "body", ["fetch_id"]).write.parquet(f"{path}/all")
    leaves = spark.read.parquet(f"{path}/all")
    _report_invalid(leaves.filter("type = 'invalid'").select("fetch_id"), f"{path}/invalid")
    return leaves.filter("type != 'invalid'")


def load_record_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder of downloaded JSON record files into the table
    ``out_dir/records``: one row per record with its file's name, its position
    and a column for every key that occurs, null where a record lacks it.

    Logs the total number of records and the files that cannot be read. Returns
    file_name, readable and n_records per file.
    """
    # Record files are small: with Spark's usual cost of opening a file, a task takes 32 at most.
    cost = "spark.sql.files.openCostInBytes"
    usual = spark.conf.get(cost)
    spark.conf.set(cost, "64k")
    try:
        json_record_files(spark, folder).write.parquet(f"{out_dir}/files")
    finally:
        spark.conf.set(cost, usual)
    files = spark.read.parquet(f"{out_dir}/files")
    keys = [r.key for r in files.select(F.explode("keys").alias("key")).distinct().orderBy("key").collect()]
    records, _ = flatten_json_records(files.filter("readable"), "text", keys, ["file_name"])
    records.write.parquet(f"{out_dir}/records")
    total = files.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]
    log.warning("loaded %d records into %s/records", total, out_dir)
    for row in files.filter("not readable").select("file_name").orderBy("file_name").toLocalIterator():
        log.warning("not readable: %s", row.file_name)
    return files.select("file_name", "readable", "n_records")


def fetch_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ragged JSON records of accepted responses as one table: one row per
    record, one text column per record key, null where a key is absent. Bodies
    that are no JSON records are stored and logged."""
    records, invalid, _ = fetched_records(fetches(spark, data_dir))
    _report_invalid(invalid, work_dir(spark, "invalid-bodies"))
    return records


def _flatten_sql() -> str:
    cols = ",\n       ".join(
        f"json_extract_string(arr, '$[' || i || '].{c}') AS {c}" if c != "location"
        else f"json_extract(arr, '$[' || i || '].{c}')::VARCHAR AS {c}"
        for c in RECORD_FIELDS)
    return f"""
WITH f AS (SELECT fetch_id, body FROM registration_fetches WHERE status = 200 AND body IS NOT NULL AND json_valid(body)),
     a AS (SELECT fetch_id, CASE WHEN json_type(body::JSON) = 'OBJECT' THEN json_array(body::JSON)
                                 WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON END AS arr FROM f),
     r AS (SELECT fetch_id, arr, unnest(range(json_array_length(arr)::BIGINT)) AS i FROM a WHERE arr IS NOT NULL)
SELECT fetch_id, i::INTEGER AS record_index,
       {cols}
FROM r
"""


FLATTENED_RECORDS_SQL = _flatten_sql()


def information_sector_records(records: DataFrame, prefix: str = "51",
                               after: str = "2018-01-01T00:00:00") -> DataFrame:
    """Records whose raw code starts with ``prefix`` (case-sensitive, no
    trimming) and whose parsed start is strictly after ``after``."""
    start = parse_local_datetime(F.col("location_start_date"))
    return records.filter(F.col("naic_code").startswith(prefix) & (start > F.lit(after).cast("timestamp_ntz")))


def count_by_start_year(records: DataFrame) -> DataFrame:
    """Records per calendar year of their parsed start, years ascending."""
    start = parse_local_datetime(F.col("location_start_date"))
    return (records.groupBy(F.year(start).cast("int").alias("start_year"))
            .agg(F.count(F.lit(1)).alias("n_records")).orderBy("start_year"))


def open_data_job(spark: SparkSession, responses: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Stored API responses to yearly counts, with every side output written.

    Writes under ``out_dir``: ``rejects`` (non-200 responses with status),
    ``invalid`` (200 bodies that are not JSON records), ``records`` (kept
    records as headed CSV) and three profiles of the kept records
    (``schema``, ``describe``, ``nulls``). Returns those tables plus ``counts``.
    """
    records, invalid, rejects = fetched_records(responses)
    # Bodies are parsed once; the CSV, the profiles and the counts all read
    # the flattened records back from the all_records table.
    run_concurrently(lambda: rejects.write.parquet(f"{out_dir}/rejects"),
                     lambda: invalid.write.parquet(f"{out_dir}/invalid"),
                     lambda: records.write.parquet(f"{out_dir}/all_records"))
    records = spark.read.parquet(f"{out_dir}/all_records")
    kept = information_sector_records(records)
    saved = spark.read.parquet(f"{out_dir}/rejects"), spark.read.parquet(f"{out_dir}/invalid")
    profiles = {
        "schema": profile.schema_profile(kept),
        "describe": profile.describe_categorical(kept, RECORD_FIELDS),
        "nulls": profile.null_counts(kept),
    }
    run_concurrently(lambda: csv_sink(kept, f"{out_dir}/records"),
                     *[(lambda n=name, d=df: d.write.parquet(f"{out_dir}/profile_{n}"))
                       for name, df in profiles.items()])
    counts = count_by_start_year(kept)
    for row in saved[0].groupBy("status").count().orderBy("status").collect():
        log.warning("skipped %d stored responses with status %s", row["count"], row["status"])
    n_invalid = saved[1].count()
    if n_invalid:
        log.warning("skipped %d status-200 responses whose body is not JSON records", n_invalid)
    return {"rejects": saved[0], "invalid": saved[1], "records": kept, "counts": counts,
            **{f"profile_{k}": spark.read.parquet(f"{out_dir}/profile_{k}") for k in profiles}}


def tech_registrations_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The open-data job end to end: information-sector (code 51...) locations
    started after 2018 per start year, from stored API responses."""
    out_dir = out_dir or work_dir(spark, "open-data-job")
    return open_data_job(spark, fetches(spark, data_dir), out_dir)["counts"]


TECH_BY_YEAR_SQL = f"""
WITH recs AS ({_flatten_sql()}),
     t AS (SELECT CASE WHEN regexp_full_match(location_start_date,
                   '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?$')
                   THEN try_cast(location_start_date AS TIMESTAMP) END AS s, naic_code FROM recs)
SELECT year(s)::INTEGER AS start_year, count(*) AS n_records FROM t
WHERE starts_with(naic_code, '51') AND s > TIMESTAMP '2018-01-01 00:00:00'
GROUP BY ALL ORDER BY start_year
"""


def registration_batches_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded registrations and freshly fetched records appended by column
    name (missing columns null), duplicates kept, with their ``source``."""
    loaded = read_table(spark, data_dir, "registrations").withColumn("source", F.lit("registrations"))
    fetched = fetch_records_flatten(spark, data_dir).drop("fetch_id", "record_index").withColumn("source", F.lit("fetch"))
    both = union_batches([loaded, fetched])
    reg_cols = [c for c in loaded.columns if c != "source"]
    return both.select("source", *reg_cols, "supervisor_district", "location")


BATCHES_APPEND_SQL = f"""
WITH recs AS ({_flatten_sql()})
SELECT 'registrations' AS source, record_id, location_id, dba_name, naic_code, naic_code_description,
       location_start_date, location_end_date, city, business_zip, data_as_of, loaded_at,
       NULL::VARCHAR AS supervisor_district, NULL::VARCHAR AS location FROM registrations
UNION ALL
SELECT 'fetch', NULL::BIGINT, location_id, dba_name, naic_code, naic_code_description, location_start_date,
       location_end_date, city, business_zip, NULL::VARCHAR, NULL::TIMESTAMPTZ, supervisor_district, location FROM recs
"""
