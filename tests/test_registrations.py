import json

import pytest
from pyspark.sql import functions as F

from gleaner.plans import fetches as fx
from gleaner.plans import registrations as reg
from tests.oracle import assert_same

CASES = [
    (reg.registration_date_parse, reg.REGISTRATION_DATES_SQL),
    (reg.registrations_started_after, reg.STARTED_AFTER_2018_SQL),
    (reg.registrations_prefix_filter, reg.PREFIX_51_SQL),
    (reg.naic_value_counts, reg.NAIC_COUNTS_SQL),
    (reg.registrations_null_counts, reg.NULL_COUNTS_SQL),
    (reg.registrations_schema_profile, reg.SCHEMA_PROFILE_SQL),
    (reg.registrations_describe_categorical, reg.DESCRIBE_CATEGORICAL_SQL),
    (reg.registration_current_upsert, reg.CURRENT_REGISTRATIONS_SQL),
    (reg.registration_quarantine, reg.QUARANTINE_SQL),
    (reg.active_registrations_by_sector, reg.SECTOR_COUNTS_SQL),
    (reg.registrations_by_city, reg.CITY_COUNTS_SQL),
    (fx.fetch_response_triage, fx.TRIAGE_SQL),
    (fx.fetch_records_flatten, fx.FLATTENED_RECORDS_SQL),
    (fx.tech_registrations_by_year, fx.TECH_BY_YEAR_SQL),
    (fx.registration_batches_append, fx.BATCHES_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_json_export_round_trips(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = {r.record_id: json.loads(r.json) for r in reg.json_records_export(spark, data_dir).collect()}
    rows = reg.registrations(spark, data_dir).collect()
    assert len(out) == len(rows)
    for r in rows:
        obj = out[r.record_id]
        assert set(obj) == set(reg.REGISTRATION_COLUMNS)
        for c in reg.REGISTRATION_COLUMNS:
            if c != "loaded_at":
                assert obj[c] == r[c]


def test_upsert_batches_and_reruns_agree(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    rows = reg.registrations(spark, data_dir)
    path = f"{scratch_dir}/current"
    late = rows.filter(F.col("record_id") % 3 == 0)
    reg.upsert_current(spark, path, rows.subtract(late))
    reg.upsert_current(spark, path, late)
    again = sorted(reg.upsert_current(spark, path, rows).collect())
    fresh = sorted(reg.upsert_current(spark, f"{scratch_dir}/fresh", rows).collect())
    assert again == fresh


def test_stopped_version_is_ignored(spark, data_root, scratch_dir):
    from gleaner.sources.versioned import read_current
    data_dir = f"{data_root}/odd"
    rows = reg.registrations(spark, data_dir)
    path = f"{scratch_dir}/current"
    first = sorted(reg.upsert_current(spark, path, rows).collect())
    # A data folder that never reached the commit log, as a stopped run leaves it.
    rows.limit(5).write.parquet(f"{path}/v00000002-stopped")
    assert sorted(read_current(spark, path, rows.schema).collect()) == first
    assert sorted(reg.upsert_current(spark, path, rows).collect()) == first


def test_quarantine_tables_partition_the_rows(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    held = reg.registration_quarantine(spark, data_dir, out_dir=scratch_dir)
    clean = spark.read.parquet(f"{scratch_dir}/clean")
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine")
    total = reg.registrations(spark, data_dir)
    assert clean.count() + quarantined.count() == total.count()
    assert clean.join(quarantined, "record_id", "left_semi").count() == 0
    assert held.count() == quarantined.count() and set(clean.columns) == set(total.columns)
