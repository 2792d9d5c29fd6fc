import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gleaner.plans import fetches as fx
from gleaner.plans import pages as pg
from gleaner.streaming import fetches as sfx
from gleaner.streaming import pages as spg


def split_into_files(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files ordered by ``order_col``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/part{i:02d}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def staged(spark, df, order_col, scratch, parts=4):
    """Source folder that first holds half of the files, then all of them."""
    stage = f"{scratch}/staging"
    split_into_files(df, order_col, stage, parts)
    source = f"{scratch}/source"
    os.makedirs(source)
    files = []
    for i in range(1, parts + 1):
        d = f"{stage}/part{i:02d}"
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return source, files


def arrive(files, source, upto):
    for i, f in enumerate(files[:upto]):
        target = f"{source}/f{i:03d}.parquet"
        if not os.path.exists(target):
            os.link(f, target)


def test_fetch_stream_matches_batch(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    fetches = fx.fetches(spark, data_dir)
    source, files = staged(spark, fetches, "requested_at", scratch_dir)
    rec, side, ckpt = f"{scratch_dir}/records", f"{scratch_dir}/side", f"{scratch_dir}/ckpt"
    arrive(files, source, 1)
    sfx.stream_fetch_records(spark, source, rec, side, ckpt, max_files_per_trigger=1)
    arrive(files, source, len(files))
    got = sfx.stream_fetch_records(spark, source, rec, side, ckpt, max_files_per_trigger=1)
    assert sorted(got.collect()) == sorted(fx.fetch_records_flatten(spark, data_dir).collect())
    side_rows = spark.read.parquet(side).count()
    _, invalid, rejects = fx.fetched_records(fetches)
    assert side_rows == invalid.count() + rejects.count()


def test_page_stream_matches_batch(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    pages = pg.listing_pages(spark, data_dir)
    source, files = staged(spark, pages, "page_id", scratch_dir)
    cards, rejects, ckpt = f"{scratch_dir}/cards", f"{scratch_dir}/rejects", f"{scratch_dir}/ckpt"
    arrive(files, source, 2)
    spg.stream_cards(spark, source, cards, rejects, ckpt, max_files_per_trigger=1)
    arrive(files, source, len(files))
    got = spg.stream_cards(spark, source, cards, rejects, ckpt, max_files_per_trigger=1)
    want = pg.page_cards(spark, data_dir).select("page_id", "card_index", "name")
    assert sorted(got.collect()) == sorted(want.collect())
    assert spark.read.parquet(rejects).count() == pages.filter("status <> 200").count()


@pytest.mark.parametrize("job,batch", [
    (sfx.fetch_stream_ingest, fx.fetch_records_flatten),
    (spg.page_stream_extract, lambda s, d: pg.page_cards(s, d).select("page_id", "card_index", "name")),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registered_streams_match_batch(spark, data_root, job, batch, folder):
    data_dir = f"{data_root}/{folder}"
    assert sorted(job(spark, data_dir).collect()) == sorted(batch(spark, data_dir).collect())


# Made-up rows for the tables that the streams read.
MADE = {
    "registration_fetches": ["id AS fetch_id", "200 AS status", """'[{"city":"A"},{}]' AS body"""],
    "listing_pages": ["id AS page_id", "'u' AS url", "200 AS status",
                      """'<div class="startup-card"><h4 class="startup-name">Acme</h4></div>' AS html"""],
    "log_entries": ["string(id) AS insert_id", "'projects/p/logs/runtime%2Frequests' AS log_name", "'s' AS service",
                    "timestamp'2026-11-01 10:00:00' AS timestamp", "timestamp'2026-11-01 10:00:01' AS receive_timestamp",
                    "string(null) AS text_payload",
                    "named_struct('request_method', 'GET', 'status', 500, 'request_url', '/x') AS http_request"],
}


@pytest.mark.parametrize("job,table,n_rows", [
    (sfx.fetch_stream_ingest, "registration_fetches", 12),
    (spg.page_stream_extract, "listing_pages", 6),
])
def test_streams_read_tables_of_one_or_several_files(spark, scratch_dir, job, table, n_rows):
    rows = spark.range(6).selectExpr(*MADE[table])
    rows.repartition(3).write.parquet(f"{scratch_dir}/several/{table}.parquet")
    rows.coalesce(1).write.parquet(f"{scratch_dir}/written")
    part, = [name for name in os.listdir(f"{scratch_dir}/written") if name.endswith(".parquet")]
    os.makedirs(f"{scratch_dir}/one")
    os.link(f"{scratch_dir}/written/{part}", f"{scratch_dir}/one/{table}.parquet")
    several = sorted(job(spark, f"{scratch_dir}/several").collect())
    assert len(several) == n_rows and several == sorted(job(spark, f"{scratch_dir}/one").collect())
