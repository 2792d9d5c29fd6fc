"""Object-store listings: sync planning, largest objects and cleanup reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.operators.ordering import limit_rows
from gleaner.operators.reconcile import sync_plan
from gleaner.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = read_table(spark, data_dir, "object_listings")
    return df.filter(F.col("listing") == "source"), df.filter(F.col("listing") == "destination")


def planned_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    src, dst = _listings(spark, data_dir)
    return sync_plan(src, dst, key="path", size="size", digest_col="md5", mtime="mtime", mode="mode")


def object_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which paths a one-way source-to-destination sync would copy, remove or
    fix metadata on, and the bytes to copy. Plans only; nothing moves."""
    return planned_actions(spark, data_dir).select("path", "action", "bytes_to_copy")


SYNC_PLAN_SQL = """
WITH s AS (SELECT * FROM object_listings WHERE listing = 'source'),
     d AS (SELECT * FROM object_listings WHERE listing = 'destination'),
     j AS (SELECT coalesce(s.path, d.path) AS path, s.path IS NOT NULL AS in_s, d.path IS NOT NULL AS in_d,
                  s.size AS s_size, d.size AS d_size, s.md5 AS s_md5, d.md5 AS d_md5,
                  s.mtime AS s_mtime, d.mtime AS d_mtime, s.mode AS s_mode, d.mode AS d_mode
           FROM s FULL OUTER JOIN d ON s.path = d.path),
     p AS (SELECT path, s_size, d_size, CASE
             WHEN in_s AND NOT in_d THEN 'copy'
             WHEN in_s AND in_d AND (s_size <> d_size OR coalesce(s_md5 <> d_md5, false)) THEN 'copy'
             WHEN in_s AND in_d AND s_mtime IS DISTINCT FROM d_mtime THEN 'mtime_src_to_dst'
             WHEN in_s AND in_d AND s_mode IS DISTINCT FROM d_mode THEN 'posix_src_to_dst'
             WHEN in_d AND NOT in_s THEN 'remove' END AS action
           FROM j)
SELECT path, action, (CASE WHEN action = 'copy' THEN s_size ELSE 0 END)::BIGINT AS bytes_to_copy
FROM p WHERE action IS NOT NULL
"""


def largest_objects_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest source objects, ties broken by path; a top-k that keeps
    at most ``k`` rows per task before the final merge."""
    src, _ = _listings(spark, data_dir)
    top = limit_rows(src.select("path", "size"), k, [F.col("size").desc(), F.col("path").asc()])
    # The numbering window sees only the k rows left after the limit.
    w = Window.orderBy(F.col("size").desc(), F.col("path").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "size")


LARGEST_SOURCE_OBJECTS_SQL = """
SELECT * FROM (SELECT (row_number() OVER (ORDER BY size DESC, path))::INTEGER AS rank, path, size
               FROM object_listings WHERE listing = 'source') WHERE rank <= 10
"""


def object_usage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, bytes and latest change of every folder at every depth, with all
    that is beneath it; the folder '' is the whole listing."""
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda n: F.array_join(F.concat(F.slice(parts, 1, n - 1), F.array(F.lit(""))), "/"))
    return (read_table(spark, data_dir, "object_listings")
            .select("listing", "size", "mtime", F.explode(above).alias("folder"))
            .groupBy("listing", "folder")
            .agg(F.count(F.lit(1)).alias("n_objects"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_bytes"),
                 F.max("mtime").alias("last_modified")))


FOLDER_USAGE_SQL = """
WITH p AS (SELECT *, string_split(path, '/') AS parts FROM object_listings),
     f AS (SELECT listing, size, mtime, parts, unnest(range(len(parts))) AS depth FROM p)
SELECT listing, CASE WHEN depth = 0 THEN '' ELSE array_to_string(parts[1:depth], '/') || '/' END AS folder,
       count(*) AS n_objects, coalesce(sum(size), 0)::BIGINT AS n_bytes, max(mtime) AS last_modified
FROM f GROUP BY ALL
"""


def destination_cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level folder (path up to its second '/'), how many objects and
    bytes the sync plan would remove from the destination or copy to it."""
    plan = planned_actions(spark, data_dir)
    folder = F.regexp_extract("path", r"^([^/]*/[^/]*/)", 1)
    folder = F.when(folder == "", F.col("path")).otherwise(folder)
    is_remove = F.col("action") == "remove"
    is_copy = F.col("action") == "copy"
    return plan.groupBy(folder.alias("folder")).agg(
        F.count_if(is_remove).alias("n_remove"),
        F.coalesce(F.sum(F.when(is_remove, F.col("dst_size"))), F.lit(0)).cast("bigint").alias("remove_bytes"),
        F.count_if(is_copy).alias("n_copy"),
        F.coalesce(F.sum(F.when(is_copy, F.col("bytes_to_copy"))), F.lit(0)).cast("bigint").alias("copy_bytes"))


CLEANUP_BY_FOLDER_SQL = """
WITH s AS (SELECT * FROM object_listings WHERE listing = 'source'),
     d AS (SELECT * FROM object_listings WHERE listing = 'destination'),
     j AS (SELECT coalesce(s.path, d.path) AS path, s.path IS NOT NULL AS in_s, d.path IS NOT NULL AS in_d,
                  s.size AS s_size, d.size AS d_size, s.md5 AS s_md5, d.md5 AS d_md5,
                  s.mtime AS s_mtime, d.mtime AS d_mtime, s.mode AS s_mode, d.mode AS d_mode
           FROM s FULL OUTER JOIN d ON s.path = d.path),
     p AS (SELECT path, s_size, d_size, CASE
             WHEN in_s AND NOT in_d THEN 'copy'
             WHEN in_s AND in_d AND (s_size <> d_size OR coalesce(s_md5 <> d_md5, false)) THEN 'copy'
             WHEN in_s AND in_d AND s_mtime IS DISTINCT FROM d_mtime THEN 'mtime_src_to_dst'
             WHEN in_s AND in_d AND s_mode IS DISTINCT FROM d_mode THEN 'posix_src_to_dst'
             WHEN in_d AND NOT in_s THEN 'remove' END AS action
           FROM j),
     f AS (SELECT *, CASE WHEN regexp_extract(path, '^([^/]*/[^/]*/)', 1) = '' THEN path
                          ELSE regexp_extract(path, '^([^/]*/[^/]*/)', 1) END AS folder
           FROM p WHERE action IS NOT NULL)
SELECT folder,
       count(*) FILTER (WHERE action = 'remove') AS n_remove,
       coalesce(sum(d_size) FILTER (WHERE action = 'remove'), 0)::BIGINT AS remove_bytes,
       count(*) FILTER (WHERE action = 'copy') AS n_copy,
       coalesce(sum(s_size) FILTER (WHERE action = 'copy'), 0)::BIGINT AS copy_bytes
FROM f GROUP BY folder
"""
