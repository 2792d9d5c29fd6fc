"""Reconciling keyed tables: sync plans, enrichment, diffs and nesting.

All of these are full outer or left joins on a key, so both sides shuffle on
the key once (or the small side is broadcast once its size is known) and no
side is ever compared row by row against the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import digest
from gleaner.session import broadcast_if_small


def _side(df: DataFrame, prefix: str, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.select(*key, F.lit(True).alias(f"{prefix}present"),
                     *[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in cols])


def sync_plan(src: DataFrame, dst: DataFrame, key: str = "path", size: str = "size",
              digest_col: str = "md5", mtime: str = "mtime", mode: str = "mode") -> DataFrame:
    """Plan a one-way sync from ``src`` to ``dst``; nothing is moved.

    Action, first rule that applies: only in source -> ``copy``; in both with a
    different size, or both digests known and different -> ``copy``; mtime
    differs (null compared as a value) -> ``mtime_src_to_dst``; mode differs
    likewise -> ``posix_src_to_dst``; only in destination -> ``remove``.
    Unchanged paths give no row. Output: key, ``action``, ``bytes_to_copy``
    (source size for copies, else 0) and ``dst_size`` (destination size).
    """
    cols = [size, digest_col, mtime, mode]
    s = _side(src, "s_", [key], cols)
    d = _side(dst, "d_", [key], cols)
    j = s.join(d, key, "full_outer")
    in_s = F.col("s_present").isNotNull()
    in_d = F.col("d_present").isNotNull()
    content_differs = (F.col(f"s_{size}") != F.col(f"d_{size}")) | F.coalesce(
        F.col(f"s_{digest_col}") != F.col(f"d_{digest_col}"), F.lit(False))
    action = (F.when(in_s & ~in_d, "copy")
              .when(in_s & in_d & content_differs, "copy")
              .when(in_s & in_d & ~F.col(f"s_{mtime}").eqNullSafe(F.col(f"d_{mtime}")), "mtime_src_to_dst")
              .when(in_s & in_d & ~F.col(f"s_{mode}").eqNullSafe(F.col(f"d_{mode}")), "posix_src_to_dst")
              .when(~in_s & in_d, "remove"))
    planned = j.select(key, action.alias("action"), F.col(f"s_{size}").alias("_s_size"),
                       F.col(f"d_{size}").alias("dst_size"))
    return planned.filter(F.col("action").isNotNull()).select(
        key, "action",
        F.when(F.col("action") == "copy", F.col("_s_size")).otherwise(F.lit(0)).cast("bigint").alias("bytes_to_copy"),
        "dst_size")


def enrich_by_key(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Merge two versions by ``key`` (unique per side) with a full outer join.

    Unmatched rows of either side pass through with their own values; for a
    match the row is the left one, except ``fields`` which take the right
    value when it is non-empty (not null, and for text not ''). ``side`` tells
    'both', 'left' or 'right'.
    """
    others = [c for c in columns if c != key]
    l = _side(left, "l_", [key], others)
    r = _side(right, "r_", [key], others)
    j = l.join(r, key, "full_outer")
    in_l = F.col("l_present").isNotNull()
    in_r = F.col("r_present").isNotNull()
    side = F.when(in_l & in_r, "both").when(in_l, "left").otherwise("right")
    out = [F.col(key), side.alias("side")]
    rtypes = dict(right.dtypes)
    for c in others:
        lv, rv = F.col(f"l_{c}"), F.col(f"r_{c}")
        if c in fields:
            non_empty = rv.isNotNull() & ((rv != F.lit("")) if rtypes.get(c) == "string" else F.lit(True))
            both = F.when(non_empty, rv).otherwise(lv)
        else:
            both = lv
        out.append(F.when(in_l & in_r, both).when(in_l, lv).otherwise(rv).alias(c))
    return j.select(*out)


def json_value(c: Column) -> Column:
    """JSON text of any value (``null`` for null), via a one-element array."""
    arr = F.to_json(F.array(c), {"ignoreNullFields": "false"})
    return F.regexp_extract(arr, r"(?s)^\[(.*)\]$", 1)


def diff_records(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """What changed between two snapshots keyed by ``key``.

    A key only in ``after`` gives one 'added' row, only in ``before`` one
    'removed' row (field and values null). For keys in both, one 'changed' row
    per column whose values differ, nulls compared as values; ``old_value`` and
    ``new_value`` are JSON texts. Each snapshot is read once and both meet in one
    full outer join; only changed fields are written as JSON.
    """
    b = _side(before, "b_", [key], columns)
    a = _side(after, "a_", [key], columns)
    j = b.join(a, key, "full_outer")

    def change(kind: str, field: Column, old: Column, new: Column) -> Column:
        return F.struct(field.cast("string").alias("field"), old.cast("string").alias("old_value"),
                        new.cast("string").alias("new_value"), F.lit(kind).alias("change"))

    null = F.lit(None)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")),
               change("changed", F.lit(c), json_value(F.col(f"b_{c}")), json_value(F.col(f"a_{c}"))))
        for c in columns]))
    changes = (F.when(F.col("b_present").isNull(), F.array(change("added", null, null, null)))
               .when(F.col("a_present").isNull(), F.array(change("removed", null, null, null)))
               .otherwise(changed))
    return j.select(key, F.inline(changes))


def nest_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                  cols: Sequence[str], out: str = "children", count_out: str = "n_children") -> DataFrame:
    """Attach to each parent the array of its children's ``cols`` (sorted by
    the first column, then the rest) and their count.

    Children are first cut to those whose key matches a parent (a semi join),
    then grouped once by key; a childless parent gets ``[]`` and 0. The array
    of one parent is, by definition, one value in one row.
    """
    keys = broadcast_if_small(parents.select(F.col(parent_key).alias(child_key)).distinct())
    matched = children.join(keys, child_key, "left_semi")
    grouped = matched.groupBy(child_key).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols]))).alias("_kids"))
    joined = parents.join(grouped, parents[parent_key] == grouped[child_key], "left")
    kids = F.coalesce(F.col("_kids"), F.array().cast(grouped.schema["_kids"].dataType))
    return joined.drop(child_key).withColumn(out, kids).withColumn(count_out, F.size(out).cast("bigint")).drop("_kids")


def content_digest(df: DataFrame, col: str, algorithms: Sequence[str] = ("md5", "sha256")) -> DataFrame:
    """Add one lower-case hex digest column per algorithm (md5, sha256, sha384, sha512)."""
    return df.withColumns({alg.lower(): digest(F.col(col), alg) for alg in algorithms})
