"""Profiling: distinct values, counts, nulls, schema, summaries and percentiles.

Each profile is one aggregate over the table (not one action per column), and
reshaping to one row per column happens on the tiny aggregated row. Exact
percentiles count around each wanted rank instead of buffering or sorting a
group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.session import work_dir

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def missing(c: Column, data_type: T.DataType) -> Column:
    """Null, or NaN for floating columns: what pandas counts as missing."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_number(c: Column, data_type: T.DataType) -> Column:
    """Column as double with NaN turned into null."""
    d = c.cast("double")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        d = F.nanvl(d, F.lit(None).cast("double"))
    return d


def distinct_values(df: DataFrame, col: str, order_by: str | None = None) -> DataFrame:
    """Distinct values of ``col`` (null included); with ``order_by``, in order of
    first appearance, with ``first_seen`` kept so callers can sort by it."""
    if order_by is None:
        return df.select(col).distinct()
    return df.groupBy(col).agg(F.min(order_by).alias("first_seen"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of records."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def value_counts(df: DataFrame, col: str, out: str = "n_rows") -> DataFrame:
    """Rows per non-null value of ``col``, ordered by the value (not the count)."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(out)).orderBy(col))


def null_counts(df: DataFrame, only_missing: bool = True, nan_is_missing: bool = False) -> DataFrame:
    """Missing values per column: ``position``, ``column_name``, ``null_count``.

    One aggregate computes every column's count; ``only_missing`` keeps the
    columns that have at least one. With ``nan_is_missing``, NaN counts too.
    """
    fields = df.schema.fields
    aggs = [F.count_if(missing(_q(f.name), f.dataType) if nan_is_missing else _q(f.name).isNull())
            .alias(f"c{i}") for i, f in enumerate(fields)]
    row = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).cast("int").alias("position"),
                                 F.lit(f.name).alias("column_name"),
                                 F.col(f"c{i}").cast("bigint").alias("null_count"))
                        for i, f in enumerate(fields)])
    out = row.select(F.inline(entries))
    return out.filter(F.col("null_count") > 0) if only_missing else out


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: ``position``, ``column_name``, ``data_type`` (Spark SQL name),
    ``non_null`` and the table's ``total_rows``; one aggregate over the data."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("total"),
                 *[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(i).cast("int").alias("position"),
                                 F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"c{i}").cast("bigint").alias("non_null"),
                                 F.col("total").cast("bigint").alias("total_rows"))
                        for i, f in enumerate(fields)])
    return row.select(F.inline(entries))


def _long_values(df: DataFrame, cols: Sequence[str], value: Column) -> DataFrame:
    """Unpivot ``cols`` to (column_name, v) rows with ``value`` applied per column."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(c).alias("v")) for c in cols])).alias("_e")
    ).select("_e.column_name", "_e.v")


def exact_percentiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (),
                      names: Sequence[str] | None = None, count_name: str = "n",
                      extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact percentiles of ``value`` per ``by`` group, by linear interpolation at
    position ``p * (n - 1)`` of the sorted non-null, non-NaN values (``p`` a fraction).

    Returns ``by``, ``count_name`` (the number of values) and one column per
    ``p``. Without ``extra_aggs`` only groups with at least one value appear;
    with them, every group of ``df`` appears with those aggregates too (and
    null percentiles where it has no values). No values are sorted or
    shuffled but the few near each requested position, so no task ever holds a
    whole group.
    """
    by = list(by)
    if not ps or any(not 0.0 <= float(p) <= 1.0 for p in ps):
        raise ValueError("percentiles are fractions between 0 and 1")
    names = list(names or [f"p{int(round(p * 100))}" for p in ps])
    clean = F.col(value).cast("double")
    base = df.withColumn("_pv", F.when(~F.isnan(clean), clean))
    vals = base.select(*by, "_pv").filter(F.col("_pv").isNotNull())
    result = _bracketed_percentiles(vals, ps, by, names, count_name)
    if not extra_aggs:
        return result
    extra = base.groupBy(*by).agg(*extra_aggs)
    res = result.select(*[F.col(b).alias(f"_e_{b}") for b in by], count_name, *names)
    cond = F.lit(True)
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_e_{b}"))
    joined = extra.join(res, cond, "left")
    return joined.select(*by, F.coalesce(F.col(count_name), F.lit(0)).alias(count_name), *names,
                         *[c for c in extra.columns if c not in by])


# Steps of the quantile grid that brackets each wanted rank, and the sketch's
# accuracy, whose rank error is far below a step.
_GRID = 200
_ACCURACY = 10_000


def _bracketed_percentiles(vals: DataFrame, ps: Sequence[float], by: list[str], names: list[str],
                           count_name: str) -> DataFrame:
    """Percentiles of non-null ``_pv`` per group in two passes.

    The first sketches every group's quantiles, which gives each wanted rank two
    values that must enclose it. The second counts the values below and sends
    on, counted too, only the few in between; the exact value is among them.
    """
    grid = F.percentile_approx("_pv", [i / _GRID for i in range(_GRID + 1)], _ACCURACY)
    sketched = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_pn"), grid.alias("_grid"))
    ranks = F.array(*[F.struct(F.lit(k).alias("k"), (F.lit(float(p)) * (F.col("_pn") - 1)).alias("h")) for k, p in enumerate(ps)])
    step = lambda rank: (rank + 1) * _GRID / F.col("_pn")
    brackets = F.transform(ranks, lambda r: F.struct(
        r["k"].alias("k"), r["h"].alias("h"),
        F.get("_grid", F.greatest(F.floor(step(F.floor(r["h"]))) - 1, F.lit(0)).cast("int")).alias("low"),
        F.get("_grid", F.least(F.ceil(step(F.ceil(r["h"]))) + 1, F.lit(_GRID)).cast("int")).alias("high")))
    wanted = sketched.select(*[F.col(b).alias(f"_w_{b}") for b in by], "_pn", brackets.alias("_brackets"))
    # One row per group, stored: the join knows its size and broadcasts it if small.
    path = work_dir(vals.sparkSession, "quantile-brackets")
    wanted.write.parquet(path)
    wanted = vals.sparkSession.read.schema(wanted.schema).parquet(path)
    same_group = F.lit(True)
    for b in by:
        same_group = same_group & F.col(b).eqNullSafe(F.col(f"_w_{b}"))
    near = vals.join(wanted, same_group).select(
        *by, "_pn", "_pv", F.explode("_brackets").alias("_b")).filter(F.col("_pv") <= F.col("_b.high"))
    group = [*by, "_pn", "_pk", "_ph"]
    # All values below a bracket count as one, null.
    counted = near.groupBy(*by, "_pn", F.col("_b.k").alias("_pk"), F.col("_b.h").alias("_ph"),
                           F.when(F.col("_pv") >= F.col("_b.low"), F.col("_pv")).alias("_pv")).count()
    upto = F.sum("count").over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("_pv")))
    reached = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_pv")))
    at = counted.withColumn("_upto", upto).groupBy(*group).agg(
        reached(F.floor("_ph")).alias("_vlo"), reached(F.ceil("_ph")).alias("_vhi"))
    # Equal neighbours need no step between them, which infinities don't have.
    value = F.when(F.col("_vlo") == F.col("_vhi"), F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_ph") - F.floor("_ph")) * (F.col("_vhi") - F.col("_vlo")))
    return at.withColumn("_pval", value).groupBy(*by).agg(
        F.first("_pn").cast("bigint").alias(count_name),
        *[F.max(F.when(F.col("_pk") == k, F.col("_pval"))).alias(nm) for k, nm in enumerate(names)])


def approx_percentiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (),
                       names: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles with rank error at most ``n / accuracy`` per group.

    Each task keeps a bounded quantile sketch, merged per group, so memory does
    not grow with the group. Groups without values are absent.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in ps])
    vals = df.select(*by, F.col(value).cast("double").alias("_av")).filter(
        F.col("_av").isNotNull() & ~F.isnan("_av"))
    agg = vals.groupBy(*by).agg(F.percentile_approx("_av", list(ps), accuracy).alias("_aq"))
    return agg.select(*by, *[F.col("_aq")[i].alias(nm) for i, nm in enumerate(names)])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75 (interpolated) and max per
    numeric column; NaN counts as missing; statistics are doubles."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(cols or [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)])
    longv = _long_values(df, cols, lambda c: as_number(_q(c), types[c]))
    stats = longv.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_percentiles(longv, "v", [0.25, 0.5, 0.75], ["column_name"],
                              ["q25", "q50", "q75"], count_name="_n")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(stats, "column_name", "left").join(quart, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, n_unique, top and freq per text column; ties for top go to the
    smallest value; a column without values gets 0, 0, null, 0.

    Values are counted per (column, value) with map-side partial aggregation,
    so a hot value never gathers its rows in one task.
    """
    cols = list(cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    longv = _long_values(df, cols, lambda c: _q(c)).filter(F.col("v").isNotNull())
    per_value = longv.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("n_unique"),
        F.min_by(F.struct("v", "cnt"), F.struct((-F.col("cnt")).alias("neg"), F.col("v"))).alias("best"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
        F.col("best.v").alias("top"), F.coalesce("best.cnt", F.lit(0)).cast("bigint").alias("freq"))
