"""Differential tests: the profiling and CSV operators agree with pandas' own
calls on the same data (pandas treats NaN as missing, as these operators do)."""

import glob
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gleaner.operators import filters, profile
from gleaner.plans.indicators import INDICATORS_SCHEMA, indicators
from gleaner.sources.csv import csv_scan, csv_sink


@pytest.fixture(params=["sf0.01", "odd"])
def table(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return indicators(spark, data_dir), pd.read_parquet(f"{data_dir}/indicators.parquet")


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_describe_matches_pandas(table):
    df, pdf = table
    got = {r.column_name: r for r in profile.describe_numeric(df, ["year", "pop", "lifeExp", "gdpPercap"]).collect()}
    want = pdf[["year", "pop", "lifeExp", "gdpPercap"]].astype("float64").describe()
    for col in want.columns:
        w = want[col]
        g = got[col]
        assert g["count"] == int(w["count"])
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"),
                             ("q50", "50%"), ("q75", "75%"), ("max", "max")):
            assert close(g[ours], float(w[theirs])), (col, ours, g[ours], w[theirs])


def test_value_counts_match_pandas(table):
    df, pdf = table
    got = [(r.continent, r.n_rows) for r in profile.value_counts(df, "continent").collect()]
    want = pdf["continent"].value_counts(dropna=True).sort_index()
    assert got == [(k, int(v)) for k, v in want.items()]


def test_null_counts_match_pandas(table):
    df, pdf = table
    got = {r.column_name: r.null_count for r in profile.null_counts(df, nan_is_missing=True).collect()}
    want = {c: int(n) for c, n in pdf.isnull().sum().items() if n > 0}
    assert got == want


def test_distinct_and_equality_filter_match_pandas(table):
    df, pdf = table
    got = sorted(r.country for r in profile.distinct_values(df, "country").collect())
    assert got == sorted(pdf["country"].unique())
    first = got[0]
    assert filters.filter_equals(df, "country", first).count() == int((pdf["country"] == first).sum())


def test_csv_scan_matches_read_csv(spark, table, scratch_dir):
    df, _ = table
    folder = f"{scratch_dir}/csv"
    clean = df.select("country", "continent", "year", "pop",
                      *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("lifeExp", "gdpPercap")])
    csv_sink(clean.coalesce(1), folder)
    ours = csv_scan(spark, folder, INDICATORS_SCHEMA).toPandas()
    theirs = pd.read_csv(glob.glob(f"{folder}/part-*.csv")[0], dtype={"country": str, "continent": str},
                         keep_default_na=True)
    assert len(ours) == len(theirs)
    key = ["country", "year"]
    a = ours.sort_values(key + ["pop", "lifeExp", "gdpPercap"]).reset_index(drop=True)
    b = theirs.sort_values(key + ["pop", "lifeExp", "gdpPercap"]).reset_index(drop=True)
    assert list(a["country"]) == list(b["country"])
    for col in ("year", "pop", "lifeExp", "gdpPercap"):
        for x, y in zip(a[col], b[col]):
            assert (pd.isna(x) and pd.isna(y)) or float(x) == float(y), (col, x, y)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_categorical_describe_matches_pandas(spark, data_root, folder):
    from gleaner.plans.registrations import registrations
    data_dir = f"{data_root}/{folder}"
    got = {r.column_name: r for r in profile.describe_categorical(registrations(spark, data_dir)).collect()}
    pdf = pd.read_parquet(f"{data_dir}/registrations.parquet")
    text = [c for c in pdf.columns if c not in ("record_id", "loaded_at")]
    want = pdf[text].describe()
    for col in text:
        g, w = got[col], want[col]
        assert (g["count"], g["n_unique"], g["freq"]) == (int(w["count"]), int(w["unique"]), int(w["freq"])), col
        # pandas breaks ties by first appearance; both tops must be most frequent.
        assert int((pdf[col] == g["top"]).sum()) == int(w["freq"])
