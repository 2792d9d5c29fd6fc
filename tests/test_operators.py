"""Edge cases of the generic operators on small tables built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleaner.functions.text import collapse_whitespace, truncate_marked
from gleaner.operators import charts, columns, filters, profile
from gleaner.operators.markup import html_extract_fields
from gleaner.sources.csv import csv_scan, csv_sink
from gleaner.sources.json import json_records_scan, json_records_sink, records_to_table
from gleaner.sources.tables import union_batches


@pytest.fixture()
def fruit(spark):
    # The scatter demo's four points.
    return spark.createDataFrame([(1, 1, 1, "apple"), (2, 2, 2, "apple"), (1, 3, 3, "orange"), (2, 4, 4, "orange")],
                                 "x bigint, y bigint, customdata bigint, fruit string")


def keys(df, col="customdata"):
    return sorted(r[col] for r in df.collect())


def test_scatter_series(fruit):
    out = charts.scatter_series(fruit, "x", "y", "fruit", ["customdata"], [F.col("customdata").asc()])
    got = sorted((r.series, r.point_index, r.customdata) for r in out.collect())
    assert got == [("apple", 0, 1), ("apple", 1, 2), ("orange", 0, 3), ("orange", 1, 4)]


def test_box_lasso_hover_toggle(spark, fruit):
    assert keys(charts.select_box(fruit, "x", "y", (1.5, 2.5), None)) == [2, 4]
    assert keys(charts.select_lasso(fruit, "x", "y", [(0, 0), (4, 0), (0, 4.5)])) == [1, 2, 3]
    probes = spark.createDataFrame([(1, 1.9, 3.8), (2, 100.0, 100.0)], "probe_id bigint, px double, py double")
    hits = {r.probe_id: r.customdata for r in charts.nearest_points(fruit, probes, "x", "y", ["customdata"], 1.0).collect()}
    assert hits == {1: 4, 2: None}
    cur = fruit.filter(F.col("customdata") <= 3)
    clicked = fruit.filter(F.col("customdata") >= 3)
    assert keys(charts.toggle_selection(cur, clicked, ["customdata"])) == [1, 2, 4]


def test_group_avg_is_unweighted(spark):
    df = spark.createDataFrame([("North", 100, 70.0), ("North", 300, 80.0), ("South", 50, None),
                                ("South", 150, 60.0), ("South", 1, float("nan"))], "c string, pop bigint, v double")
    got = {r.c: (r.mean_value, r.n_values) for r in charts.group_avg(df, "c", "v").collect()}
    assert got == {"North": (75.0, 2), "South": (60.0, 1)}


def test_describe_numeric_quartiles(fruit):
    row = [r for r in profile.describe_numeric(fruit, ["y"]).collect()][0]
    assert (row["count"], row["mean"], row["min"], row["q25"], row["q50"], row["q75"], row["max"]) == \
        (4, 2.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert abs(row["std"] - 1.290994) < 1e-6


def test_describe_categorical_and_nulls(spark):
    df = spark.createDataFrame([("5100", None), ("511", "x"), ("51", None), ("5112", None), ("5415", None), (None, None)],
                               "naic_code string, location_end_date string")
    d = {r.column_name: tuple(r)[1:] for r in profile.describe_categorical(df).collect()}
    assert d["naic_code"] == (5, 5, "51", 1)
    assert d["location_end_date"] == (1, 1, "x", 1)
    n = {r.column_name: r.null_count for r in profile.null_counts(df).collect()}
    assert n == {"naic_code": 1, "location_end_date": 5}


def test_value_counts_sorted_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "v string")
    assert [tuple(r) for r in profile.value_counts(df, "v").collect()] == [("a", 1), ("b", 2)]


def test_filter_equals_null_matches_nothing(fruit):
    assert filters.filter_equals(fruit, "fruit", None).count() == 0
    assert filters.filter_equals(fruit, "fruit", "apple").count() == 2


def test_label_map_update(spark):
    df = spark.createDataFrame([({"a": "2", "b": "1", "c": "3"},), (None,)], "labels map<string,string>")
    out = columns.update_label_map(df, "labels", {"a": "9", "d": "4"}, ["c", "d"]).collect()
    assert [[(e.key, e.value) for e in r.labels] for r in out] == [[("a", "9"), ("b", "1")], [("a", "9")]]


def test_parse_timestamps_and_year(spark):
    df = spark.createDataFrame([("2019-03-01T00:00:00.000", " "), ("2021-07-04", None)], "s string, e string")
    out = columns.derive_year(columns.parse_timestamps(df, ["s", "e", "absent"]), "s", "y").collect()
    assert [(r.s, r.e, r.y) for r in out] == [(dt.datetime(2019, 3, 1), None, 2019), (dt.datetime(2021, 7, 4), None, 2021)]
    bad = spark.createDataFrame([("03/01/2019",)], "s string")
    assert columns.parse_timestamps(bad, ["s"], errors="null").first().s is None
    with pytest.raises(Exception):
        columns.parse_timestamps(bad, ["s"]).collect()


def test_rfc3339_and_elapsed(spark):
    df = spark.createDataFrame([("2026-01-01T00:00:00+05:30", "2026-01-01T02:00:00+05:30", 60),
                                ("2026-01-01T00:00:00", None, 10), ("", None, None)], "a string, b string, ttl bigint")
    out = columns.normalize_rfc3339(df, "a", "2026-12-08T00:00:00Z", "ttl").collect()
    assert [r.valid for r in out] == [True, False, False]
    assert out[0].minute == "2025-12-31T18:30Z" and out[0].expired is True
    assert out[1].expired is None and out[2].expired is False
    el = columns.elapsed_time(df, "a", "b").collect()
    assert [(r.elapsed_seconds, r.label) for r in el] == [(7200, "2 hours"), (None, None), (None, None)]


def test_rewrite_classify_scale(spark):
    df = spark.createDataFrame([("  many\t words\n here " * 5, 3072, None), ("", 512, 4)], "d string, mb bigint, code int")
    out = columns.rewrite_strings(df, {"short": ("d", [collapse_whitespace, truncate_marked])})
    out = columns.classify_rows(out, "status", [(F.col("code").isNull(), "SUCCESS"), (F.col("code") == 4, "TIMEOUT")], "FAILURE")
    out = columns.scale_units(out, "mb", "MiB", "GiB", 2, out="gib").collect()
    assert out[0].short.endswith("..") and len(out[0].short) == 40 and out[1].short == ""
    assert [r.status for r in out] == ["SUCCESS", "TIMEOUT"]
    assert [r.gib for r in out] == [3.0, 0.5]


def test_union_batches(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, a string")
    b = spark.createDataFrame([(1, "y"), (1, "y")], "id bigint, b string")
    rows = union_batches([a, b]).collect()
    assert len(rows) == 3 and rows[0].b is None and rows[1].a is None


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up names with quotes, commas, newlines and edge white space.
    rows = [("Bora, \"Rep.\"", " lead", 1, 2.5), ("Line\nbreak", "", None, None), ("Åland", None, 3, 1e20)]
    df = spark.createDataFrame(rows, "name string, note string, n bigint, v double")
    csv_sink(df, f"{scratch_dir}/t")
    back = csv_scan(spark, f"{scratch_dir}/t", "name string, note string, n bigint, v double", (), multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = csv_scan(spark, f"{scratch_dir}/t", None, ("",), multiline=True)
    assert dict(inferred.dtypes) == {"name": "string", "note": "string", "n": "bigint", "v": "double"}


def test_json_records(spark, scratch_dir):
    path = f"{scratch_dir}/r.json"
    # Made-up records with ragged keys.
    with open(path, "w") as f:
        f.write('[{"a": "1", "b": {"c": 2}}, {}, {"a": null, "d": "x"}]')
    df = json_records_scan(spark, path)
    assert df.count() == 3
    text = json_records_sink(df, f"{scratch_dir}/out").collect()
    assert len(text) == 3 and '"d":null' in text[0].json
    raw = spark.createDataFrame([('{"a": "1", "b": {"c": 2}}',), ("{}",)], "j string")
    tab = records_to_table(raw, "j")
    assert tab.columns == ["a", "b"] and [tuple(r) for r in tab.collect()] == [("1", '{"c":2}'), (None, None)]


def test_custom_selectors(spark):
    pages = spark.createDataFrame([(7, '<article><h1> T1 </h1><li><a>x</a></li></article><article><p>none</p></article>')],
                                  "page_id bigint, html string")
    out = html_extract_fields(pages, "html", "article", {"title": "h1", "link": "li a"}, ["page_id"]).collect()
    assert [(r.page_id, r.card_index, r.title, r.link) for r in out] == [(7, 0, "T1", "x"), (7, 1, None, None)]


def test_exact_percentiles_of_ties_and_infinities(spark):
    import random
    from math import inf
    rnd = random.Random(7)
    # Made-up values: one hot group and a few small ones, with ties and nulls.
    groups = {"hot": [float(rnd.randint(0, 50)) for _ in range(3000)], "small": [1.0, 2.0, 3.0, 4.0], "one": [9.0], "": [5.0, 7.0],
              "infinite": [1.0, inf, inf]}
    rows = [(g or None, v) for g, vs in groups.items() for v in vs] + [("none", None), ("one", float("nan"))]
    ps = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]

    def percentile(values, p):
        place = p * (len(values) - 1)
        low, high = sorted(values)[int(place)], sorted(values)[-int(-place // 1)]
        return low if low == high else low + place % 1 * (high - low)

    got = profile.exact_percentiles(spark.createDataFrame(rows, "g string, v double"), "v", ps, ["g"]).collect()
    assert {r.g or "": r.n for r in got} == {g: len(vs) for g, vs in groups.items()}
    for r in got:
        assert list(tuple(r)[2:]) == pytest.approx([percentile(groups[r.g or ""], p) for p in ps])


def test_bodies_must_be_one_json_value(spark):
    from gleaner.sources.responses import flatten_json_records
    # Made-up bodies: the first two are valid.
    bodies = ['[{"a":"1"},{}]', ' {"a":2}', '[{"a":1}] junk', '[{"a":1}]{"x":1}', "{'a':'2'}", '{"a":1}{"a":2}', "[{", "", None]
    records, invalid = flatten_json_records(spark.createDataFrame(list(enumerate(bodies)), "k int, body string"), "body", ["a"], ["k"])
    assert sorted((r.k, r.record_index, r.a) for r in records.collect()) == [(0, 0, "1"), (0, 1, None), (1, 0, "2")]
    assert sorted(r.k for r in invalid.collect()) == list(range(2, len(bodies)))


def test_bodies_keep_what_they_say(spark):
    from gleaner.sources.responses import flatten_json_records
    # Made-up bodies; the long one has 300,000 characters.
    long = r'x-1 \" 2' * 33_000
    bodies = ['\r\n\t {"a":1.50,"b":{"k 7":[1e3,-0.10,"2","a\\"3"],"n":null}}', '[{"a":NaN}]', '[{"a":007}]', '[{"a":-12E+2,"b":"5"},{"b":"-5 6"}]', f'[{{"a":"{long}","b":2.0}}]']
    records, invalid = flatten_json_records(spark.createDataFrame(list(enumerate(bodies)), "k int, body string"), "body", ["a", "b"], ["k"])
    assert sorted(map(tuple, records.collect())) == [
        (0, 0, "1.50", '{"k 7":[1e3,-0.10,"2","a\\"3"],"n":null}'), (3, 0, "-12E+2", "5"), (3, 1, None, "-5 6"), (4, 0, long.replace("\\", ""), "2.0")]
    assert sorted(r.k for r in invalid.collect()) == [1, 2]


def test_times_end_with_the_text(spark):
    from gleaner.functions.times import is_blank, parse_local_datetime, parse_rfc3339
    df = spark.createDataFrame([("2018-01-01\n", "2018-01-01T00:00:00Z\n", "\u00a0")], "a string, b string, c string")
    assert tuple(df.select(parse_local_datetime(df.a), parse_rfc3339(df.b), is_blank(df.c)).first()) == (None, None, True)


def test_double_text_matches_python_repr(spark):
    from gleaner.functions.text import double_text
    values = [8.0, -1.0, 0.5, 0.1, 173.8, 1e7, 12345678.9, 1e15 + 0.5, 1e16, 1.5e20, 0.001, 0.0005, 1e-4,
              1.5e-5, -2.5e-7, 0.0, -0.0, 123456.789, 2.0 ** 60, 1 / 3, 9007199254740993.0, 5e-324, 1.7976931348623157e308,
              0.30000000000000004, 99.99999999999999, 1e22, 1e23]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(double_text(F.col("d"))).collect()]
    assert got == [repr(v) for v in values]


def test_row_count_and_patterns(spark):
    # Made-up request paths.
    df = spark.createDataFrame([("/api/v1/orders/7",), ("/x/api/v2/a",), (None,), ("/api/v3",)], "u string")
    assert profile.row_count(df).first().n_rows == 4
    assert keys(filters.match_any_pattern(df, "u", ["/api/v1/orders", "/api/v2/"]), "u") == ["/api/v1/orders/7"]
    assert keys(filters.match_any_pattern(df, "u", ["/api/v2/"], skip=2), "u") == ["/x/api/v2/a"]
    assert filters.match_any_pattern(df, "u", []).count() == 0
    assert filters.match_any_pattern(df, "u", ["/api/v1"], exclude=True).count() == 3


def test_box_ignores_nan_and_null(spark):
    df = spark.createDataFrame([(1, float("nan"), 5.0), (2, None, 5.0), (3, 2.0, 5.0), (4, 2.0, float("nan"))],
                               "k bigint, x double, y double")
    assert keys(charts.select_box(df, "x", "y", (0, 10), (0, 10)), "k") == [3]
    assert keys(charts.select_box(df, "x", "y", None, (0, 10)), "k") == [1, 2, 3]


def test_ingest_responses_with_errors(spark):
    from gleaner.sources.responses import ingest_responses
    df = spark.createDataFrame([(1, 200, None), (2, 503, None), (3, None, "timeout"), (4, 200, "reset")],
                               "id bigint, status int, err string")
    ok, bad = ingest_responses(df, error="err")
    assert [r.id for r in ok.collect()] == [1]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(2, "status 503"), (3, "timeout"), (4, "reset")]


def test_file_manifest_digests(spark, scratch_dir):
    import hashlib
    import os
    from gleaner.sources.tables import file_manifest
    os.makedirs(f"{scratch_dir}/files/sub")
    blobs = {"a.txt": b"alpha", "sub/b.bin": bytes(range(256)), "empty": b""}
    for name, data in blobs.items():
        with open(f"{scratch_dir}/files/{name}", "wb") as f:
            f.write(data)
    got = {r.path.split("/files/")[1]: (r.size, r.md5, r.sha256)
           for r in file_manifest(spark, f"{scratch_dir}/files", ("md5", "sha256")).collect()}
    assert got == {k: (len(v), hashlib.md5(v).hexdigest(), hashlib.sha256(v).hexdigest()) for k, v in blobs.items()}


def test_csv_tokens_do_not_poison_numbers(spark, scratch_dir):
    path = f"{scratch_dir}/tokens.csv"
    with open(path, "w") as f:
        f.write('id,val,when,flag,name\n1,2.5,2020-01-01T00:00:00,true,"a, b"\n2,NA,,NULL,\n3,NaN,N/A,false,"x ""y"""\n')
    df = csv_scan(spark, path)
    assert dict(df.dtypes) == {"id": "bigint", "val": "double", "when": "timestamp", "flag": "boolean", "name": "string"}
    rows = df.orderBy("id").collect()
    assert [r.val for r in rows] == [2.5, None, None]
    assert [r.flag for r in rows] == [True, None, False]
    assert [r.name for r in rows] == ["a, b", None, 'x "y"']
    typed = csv_scan(spark, path, "id bigint, val double, when string, flag boolean, name string", ("", "NA"))
    assert [r.when for r in typed.orderBy("id").collect()] == ["2020-01-01T00:00:00", None, "N/A"]


def test_percentile_extra_aggregates(spark):
    rows = [("a", 1.0, 500), ("a", None, 200), ("a", 3.0, 503), ("b", None, 200), ("c", float("nan"), 500)]
    df = spark.createDataFrame(rows, "g string, v double, s int")
    extra = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("s") >= 500).alias("errors")]
    got = sorted(tuple(r) for r in profile.exact_percentiles(df, "v", [0.5], ["g"], ["p50"], "n", extra).collect())
    assert got == [("a", 2, 2.0, 3, 2), ("b", 0, None, 1, 0), ("c", 0, None, 1, 1)]


def test_parameter_validation(spark, fruit):
    probes = spark.createDataFrame([(1, 1.0, 1.0)], "probe_id bigint, px double, py double")
    with pytest.raises(ValueError):
        charts.nearest_points(fruit, probes, "x", "y", ["customdata"], 0)
    with pytest.raises(ValueError):
        profile.exact_percentiles(fruit, "y", [95], ["fruit"])


def test_percentiles_of_groups_of_all_sizes(spark):
    rng = np.random.default_rng(8)
    sizes = [1, 2, 3, 4, 5, 7, 10, 99, 200, 201, 1000, 30_000]
    values = {n: np.where(rng.random(n) < 0.3, 5.0, rng.lognormal(size=n) * (-1) ** (n % 2)) for n in sizes}
    df = spark.createDataFrame([(n, float(v)) for n, own in values.items() for v in own], "n long, v double").repartition(6)
    ps = [0.0, 0.001, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = profile.exact_percentiles(df, "v", ps, ["n"], count_name="size").collect()
    assert len(got) == len(sizes)
    for row in got:
        assert row.n == row["size"] and list(row)[2:] == pytest.approx(np.percentile(values[row.n], [100 * p for p in ps]), rel=1e-12)
