import json

import pytest

from gleaner.functions.json_text import json_leaves, json_records
from gleaner.plans.fetches import load_record_files, response_leaf_flatten

# Made-up texts; the first group is no JSON.
BROKEN = ["", " ", "[", "{}{}", "[{},]", "{'a':1}", "{\"a\":NaN}", "[007]", "[{}] x", "[{} {}]", '{"a" 1}', '{"a":1,}', "]", "{]", "[}", "1.", "-", '"a\nb"',
          '"\\x"', "[1 2]", "{1:2}", "tru", "﻿[]", '{"a":}', ",", "[:]"]
VALID = ["1.50", '"x"', "null", " [ ] ", "{}", '{"a":{"b":[1,{"c":"\\u00e9\\n"},[],{}],"":true},"a.b":-0.10e+5}', '[{"a":1,"b":2,"a":[3,4]}]', '["\\ud83d\\ude00"]']


class Number(str):
    pass


def plain_leaves(value, path=""):
    if isinstance(value, dict):
        return [leaf for k, v in value.items() for leaf in plain_leaves(v, f"{path}.{k}" if path else k)]
    if isinstance(value, list):
        return [leaf for i, v in enumerate(value) for leaf in plain_leaves(v, f"{path}[{i}]")]
    kind = "number" if isinstance(value, Number) else {str: "string", bool: "boolean", type(None): "null"}[type(value)]
    return [(path, kind, None if value is None else str(value).lower() if kind == "boolean" else str(value))]


def expected(text):
    def refuse(name):
        raise ValueError(name)
    return plain_leaves(json.loads(text, parse_float=Number, parse_int=Number, parse_constant=refuse))


def test_leaves_match_a_recursive_reader():
    for text in VALID:
        assert sorted(json_leaves(text), key=str) == sorted(expected(text), key=str)
    for text in BROKEN:
        with pytest.raises(ValueError):
            json_leaves(text)
    (path, *_), = json_leaves("[" * 50_000 + "1" + "]" * 50_000)
    assert path == "[0]" * 50_000


def test_records_are_objects():
    assert json_records(' [{"a":1,"b":{"z":[1]}},{"c":[{}]},{}]\n') == (3, ["a", "b", "c"])
    assert json_records("[]") == (0, []) and json_records("{}") == (1, [])
    for text in ["[1]", "[[]]", "3", '["a"]', "[null]", "[{},1]", *BROKEN]:
        with pytest.raises(ValueError):
            json_records(text)


def test_given_responses(spark, sf001):
    want = []
    for row in spark.read.parquet(f"{sf001}/registration_fetches.parquet").filter("body is not null").collect():
        try:
            want += [(row.fetch_id, *leaf) for leaf in expected(row.body)]
        except ValueError:
            continue
    assert sorted(map(tuple, response_leaf_flatten(spark, sf001).collect()), key=str) == sorted(want, key=str)


def test_many_small_record_files_take_few_tasks(spark, scratch_dir):
    import os
    os.makedirs(f"{scratch_dir}/in")
    for i in range(1000):
        with open(f"{scratch_dir}/in/{i}.json", "w") as file:
            file.write("[{}]" if i % 100 else "")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    files = load_record_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert (files.count(), files.filter("readable").count()) == (1000, 990)
    parts = [name for name in os.listdir(f"{scratch_dir}/out/files") if name.endswith(".parquet")]
    # The empty files come from the listing, in tasks of their own.
    assert len(parts) <= 2 * spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


def test_record_files(spark, scratch_dir):
    files = {"1.json": b'[{"a":"x","b":2.50},\n{"c":null}, {}]', "2.json": b'{"a":"y"}', "3.json": b"[]", "4.json": b"", "5.json": b'[{"a":', "6.json": b'["a"]',
             "7.json": b'[{"a":"\xff"}]', "8.json": b"[{}] []"}
    import os
    os.makedirs(f"{scratch_dir}/in")
    for name, content in files.items():
        with open(f"{scratch_dir}/in/{name}", "wb") as file:
            file.write(content)
    got = {r.file_name: (r.readable, r.n_records) for r in load_record_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()}
    assert got == {"1.json": (True, 3), "2.json": (True, 1), "3.json": (True, 0), **{f"{n}.json": (False, None) for n in range(4, 9)}}
    records = spark.read.parquet(f"{scratch_dir}/out/records")
    assert records.columns == ["file_name", "record_index", "a", "b", "c"]
    assert sorted(map(tuple, records.collect())) == [("1.json", 0, "x", "2.50", None), ("1.json", 1, None, None, None), ("1.json", 2, None, None, None),
                                                     ("2.json", 0, "y", None, None)]
