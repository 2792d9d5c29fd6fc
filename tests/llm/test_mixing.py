import random
import re

import pytest

from gleaner.llm.mixing import document_mix, mix_documents

SCHEMA = "doc_id long, text string, source string, total long"


def brute_force_targets(sizes, weights=(5, 2, 1), most=3.0):
    """Share all words by weight again and again until no source is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), float(sum(sizes.values()))
    while free:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
        free -= full
    return target


def check(rows, got):
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = brute_force_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        taken[r.source] += r.taken
    return {s: (taken[s], want[s]) for s in sizes}


def test_targets_and_copies(spark):
    rng = random.Random(3)
    rows = []
    for source, n in (("b", 400), ("a", 300), ("c", 60), (None, 90), ("é", 200), ("empty", 3), ("hot", 4000)):
        for _ in range(n):
            words = 0 if source == "empty" else int(rng.lognormvariate(3, 1))
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(["w"] * words), source, 1))
    rows += [(9000, None, "b", 1), (9001, "", "zz", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_documents(docs).collect()
    assert len(got) == len(rows)
    for taken, target in check(rows, got).values():
        assert abs(taken - target) <= 3
    again = mix_documents(docs.repartition(7)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_one_source_and_repeated_rows(spark):
    rows = [(1, "a b c", None, 0)] * 4
    got = mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.taken for r in got] == [3] * 4 and {r.target for r in got} == {12.0}


def test_long_documents_do_not_end_the_selection(spark):
    # Sources b and later get less than they have; each has documents too long for that.
    rows = [(n, "w " * 5000, "a", 0) for n in range(10)]
    for source in ("b", "c", "e", "f"):
        rows += [(len(rows) + n, "w " * 40, source, 0) for n in range(500)]
        rows += [(len(rows) + n, "w " * 30_000, source, 0) for n in range(3)]
    rows += [(None, "w w w", "i", 0)] * 4000
    got = mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes = {}
    for source, copies, size in {(r.source, r.copies, r.size) for r in got}:
        sizes.setdefault(source, {}).setdefault(copies, []).append(size)
    for source, (taken, target) in check(rows, got).items():
        assert taken <= target + 1e-6
        if len(sizes[source]) > 1:
            assert min(sizes[source][min(sizes[source])]) > target - taken, source


def test_nothing_to_take(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mix_documents(spark.createDataFrame([(1, None, "a", 0), (2, " ", None, 0)], SCHEMA)).collect()
    assert [(r.size, r.source_size, r.target, r.taken) for r in rows] == [(0, 0, 0.0, 0)] * 2


def test_given_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    for taken, target in check(rows, document_mix(spark, sf001).collect()).values():
        assert abs(taken - target) <= max(20, 0.01 * target)
