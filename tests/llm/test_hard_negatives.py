import math

import numpy as np
import pytest

from gleaner.llm import hard_negatives
from gleaner.llm.hard_negatives import PartnerSearch, Questions, mine_hard_negatives, summary

SCHEMA = "vec_id long, embedding array<float>, label int, rank long"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    usable = [(i, tuple(math.floor(256 * float(x)) for x in v), label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in set(usable):
        if not is_anchor(i):
            continue
        others = sorted((-sum(a * b for a, b in zip(v, w)), j, l) for j, w, l in usable if j != i and len(w) == len(v))
        for p, j in sorted({(-s, j) for s, j, _ in [o for o in others if o[2] == label][:positives]}):
            hard = [(n, -s) for s, n, l in others if l != label and 50 * p <= -100 * s <= 95 * p][:negatives]
            out += [(i, j, rank + 1, n, p, s) for rank, (n, s) in enumerate(hard)]
    return sorted(out)


def labelled(n, dims, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dims)) + 0.4
    label = rng.integers(8, size=n)
    return [(i, (v / np.linalg.norm(v)).astype(np.float32).tolist(), int(l), 0)
            for i, (v, l) in enumerate(zip(centres[label] + 0.5 * rng.normal(size=(n, dims)), label % 4))]


def test_summaries_enclose_the_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 50, 13))
    for segments in (1, 4, 13, 16):
        (m, d), (n, e) = summary(a, segments), summary(b, segments)
        assert np.all(np.abs((a * b).sum(axis=1) - (m * n).sum(axis=1)) <= (d * e).sum(axis=1) + 1e-9)


def test_summaries_rule_out_most_vectors():
    rng = np.random.default_rng(2)
    levels = np.repeat(rng.normal(size=(5000, 4)), 16, axis=1) + 0.05 * rng.normal(size=(5000, 64))
    ids, anywhere = np.arange(5000), np.full((20, 1), np.inf)
    search = PartnerSearch(Questions(ids[:20], np.zeros(20), levels[:20], True, -anywhere, anywhere), 5)
    search.add(ids, np.zeros(5000), levels)
    assert search.scored < 0.1 * 20 * 5000


@pytest.mark.parametrize("dims", [3, 24])
def test_mining_matches_brute_force(spark, monkeypatch, dims):
    rows = labelled(500, dims, dims)
    # Odd rows: copies, ties, bad components, another length, nulls.
    rows += [(1000 + i, rows[0][1], i % 3, 0) for i in range(40)] + [rows[10]] * 2 + [(10, rows[11][1], 1, 0)]
    rows += [(2000, None, 1, 0), (2010, [], 1, 0), (2020, [float("nan")] * dims, 1, 0), (2030, [None] * dims, 1, 0), (2040, [float("inf")] * dims, 1, 0),
             (2050, [1.0] * 5, 1, 0), (2051, [0.9] * 5, 1, 0), (2052, [0.8] * 5, 2, 0), (2060, [0.0] * dims, 1, 0), (2070, rows[0][1], None, 0),
             (None, rows[0][1], 1, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for numbers in (hard_negatives.ANCHOR_NUMBERS, 40 * dims):
        monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", numbers)
        got = sorted(map(tuple, mine_hard_negatives(df, "vec_id % 10 = 0").collect()))
        assert got == brute_force(rows, lambda i: i % 10 == 0)


def test_refining_equals_scoring_all(monkeypatch):
    rows = labelled(800, 24, 5)
    ids, labels = np.arange(800), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows]))
    scores, least, most = vectors[:30] @ vectors.T, np.full((30, 2), 2000.0), np.tile([30_000.0, 15_000.0], (30, 1))
    for many in (-1, 2):
        monkeypatch.setattr(hard_negatives, "MANY", many)
        search = PartnerSearch(Questions(ids[:30], labels[:30], vectors[:30], False, least, most), 4)
        search.add(ids, labels, vectors)
        want = [(2 * q + c, i, s) for q in range(30) for c in (0, 1)
                for s, i in sorted(((s, i) for i, s in enumerate(scores[q]) if labels[i] != labels[q] and 2000 <= s <= most[q, c]),
                                   key=lambda found: (-found[0], found[1]))[:4]]
        assert list(zip(*search.best)) == want


def test_empty_tables(spark):
    df = spark.createDataFrame(labelled(20, 4, 1), SCHEMA)
    assert mine_hard_negatives(df.limit(0), "vec_id % 5 = 0").count() == 0
    assert mine_hard_negatives(df, "false").count() == 0
    assert mine_hard_negatives(df.filter("vec_id = 5"), "true").count() == 0


def test_given_embeddings(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, mine_hard_negatives(vectors, "vec_id % 50 = 0").collect())) == brute_force(rows, lambda i: i % 50 == 0)
