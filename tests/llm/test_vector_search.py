import math

import numpy as np
import pytest

from gleaner.llm import vector_search
from gleaner.llm.vector_search import nearest_embeddings, top_vectors

SCHEMA = "vec_id long, embedding array<float>, score long"


def whole(v):
    if not v or any(x is None or not math.isfinite(x) for x in v):
        return None
    return [math.floor(64 * float(x)) for x in v]


def brute_force(rows, asked, k=20):
    vectors = [(i, whole(v)) for i, v, *_ in rows if i is not None and whole(v)]
    out = set()
    for q, v in vectors:
        if asked(q):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q and len(w) == len(v))
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


def clustered(n, dims, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    return (centres[rng.integers(12, size=n)] + 0.1 * rng.normal(size=(n, dims))).astype(np.float32)


@pytest.mark.parametrize("dims", [2, 16])
def test_search_matches_brute_force(spark, monkeypatch, dims):
    monkeypatch.setattr(vector_search, "PAGE_ROWS", 16)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(clustered(700, dims, dims))]
    # Odd rows: many ties, bad components, another length, nulls.
    rows += [(1000 + i, rows[0][1], 0) for i in range(60)]
    rows += [(2000, None, 0), (2005, [], 0), (2010, [float("nan")] * dims, 0), (2015, [None] * dims, 0), (2020, [float("inf")] * dims, 0),
             (2025, [1.0] * 5, 0), (2026, [0.5] * 5, 0), (None, rows[1][1], 0), (2030, [0.0] * dims, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = top_vectors(df, df.filter("vec_id % 5 = 0")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(rows, lambda i: i % 5 == 0)


def test_pages_are_ruled_out():
    rows = np.floor(64 * clustered(20_000, 8, 3).astype(float))
    tree = vector_search.MTree(np.arange(len(rows)), rows)
    scored = []
    plain = tree._page_scores
    tree._page_scores = lambda page, query, *rest: scored.append(len(query)) or plain(page, query, *rest)
    tree.search(np.arange(200), rows[:200], 5)
    assert sum(scored) < 0.5 * 200 * len(tree.routing)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(20, [1.0, 0.0], 0)] * 2 + [(1, [1.0, 1.0], 0)] * 2, SCHEMA)
    assert sorted(map(tuple, top_vectors(df, df.filter("vec_id = 20")).collect())) == [(20, 1, 1, 4096), (20, 2, 1, 4096)]
    assert top_vectors(df.limit(0), df.limit(0)).count() == 0


def test_given_embeddings(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert set(map(tuple, nearest_embeddings(spark, sf001).collect())) == brute_force(rows, lambda i: i % 20 == 0)
