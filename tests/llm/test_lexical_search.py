import math
import random
import re

import numpy as np
import pytest

from gleaner.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS, ITEMS = "doc_id long, text string, score long", "item_id long, text string, rank long"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    docs = [(doc_id, terms(text)) for doc_id, text, *_ in docs if terms(text)]
    length = sum(len(words) for _, words in docs)
    asked, out = {}, []
    for item_id, text, *_ in items:
        asked.setdefault(item_id, set()).update(terms(text))
    weights = {}
    for word in set().union(*asked.values()):
        weights[word] = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * sum(word in words for _, words in docs) + 1)))
    for item_id, words in asked.items():
        scored = []
        for doc_id, own in docs:
            m = 50 + 50 * len(own) * len(docs) // length
            score = sum(weights[w] * (1_000_000_000 * own.count(w) // (1000 * own.count(w) + 20 * m)) for w in words if w in own)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, n + 1, d, -s) for n, (s, _, d) in enumerate(sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0))[:k])]
    return sorted(out, key=str)


def test_terms():
    text = "The CAT's 3rd_try: ÄÖ\x80x ß東京 a\x1cb\x7fc Ab" + " x" * 9
    assert lexical_search.count_terms(text) == {w.encode(): terms(text).count(w) for w in terms(text)}


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(lexical_search, "TEXT_PART", 3)
    assert lexical_search.count_terms("ab abcdefgh ab  c,") == {b"ab": 2, b"abcdefgh": 1, b"c": 1}


@pytest.mark.parametrize("seed", range(6))
def test_best_intervals_first_equals_scoring_all(seed):
    rng = np.random.default_rng(seed)
    n_docs, n_terms = int(rng.integers(1, 900)), 30
    held = [np.flatnonzero(rng.random(n_terms) < rng.random()) for _ in range(n_docs)]
    sizes = np.array([len(h) for h in held])
    counts = rng.integers(1, 1 + 3 * (seed % 3 + 1), sizes.sum())
    lengths = rng.integers(1, 3 if seed == 5 else 400, n_docs) + 1
    items = lexical_search.Items([], [], rng.integers(0, 3000, n_terms), n_docs, int(lengths.sum()))
    shard = lexical_search.Shard(np.arange(n_docs), lengths, sizes, np.concatenate(held), counts, items)
    for asked in ([3], [0, 7, 8, 29], list(range(n_terms))):
        want, flat = [], 0
        for doc, own in enumerate(held):
            m = 50 + 50 * int(lengths[doc]) * n_docs // items.length
            score = sum(int(items.weights[t]) * (10**9 * int(c) // (1000 * int(c) + 20 * m)) for t, c in zip(own, counts[flat:flat + len(own)]) if t in asked)
            flat += len(own)
            want += [(-score, doc)] if score else []
        place, score = shard.search(np.array(asked), 10)
        assert [(-s, d) for d, s in zip(place.tolist(), score.tolist())] == sorted(want)[:10]


def test_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "of", "cat", "Dog", "ñu", "straße", "42", "x", "rare", "zebra"]
    text = lambda n: " ".join(rng.choices(words, range(10, 0, -1), k=n))
    docs = [(i, text(rng.randrange(1, 40)), 0) for i in range(300)]
    docs += [(i, "zebra rare copy", 0) for i in range(400, 480)]
    docs += [(900, None, 0), (901, "", 0), (902, " ,.", 0), (None, "zebra rare", 0), (None, "cat", 0), (5, "zebra twice", 0), (5, "zebra twice", 0),
             (903, "cat " * 5000, 0)]
    items = [(1, "The zebra, of!", 0), (2, "cat cat ñu", 0), (3, None, 0), (4, "?", 0), (5, "unknown", 0), (6, "rare", 0), (6, "zebra copy", 0),
             (None, "dog 42", 0), (7, "rare", 0), (7, "rare", 0)]
    for k, item_terms in ((20, 1 << 20), (7, 3)):
        monkeypatch.setattr(lexical_search, "ITEM_TERMS", item_terms)
        got = lexical_search.search_documents(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS), k)
        assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0


def test_given_benchmark(spark, sf0001):
    rows = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, sf0001).collect()), key=str) == brute_force(rows("documents"), rows("benchmark"), 50)
