import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gleaner.llm.components import connected_components
from gleaner.llm.simhash import near_duplicate_groups, text_fingerprint, tree_links


def components(n, links):
    label = list(range(n))
    while True:
        old = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == old:
            return label


def close(prints, radius):
    return [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= radius]


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lower) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_tree_links_join_what_brute_force_joins(radius):
    rng = random.Random(radius)
    prints, shards = [], []
    for shard in range(12):
        members = set()
        for _ in range(rng.choice([1, 2, 5])):
            centre = rng.getrandbits(64)
            for _ in range(rng.choice([1, 3, 60])):
                members.add(centre)
                # Some steps drift away, so that chains exceed the radius.
                centre ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 4))) & (2**64 - 1)
        prints += members
        shards += [shard] * len(members)
    links = [(i, j) for i, j in close(prints, radius) if shards[i] == shards[j]]
    a, b = tree_links(np.array(prints, dtype=np.uint64), np.array(shards), radius)
    got = list(zip(a.tolist(), b.tolist()))
    assert len(got) <= 4 * len(prints)
    assert components(len(prints), got) == components(len(prints), links)


def test_fingerprint_matches_definition():
    rng = random.Random(5)
    words = ["Ab", "ÄB", "c,", "d e", "F", "g"]
    for n in (0, 1, 3, 4, 5, 40, 700):
        text = "".join(rng.choice(words) + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(n))
        assert text_fingerprint(text, 4) == plain_fingerprint(text)
    assert text_fingerprint(None, 4) == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(70, 70), (140, 100), (5, 60)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 5 for i in range(10, 61)} | {i: 100 for i in range(101, 141)}
    assert got == want


def test_documents_match_brute_force(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([3, 150, 400]))
        for _ in range(rng.choice([1, 2, 8])):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [None, "", " \n", "one", "ONE", "long " * 40_000]
    rows = [(3 * i + 1, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits long")
    prints = [plain_fingerprint(t) for t in texts]
    want = [3 * c + 1 for c in components(len(texts), close(prints, 4))]
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert [got[r[0]].component_id for r in rows] == want
    assert [got[r[0]].fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert len(set(want)) < len(texts)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (None, "x y z w v")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 2), (2, 2), (2, 2)]
    assert spark.range(1).select(F.xxhash64(F.lit("abc")).alias("h")).first().h % 2**64 == xxhash.xxh64_intdigest(b"abc", 42)
