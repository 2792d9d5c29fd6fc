"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

Texts become 64-bit fingerprints of their word shingles; equal ones collapse to
one row. Fingerprints that differ in few bits agree on some blocks of bits, so
each is filed under every choice of blocks that must agree. The members of such
a shard form a BK-tree: children hang under their parent by their distance to
it, and a search follows only the edges that the triangle inequality leaves
open. Links then join into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.components import connected_components
from gleaner.llm.tables import corpus_table, map_rows, written

SEED = 42
# Rows of a search step held at once.
FRONTIER = 1 << 20
# Shard rows gathered before their trees are built together.
GATHERED = 1 << 17


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is set when it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = ([b" ".join(words[i:i + shingle_words]) for i in range(len(words) - shingle_words + 1)]
                if len(words) > shingle_words else [b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    # 255 rows of bits add up within a byte, which is much faster than wider sums.
    hashes = np.concatenate([hashes, np.zeros(-len(hashes) % 255, dtype="<u8")])
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    counts = np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view("<u8")[0])


def tree_links(prints: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each shard, enough to join all that
    are connected by steps of at most ``radius`` bits; as two arrays of rows.

    Builds the BK-trees of all shards level by level and searches them for all
    members at once. Whatever hangs below an edge no longer than ``radius`` is
    linked with the parent, so it belongs to the parent's cluster and a member
    of that cluster needn't search it: dense groups cost little more than their
    size.
    """
    n = len(prints)
    cluster = np.arange(n)
    root = np.empty(n, dtype=np.int64)
    edges: list[np.ndarray] = []
    children: list[np.ndarray] = []
    waiting, slot, first_level = np.arange(n), shards, True
    while len(waiting):
        slots, first, place = np.unique(slot, return_index=True, return_inverse=True)
        node = waiting[first]
        if first_level:
            root[waiting] = node[place]
            first_level = False
        else:
            parent, edge = slots // 65, slots % 65
            cluster[node] = np.where(edge <= radius, cluster[parent], node)
            edges.append(slots)
            children.append(node)
        above = node[place]
        lower = above != waiting
        waiting, above = waiting[lower], above[lower]
        slot = above * 65 + np.bitwise_count(prints[above] ^ prints[waiting])
    joined = np.flatnonzero(cluster != np.arange(n))
    found = [joined * n + cluster[joined]]
    if edges:
        edge_keys, child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edge_keys)
        edge_keys, child = edge_keys[order], child[order]
        frontier = [(np.arange(n), root)]
        while frontier:
            query, node = frontier.pop()
            if len(query) > FRONTIER:
                frontier.append((query[FRONTIER:], node[FRONTIER:]))
                query, node = query[:FRONTIER], node[:FRONTIER]
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = distance <= radius
            a, b = cluster[query[near]], cluster[node[near]]
            found.append(np.unique((a * n + b)[a > b]))
            shortest = np.where(near, radius + 1, np.maximum(distance - radius, 0))
            start = np.searchsorted(edge_keys, node * 65 + shortest)
            width = np.maximum(np.searchsorted(edge_keys, node * 65 + np.minimum(distance + radius, 64), "right") - start, 0)
            if width.any():
                ends = np.cumsum(width)
                step = np.arange(ends[-1]) - np.repeat(ends - width, width)
                frontier.append((np.repeat(query, width), child[np.repeat(start, width) + step]))
    pairs = np.unique(np.concatenate(found))
    return pairs // n, pairs % n


def _search(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GATHERED:
                table = pa.Table.from_batches(held)
                shard = table["shard"].to_numpy()
                # The last shard may go on in the next batch.
                complete = int(np.searchsorted(shard, shard[-1]))
                if complete:
                    yield links(table.slice(0, complete))
                held = table.slice(complete).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    def links(table: pa.Table) -> pa.RecordBatch:
        shard, bits, doc = (table[c].to_numpy() for c in ("shard", "bits", "first_doc"))
        # Most shards have one member and thus no links.
        same = shard[1:] == shard[:-1]
        shared = np.append(same, False) | np.append(False, same)
        doc = doc[shared]
        a, b = tree_links(bits[shared].view(np.uint64), np.unique(shard[shared], return_inverse=True)[1], radius)
        return pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b])], names=["a", "b"])

    return run


def _shards(bits: Column, radius: int, blocks: int) -> Column:
    """One number per choice of the blocks that two fingerprints within
    ``radius`` bits have in common at least: the choice and the blocks' bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(F.lit(number), bits.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """The SimHash fingerprint of every row of ``docs`` (doc_id, text) and its
    component: the smallest doc_id reachable over fingerprints that differ in at
    most ``max_bits`` bits, its own included.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    than ``shingle_words`` words is one shingle; one without words (null, empty)
    has fingerprint zero and links like any other. Rows without a doc_id link
    nothing but get the component of their fingerprint, null if no row with it
    has a doc_id. More ``blocks`` make shards smaller and file each fingerprint
    under more of them: 6 suit up to some hundred million fingerprints, 7 beyond.

    Returns doc_id, fingerprint (16 hex digits), component_id.
    """
    width = shingle_words
    prints = map_rows(docs, ["doc_id", "text"],
                      lambda ids, texts: ((i, _signed(text_fingerprint(t, width))) for i, t in zip(ids, texts)),
                      "doc_id long, bits long")
    prints = written(prints, "simhash-fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    filed = (distinct.filter("first_doc is not null")
             .select("bits", "first_doc", F.explode(_shards(F.col("bits"), max_bits, blocks)).alias("shard"))
             .repartition("shard").sortWithinPartitions("shard"))
    links = filed.select("shard", "bits", "first_doc").mapInArrow(_search(max_bits), "a long, b long")
    components = connected_components(links)
    known = written(distinct.join(components, distinct["first_doc"] == components["member"], "left")
                    .select("bits", F.coalesce("component", "first_doc").alias("component_id")), "simhash-components")
    return (prints.join(known, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
