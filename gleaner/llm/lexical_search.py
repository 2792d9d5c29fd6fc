"""Ranked lexical search by range maxima over posting lists.

Documents are indexed in shards. A shard keeps, for every term that is asked
for, the impacts of its documents in order of position, and a sparse table that
names the largest impact of any range. The largest impacts of an item's terms
in an interval of documents sum up to a bound for all of them. The search takes
the intervals with the highest bounds first, scores their document of largest
impact and goes on with what lies on either side of it, until no interval left
can reach the best scores found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import corpus_table, highest_scores, map_rows, written

# Letters and digits of ASCII, A-Z in lower case, and all other characters make terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
TEXT_PART = 1 << 20
# Terms of items that are searched for in one pass over the documents.
ITEM_TERMS = 1 << 20
SHARD_POSTINGS = 1 << 20
# Shorter intervals are scored as a whole.
LEAF = 32


def count_terms(text: str | None) -> Counter[bytes]:
    """Every term of ``text`` with its number of occurrences."""
    data, counts, start = (text or "").encode().translate(_TERM_BYTES), Counter(), 0
    while start < len(data):
        stop = data.find(b" ", start + TEXT_PART)
        stop = len(data) if stop < 0 else stop
        counts.update(data[start:stop].split())
        start = stop
    return counts


class Items(NamedTuple):
    """What is searched for: items number their terms by the vocabulary."""

    ids: list[int | None]
    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    length: int


class Shard:
    """The posting lists of some documents.

    ``ranks`` orders documents of equal score. Documents that share their most
    frequent term and are about as long stand together, so that an interval's
    bound is near its scores; otherwise they are shuffled, so that cuts at the
    largest impact halve an interval more or less.
    """

    def __init__(self, ranks: np.ndarray, lengths: np.ndarray, n_terms: np.ndarray, terms: np.ndarray, counts: np.ndarray, items: Items):
        self.size = len(ranks)
        doc = np.repeat(np.arange(self.size), n_terms)
        main = np.zeros(self.size, dtype=np.int64)
        by_count = np.lexsort([counts, doc])
        main[doc[by_count]] = terms[by_count]  # the last of a document stays
        shuffled = np.random.default_rng(self.size).permutation(self.size)
        self.order = np.lexsort([shuffled, np.log2(lengths).astype(int), main])
        self.ranks = ranks[self.order]
        position = np.empty(self.size, dtype=np.int64)
        position[self.order] = np.arange(self.size)
        size_factor = 100 - 50 + 50 * lengths * items.documents // items.length
        impact = items.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * size_factor[doc]))
        self.keys = terms * self.size + position[doc]
        by_term = np.argsort(self.keys)
        self.keys, self.impact = self.keys[by_term], impact[by_term]
        self.position = self.keys % self.size
        self.starts = np.searchsorted(self.keys, np.arange(len(items.weights) + 1) * self.size)
        # table[j][i]: where the largest impact of the 2^j postings from i on stands.
        longest = int(np.diff(self.starts).max(initial=1))
        table = [np.arange(len(self.keys), dtype=np.int32)]
        for j in range(longest.bit_length() - 1):
            left = table[-1]
            right = np.append(left[1 << j:], left[len(left) - (1 << j):])
            table.append(np.where(self.impact[left] >= self.impact[right], left, right))
        self.table = np.stack(table)

    def largest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(impact, posting) of the largest impact in every range; 0 for an empty one."""
        filled = high > low
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        left = self.table[level, np.where(filled, low, 0)]
        right = self.table[level, np.where(filled, high - (1 << level), 0)]
        posting = np.where(self.impact[left] >= self.impact[right], left, right)
        return np.where(filled, self.impact[posting], 0), posting

    def search(self, terms: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best ``k`` documents that score ``least`` or more."""
        terms = terms[self.starts[terms + 1] > self.starts[terms]]
        best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        # An interval: its first and last position, its range in every posting list, and its bound.
        begin, end = np.array([0]), np.array([self.size])
        low, high = self.starts[terms][None, :], self.starts[terms + 1][None, :]
        impact, posting = self.largest(low, high)
        bound, at_once = impact.sum(axis=1), 1
        while True:
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                return self.order[best[0]], best[1]
            open_ = open_[np.argsort(-bound[open_], kind="stable")]
            now, later = open_[:at_once], open_[at_once:]
            at_once = min(2 * at_once, 1 + (1 << 20) // max(len(terms), 1))
            short = end[now] - begin[now] <= LEAF
            found = [best, self._scores(low[now[short]], high[now[short]])]
            now = now[~short]
            # Cut the others at their document of largest impact.
            top = np.argmax(impact[now], axis=1)
            cut = self.position[posting[now, top]]
            middle = np.searchsorted(self.keys, terms[None, :] * self.size + cut[:, None])
            holds = (middle < high[now]) & (self.position[np.minimum(middle, len(self.keys) - 1)] == cut[:, None])
            found.append((cut, (self.impact[np.minimum(middle, len(self.keys) - 1)] * holds).sum(axis=1)))
            best, least = self._best(found, k, least)
            begin = np.concatenate([begin[later], begin[now], cut + 1])
            end = np.concatenate([end[later], cut, end[now]])
            sides = np.concatenate([low[now], middle + holds]), np.concatenate([middle, high[now]])
            side_impact, side_posting = self.largest(*sides)
            low, high = np.concatenate([low[later], sides[0]]), np.concatenate([high[later], sides[1]])
            impact, posting = np.concatenate([impact[later], side_impact]), np.concatenate([posting[later], side_posting])
            bound = np.concatenate([bound[later], side_impact.sum(axis=1)])

    def _scores(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of every document with a posting in these ranges."""
        width = (high - low).ravel()
        ends = np.cumsum(width)
        postings = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low.ravel() - ends + width, width)
        # Sums stay below 2^53, so doubles hold them exactly.
        scores = np.bincount(self.position[postings], self.impact[postings]).astype(np.int64)
        scored = np.flatnonzero(scores)
        return scored, scores[scored]

    def _best(self, found: list[tuple[np.ndarray, np.ndarray]], k: int, least: int) -> tuple[tuple[np.ndarray, np.ndarray], int]:
        place, score = (np.concatenate(part) for part in zip(*found))
        reached = score >= least
        place, score = place[reached], score[reached]
        order = np.lexsort([self.ranks[place], -score])[:k]
        return (place[order], score[order]), int(score[order[-1]]) if len(order) == k else least


def _search_shards(shared, k: int):
    """Rows are documents; those of a shard follow each other in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        # Later shards of the task needn't return what can't reach its k best.
        scores = [np.zeros(0, dtype=np.int64) for _ in items.ids]
        for docs in _gathered(batches):
            doc_ids, lengths, terms, counts = docs.columns
            # Equal scores go by doc_id, rows without one last.
            ranks = np.empty(len(docs), dtype=np.int64)
            ranks[pa.compute.sort_indices(doc_ids, null_placement="at_end").to_numpy()] = np.arange(len(docs))
            shard = Shard(ranks, lengths.to_numpy(), pa.compute.list_value_length(terms).to_numpy(),
                          terms.combine_chunks().flatten().to_numpy().astype(np.int64), counts.combine_chunks().flatten().to_numpy().astype(np.int64), items)
            for number, (item_id, asked) in enumerate(zip(items.ids, items.terms)):
                least = int(scores[number][-1]) if len(scores[number]) == k else 1
                place, score = shard.search(asked, k, least)
                if len(place):
                    scores[number] = -np.sort(-np.concatenate([scores[number], score]))[:k]
                    yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(place), pa.int64()), doc_ids.combine_chunks().take(pa.array(place)),
                                                      pa.array(score)], names=["item_id", "doc_id", "score"])

    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about SHARD_POSTINGS terms."""
    held, size = [], 0
    for batch in batches:
        step = max(1, SHARD_POSTINGS * batch.num_rows // max(1, len(batch.column(2).flatten())))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            size += len(held[-1].column(2).flatten())
            if size >= SHARD_POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if any(part.num_rows for part in held):
        yield pa.Table.from_batches(held)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for
    every item of ``items`` (item_id, text), if they score above 0.

    Terms are runs of ASCII letters (in lower case), ASCII digits and all other
    characters beyond ASCII. A term weighs more the fewer documents hold it; a
    document scores more the more often and the less diluted it holds an item's
    terms, each counted once. All is computed in whole numbers. Equal scores go
    by doc_id. Null and empty texts have no terms: such items get no rows, such
    documents count nowhere. Rows of one item_id, or of none, are one item with
    all their terms. Every row of ``docs`` is a document of its own and can take
    a rank, also with a repeated doc_id or none. Other columns are not read.

    Items are searched in passes of at most about a million terms, or one item;
    each pass reads all documents.

    Returns item_id, rank (from 1), doc_id, score.
    """
    spark = docs.sparkSession
    asked = written(map_rows(items, ["item_id", "text"], lambda ids, texts: ((i, t) for i, text in zip(ids, texts) for t in count_terms(text)),
                             "item_id long, term binary").distinct(), "search-items")
    passes = -(-asked.count() // ITEM_TERMS)
    found = [_search_pass(docs, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), k) for number in range(passes)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    results = found[0]
    for more in found[1:]:
        results = results.union(more)
    return highest_scores(results, ["item_id"], "doc_id", k).select("item_id", "rank", "doc_id", "score")


def _search_pass(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = asked.toArrow().sort_by([("item_id", "ascending")])
    words = rows["term"].combine_chunks().dictionary_encode()
    vocabulary = {word: number for number, word in enumerate(words.dictionary.to_pylist())}
    shared_words = spark.sparkContext.broadcast(vocabulary)

    def terms(ids: list, texts: list) -> Iterator[tuple]:
        known = shared_words.value
        for doc_id, text in zip(ids, texts):
            counts = count_terms(text)
            if counts:
                held = sorted((known[word], counts[word]) for word in counts.keys() & known.keys())
                yield doc_id, counts.total(), [term for term, _ in held], [count for _, count in held]

    counted = written(map_rows(docs, ["doc_id", "text"], terms, "doc_id long, length long, terms array<int>, counts array<int>"), "search-terms")
    n_docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    ids = rows["item_id"].to_pylist()
    starts = [n for n, item_id in enumerate(ids) if not n or item_id != ids[n - 1]]
    numbers = words.indices.to_numpy().astype(np.int64)
    searched = Items([ids[n] for n in starts], np.split(numbers, starts[1:]), weights, n_docs, length)
    return counted.mapInArrow(_search_shards(spark.sparkContext.broadcast(searched), k), "item_id long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
