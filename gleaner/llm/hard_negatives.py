"""Hard negatives from embeddings, filtered by segment summaries.

A negative is hard when it scores nearly as high with an anchor as one of the
anchor's positives does. Every vector is summed up by the mean and deviation of
its segments. In a segment, the product of two means, plus or minus the product
of the deviations, encloses the inner product. These bounds rule out most
vectors; for the others, shorter segments bound closer, and only what is left
then is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tables import highest_scores

# Segments of a vector, refined from step to step.
SEGMENTS = (4, 16)
# Numbers in the anchors of one pass over the vectors.
ANCHOR_NUMBERS = 1 << 21
# Pairs held at once.
PAIRS = 1 << 20
# While more than this share of the pairs is open, a step computes the products of
# all of them as one matrix, which costs less than those of single pairs.
MANY = 0.05


class Questions(NamedTuple):
    """Vectors that look for their best partners, of the same or another label.

    Each asks once or several times, a column of ``least`` and ``most`` each:
    for scores in that range. A ``least`` above ``most`` asks for nothing.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    least: np.ndarray
    most: np.ndarray


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, both times the root of its length."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / np.sqrt(np.diff(edges))
    return means, np.sqrt(np.maximum(np.add.reduceat(vectors**2, edges[:-1], axis=1) - means**2, 0))


class PartnerSearch:
    """Keeps the ``k`` best partners for every range of every question while
    vectors are added; ``best`` has the ranges' numbers, row by row."""

    def __init__(self, questions: Questions, k: int):
        self.asked, self.k = questions, k
        self.summaries = [summary(questions.vectors, n) for n in SEGMENTS]
        self.length = float(np.sqrt((questions.vectors**2).sum(axis=1)).max(initial=0))
        self.least = questions.least.astype(float)
        self.best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        self.scored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        at_once = max(1, min(len(self.asked.ids), PAIRS // 256))
        start, rows = 0, 64
        while start < len(ids):
            part = slice(start, start + rows)
            summaries = [summary(vectors[part], n) for n in SEGMENTS]
            for first in range(0, len(self.asked.ids), at_once):
                self._add(slice(first, first + at_once), ids[part], labels[part], vectors[part], summaries)
            start, rows = start + rows, min(2 * rows, PAIRS // at_once)

    def _add(self, some: slice, ids, labels, vectors, summaries) -> None:
        asked = self.asked
        # Bounds are rounded, scores are not.
        slack = 1e-6 + 1e-9 * self.length * float(np.sqrt((vectors**2).sum(axis=1)).max())
        asks = self.least <= asked.most
        least = np.where(asks, self.least, np.inf).min(axis=1) - slack
        most = np.where(asks, asked.most, -np.inf).max(axis=1) + slack
        within = ((asked.labels[some, None] == labels) == asked.same_label) & (asked.ids[some, None] != ids)
        pairs = None
        for (means, deviations), (own_means, own_deviations) in zip(summaries, self.summaries):
            if pairs is None and np.mean(within) > MANY:
                parts = np.hstack([means, deviations]).T
                within &= np.hstack([own_means[some], own_deviations[some]]) @ parts >= least[some, None]
                within &= np.hstack([own_means[some], -own_deviations[some]]) @ parts <= most[some, None]
                continue
            question, row = _pairs(within, some) if pairs is None else pairs
            middle, spread = _products(own_means, question, means, row), _products(own_deviations, question, deviations, row)
            still = (middle + spread >= least[question]) & (middle - spread <= most[question])
            pairs = question[still], row[still]
        if pairs is None and np.mean(within) > MANY:
            scores = asked.vectors[some] @ vectors.T
            self.scored += int(within.sum())
            question, row = _pairs(within & (scores >= least[some, None]) & (scores <= most[some, None]), some)
            score = scores[question - some.start, row]
        else:
            question, row = _pairs(within, some) if pairs is None else pairs
            self.scored += len(row)
            score = _products(asked.vectors, question, vectors, row)
        pair, column = np.nonzero((score[:, None] >= self.least[question]) & (score[:, None] <= asked.most[question]))
        found = question[pair] * self.least.shape[1] + column, ids[row[pair]], score[pair]
        question, partner, score = (np.concatenate(part) for part in zip(self.best, found))
        order = np.lexsort([partner, -score, question])
        question, partner, score = question[order], partner[order], score[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        last = rank == self.k - 1
        self.least.flat[question[last]] = score[last]
        self.best = tuple(part[rank < self.k] for part in (question, partner, score))


def _pairs(within: np.ndarray, some: slice) -> tuple[np.ndarray, np.ndarray]:
    question, row = np.nonzero(within)
    return question + some.start, row


def _products(left: np.ndarray, left_row: np.ndarray, right: np.ndarray, right_row: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows, some thousand pairs at a time."""
    parts = [np.einsum("ij,ij->i", left[left_row[i:i + 16384]], right[right_row[i:i + 16384]]) for i in range(0, len(left_row), 16384)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _find_partners(vectors: DataFrame, questions: list[Questions], k: int) -> DataFrame:
    """The ``k`` best partners for every range of every question: the question's
    group (one per vector length), the range's number, rank, vec_id and score."""
    shared = vectors.sparkSession.sparkContext.broadcast(questions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {asked.vectors.shape[1]: (group, PartnerSearch(asked, k)) for group, asked in enumerate(shared.value)}
        for batch in batches:
            ids, labels, lengths = (batch.column(i).to_numpy() for i in (0, 1, 3))
            for length in set(lengths.tolist()) & searches.keys():
                same = np.flatnonzero(lengths == length)
                searches[length][1].add(ids[same], labels[same], _matrix(batch.column(2).take(pa.array(same))))
        for group, search in searches.values():
            question, partner, score = search.best
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(question), group, dtype=np.int32)), pa.array(question), pa.array(partner),
                                              pa.array(score.astype(np.int64))], names=["part", "question", "vec_id", "score"])

    found = vectors.select("vec_id", "label", "vector", F.size("vector")).mapInArrow(run, "part int, question long, vec_id long, score long")
    return highest_scores(found, ["part", "question"], "vec_id", k)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: float = 256.0) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) that
    ``is_anchor`` selects.

    An anchor's positives are the rows of its label with the highest inner
    products; for each, its negatives are the rows of other labels that score
    highest among those with ``least`` to ``most`` percent of the positive's
    score. Components count as ``floor(scale * x)``; scores are exact whole
    numbers (sums below 2^53); ties go to the smaller vec_id.

    Rows whose id, label or vector is null, or whose vector is empty or holds a
    null or non-finite component, take no part. Vectors only meet others of
    their length. An anchor is no partner of any row with its own id. Repeated
    anchors, and repeated positives of an anchor, count once; repeated
    negatives each take a rank. Anchors without positives, and positives
    without negatives in the range, give no rows. Other columns are not read.

    Each pass over the vectors takes a bounded block of anchors along.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector")
    anchors = whole.filter(is_anchor).select("vec_id", "label", vector).distinct()
    whole = whole.select("vec_id", "label", vector)
    passes = -(-(anchors.agg(F.sum(F.size("vector"))).first()[0] or 0) // ANCHOR_NUMBERS)
    mined = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for number in range(passes):
        asked = anchors.filter(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(passes)) == number).toArrow().combine_chunks()
        mined = mined.union(_mine(whole, asked, positives, negatives, least, most))
    return mined


def _mine(vectors: DataFrame, anchors: pa.Table, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    lengths = pa.compute.list_value_length(anchors["vector"]).to_numpy()
    groups = []
    for length in np.unique(lengths):
        same = anchors.filter(pa.array(lengths == length)).combine_chunks()
        ids, labels = same["vec_id"].to_numpy(), same["label"].to_numpy()
        anywhere = np.full((len(ids), 1), np.inf)
        groups.append(Questions(ids, labels, _matrix(same["vector"].combine_chunks()), True, -anywhere, anywhere))
    found = _find_partners(vectors, groups, positives).toArrow()
    # Each anchor asks once for each of its positives.
    known, further = [], []
    for group, asked in enumerate(groups):
        own = found.filter(pa.compute.equal(found["part"], group))
        anchor, positive, score = np.unique(np.stack([own[c].to_numpy() for c in ("question", "vec_id", "score")]), axis=1)
        column = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        wanted, limit = np.full((len(asked.ids), positives), np.inf), np.full((len(asked.ids), positives), -np.inf)
        wanted[anchor, column], limit[anchor, column] = -(-least * score // 100), most * score // 100
        known.append(pa.table({"part": np.full(len(anchor), group, dtype=np.int32), "question": anchor * positives + column,
                               "anchor_id": asked.ids[anchor], "positive_id": positive, "positive_score": score}))
        further.append(asked._replace(same_label=False, least=wanted, most=limit))
    known = pa.concat_tables(known)
    return (_find_partners(vectors, further, negatives).join(F.broadcast(vectors.sparkSession.createDataFrame(known)), ["part", "question"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
