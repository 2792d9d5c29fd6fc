"""Exact top-k search by inner product over M-trees.

Vectors are dealt to shards. Each shard is an M-tree of pages: a page has a
routing vector, the covering radius around it, and every member's distance to
it. For a query q, no member at distance d from the routing vector c can score
more than ``q.c + |q| d``, so stored distances rule out whole pages and the
nearer members of others without computing a score. Pages are searched best
bound first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.tables import corpus_table

PAGE_ROWS = 256
SHARD_ROWS = 1 << 19
QUERIES_AT_ONCE = 2048


class MTree:
    """An index over whole-number vectors; ``rows`` must be in order of vec_id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.n = ids, len(ids)
        pages = -(-self.n // PAGE_ROWS)
        self.routing = rows[np.linspace(0, self.n - 1, pages).astype(int)]
        norms = (self.routing**2).sum(axis=1)
        nearest = np.concatenate([np.argmin(norms - 2 * (rows[i:i + 4096] @ self.routing.T), axis=1)
                                  for i in range(0, self.n, 4096)])
        distance = np.sqrt(((rows - self.routing[nearest])**2).sum(axis=1))
        # Members of a page in falling distance: what a query needs is a prefix.
        order = np.lexsort([-distance, nearest])
        self.rows, self.place, self.distance = rows[order], order, distance[order]
        self.starts = np.searchsorted(nearest[order], np.arange(pages + 1))
        filled = self.starts[1:] > self.starts[:-1]
        self.radius = np.where(filled, self.distance[np.minimum(self.starts[:-1], self.n - 1)], -np.inf)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, place in ``ids``, score) of each query's best k rows
        with another id; ties go to the smaller id."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        routed = queries @ self.routing.T
        # A little slack: bounds are rounded, scores are not.
        slack = 1e-9 * (np.abs(routed).max(initial=0) + lengths.max(initial=0) * self.distance.max(initial=0)) + 1e-6
        bound = np.where(self.radius >= 0, routed + lengths[:, None] * np.maximum(self.radius, 0) + slack, -np.inf)
        best_first = np.argsort(-bound, axis=1)
        worst = np.full(len(queries), -np.inf)
        best = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        done, step = 0, 1
        while done < len(self.routing):
            turn = best_first[:, done:done + step]
            open_pages = np.take_along_axis(bound, turn, axis=1) >= worst[:, None]
            open_pages &= np.take_along_axis(self.radius[None, :], turn, axis=1) >= 0
            if not open_pages.any():
                break  # later pages have lower bounds still
            query, column = np.nonzero(open_pages)
            page = turn[query, column]
            order = np.argsort(page, kind="stable")
            query, page = query[order], page[order]
            found = [best]
            cuts = [0, *(np.flatnonzero(np.diff(page)) + 1), len(page)]
            for a, b in zip(cuts, cuts[1:]):
                found.append(self._page_scores(page[a], query[a:b], query_ids, queries, lengths, routed, worst, slack))
            best, worst = self._keep_best([np.concatenate(c) for c in zip(*found)], len(queries), k)
            done, step = done + step, 2 * step
        return best

    def _page_scores(self, page, query, query_ids, queries, lengths, routed, worst, slack):
        start, stop = self.starts[page], self.starts[page + 1]
        # Members nearer to the routing vector than this cannot reach the k best.
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(lengths[query] > 0, (worst[query] - routed[query, page] - slack) / lengths[query], -np.inf)
        needed = start + np.searchsorted(-self.distance[start:stop], -np.min(least), "right")
        scores = queries[query] @ self.rows[start:needed].T
        hit, member = np.nonzero(scores >= worst[query][:, None])
        place = self.place[start + member]
        other = self.ids[place] != query_ids[query[hit]]
        return query[hit][other], place[other], scores[hit, member][other]

    @staticmethod
    def _keep_best(found, n_queries: int, k: int):
        query, place, score = found
        order = np.lexsort([place, -score, query])
        query, place, score = query[order], place[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < k
        worst = np.full(n_queries, -np.inf)
        last = rank == k - 1
        worst[query[last]] = score[last]
        return (query[kept], place[kept], score[kept]), worst


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return rows.reshape(len(column), -1) if len(column) else rows.reshape(0, 0)


def _search_shards(k: int):
    """Rows arrive by shard: its vectors in order of id, then all queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, vectors, tree = None, [], [], None
        for batch in batches:
            shards, is_query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(shards)]):
                if stop == start:
                    continue
                part = batch.slice(start, stop - start)
                if shards[start] != shard:
                    shard, ids, vectors, tree = shards[start], [], [], None
                numbers, rows = part.column(2).to_numpy(), _matrix(part.column(3))
                if not is_query[start]:
                    ids.append(numbers)
                    vectors.append(rows)
                    continue
                if not ids:
                    continue
                if tree is None:
                    tree = MTree(np.concatenate(ids), np.concatenate(vectors))
                    vectors = []
                for i in range(0, len(numbers), QUERIES_AT_ONCE):
                    some = slice(i, i + QUERIES_AT_ONCE)
                    query, place, score = tree.search(numbers[some], rows[some], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[some][query]), part.column(4).take(pa.array(query + i)),
                         pa.array(tree.ids[place]), pa.array(score.astype(np.int64))],
                        names=["query_id", "variant", "vec_id", "score"])

    return run


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every
    row of ``queries`` (both vec_id, embedding), but those of the query's own id.

    Components count as ``floor(scale * x)``, scores are exact whole numbers
    (sums below 2^53), ties go to the smaller vec_id. Rows whose id or vector is
    null, empty, or holds a null or non-finite component take no part; a query
    meets only vectors of its own length. Repeated queries count once; repeated
    vectors each take a rank. With fewer vectors than ``k``, all are returned.

    Every query visits every shard, in blocks; a shard holds at most about
    half a million vectors, so a task's memory does not grow with the table.

    Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    whole = lambda df: (df.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector")))
    shards = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // SHARD_ROWS))
    dealt = whole(vectors).select((F.size("vector") * F.lit(shards) + F.pmod(F.xxhash64("vec_id"), F.lit(shards))).alias("shard"),
                                  F.lit(False).alias("is_query"), "vec_id", "vector", F.lit(0).cast("long").alias("variant"))
    asked = (whole(queries).withColumn("variant", F.xxhash64("vector")).dropDuplicates(["vec_id", "variant"])
             .select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.size("vector") * F.lit(shards) + s)).alias("shard"),
                     F.lit(True).alias("is_query"), "vec_id", "vector", "variant"))
    found = (dealt.withColumn("shard", F.col("shard").cast("long")).union(asked.withColumn("shard", F.col("shard").cast("long")))
             .repartition("shard").sortWithinPartitions("shard", "is_query", "vec_id")
             .mapInArrow(_search_shards(k), "query_id long, variant long, vec_id long, score long"))
    # At most k rows a shard and query.
    best = Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return top_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
