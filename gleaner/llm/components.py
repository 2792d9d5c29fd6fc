"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest number reachable from every number in ``links`` (a, b long,
    never null): one row (member, component) per number that has a link to another.

    Alternates two steps until nothing moves: every number points its larger
    neighbours to its smallest one, then its smaller neighbours. Links to
    far-away numbers shorten quickly, so long chains take few rounds. Each step
    is one aggregate and one join; no component is gathered anywhere.
    """
    pairs = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "component-links")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        pairs = written(_point_to_smallest(both, both.filter("b > a")), "component-links")
        pairs = written(_point_to_smallest(pairs, pairs), "component-links")
        # Order-free digest of the link set.
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("member"), F.col("b").alias("component"))
        before = now


def _point_to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """For every link (a, b) in ``moved``, b points to the smallest number among
    a and its ``neighbours``; so does a itself."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    pointed = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return pointed.union(smallest).filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
