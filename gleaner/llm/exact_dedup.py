"""Exact de-duplication by composable polynomial fingerprints.

A text's fingerprint is its bytes read as a polynomial at two points modulo a
prime. Fingerprints of neighbouring chunks combine by shifting the left one by
the right one's length, so a text of any length is hashed as a set of
independent chunks. Documents with equal fingerprints are then compared chunk
by chunk with a partial aggregate: a group of a billion copies meets as one
smallest and one largest chunk per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import WHITE_SPACE, corpus_table, keep_listed, map_rows, written

PRIME = 2**31 - 1
# The two evaluation points.
BASES = (1_103_515_245, 1_299_709_127)
# A chunk's sum stays exact in doubles: 255 * 2^31 * 4096 < 2^53.
CHUNK_BYTES = 4096
COMPARED_BYTES = 1 << 16

Fingerprint = tuple[int, int, int]


def _powers() -> np.ndarray:
    rows = [[1, 1]]
    for _ in range(CHUNK_BYTES - 1):
        rows.append([rows[-1][0] * BASES[0] % PRIME, rows[-1][1] * BASES[1] % PRIME])
    return np.array(rows[::-1], dtype=np.float64)


_CHUNK_POWERS = _powers()
_CHUNK_SHIFT = tuple(pow(b, CHUNK_BYTES, PRIME) for b in BASES)


def fingerprint(data: bytes) -> Fingerprint:
    """(length, value at the first point, value at the second point)."""
    # Leading zero bytes add nothing to the polynomial, so the first chunk is
    # padded in front and all chunks are hashed by one matrix product.
    front = -len(data) % CHUNK_BYTES
    chunks = np.frombuffer(bytes(front) + data, dtype=np.uint8).reshape(-1, CHUNK_BYTES)
    first = second = 0
    for start in range(0, len(chunks), 256):
        sums = (chunks[start:start + 256].astype(np.float64) @ _CHUNK_POWERS) % PRIME
        for a, b in sums.astype(np.int64).tolist():
            first = (first * _CHUNK_SHIFT[0] + a) % PRIME
            second = (second * _CHUNK_SHIFT[1] + b) % PRIME
    return len(data), first, second


def combine(left: Fingerprint, right: Fingerprint) -> Fingerprint:
    """The fingerprint of two texts put together."""
    return (left[0] + right[0],
            (left[1] * pow(BASES[0], right[0], PRIME) + right[1]) % PRIME,
            (left[2] * pow(BASES[1], right[0], PRIME) + right[2]) % PRIME)


def without_white_space(text: str | None) -> bytes:
    return (text or "").encode().translate(None, WHITE_SPACE)


def _describe(ids: list, texts: list) -> Iterator[tuple]:
    for doc_id, text in zip(ids, texts):
        data = without_white_space(text)
        yield (doc_id, len(text or ""), *fingerprint(data), hashlib.sha256(data).hexdigest())


def _chunks(texts: list) -> Iterator[tuple]:
    for text in texts:
        data = without_white_space(text)
        key = fingerprint(data)
        for start in range(0, len(data), COMPARED_BYTES):
            yield (*key, start, data[start:start + COMPARED_BYTES])


_KEY = ["n_bytes", "first", "second"]


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``) with the row
    that stands for its text.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. Of equal texts the one with the most characters in the
    original stays, then the smallest doc_id (a missing one last). Rows repeated
    with their doc_id count separately in ``group_size``, and one of them has
    ``kept``. An empty table gives no rows; other columns are not read.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without
    white space).
    """
    described = map_rows(docs, ["doc_id", "text"], _describe,
                         "doc_id long, n_chars long, n_bytes long, first long, second long, text_sha256 string")
    described = written(described.withColumn("row", F.monotonically_increasing_id()), "text-fingerprints")

    repeated = described.groupBy(*_KEY).agg(F.count("*").alias("n")).filter("n > 1").select(*_KEY)
    suspects = described.join(repeated, _KEY, "left_semi").select("doc_id")
    chunks = map_rows(keep_listed(docs.select("doc_id", "text"), suspects), ["text"], _chunks,
                      "n_bytes long, first long, second long, start long, chunk binary")
    # Equal keys with unequal chunks: different texts that share a fingerprint.
    colliding = (chunks.groupBy(*_KEY, "start").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
                 .filter("low != high").select(*_KEY).distinct().withColumn("collides", F.lit(True)))
    colliding = written(colliding, "fingerprint-collisions")
    # Only texts of a shared fingerprint need their digest to tell them apart.
    identified = (described.join(colliding, _KEY, "left")
                  .withColumn("variant", F.when(F.col("collides"), F.col("text_sha256")).otherwise("")).drop("collides"))

    group = [*_KEY, "variant"]
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    leaders = written(identified.groupBy(*group).agg(F.count("*").alias("group_size"), best.alias("best"))
                      .filter("group_size > 1")
                      .select(*group, "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")),
                      "duplicate-leaders")
    joined = identified.join(leaders, group, "left")
    alone = F.col("keep_row").isNull()
    return joined.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def deduplicate(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their text, with all their columns."""
    plain = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), "")
    named = docs.withColumn("_text_key", F.concat_ws("|", "doc_id", F.sha2(plain, 256)))
    dropped = written(duplicate_groups(docs).filter("not kept")
                      .select(F.concat_ws("|", "doc_id", "text_sha256").alias("_text_key"),
                              F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeats")), "dropped-texts")
    kept = named.join(dropped.filter("not repeats"), "_text_key", "left_anti")
    repeats = dropped.filter("repeats").select("_text_key")
    if not repeats.isEmpty():  # whole rows that occur again under their own doc_id
        kept = kept.join(repeats, "_text_key", "left_anti").union(
            kept.join(repeats, "_text_key", "left_semi").dropDuplicates(["_text_key"]).select(*kept.columns))
    return kept.select(*docs.columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate groups of the whole document table."""
    return duplicate_groups(corpus_table(spark, data_dir, "documents"))
