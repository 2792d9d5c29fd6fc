"""Byte-level BPE encoding and decoding of a corpus by its distinct words.

Texts are split into words (pre-tokens). Each block of documents numbers its
distinct words, frequent ones first, and keeps every document as a list of
those numbers, in text order. The words of all blocks meet in one shuffle,
where each distinct word is encoded once; its ids go back to the blocks and are
put in place by number. Decoding looks the ids up in the table of token bytes.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import corpus_table
from gleaner.llm.vocabulary import SPLIT_PATTERN, default_rank_file, ranks, shared_ranks

# A row's place: its block, then the number of a word; documents come after the words.
BLOCK = 1 << 28
AFTER_WORDS = BLOCK - 1
# Documents are packed into one row until they have about so many words.
TOGETHER = 1 << 17
OUTPUT_BYTES = 1 << 24


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Every Arrow batch of a task is a block; Spark bounds its rows and bytes."""
    first = TaskContext.get().partitionId() << 12
    return ((first + n, batch) for n, batch in enumerate(batches))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = regex.compile(SPLIT_PATTERN).findall
    for block, batch in _blocks(batches):
        counts: Counter[str] = Counter()
        for text in batch.column(1):
            counts.update(split(text.as_py() or ""))
        words = [word for word, _ in counts.most_common()]  # ties in order of first use, as in _positions
        for start in range(0, len(words), 100_000):
            part = words[start:start + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block * BLOCK + np.arange(start, start + len(part))), pa.array(part, pa.string())], names=["place", "word"])


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = regex.compile(SPLIT_PATTERN).findall
    for block, batch in _blocks(batches):
        if not batch.num_rows:
            continue
        first_use, docs, digests = _Numbers(), [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            docs.append(np.fromiter(map(first_use.__getitem__, split(text)), dtype="<u4"))
            digests.append(xxhash.xxh32_intdigest(text))
        lengths = np.array([len(d) for d in docs])
        words = np.concatenate(docs)
        del docs
        # Frequent words get small numbers, which pack best.
        by_count = np.argsort(-np.bincount(words, minlength=len(first_use)), kind="stable")
        numbers = np.empty(len(first_use), dtype="<u4")
        numbers[by_count] = np.arange(len(first_use))
        ends = np.cumsum(lengths)
        begins = ends - lengths
        cuts = np.flatnonzero(np.diff(begins // TOGETHER)) + 1
        doc_ids = batch.column(0).to_pylist()
        for start, stop in zip([0, *cuts], [*cuts, len(lengths)]):
            # Split into byte planes, as high bytes are mostly alike, and packed.
            planes = numbers[words[begins[start]:ends[stop - 1]]].view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([block * BLOCK + AFTER_WORDS]), pa.array([pa.compress(planes, codec="zstd", asbytes=True)], pa.binary()),
                 pa.array([json.dumps([doc_ids[start:stop], lengths[start:stop].tolist(), digests[start:stop]])])],
                names=["place", "data", "about"])


def _id_type(content: bytes) -> np.dtype:
    """The smallest numbers that hold the vocabulary's ids, for the shuffle."""
    return np.dtype("<u2" if max(ranks(content).values()) < 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(content), special_tokens={})


def _encode_words(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value).encode_ordinary
        word, ids, id_type = None, b"", _id_type(shared.value)
        for batch in batches:
            out = []
            for other in batch.column(1).to_pylist():  # sorted: each distinct word is encoded once
                if other != word:
                    word, ids = other, np.array(encode(other), dtype=id_type).tobytes()
                out.append(ids)
            encoded = pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["place", "data"])
            # Neighbouring rows that are alike take less room in the next shuffle.
            yield encoded.sort_by("place")

    return run


class Pieces:
    """Byte strings of different lengths in one buffer, gathered by number."""

    def __init__(self, lengths: np.ndarray, flat: np.ndarray):
        self.lengths, self.flat = lengths, flat
        self.starts = np.cumsum(lengths) - lengths

    def gather(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + lengths, lengths)]


@lru_cache(maxsize=1)
def _token_bytes(content: bytes) -> Pieces:
    by_id = {rank: token for token, rank in ranks(content).items()}
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    return Pieces(np.array([len(t) for t in tokens]), np.frombuffer(b"".join(tokens), dtype=np.uint8))


def _reassemble(shared):
    """Rows arrive by block: its words in order of number, then its documents."""

    def word_ids(parts: list[pa.Array]) -> Pieces:
        data = pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
        lengths = pc.binary_length(data).to_numpy().astype(np.int64)
        id_type = _id_type(shared.value)
        return Pieces(lengths // id_type.itemsize, np.frombuffer(b"".join(data.to_pylist()), dtype=id_type))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = _token_bytes(shared.value)
        block, parts, table = None, [], None
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            blocks, numbers = np.divmod(batch.column(0).to_numpy(), BLOCK)
            is_doc = numbers == AFTER_WORDS
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_doc[1:] != is_doc[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(blocks)]):
                if stop == start:
                    continue
                if blocks[start] != block:
                    block, parts, table = blocks[start], [], None
                part = batch.slice(start, stop - start)
                if not is_doc[start]:
                    parts.append(part.column(1))
                    continue
                if table is None:
                    table, parts = word_ids(parts), []
                for packed, about in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    doc_ids, n_words, digests = json.loads(about)
                    planes = np.frombuffer(pa.decompress(packed, 4 * sum(n_words), codec="zstd", asbytes=True), dtype=np.uint8)
                    numbers = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()
                    for doc_id, own, digest in zip(doc_ids, np.split(numbers, np.cumsum(n_words)[:-1]), digests):
                        ids = table.gather(own).astype("<u4")
                        decoded = token_bytes.gather(ids).tobytes()
                        if xxhash.xxh32_intdigest(decoded) != digest:
                            raise ValueError(f"document {doc_id} changed between its two reads; read docs from files")
                        rows.append((doc_id, len(ids), ids.tobytes(), decoded))
                        size += len(decoded) + 4 * len(ids)
                        if size > OUTPUT_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=["doc_id", "n_tokens", "ids", "decoded"])

    return run


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text) and the bytes they decode to.

    ``docs`` must come from files (or a written table): its texts are read
    twice, once for the words and once for their places. Null counts as empty
    and has no tokens; repeated rows are encoded each; an empty table gives no
    rows; other columns are not read.

    Returns doc_id, n_tokens, ids (binary, 32-bit little-endian numbers) and
    decoded (binary, UTF-8).
    """
    shared = shared_ranks(docs.sparkSession, rank_file or default_rank_file())
    texts = docs.select("doc_id", "text")
    encoded = (texts.mapInArrow(_words, "place long, word string")
               .repartition("word").sortWithinPartitions("word")
               .mapInArrow(_encode_words(shared), "place long, data binary"))
    placed = texts.mapInArrow(_positions, "place long, data binary, about string")
    return (placed.unionByName(encoded, allowMissingColumns=True)
            .repartition(F.floor(F.col("place") / BLOCK)).sortWithinPartitions("place")
            .mapInArrow(_reassemble(shared), "doc_id long, n_tokens long, ids binary, decoded binary"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded bytes for the whole document table."""
    return encode_documents(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
