"""BPE encoding and decoding with a word-end vocabulary, one distinct word at a time.

Such a tokenizer drops white space, so what stands between two white spaces is
encoded alike wherever it occurs. Texts are split there into words. A block of
documents numbers its distinct words and keeps each document as a list of
numbers. The words of all blocks meet by their hash, where every distinct word is
encoded once; its ids return to the blocks and are put in place by number.
Decoding looks every id up in the table of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gleaner.llm.tables import corpus_table

TOKENIZER_FILE = "word_bpe_49k.json"
# A block ends when it has so many words. Larger blocks repeat fewer words.
BLOCK_WORDS = 1 << 22
OUTPUT_TOKENS = 1 << 21
# Blocks a task can have; the last one takes all that is left.
TASK_BLOCKS = 1 << 12

_ASCII = np.arange(256) < 128
_LETTERS_DIGITS = np.array([chr(b).isalnum() for b in range(256)]) & _ASCII
_MARKS = np.isin(np.arange(256), list(b".,;:!?"))


def _words(text: str | None) -> list[bytes]:
    """``text`` cut at ASCII white space (the tokenizer drops the rest of it) and
    between a letter or digit and a punctuation mark, where a tokenizer always
    cuts, so that "word" and "word," needn't be two words."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    return np.insert(data, np.flatnonzero(_LETTERS_DIGITS[data[:-1]] & _MARKS[data[1:]]) + 1, 32).tobytes().split()


class _Numbers(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[bytes]]]:
    """(block, doc_id, words) of every text."""
    block = TaskContext.get().partitionId() * TASK_BLOCKS
    last, size = block + TASK_BLOCKS - 1, 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if size >= BLOCK_WORDS and block < last:
                block, size = block + 1, 0
            words = _words(text.as_py())
            size += len(words) + 1
            yield block, doc_id, words


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed byte planes, as the high bytes of numbers are mostly alike."""
    planes = np.ascontiguousarray(numbers, dtype="<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], 4 * int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _group_of(words: list[bytes], groups: int) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(word) % groups for word in words), dtype=np.int64, count=len(words))


def _block_words(groups: int):
    """A row holds the words of a block that belong to one group, in order of first use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in groupby(_texts(batches), itemgetter(0)):
            seen: dict[bytes, None] = {}
            for _, _, used in texts:
                seen.update(dict.fromkeys(used))
            words = list(seen)
            group = _group_of(words, groups)
            order = np.argsort(group, kind="stable")
            found, starts = np.unique(group[order], return_index=True)
            for number, own in zip(found.tolist(), np.split(order, starts[1:])):
                text = b" ".join([words[i] for i in own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([number]), pa.array([len(text).to_bytes(8, "little") + pa.compress(text, codec="zstd", asbytes=True)])],
                    names=["block", "words", "data"])

    return run


def _block_documents(groups: int):
    """The group of every word, then rows of documents with about 100,000 words together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in groupby(_texts(batches), itemgetter(0)):
            numbers, doc_ids, docs = _Numbers(), [], []
            for _, doc_id, words in texts:
                doc_ids.append(doc_id)
                docs.append(np.fromiter(map(numbers.__getitem__, words), dtype="<u4", count=len(words)))
            yield row(block, groups, _pack(_group_of(list(numbers), groups)), [], [])
            n_words = np.array([len(doc) for doc in docs])
            cuts = np.flatnonzero(np.diff(np.cumsum(n_words) // 100_000)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(docs)]):
                yield row(block, groups + 1, _pack(np.concatenate(docs[start:stop])), doc_ids[start:stop], n_words[start:stop])

    def row(block: int, words: int, data: bytes, doc_ids: list, n_words: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([words]), pa.array([data]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([n_words], pa.list_(pa.int32()))],
            names=["block", "words", "data", "doc_ids", "n_words"])

    return run


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, word: bytes) -> list[int]:
    if word.isalpha():  # ASCII letters need no preparation but lower case
        return [token.id for token in tokenizer.model.tokenize(word.decode().lower())]
    return tokenizer.encode(word.decode(), add_special_tokens=False).ids


def _encode_groups(shared):
    """Rows arrive by group, so what is known of a group's words can go with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        group, known = None, {}
        for batch in batches:
            for block, number, data in zip(*(column.to_pylist() for column in batch.columns)):
                if number != group:
                    group, known = number, {}
                words = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True).split(b" ")
                known.update((word, _encode(tokenizer, word)) for word in words if word not in known)
                ids = [known[word] for word in words]
                lengths = np.fromiter(map(len, ids), dtype="<u4", count=len(ids))
                flat = np.fromiter((i for own in ids for i in own), dtype="<u4", count=int(lengths.sum()))
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([number]), pa.array([_pack(np.concatenate([lengths, flat]))]),
                                                  pa.array([len(ids)], pa.int32())], names=["block", "words", "data", "count"])

    return run


def _gather(starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The parts of ``flat`` with these numbers, one after another."""
    own = lengths[numbers]
    ends = np.cumsum(own)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[numbers] - ends + own, own)]


@lru_cache(maxsize=1)
def _pieces(content: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The piece of every id with a space before it."""
    by_id = {number: piece for piece, number in _tokenizer(content).get_vocab(with_added_tokens=True).items()}
    pieces = [b" " + by_id.get(i, "").encode() for i in range(max(by_id) + 1)]
    lengths = np.array([len(piece) for piece in pieces])
    return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(pieces), dtype=np.uint8)


def _word_ids(groups: np.ndarray, encoded: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every word's ids start, how many they are, and all ids. ``encoded``
    has them by group, in a group by number."""
    lengths = np.concatenate([np.zeros(0, "<u4"), *(data[:count] for count, data in encoded)]).astype(np.int64)
    flat = np.concatenate([np.zeros(0, "<u4"), *(data[count:] for count, data in encoded)])
    by_group = np.argsort(groups, kind="stable")
    starts, of_word = np.empty((2, len(groups)), dtype=np.int64)
    starts[by_group], of_word[by_group] = np.cumsum(lengths) - lengths, lengths
    return starts, of_word, flat


def _reassemble(shared, groups: int):
    """Rows arrive by block: the ids of its words by group, the group of every word, its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        encoded, word_ids = [], None
        out, size = [], 0
        for batch in batches:
            for _, kind, data, doc_ids, n_words, count in zip(*(column.to_pylist() for column in batch.columns)):
                if kind < groups:
                    encoded.append((count, _unpack(data)))
                    continue
                if kind == groups:
                    word_ids, encoded = _word_ids(_unpack(data), encoded), []
                    continue
                for doc_id, own in zip(doc_ids, np.split(_unpack(data), np.cumsum(n_words)[:-1])):
                    ids = _gather(*word_ids, own)
                    out.append((doc_id, len(ids), ids.astype(np.int32), _gather(*pieces, ids)[1:].tobytes()))
                    size += len(ids)
                    if size >= OUTPUT_TOKENS:
                        yield as_batch(out)
                        out, size = [], 0
        if out:
            yield as_batch(out)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, n_tokens, ids, decoded = zip(*rows)
        offsets = pa.array(np.cumsum([0, *n_tokens]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(n_tokens, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
             pa.array(decoded, pa.binary()).cast(pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])

    return run


def encode_words(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text), and the pieces they stand for.

    Equals the tokenizer's own ``encode`` without special tokens added (those
    written in a text count as such) and its ``decode``: pieces joined by
    spaces. The tokenizer, a file of at most a few MB, must drop white space
    and encode what it separates alone. ``docs`` must come from files, as its
    texts are read twice. Null counts as empty and has no tokens; repeated
    rows, also of one doc_id or none, are encoded each; an empty table gives no
    rows; other columns are not read.

    Returns doc_id, n_tokens, ids (array of int), decoded (string).
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select("doc_id", "text")
    # A task holds the distinct words of one group at a time.
    groups = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = (texts.mapInArrow(_block_words(groups), "block long, words long, data binary")
               .repartition("words").sortWithinPartitions("words")
               .mapInArrow(_encode_groups(shared), "block long, words long, data binary, count int"))
    placed = texts.mapInArrow(_block_documents(groups), "block long, words long, data binary, doc_ids array<long>, n_words array<int>")
    # Tasks of a union are numbered through: only those of its first table keep their own numbers.
    return (placed.unionByName(encoded, allowMissingColumns=True)
            .repartition("block").sortWithinPartitions("block", "words")
            .mapInArrow(_reassemble(shared, groups), "doc_id long, n_tokens long, ids array<int>, decoded string"))


def document_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text for the whole document table."""
    return encode_words(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
