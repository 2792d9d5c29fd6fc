"""Word-piece counts by a linear longest-match automaton.

Greedy longest-match splitting takes the longest vocabulary entry at each
position. Instead of trying lengths, the automaton walks a trie of the
vocabulary once per word: where the trie ends, a failure link names the state
that remains after popping the pieces found so far, and their number is stored
with the link. No piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from gleaner.llm.tables import corpus_table, map_rows
from gleaner.llm.vocabulary import default_rank_file, ranks, shared_ranks

# Words whose count a task remembers; beyond that it starts over.
REMEMBERED = 400_000


class PieceCounter:
    """Counts greedy longest-match pieces; bytes missing from the vocabulary
    are pieces of their own."""

    def __init__(self, tokens: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        whole = [False]
        for token in [*tokens, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][byte]
            whole[node] = True
        self.failure = [0] * len(self.children)
        self.popped = [0] * len(self.children)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in self.children[node].items():
                    if whole[child]:
                        self.popped[child] = 1
                    else:
                        self.popped[child], rest = self._fall(node, byte)
                        self.failure[child] = self.children[rest][byte]
                    below.append(child)
            level = below

    def _fall(self, node: int, byte: int) -> tuple[int, int]:
        """Pop pieces from ``node`` until ``byte`` can follow; at least once."""
        pieces, node = self.popped[node], self.failure[node]
        while byte not in self.children[node]:
            pieces, node = pieces + self.popped[node], self.failure[node]
        return pieces, node

    def count(self, word: bytes) -> int:
        children, pieces, node = self.children, 0, 0
        for byte in word:
            following = children[node].get(byte)
            if following is None:
                fallen, node = self._fall(node, byte)
                pieces += fallen
                following = children[node][byte]
            node = following
        while node:
            pieces, node = pieces + self.popped[node], self.failure[node]
        return pieces


class _WordCounts(dict):
    """Piece counts of words seen by this task, each found once."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = self.counter.count(b" " + word)
        return n


@lru_cache(maxsize=1)
def _word_counts(content: bytes) -> _WordCounts:
    return _WordCounts(PieceCounter(ranks(content)))


def count_pieces(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Words and greedy word-pieces of every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space and are looked up with one leading
    space, as the vocabulary stores word beginnings. Null and empty texts have
    zero of both; repeated rows are counted each; an empty table gives no rows.

    Returns doc_id, n_words, n_pieces, n_bytes.
    """
    shared = shared_ranks(docs.sparkSession, rank_file or default_rank_file())

    def counts(ids: list, texts: list) -> Iterator[tuple]:
        found = _word_counts(shared.value)
        for doc_id, text in zip(ids, texts):
            data = (text or "").encode()
            words = data.split()
            yield doc_id, len(words), sum(map(found.__getitem__, words)), len(data)

    return map_rows(docs, ["doc_id", "text"], counts, "doc_id long, n_words long, n_pieces long, n_bytes long")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece counts of the whole document table."""
    return count_pieces(corpus_table(spark, data_dir, "documents"))
