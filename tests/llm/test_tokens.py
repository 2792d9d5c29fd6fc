import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from gleaner.llm import bpe, token_counts
from gleaner.llm.vocabulary import SPLIT_PATTERN, default_rank_file, ranks

SCHEMA = "doc_id long, text string, number long"
TEXTS = [None, "", " ", "a", "it's  we'll\n\n  x", "naïve Straße 東京 123 4567    !?\t'S", "x" * 30_000, "ab " * 40_000, "\x1c\x1d a\x85b",
         "\U0001F600\U0001F600 é ٣٤", "<|endoftext|>", "ab ab ab", "ab ab ab"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_rank_file(), "rb") as file:
        return ranks(file.read())


def greedy(word, tokens):
    pieces = 0
    while word:
        length = next((n for n in range(min(len(word), 200), 0, -1) if word[:n] in tokens), 1)
        word, pieces = word[length:], pieces + 1
    return pieces


def test_piece_counts_match_greedy_search():
    rng = random.Random(2)
    for _ in range(40):
        tokens = {bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) for _ in range(rng.randrange(1, 25))}
        counter = token_counts.PieceCounter(tokens)
        for _ in range(60):
            word = bytes(rng.choices(b"abcd", k=rng.randrange(0, 20)))
            assert counter.count(word) == greedy(word, tokens)


def test_document_pieces(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], SCHEMA)
    for r in token_counts.count_pieces(docs).collect():
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.n_bytes, r.n_words, r.n_pieces) == (len(data), len(data.split()), sum(greedy(b" " + w, vocabulary) for w in data.split()))
    assert token_counts.count_pieces(docs.limit(0)).count() == 0


def check(rows, vocabulary, got):
    library = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    want = {}
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        want[doc_id] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert len(got) == len(rows)
    assert all(tuple(r)[1:] == want[r.doc_id] for r in got)


def test_encoding_equals_the_tokenizer_library(spark, vocabulary, scratch_dir):
    path = f"{scratch_dir}/texts"
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3).write.parquet(path)
    digests = ["doc_id", "n_tokens", F.sha2("ids", 256), F.sha2("decoded", 256)]
    check(list(enumerate(TEXTS)), vocabulary, bpe.encode_documents(spark.read.parquet(path)).select(*digests).collect())
    assert bpe.encode_documents(spark.read.parquet(path).limit(0)).count() == 0


def test_given_documents_round_trip(spark, vocabulary, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(rows, vocabulary, bpe.document_tokens(spark, sf001).collect())
