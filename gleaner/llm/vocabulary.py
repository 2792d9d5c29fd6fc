"""Byte-level token vocabularies in rank files: one base64 token and its id a line."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession

RANK_FILE = "byte_bpe_50k.tiktoken"
# How such vocabularies split a text before encoding; every match is encoded alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The file's bytes for every executor; a vocabulary is fixed and about 1 MB."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
