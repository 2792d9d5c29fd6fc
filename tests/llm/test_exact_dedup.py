import hashlib
import random
import re

from pyspark.sql import functions as F

from gleaner.llm import exact_dedup
from gleaner.llm.exact_dedup import CHUNK_BYTES, combine, duplicate_groups, fingerprint

SCHEMA = "doc_id long, text string, row string"


def brute_force(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for plain, members in groups.items():
        keep = min(members)[3]
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out += [(m[3], keep, len(members), digest) for m in members]
    return sorted(out, key=str)


def test_fingerprints_combine_to_the_whole():
    data = random.Random(1).randbytes(3 * CHUNK_BYTES + 77)
    for cut in (0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, 9000, len(data)):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:])) == fingerprint(data)
    value = 0
    for byte in data:
        value = (value * exact_dedup.BASES[0] + byte) % exact_dedup.PRIME
    assert fingerprint(data)[:2] == (len(data), value)


ROWS = [(1, "a b c", "x"), (2, "abc", "x"), (3, "a  b\tc", "y"), (4, None, None), (5, "", None), (6, " \n", None),
        (7, "abd", None), (8, "ß" * 70_000, None), (9, "ß" * 70_000 + "\n", None), (10, "a bc", None),
        (11, "abc", None), (11, "abc", None), (None, "only", None)]


def check(df, rows):
    got = df.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == brute_force(rows)
    by_text = {}
    for r in got:
        by_text.setdefault(r.text_sha256, []).append(r.kept)
    assert all(sum(kept) == 1 for kept in by_text.values())


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    check(duplicate_groups(docs), ROWS)
    check(duplicate_groups(docs.repartition(5)), ROWS)


def test_texts_that_share_a_fingerprint_stay_apart(spark, monkeypatch):
    # A weak fingerprint for the test: only the length counts.
    monkeypatch.setattr(exact_dedup, "_KEY", ["n_bytes"])
    check(duplicate_groups(spark.createDataFrame(ROWS, SCHEMA)), ROWS)


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = exact_dedup.document_duplicates(spark, sf001)
    distinct = docs.select(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]", "")).distinct().count()
    assert out.count() == docs.count()
    assert out.filter("kept").count() == distinct
