from pyspark.sql import functions as F

import corpus_pipeline
from gleaner.llm.exact_dedup import deduplicate


def test_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, docs, sf001), "pipeline-test")
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == counts[-1]


def test_stages_on_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "y"), (2, "other", "y"), (None, "n", "z"), (None, None, "z"), (3, "", "z")]
    kept = deduplicate(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "a b", "x"), (2, "other", "y"), (None, "n", "z"), (3, "", "z")], key=str)


def test_rows_without_or_with_repeated_ids(spark, scratch_dir):
    prose = "The council met on Tuesday and agreed to repair the old bridge before winter, as the report on its state had asked. "
    story = lambda n: " ".join(f"{word}{n}" if i % 3 == 0 else word for i, word in enumerate(prose.split())) + "."
    rows = [(None, story(1), "a"), (None, story(2), "a"), (7, story(3), "a"), (7, story(4), "a"), (7, None, "a"), (8, story(5), None), (8, story(5), None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en")).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(7, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, scratch_dir), "pipeline-test")
        kept.append(sorted((tuple(r)[:2] for r in docs.collect()), key=str))
    assert kept[0] == sorted((r[:2] for r in rows), key=str)
    assert kept[1] == kept[2] == sorted({r[:2] for r in rows}, key=str)
    mixed = corpus_pipeline.mixed_documents(spark, docs, scratch_dir).collect()
    # Five stories of equal length: both sources reach their targets with whole copies of their own rows.
    assert {(r.doc_id, r.text) for r in mixed} <= {r[:2] for r in rows if r[1]} and {r.doc_id for r in mixed} == {None, 7, 8}
    assert corpus_pipeline.tokenised_documents(spark, docs, scratch_dir).count() == len(kept[2])
