import random

import numpy as np

from gleaner.llm import quality, toxicity
from gleaner.llm.toxicity import fit_toxicity, score_toxicity

# Made-up words stand for insults in these tests.
INSULTS = ["blorgnak", "fizzwump", "grotlin"]


def sentences(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ta", "re", "mi", "so", "lun", "pe", "ka", "dor"], k=rng.randrange(1, 4))) for _ in range(900)]
    rows = []
    for i in range(n):
        toxic = int(i % 5 == 0)
        text = rng.choices(words, k=rng.randrange(8, 40))
        if toxic:
            for insult in rng.sample(INSULTS, 2):
                text.insert(rng.randrange(len(text)), insult)
        rows.append((i, " ".join(text), toxic))
    return rows


def test_kernel_prefers_gapped_copies():
    weights = toxicity.triple_weights("blorgnak")
    near = lambda w: toxicity.word_similarities(toxicity._encode(w), weights)[1].max()
    assert near("blorgnak") > near("blor-gnak") > near("bl0orgn4ak") > 0.3 > near("sandwich")
    assert near("b l o r g n a k") > 0.3


def test_kernel_against_plain_sums():
    def triples(word):
        found = {}
        for i in range(len(word)):
            for j in range(i + 1, len(word)):
                for k in range(j + 1, min(len(word), i + toxicity.SPAN)):
                    key = word[i] + word[j] + word[k]
                    found[key] = found.get(key, 0) + toxicity.DECAY ** (k - i + 1)
        return found

    words = ["blorgnak", "blrgnak", "fizzwump", "grotlin", "norgblak"]
    for one in words:
        got = toxicity.word_similarities(toxicity._encode(" and ".join(words)), toxicity.triple_weights(one))[1][::2]
        plain = [sum(w * triples(other).get(t, 0) for t, w in triples(one).items()) for other in words]
        size = [toxicity._length_norm(np.array([len(w)]))[0] for w in words]
        assert np.allclose(got, np.array(plain) / size / size[words.index(one)], rtol=1e-4)


def test_words_that_speak_for_toxic_texts():
    found = toxicity.witnesses([np.array([0, 1, 2]), np.array([1, 3]), np.array([2])], np.array([-1.0, 0.5, 0.9, -0.2]), 4)
    assert found.tolist() == [0, 2, 2, 0]


def test_toxicity_without_documents_and_with_repeated_ones(spark):
    rows = sentences(200, 3)
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.drop("text"))
    assert score_toxicity(docs.limit(0), model).count() == 0 and score_toxicity(docs, model).count() == 250
    assert fit_toxicity(docs.limit(0), docs.limit(0)) is None


def test_toxicity_of_unseen_documents(spark):
    rows = sentences(600, 1)
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0), (902, "tare BLOR-GNAK miso grotlins.", 0), (903, "ta " * 500_000, 0)],
                                 "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.filter("doc_id < 400").drop("text"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(got) == 604
    unseen = [(got[i], toxic) for i, _, toxic in rows if i >= 400]
    assert np.mean([(score >= 0.7) == bool(toxic) for score, toxic in unseen]) > 0.97
    assert got[902] >= 0.7 and got[900] == got[901] < 0.3 and got[903] < 0.3


def test_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, "c", None)], "doc_id long, text string, toxic int")
    assert fit_toxicity(docs, docs) is None
    assert [r.score for r in score_toxicity(docs, None).collect()] == [0.0, 0.0]


def test_held_out_toxicity(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, data_dir).filter("held_out").join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    rows = scored.select("toxic", "predicted").toPandas()
    assert (rows.predicted[rows.toxic == 1]).mean() > 0.8 and (rows.predicted[rows.toxic == 0]).mean() < 0.01


def test_held_out_quality(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = quality.classify_documents(docs, labels.filter("doc_id % 3 != 0"))
    rows = judged.join(labels.filter("doc_id % 3 = 0"), "doc_id").select("quality", "accepted").toPandas()
    assert rows.accepted[rows.quality == 1].mean() > 0.99 and rows.accepted[rows.quality == 0].mean() < 0.05


def test_views_teach_each_other(spark):
    rng = np.random.default_rng(4)
    label = (np.arange(3000) % 2).astype(float)
    text, page = (label[:, None] * 2 + rng.normal(size=(3000, 2)) for _ in range(2))
    pool = spark.createDataFrame([(i, text[i].tolist(), page[i].tolist()) for i in range(40, 3000)], "row long, text_view array<double>, page_view array<double>")
    find, found = quality._surest_of(pool, (2, 2)), []

    def surest(models, many):
        found.append((models, many, find(models, many)))
        return found[-1][2]

    model = quality.co_train(text[:40], page[:40], label[:40], surest)
    # The first call finds what sorting the whole pool gives.
    models, many, first = found[0]
    for (teacher, value), rows in first.items():
        p = quality.probability((text, page)[teacher][40:], models[teacher])
        order = np.argsort(-(p if value else 1 - p), kind="stable")[:many[value]] + 40
        assert np.array_equal(rows[0], text[order]) and np.array_equal(rows[1], page[order])
    taught = np.concatenate([rows[0] for *_, kinds in found[1:] for rows in kinds.values()])
    assert len(np.unique(taught, axis=0)) >= len(taught) / 2
    alone = quality.fit_logistic(page[:40], label[:40])
    right = lambda weights: ((quality.probability(page[40:], weights) >= 0.5) == label[40:]).mean()
    assert right(model.page) >= right(alone) - 0.005 and right(model.page) > 0.9


def test_odd_rows_for_quality(spark):
    schema = "doc_id long, text string, source string, lang string, quality int, score string"
    docs = spark.createDataFrame([(1, None, None, None, 1, "x"), (2, "", "s", "en", None, None), (2, "", "s", "en", None, None), (None, "a", None, None, 0, None)], schema)
    assert [r.accepted for r in quality.classify_documents(docs, docs).collect()] == [True] * 4
    assert quality.classify_documents(docs.limit(0), docs.limit(0)).count() == 0
