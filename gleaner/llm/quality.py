"""A quality classifier trained by co-training.

Two classifiers see different sides of a document: one the content of its text,
the other what is known about the page without reading it (language, source,
length, lines). Each round, either looks through all unlabelled documents and
labels those it is surest about, and the other learns from them. Their
calibrated views together score every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.logistic import fit_logistic, probability
from gleaner.llm.tables import corpus_table, highest_scores, map_rows, written

ROUNDS = 4
# Pseudo-labels a view may add in a round, as a share of the labelled sample.
ADDED = 0.05
# How likely a pseudo-label must be.
SURE = 0.95
NAME_GROUPS = 16

_LOWER = bytes(range(97, 123))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_STOPS = b".,;:?'\"()-"
_SIGNS = bytes(b for b in range(33, 127) if b not in _LOWER + _UPPER + _DIGITS + _STOPS)


def text_view(data: bytes) -> list[float]:
    """What the text is made of; zeros for an empty one."""
    words = data.split()
    if not words:
        return [0.0] * 10
    n, solid = len(words), sum(map(len, words))
    share = lambda signs: (len(data) - len(data.translate(None, signs))) / solid
    distinct = len(set(words))
    return [1.0, share(_UPPER), share(_DIGITS), share(_STOPS), min(share(_SIGNS) * 5, 3.0), min(solid / n / 10, 3.0),
            # Longer texts repeat more words by nature.
            float(np.log(distinct / n)), float(np.log(distinct / n) / np.log(n + 1)),
            min(sum(map(eq, words, words[1:])) / n * 5, 3.0), float(np.log1p(n)) / 10]


def page_view(data: bytes, source: str | None, lang: str | None) -> list[float]:
    """Size, lines, source and language."""
    lines = data.count(b"\n") + 1
    names = np.zeros(2 * NAME_GROUPS)
    for start, name in ((0, source), (NAME_GROUPS, lang)):
        names[start + xxhash.xxh32_intdigest(name or "") % NAME_GROUPS] = 1.0
    size = float(np.log1p(len(data)))
    return [size / 10, (size / 10) ** 2, float(np.log(lines)) / 4, (size - float(np.log(lines))) / 10, *names]


class QualityModel(NamedTuple):
    text: np.ndarray
    page: np.ndarray
    views: np.ndarray


def _log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -12, 12)


# Given both views' weights and how many rows of each label to find, the features
# of the rows that each view is surest about, by (view, label).
Surest = Callable[[list[np.ndarray], dict[int, int]], dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]]


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, surest: Surest) -> QualityModel:
    """Fit both views on the labelled rows and on those that ``surest`` finds.

    A fifth of the labelled rows only calibrates the views and weighs them.
    """
    apart = np.arange(len(label)) % 5 == 0
    if len(set(label[apart])) < 2 or len(set(label[~apart])) < 2:
        apart = np.zeros(len(label), dtype=bool)
    sides = [text, page]
    known = [(own[~apart], label[~apart]) for own in sides]
    # As many of a label as it is common.
    many = {value: int(max(1, int(ADDED * len(label))) * np.mean(label == value)) for value in (0, 1)}
    for _ in range(ROUNDS):
        for (teacher, value), found in surest([fit_logistic(*k) for k in known], many).items():
            learner = 1 - teacher
            rows, labels = known[learner]
            known[learner] = (np.vstack([rows, found[learner]]), np.append(labels, np.full(len(found[learner]), float(value))))
    models = [fit_logistic(*k) for k in known]
    rest = apart if apart.any() else ~apart
    views = np.stack([_log_odds(own[rest], m) for own, m in zip(sides, models)], axis=1)
    return QualityModel(*models, fit_logistic(views, label[rest]))


def quality_features(docs: DataFrame) -> DataFrame:
    """Both views of every row of ``docs`` (doc_id, text, source, lang), written once."""
    def views(ids: list, texts: list, sources: list, langs: list) -> Iterator[tuple]:
        for doc_id, text, source, lang in zip(ids, texts, sources, langs):
            data = (text or "").encode()
            yield doc_id, text_view(data), page_view(data, source, lang)

    described = map_rows(docs, ["doc_id", "text", "source", "lang"], views, "doc_id long, text_view array<double>, page_view array<double>")
    return written(described.withColumn("row", F.monotonically_increasing_id()), "quality-features")


def _table(column: list, width: int) -> np.ndarray:
    return np.array(list(column), dtype=float).reshape(-1, width)


def _surest_of(unlabelled: DataFrame, widths: tuple[int, int]) -> Surest:
    """Looks through all of ``unlabelled`` at every call; no row is found twice."""
    taken: set[int] = set()

    def surest(models: list[np.ndarray], many: dict[int, int]):
        gone = frozenset(taken)

        def best(rows: list, texts: list, pages: list) -> Iterator[tuple]:
            free = np.array([row not in gone for row in rows])
            for teacher, view in enumerate((texts, pages)):
                p = probability(_table(view, widths[teacher]), models[teacher])
                for value, sure in ((0, 1 - p), (1, p)):
                    for n in np.argsort(-np.where(free, sure, 0), kind="stable")[:many[value]]:
                        if free[n] and sure[n] > SURE:
                            yield 2 * teacher + value, float(sure[n]), rows[n], texts[n], pages[n]

        found = map_rows(unlabelled, ["row", "text_view", "page_view"], best,
                         "kind int, score double, row long, text_view array<double>, page_view array<double>")
        # At most ``many`` rows of each kind are left.
        found = highest_scores(found, ["kind"], "row", max(many.values())).toPandas().sort_values(["kind", "rank"])
        out = {}
        for kind, own in found.groupby("kind"):
            own = own[own["rank"] <= many[kind % 2]]
            taken.update(own["row"].tolist())
            out[divmod(kind, 2)] = _table(own["text_view"], widths[0]), _table(own["page_view"], widths[1])
        return out

    return surest


def fit_quality(features: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityModel | None:
    """Train on at most ``max_labelled`` labelled documents, taken by a hash of
    doc_id, and on all unlabelled ones. Of several labels of a doc_id the better
    counts. None if the labels (doc_id, quality 0 or 1) don't hold both values."""
    labelled = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = (features.join(labelled, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "row").limit(max_labelled)).toPandas()
    if known["quality"].nunique() < 2:
        return None
    widths = len(known["text_view"][0]), len(known["page_view"][0])
    unlabelled = written(features.join(labelled, "doc_id", "left_anti").select("row", "text_view", "page_view"), "quality-unlabelled")
    return co_train(_table(known["text_view"], widths[0]), _table(known["page_view"], widths[1]), known["quality"].to_numpy(float),
                    _surest_of(unlabelled, widths))


def score_quality(features: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """The quality of every row of ``features``: score is the chance of label 1,
    ``accepted`` if it reaches ``least``. Without a model every row has score 1.

    Returns doc_id, score, accepted.
    """
    if model is None:
        return features.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("accepted"))

    def scores(ids: list, texts: list, pages: list) -> Iterator[tuple]:
        views = np.stack([_log_odds(np.array(texts, dtype=float), model.text), _log_odds(np.array(pages, dtype=float), model.page)], axis=1)
        for doc_id, score in zip(ids, probability(views, model.views).tolist()):
            yield doc_id, score, score >= least

    return map_rows(features, ["doc_id", "text_view", "page_view"], scores, "doc_id long, score double, accepted boolean")


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and score every row of ``docs`` (doc_id, text, source,
    lang); null texts count as empty, repeated rows are scored each."""
    features = quality_features(docs)
    return score_quality(features, fit_quality(features, labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole document table."""
    return classify_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
