"""Toxicity scores from a subsequence string kernel.

Two words are similar when they share letter triples in order, also with gaps:
every gap costs a factor, so ``idiot`` stays close to ``id-i0iot``. A support
vector machine over this kernel learns from labelled texts which of their sentences,
and there which words, make them toxic. It is trained on Nystroem features
(similarities to landmark words), which makes it a weighted sum of landmarks,
and that sum folds into one weight per letter triple. Scoring a text is then a
table lookup per triple.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.logistic import fit_logistic, probability
from gleaner.llm.tables import corpus_table, map_rows, written

DECAY = 0.6
# Letters of a triple lie within this many characters.
SPAN = 6
# Longer runs without white space count as several words.
LONGEST_WORD = 24
PIECE_CHARS = 1 << 20
# Toxic texts that must hold a word before it can speak for them.
LEAST_TEXTS = 3
# It must speak for a share of toxic texts so many times the share of clean texts that hold it.
CLEAN_USES = 10
OTHER_SIGN = 63
_OFFSETS = [(a, b, DECAY ** (b + 1)) for b in range(2, SPAN) for a in range(1, b)]


class ToxicityModel(NamedTuple):
    triples: np.ndarray
    bias: float
    weights: np.ndarray


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """Character codes: 0 white space, a-z, 36 groups of other letters, other signs."""
    def code(c: str) -> int:
        if "a" <= c <= "z":
            return ord(c) - 96
        return 0 if c.isspace() else 27 + ord(c) % 36 if c.isalpha() else OTHER_SIGN
    return np.array([code(chr(i)) for i in range(1 << 16)], dtype=np.int32)


def _encode(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _codes()[np.minimum(points, 0xFFFF)]


def word_similarities(codes: np.ndarray, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, sum of triple weights over the word's own length) of each word in ``codes``.

    Letters spelled out one by one ("a b c") are put together first.
    """
    space = codes == 0
    padded = np.concatenate([[True, True], space, [True, True]])
    alone = space & padded[:-4] & padded[4:] & ~padded[1:-3] & ~padded[3:-1]
    codes = codes[~alone]
    space = codes == 0
    first = ~space & np.concatenate([[True], space[:-1]])
    begin = np.maximum.accumulate(np.where(first, np.arange(len(codes)), 0))
    first |= ~space & ((np.arange(len(codes)) - begin) % LONGEST_WORD == 0)
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0)
    word = np.cumsum(first) * ~space
    total = np.zeros(len(codes), dtype=np.float32)
    for a, b, factor in _OFFSETS:
        if len(codes) > b:
            index = (codes[:-b] << 12) | (codes[a:len(codes) - b + a] << 6) | codes[b:]
            total[:-b] += np.where(word[:-b] == word[b:], triples[index] * np.float32(factor), 0)
    letters = np.add.reduceat((codes != 0) & (codes != OTHER_SIGN), starts, dtype=np.int64)
    return starts, np.add.reduceat(total, starts) / _length_norm(letters)


def _length_norm(letters: np.ndarray) -> np.ndarray:
    """The kernel's norm of a word of so many different letters."""
    return np.sqrt(sum(np.maximum(letters - b, 0) * factor**2 for _, b, factor in _OFFSETS) + 0.01)


def triple_weights(word: str) -> np.ndarray:
    """A word as weights of letter triples: the kernel's own feature space."""
    codes, out = _encode(word), np.zeros(1 << 18, dtype=np.float32)
    for a, b, factor in _OFFSETS:
        for i in range(len(codes) - b):
            triple = codes[i], codes[i + a], codes[i + b]
            if OTHER_SIGN not in triple:
                out[triple[0] << 12 | triple[1] << 6 | triple[2]] += factor
    return out / np.float32(_length_norm(np.array([len(codes)]))[0])


class LabelledTexts(NamedTuple):
    """Labelled texts as sets of words.

    ``clean`` counts the clean texts that hold each of ``words``; each item of
    ``toxic`` lists the places in ``words`` of one toxic text's words.
    """
    words: list[str]
    clean: np.ndarray
    toxic: list[np.ndarray]
    clean_texts: int


def _separate(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights of the support vector machine, the bias last. A row may stand
    on both sides, with the costs ``toxic`` and ``clean``."""
    rows = np.concatenate([np.flatnonzero(toxic), np.flatnonzero(clean)])
    label = np.where(np.arange(len(rows)) < np.count_nonzero(toxic), 1.0, -1.0)
    cost = np.concatenate([toxic[toxic > 0], clean[clean > 0]])
    sides = np.hstack([features[rows], np.ones((len(rows), 1))])
    penalty = np.full(sides.shape[1], 1.0)
    penalty[-1] = 1e-3
    weights = np.zeros(sides.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = label * (sides @ weights) < 1
        own = sides[inside] * cost[inside, None]
        new = np.linalg.solve(np.diag(penalty) + sides[inside].T @ own, own.T @ label[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def witnesses(toxic: list[np.ndarray], margins: np.ndarray, size: int) -> np.ndarray:
    """For how many toxic texts each word speaks: a text's most toxic word does,
    and the next one if it is toxic too."""
    found = np.zeros(size)
    for places in toxic:
        first, *others = places[np.argsort(-margins[places], kind="stable")[:2]]
        found[first] += 1
        found[[o for o in others if margins[o] > 0]] += 1
    return found


def fit_texts(texts: LabelledTexts, landmarks: int = 120, turns: int = 3) -> tuple[np.ndarray, float]:
    """The support vector machine: weights of letter triples, and the bias.

    A sentence is as toxic as its most toxic word, and a text as its most toxic
    sentence; no label says which word that is. So all words of toxic texts start as
    toxic, and as clean as often as clean texts hold them. Each further turn
    takes only the words that the last machine finds most toxic in each toxic
    text, unless clean texts hold them too often.
    """
    words, clean, size = texts.words, texts.clean.astype(float), len(texts.words)
    codes, columns = _encode("\n\n".join(words)), {}
    held = np.bincount(np.concatenate(texts.toxic), minlength=size)
    share = texts.clean_texts / len(texts.toxic)
    toxic_cost, clean_cost = held * share, clean
    leading = (held * share - clean) / np.sqrt(held * share + clean + 1)
    spread = np.linspace(0, size - 1, landmarks // 4).astype(int)
    hardest = spread
    for turn in range(turns):
        best = [k for k in np.argsort(-leading, kind="stable")[:landmarks // 2] if leading[k] > 0]
        chosen = list(dict.fromkeys([*map(int, best), *map(int, hardest), *map(int, spread)]))
        for k in chosen:
            if k not in columns:
                columns[k] = word_similarities(codes, triple_weights(words[k]))[1].astype(np.float32)
        similar = np.stack([columns[k] for k in chosen], axis=1)
        values, vectors = np.linalg.eigh(similar[chosen].astype(np.float64))
        usable = values > 1e-4 * values.max()
        root = vectors[:, usable] / np.sqrt(values[usable])
        features = similar @ root
        weights = _separate(features, toxic_cost, clean_cost)
        margins = features @ weights[:-1] + weights[-1]
        speaking = witnesses(texts.toxic, margins, size)
        leading = np.where(speaking * share > CLEAN_USES * clean, speaking, 0)
        if not leading.any():
            break
        clean_cost = np.where(leading > 0, clean, np.minimum(clean, 3))
        toxic_cost = leading * clean_cost.sum() / leading.sum() / 8
        hardest = np.argsort(-np.where((leading == 0) & (clean > 0), margins, -np.inf), kind="stable")[:landmarks // 4]
    triples = np.zeros(1 << 18, dtype=np.float32)
    for k, weight in zip(chosen, root @ weights[:-1]):  # one landmark's table at a time
        triples += np.float32(weight) * triple_weights(words[k])
    return triples, float(weights[-1])


def _margins(words: list[str], triples: np.ndarray, bias: float) -> np.ndarray:
    return word_similarities(_encode("\n\n".join(words)), triples)[1] + bias


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = text.rfind(" ", start + 1, start + PIECE_CHARS)
        cut = cut if cut > 0 else start + PIECE_CHARS
        yield text[start:cut]
        start = cut
    yield text[start:]


def document_features(text: str | None, triples: np.ndarray, bias: float) -> tuple[float, float]:
    """The most toxic word's margin, and the logarithm of the number of toxic words."""
    most, toxic = -2.0, 0
    for piece in _pieces(text or ""):
        margins = word_similarities(_encode(piece), triples)[1] + bias
        most, toxic = max(most, float(margins.max(initial=-2.0))), toxic + int((margins > 0).sum())
    return min(most, 3.0), float(np.log1p(toxic))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_words: int = 30_000) -> ToxicityModel | None:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    Uses at most ``max_documents`` labelled documents, taken by a hash of
    doc_id, ``max_words`` of their clean words and as many words of toxic ones. A doc_id with several labels
    is toxic if one says so. Near copies count as one text. Words found in fewer than three toxic texts
    can't speak for one. None if there are no such words or no clean ones, as without labels.
    """
    sample = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    split = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w).between(3, LONGEST_WORD))
    least = [F.array_min(F.transform("words", lambda w, seed=seed: F.xxhash64(F.lit(seed), w))) for seed in range(3)]
    single = (texts.select("toxic", split.alias("words")).filter("size(words) > 0")
              .groupBy("toxic", F.xxhash64(*least).alias("text_key")).agg(F.min("words").alias("words")))
    single = written(single, "toxicity-texts")
    known = written(single.select("toxic", "text_key", F.explode("words").alias("word")).groupBy("word")
                    .agg(F.collect_list(F.when(F.col("toxic") == 1, F.col("text_key"))).alias("toxic_texts"),
                         F.sum(1 - F.col("toxic")).alias("clean")), "toxicity-words")
    telling = (known.filter(F.size("toxic_texts") >= LEAST_TEXTS)
               .orderBy(F.desc(F.size("toxic_texts")), "word").limit(max_words).collect())
    only_clean = known.filter((F.size("toxic_texts") < LEAST_TEXTS) & (F.col("clean") > 0)).select("word", "clean")
    clean = only_clean.orderBy(F.xxhash64("word"), "word").limit(max_words).collect()
    clean_texts = single.filter("toxic = 0").count()
    if not telling or not clean_texts:
        return None
    places: dict[int, list[int]] = {}
    for place, row in enumerate(telling):
        for key in row.toxic_texts:
            places.setdefault(key, []).append(place)
    toxic = [np.array(p) for p in places.values()]

    def fitted(others: list) -> tuple[np.ndarray, float]:
        rows = [*telling, *others]
        return fit_texts(LabelledTexts([r.word for r in rows], np.array([r.clean for r in rows]), toxic, clean_texts))

    triples, bias = fitted(clean)
    # Once more with the clean words that the first machine finds hardest.
    hard = map_rows(only_clean, ["word", "clean"], lambda ws, ns: zip(ws, ns, _margins(ws, triples, bias).tolist()),
                    "word string, clean long, margin double")
    hardest = hard.orderBy(F.desc("margin"), "word").limit(max_words // 5).collect()
    listed = {r.word for r in hardest}
    triples, bias = fitted([*hardest, *(r for r in clean if r.word not in listed)])
    seen = map_rows(texts, ["text", "toxic"],
                    lambda ts, ys: ((*document_features(t, triples, bias), int(y)) for t, y in zip(ts, ys)),
                    "most double, many double, toxic int").toPandas().to_numpy()
    return ToxicityModel(triples, bias, fit_logistic(seen[:, :2], seen[:, 2]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """How likely every row of ``docs`` (doc_id, text) is toxic, from its whole text.

    Null and empty texts have no words and get the lowest score the model gives;
    without a model all scores are 0. Repeated rows are scored each.

    Returns doc_id, score (0 to 1).
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    # 1 MB whatever the corpus: a weight per letter triple.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(ids: list, texts: list) -> Iterator[tuple]:
        triples, bias, weights = shared.value
        features = np.array([document_features(t, triples, bias) for t in texts]).reshape(-1, 2)
        yield from zip(ids, probability(features, weights).tolist())

    return map_rows(docs, ["doc_id", "text"], scores, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole document table, from a model that never sees the
    labels of a third of it: those rows are ``held_out``."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
