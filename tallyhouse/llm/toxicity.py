"""A toxicity classifier from confirmed toxic texts and unlabelled ones.

Most corpora have a list of texts known to be toxic, and no reliable list of
clean ones.  The classifier treats the rest as a mixture with a known share of
toxic texts (the class prior): it subtracts that share's expected loss from the
loss over unlabelled texts, and keeps the remainder from falling below zero,
which would be overfitting (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import fold, only

BUCKETS = 1 << 20
_WORDS = re.compile(r"\w+")


def word_features(word: str) -> set[int]:
    """Hashed features of a word: itself, and its first four and five letters, for inflected forms."""
    return {zlib.crc32(f"{len(p)}{p}".encode()) % BUCKETS for p in ("=" + word, word[:4], word[:5])}


def _distinct_words(text: str | None) -> set[str]:
    return set(_WORDS.findall((text or "").lower()))


@dataclass(frozen=True)
class Model:
    """Linear weights over hashed word features; `score` is the estimated probability that a text is toxic."""

    bias: float
    weights: dict[int, float]


class _WordWeights(dict):
    def __init__(self, model: Model, limit: int = 1_000_000):
        super().__init__()
        self.model, self.limit = model, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = sum(self.model.weights.get(f, 0.0) for f in word_features(word))
        return value


def fit(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
    n_features: int = 5000, least_errors: float = 5.0, steps: int = 400, rate: float = 0.05, shrink: float = 2e-4,
) -> Model:
    """Minimises the non-negative positive-unlabelled risk of a linear model with logistic loss.

    Each text is an array of feature ids, repeated as often as its distinct words have them.
    `prior` is the share of toxic texts among the unlabelled.  At most `n_features`
    features are used, and only those whose shares in the two samples lie at
    least `least_errors` standard errors apart.
    """
    texts = positive + unlabelled
    n_pos, n = len(positive), len(texts)
    if not n_pos or not unlabelled:
        return Model(float(np.log(prior / (1 - prior))), {})
    # Features that tell the two samples apart best, by the difference of their shares in standard errors.
    in_pos, in_all = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for i, text in enumerate(texts):
        seen = np.unique(text)
        in_all[seen] += 1
        if i < n_pos:
            in_pos[seen] += 1
    share = (in_all + 1) / (n + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_pos + 1 / (n - n_pos)))
    apart = np.where(in_all >= 4, np.abs(in_pos / n_pos - (in_all - in_pos) / (n - n_pos)) / error, 0)
    chosen = np.argsort(-apart, kind="stable")[: min(n_features, int((apart >= least_errors).sum()))]
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    # Text by text, so that only the chosen features are ever held together.
    used = [places[places >= 0] for places in map(place.__getitem__, texts)]
    row, column = np.repeat(np.arange(n), [len(t) for t in used]), np.concatenate(used)

    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    softplus = lambda x: np.logaddexp(0, x)
    w, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    is_pos = np.arange(n) < n_pos
    for step in range(1, steps + 1):
        f = bias + np.bincount(row, w[column], minlength=n)
        negative_risk = softplus(f[~is_pos]).mean() - prior * softplus(f[is_pos]).mean()
        g = np.where(is_pos, -prior * sigmoid(f) / n_pos, sigmoid(f) / (n - n_pos))  # of the negative part
        if negative_risk >= 0:
            g = g - np.where(is_pos, prior * sigmoid(-f) / n_pos, 0)
        else:
            g = -g
        gradient = np.append(np.bincount(column, g[row], minlength=len(w)), g.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
        w = np.sign(w) * np.maximum(np.abs(w) - shrink, 0)
    return Model(float(bias), {int(c): float(x) for c, x in zip(chosen, w) if x})


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            counts = Counter(f for word in _distinct_words(text) for f in word_features(word))
            rows.append(np.fromiter(counts.elements(), np.uint32, counts.total()).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["positive", "features"])


def train(
    docs: DataFrame, labels: DataFrame, max_positive: int = 4000, max_unlabelled: int = 8000, prior: float | None = None
) -> Model:
    """Learns from the documents whose label is toxic and from a sample of all documents.

    `labels` has `doc_id` and `toxic` (0, 1 or null).  At most `max_positive`
    toxic and `max_unlabelled` other rows are used, those whose ids hash lowest,
    so the sample doesn't depend on partitions.  `prior` defaults to the toxic
    share of the labels.  Without toxic labels, all texts get a score near 0.
    """
    known = only(labels, "doc_id", "toxic").where("doc_id is not null and toxic is not null")
    if prior is None:
        prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    lowest = lambda df, n: df.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    positive = lowest(known.where("toxic = 1"), max_positive).withColumn("positive", F.lit(True))
    other = lowest(only(docs, "doc_id").where("doc_id is not null"), max_unlabelled).withColumn("positive", F.lit(False))
    sample = F.broadcast(positive.union(other))  # at most max_positive + max_unlabelled ids
    texts = only(docs, "doc_id", "text").join(sample, "doc_id").select("positive", "text")
    rows = texts.mapInArrow(_featured, "positive boolean, features binary").collect()
    features = {kind: [np.frombuffer(r.features, np.uint32) for r in sorted(rows) if r.positive is kind] for kind in (True, False)}
    return fit(features[True], features[False], prior)


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = _WordWeights(model)
        for batch in batches:
            # Sorted sums make equal texts score the same in every task.
            margins = [sum(sorted(filter(None, map(weight.__getitem__, _distinct_words(t))))) for t in batch.column(1).to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(margins, np.float64) + model.bias, -40, 40)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document `doc_id` and `score`, from 0 to 1, over its whole text.

    Needs `doc_id` and `text`; other columns are ignored.  A null or empty text
    has the score of a text without any telling word.  Each row gives one row.
    """
    return only(docs, "doc_id", "text").mapInArrow(_scored(model), "doc_id long, score double")


def held_out_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores for all documents from a model that never saw a third of them.

    Returns `doc_id`, `held_out` (true for that third), `score` and `predicted`
    (1 from `threshold` on).
    """
    seen = lambda df: df.where(fold(df["doc_id"], 3) != 1)
    model = train(seen(docs), seen(labels))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below `threshold`, with all their columns; a null doc_id is dropped.

    Rows that share a doc_id stay only if none of their texts reaches the threshold.
    """
    worst = score(docs, train(docs, labels)).groupBy("doc_id").agg(F.max("score").alias("score"))
    return docs.join(worst.where(F.col("score") < threshold).select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
