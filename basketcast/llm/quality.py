"""Text quality from trusted good texts and unlabelled ones.

Positive-unlabelled learning needs no examples of bad text. Unlabelled web text is a
mixture of good and bad; with the share of good text in it (the class prior, estimated
here) the risk on bad text is what remains of the risk on the unlabelled after that on
the good is taken off. A flexible model can push this remainder below zero, which only
means overfitting, so it is kept at zero or above (the non-negative risk estimator).
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm import textbytes

#: Texts of each kind, trusted and unlabelled, from which a model is trained.
TRAINING_TEXTS = 15_000

_CLASSES = [
    textbytes.byte_class(c)
    for c in (r"[^A-Z]", r"[^a-z]", r"[^0-9]", r"[^.,;:'-]", r"[^!?]", r"[^|<>{}\[\]\\/=_]", r"[^#$%&*+@^~]", r"[^ ]", r"[^\n\t\r]", r"[\x00-\x7F]")
]
N_FEATURES = len(_CLASSES) + 8


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of numbers for each text of a block: its mix of characters, and how its words vary and repeat."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    out = np.zeros((n, N_FEATURES))
    for k, members in enumerate(_CLASSES):
        total = np.concatenate(([0], np.cumsum(members[data])))
        out[:, k] = np.sqrt(np.diff(total[offsets]) / np.maximum(size, 1))
    data = textbytes.LOWER[data]
    starts, ends, first = textbytes.spans(data, offsets, textbytes.BLANK_WORDS)
    words = textbytes.RangeHashes(data).of(starts, ends)
    text = np.repeat(np.arange(n), np.diff(first))
    count = np.maximum(np.diff(first), 1)

    def share(flags):
        return np.bincount(text, flags, n) / count

    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    distinct = ~pd.Series(textbytes.mix(words + textbytes.mix(text.astype(np.uint64)))).duplicated().to_numpy()
    length = (ends - starts).astype(float)
    mean = share(length)
    out[:, len(_CLASSES) :] = np.column_stack(
        [
            np.log1p(size), np.log1p(np.diff(first)), mean, np.sqrt(np.maximum(share(length**2) - mean**2, 0)),
            share(again), share(distinct), np.log1p(np.bincount(text, distinct, n)), share(length == 1),
        ]
    )
    return out


def _features_of(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, N_FEATURES))] + [features(data, offsets) for _, data, offsets in textbytes.blocks(column)])


class QualityModel:
    """A network with one hidden layer over standardised features; small enough to travel with a task."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, hidden: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.weights = [rng.normal(0, 1 / np.sqrt(len(mean)), (len(mean), hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]

    def _forward(self, x: np.ndarray):
        a, b, c, d = self.weights
        inner = np.tanh(np.clip((x - self.mean) / self.spread, -8, 8) @ a + b)
        return inner, inner @ c + d

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(x)[1])

    def fit(self, x: np.ndarray, slope, epochs: int, batch: int = 1000, rate: float = 0.005, seed: int = 7) -> QualityModel:
        """Adam on mini-batches; ``slope(rows, logits)`` is the derivative of the risk by each logit."""
        rng, moments, step = np.random.default_rng(seed), [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                inner, logit = self._forward(x[rows])
                by_logit = slope(rows, logit)
                by_inner = np.outer(by_logit, self.weights[2]) * (1 - inner**2)
                scaled = np.clip((x[rows] - self.mean) / self.spread, -8, 8)
                slopes = [scaled.T @ by_inner, by_inner.sum(0), inner.T @ by_logit, by_logit.sum(keepdims=True)]
                step += 1
                for w, g, m in zip(self.weights, slopes, moments):
                    g = g + 1e-4 * w
                    m[0] = 0.9 * m[0] + 0.1 * g
                    m[1] = 0.999 * m[1] + 0.001 * g**2
                    w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        return self


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores that tell both samples apart.

    Good texts fall above any score as often among the unlabelled as in their own sample, times
    the prior; bad ones only add to that. So the smallest ratio of the two shares bounds the prior.
    """
    bounds = np.quantile(good, np.linspace(0, 0.3, 61))
    ratios = [(unlabelled >= b).mean() / (good >= b).mean() for b in bounds]
    return float(np.clip(min(ratios), 0.05, 0.98))


def train(good: np.ndarray, unlabelled: np.ndarray, hidden: int = 16, epochs: int = 40) -> tuple[QualityModel, float]:
    """A model from the features of trusted and of unlabelled texts, and the estimated class prior.

    With fewer than two texts of either kind there is nothing to learn: the model then scores
    every text 0.5, which rejects none.
    """
    if min(len(good), len(unlabelled)) < 2:
        logging.getLogger(__name__).warning("too few texts to learn from: every text will score 0.5")
        model = QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), hidden)
        model.weights[2][:] = 0
        return model, 0.5
    x = np.concatenate([good, unlabelled])
    epochs = max(epochs, 150_000 // len(x))  # small samples need as many steps
    known = np.arange(len(x)) < len(good)
    mean, spread = x.mean(0), x.std(0) + 1e-6

    half = slice(0, None, 2)  # the other half of each sample gives the prior, unseen in this training
    both, told = np.concatenate([good[half], unlabelled[half]]), np.arange(len(x)) < len(good[half])
    apart = QualityModel(mean, spread, hidden).fit(both, lambda rows, z: (sigmoid(z) - told[rows]) / len(rows), epochs)
    prior = class_prior(apart.score(good[1::2]), apart.score(unlabelled[1::2]))

    def slope(rows, z):
        p = known[rows]
        n_good, n_rest = max(1, p.sum()), max(1, (~p).sum())
        as_bad = np.logaddexp(0, z)  # the loss if the text is bad
        bad_risk = as_bad[~p].sum() / n_rest - prior * as_bad[p].sum() / n_good
        bad_slope = np.where(p, -prior / n_good, 1 / n_rest) * sigmoid(z)
        if bad_risk < 0:
            return -bad_slope  # step back from overfitting
        return np.where(p, prior / n_good * (sigmoid(z) - 1), 0) + bad_slope

    return QualityModel(mean, spread, hidden).fit(x, slope, epochs), prior


def train_on_tables(docs: DataFrame, trusted: DataFrame, max_texts: int = TRAINING_TEXTS) -> tuple[QualityModel, float]:
    """Train from ``docs`` (``doc_id``, ``text``), of which ``trusted`` (``doc_id``) are known to be good.

    At most ``max_texts`` trusted and as many other texts are used, chosen by a hash of their ids.
    Either table may be empty; see :func:`train`.
    """
    draw = F.xxhash64("doc_id", F.lit("sample"))
    good, rest = (
        ids.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(draw, "doc_id").limit(max_texts)
        for ids in (trusted, docs)
    )
    good, rest = good.withColumn("good", F.lit(True)), rest.withColumn("good", F.lit(False))
    # The sample is bounded, so it may be broadcast and its features collected.
    sample = docs.select("doc_id", "text").join(F.broadcast(good.union(rest)), "doc_id").select("good", "text")

    def measure(batches):
        for batch in batches:
            rows = _features_of(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["good", "x"])

    found = sample.mapInArrow(measure, "good boolean, x array<double>").orderBy(F.xxhash64("x")).toPandas()
    x = np.array(found["x"].to_list(), float).reshape(-1, N_FEATURES)
    is_good = found["good"].to_numpy(bool)
    return train(x[is_good], x[~is_good])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, of any type, ``text`` and its ``score`` (0 to 1, higher is better); a null text is empty."""

    def score(batches):
        for batch in batches:
            yield batch.append_column("score", pa.array(model.score(_features_of(batch.column(1)))))

    schema = docs.select("doc_id", "text", F.lit(0.0).alias("score")).schema
    return docs.select("doc_id", "text").mapInArrow(score, schema)
