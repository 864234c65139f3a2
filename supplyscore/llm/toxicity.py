"""Toxicity by non-negative positive-unlabelled learning.

Toxic examples are confirmed by people; everything else is unlabelled and may
hold more of them. The classifier is a logistic model over signs: words and
beginnings of words that toxic examples hold far more often than unlabelled
text does. It minimises the risk estimate of positive-unlabelled learning,

    prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic)),

in which the known share of toxic documents corrects for those hidden in the
unlabelled text, and the bound keeps the model from fitting noise.

A sign counts once for each document, however long, so a few insults in a
long text weigh as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscore.llm import text
from supplyscore.llm.training import held_out, training_texts

#: Bounds of the training sample, in documents.
MOST_TOXIC, MOST_UNLABELLED = 3000, 4000
MOST_SIGNS = 300
#: A sign is in so many toxic documents at least, and in this share of them.
LEAST_TOXIC, LEAST_SHARE = 4, 0.01
PREFIXES = (4, 5, 6)
#: Scores from here on mean toxic.
TOXIC_SCORE = 0.7

_FILTER_BITS = 20


def _signs(found: text.Words) -> np.ndarray:
    """For each word a row of hashes: of the word and of its beginnings (0: too short)."""
    rows = [found.hashes]
    for n in PREFIXES:
        longer = found.ends - found.starts >= n
        rows.append(np.where(longer, text.mix(found.hashed(found.starts, np.minimum(found.starts + n, found.ends))) + np.uint64(n), 0))
    return np.stack(rows, axis=1).astype(np.uint64)


def _documents(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct signs of each text."""
    for texts in text.slices(column):
        found = text.words(texts)
        signs = _signs(found)
        for begin, end in zip(found.bounds[:-1], found.bounds[1:]):
            yield np.unique(signs[begin:end])


@dataclass
class ToxicityModel:
    """Hashes of the signs in ascending order, their weights, and the bias."""

    signs: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; texts without words have the score of no signs."""
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        shift = np.uint64(64 - _FILTER_BITS)
        maybe[self.signs >> shift] = True
        logits = []
        for texts in text.slices(column):
            found = text.words(texts)
            signs = _signs(found)
            rows, which = np.nonzero(maybe[signs >> shift])
            hits = signs[rows, which]
            at = np.minimum(np.searchsorted(self.signs, hits), max(len(self.signs) - 1, 0))
            known = self.signs[at] == hits if len(self.signs) else np.zeros(0, bool)
            owners = np.searchsorted(found.bounds, rows[known], "right") - 1
            once = np.unique(owners * (len(self.signs) + 1) + at[known])
            owners, at = np.divmod(once, len(self.signs) + 1)
            logits.append(self.bias + np.bincount(owners, self.weights[at], len(texts)))
        return 1 / (1 + np.exp(-np.concatenate(logits))) if logits else np.zeros(0)


def _varied(documents: Iterator[np.ndarray]) -> list[np.ndarray]:
    """One of each group of near copies, whose words would pass for signs: of
    documents that agree in three MinHash values."""
    found = {}
    for own in documents:
        least = tuple(int(text.mix(own ^ np.uint64(seed)).min()) if len(own) else 0 for seed in (1, 2, 3))
        found.setdefault(least, own)
    return list(found.values())


def _chosen_signs(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Signs much more frequent in toxic documents, the most telling first in number."""
    if not toxic:
        return np.zeros(0, np.uint64)
    signs, in_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    kept = (in_toxic >= max(LEAST_TOXIC, LEAST_SHARE * len(toxic))) & (signs > 0)
    signs, in_toxic = signs[kept], in_toxic[kept]
    if not len(signs):
        return signs
    in_others = np.zeros(len(signs))
    for own in unlabelled:
        at = np.minimum(np.searchsorted(signs, own), len(signs) - 1)
        in_others[at[signs[at] == own]] += 1
    share, base = in_toxic / len(toxic), (in_others + 1) / (len(unlabelled) + 1)
    gain = np.where(share > 3 * base, in_toxic * np.log(share / base), 0)
    best = np.argsort(-gain, kind="stable")[:MOST_SIGNS]
    return np.sort(signs[best[gain[best] > 8]])


def fit(toxic: list[str], unlabelled: list[str], prior: float, steps: int = 600, rate: float = 0.05) -> ToxicityModel:
    """Learn from confirmed toxic texts and unlabelled ones, of which a share ``prior`` is toxic."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -4.0)
    docs = [_varied(_documents(pa.array(x, pa.string()))) for x in (toxic, unlabelled)]
    signs = _chosen_signs(*docs)
    positive, other = (np.stack([np.isin(signs, own, assume_unique=True) for own in part]).astype(np.float32) for part in docs)
    weights, bias = np.zeros(len(signs), np.float32), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(signs) + 1))
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-(x @ weights + bias))) for x in (positive, other))
        # Gradients of the mean logistic losses by the logit.
        as_toxic, toxic_as_clean, all_as_clean = (p - 1) / len(p), p / len(p), u / len(u)
        clean_risk = np.log1p(-np.minimum(u, 1 - 1e-7)).mean() * -1 + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        if clean_risk >= 0:
            by_positive, by_other = prior * (as_toxic - toxic_as_clean), all_as_clean
        else:  # step back from the overfitted part
            by_positive, by_other = prior * toxic_as_clean, -all_as_clean
        slope = np.append(by_positive @ positive + by_other @ other + 1e-5 * weights, by_positive.sum() + by_other.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1].astype(np.float32)
        bias -= float(move[-1])
    return ToxicityModel(signs, weights.astype(np.float64), bias)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` ``(doc_id, text)`` and ``labels`` ``(doc_id, toxic)``.

    Toxic examples are labels of 1; the text of any document that is not held
    out is unlabelled text. The prior is the share of 1 among usable labels.
    Without toxic examples every text gets a low score.
    """
    usable = labels.where("toxic is not null").where(~held_out(F.col("doc_id")))
    prior = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = training_texts(docs, usable.where("toxic = 1").select("doc_id", F.lit(1).alias("label")), MOST_TOXIC)
    others = training_texts(docs, docs.select("doc_id", F.lit(0).alias("label")), MOST_UNLABELLED)
    return fit([t for t, _ in toxic], [t for t, _ in others], min(max(prior, 1e-3), 0.5))


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``, from 0 to 1, for its column ``text``; it replaces one of that name."""
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MOST_SIGNS signs
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(into, pa.array(shared.value.scores(batch.column(place))))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))
