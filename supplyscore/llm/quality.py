"""Text quality by supervised subword embeddings.

A document is the average of learned vectors for its words, for the character
n-grams inside them and for words that repeat the one before; a softmax layer
turns the average into the probability of good text. All is trained together
by stochastic gradient descent. As the output layer is linear, a trained model
folds into one number for each hash bucket, and a document's score needs the
mean of those numbers only.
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
from supplyscore.llm.training import training_texts

BUCKET_BITS, DIMENSIONS = 18, 8
NGRAMS = (2, 4)
#: Bound of the training sample, in documents of each label.
MOST_PER_LABEL = 2500

#: Scores from here on mean good text.
GOOD_SCORE = 0.5

_REPEATED = 1  # bucket of a word that repeats the one before
_SHIFT = np.uint64(64 - BUCKET_BITS)


def _features(texts: text.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of features in order of the texts, and where each text's begin, for each kind of feature."""
    found = text.words(texts, fold_case=False)
    words = found.hashes >> _SHIFT
    again = np.append(False, found.hashes[1:] == found.hashes[:-1])[: len(words)]
    again[found.bounds[found.bounds < len(words)]] = False  # the word before is another text's
    words[again] = _REPEATED
    yield words, found.bounds
    lengths = found.ends - found.starts
    for n in NGRAMS:
        times = np.maximum(lengths - n + 1, 0)
        ends = np.concatenate([[0], np.cumsum(times)])
        starts = np.arange(ends[-1]) + np.repeat(found.starts - ends[:-1], times)
        yield text.mix(found.hashed(starts, starts + n)) >> _SHIFT, ends[found.bounds]


@dataclass
class QualityModel:
    """What each bucket adds to the logit of good text, and the bias."""

    values: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is good; texts without words have the score of no features."""
        logits = []
        for texts in text.slices(column):
            total, n = np.zeros(len(texts)), np.zeros(len(texts))
            for buckets, bounds in _features(texts):
                upto = np.concatenate([[0.0], np.cumsum(self.values[buckets], dtype=np.float64)])
                total += upto[bounds[1:]] - upto[bounds[:-1]]
                n += np.diff(bounds)
            logits.append(total / np.maximum(n, 1) + self.bias)
        return 1 / (1 + np.exp(-np.concatenate(logits))) if logits else np.zeros(0)


def fit(examples: list[tuple[str, int]], epochs: int = 8, rate: float = 0.5, seed: int = 5) -> QualityModel:
    """Learn from pairs of text and label (1: good). Labels weigh alike, however many each has."""
    docs = []
    for value, label in examples:
        buckets = [b for texts in text.slices(pa.array([value])) for b, _ in _features(texts)]
        own, counts = np.unique(np.concatenate(buckets), return_counts=True)
        if len(own):
            docs.append((own.astype(np.int32), (counts / counts.sum()).astype(np.float32), int(label)))
    n = np.bincount([label for _, _, label in docs], minlength=2)
    if not n.all():
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 3.0 if n[1] or not n.any() else -3.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(docs)):
            own, shares, label = docs[i]
            hidden = shares @ vectors[own]
            odds = np.exp(output @ hidden + bias - (output @ hidden + bias).max())
            error = odds / odds.sum() - np.eye(2)[label]
            error *= len(docs) / (2 * n[label]) * step
            back = error @ output
            output -= np.outer(error, hidden).astype(np.float32)
            bias -= error * 0.1
            # The average is over many features; each moves by its share of the largest.
            vectors[own] -= np.outer(shares / shares.max(), back).astype(np.float32)
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs`` ``(doc_id, text)`` and ``labels`` ``(doc_id, quality)``."""
    return fit(training_texts(docs, labels.select("doc_id", F.col("quality").alias("label")), MOST_PER_LABEL))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality``, from 0 to 1, for its column ``text``; it replaces one of that name."""
    docs = docs.drop("quality")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte, whatever the training data
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("quality", pa.array(shared.value.scores(batch.column(place))))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("quality", T.DoubleType())]))
