"""Language of texts by a linear-chain conditional random field over words.

Each word gets a language; a text may switch between languages. A word speaks
for a language through its beginnings and ends (affixes), its character
trigrams, itself, and a lexicon of words that training texts hold in one
language only. Learned transitions say how likely a switch is. The
forward-backward algorithm gives each word's probabilities, and the mean over
a text's words gives its language and score.

Forward-backward runs over all texts of a slice at once: chains are cut into
blocks, a product of transition matrices carries each block's effect, and so
the number of steps depends on the block length, not on that of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscore.llm import text
from supplyscore.llm.training import training_texts

BUCKET_BITS = 17
AFFIXES = (1, 2, 3, 4)
BLOCK_WORDS = 32
#: Texts handled at once: small enough for the work arrays to stay in cache.
SLICE_BYTES = 1 << 17
#: Bound of the training sample, in documents of each language.
MOST_PER_LANGUAGE = 400
#: Language of texts without letters.
UNDETERMINED = "und"

_SHIFT = np.uint64(64 - BUCKET_BITS)
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Features:
    """Buckets of words: a row of ``columns`` for each, where bucket 0 stands for
    a feature that it is too short for, and its trigrams, ``bounds[i]`` to ``bounds[i + 1]``."""

    columns: np.ndarray
    trigrams: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        lengths = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[rows] - bounds[:-1], lengths)
        return Features(self.columns[rows], self.trigrams[at], bounds)


def _features(found: text.Words) -> Features:
    starts, ends = found.starts, found.ends
    columns = [found.hashes >> _SHIFT]

    def add(begin: np.ndarray, end: np.ndarray, kind: int) -> None:
        fits = (begin >= starts) & (end <= ends)
        hashes = text.mix(found.hashed(np.clip(begin, starts, ends), np.clip(end, starts, ends)) + np.uint64(kind))
        columns.append(np.where(fits, hashes >> _SHIFT, 0))

    for n in AFFIXES:
        add(starts, starts + n, n)
        add(ends - n, ends, 10 + n)
    # The affixes hold the first trigram.
    lengths = np.maximum(ends - starts - 3, 0)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    begin = np.arange(bounds[-1]) + np.repeat(starts + 1 - bounds[:-1], lengths)
    trigrams = text.mix(found.hashed(begin, begin + 3) + np.uint64(20)) >> _SHIFT
    return Features(np.stack(columns, axis=1).astype(np.int32), trigrams.astype(np.int32), bounds)


@dataclass
class LanguageModel:
    """Languages with the weights of their features (bucket 0 weighs nothing),
    of the lexicon (words in ascending order of their hashes, and the language
    of each) and of transitions."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    lexicon_language: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def in_lexicon(self, hashes: np.ndarray) -> np.ndarray:
        """The lexicon's language of each word, or the number of languages."""
        none = len(self.languages)
        if not len(self.lexicon):
            return np.full(len(hashes), none)
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == hashes, self.lexicon_language[at], none)

    def evidence(self, features: Features, listed: np.ndarray) -> np.ndarray:
        """What each word says for each language, as logarithms."""
        total = self.lexicon_weights[listed]
        for column in features.columns.T:
            total = total + self.weights[column]
        long = np.flatnonzero(np.diff(features.bounds))
        if len(long):
            total[long] += np.add.reduceat(self.weights[features.trigrams], features.bounds[long])
        return total

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; without letters it is ``und`` with a score of 0."""
        names, scores = [], []
        for texts in text.slices(column, SLICE_BYTES):
            found = text.words(texts)
            means = np.zeros((len(texts), max(len(self.languages), 1)))
            if len(found.starts) and self.languages:
                shares = posteriors(self.evidence(_features(found), self.in_lexicon(found.hashes)), found.bounds, self.transitions)
                upto = np.concatenate([np.zeros((1, means.shape[1])), np.cumsum(shares, axis=0)])
                counts = np.maximum(np.diff(found.bounds), 1)
                means = (upto[found.bounds[1:]] - upto[found.bounds[:-1]]) / counts[:, None]
            for row, mean in enumerate(means):
                own = texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes().decode("utf-8", "replace")
                known = self.languages and _LETTER.search(own)
                names.append(self.languages[int(mean.argmax())] if known else UNDETERMINED)
                scores.append(min(float(mean.max()), 1.0) if known else 0.0)
        return names, np.array(scores)


def posteriors(evidence: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of the labels of each word, for chains ``bounds[i]`` to ``bounds[i + 1]``."""
    labels = evidence.shape[1]
    chains = np.flatnonzero(np.diff(bounds))
    lengths = np.diff(bounds)[chains]
    blocks = -(-lengths // BLOCK_WORDS)
    first = np.concatenate([[0], np.cumsum(blocks)])
    # Place of each word in an array of blocks; the rest of a chain's last block is padding.
    rows = np.arange(len(evidence)) - np.repeat(bounds[chains], lengths) + np.repeat(first[:-1] * BLOCK_WORDS, lengths)
    emission = np.ones((first[-1] * BLOCK_WORDS, labels), evidence.dtype)
    emission[rows] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    real = np.zeros(len(emission), bool)
    real[rows] = True
    emission, real = emission.reshape(-1, BLOCK_WORDS, labels), real.reshape(-1, BLOCK_WORDS)
    step = np.exp(transitions - transitions.max()).astype(evidence.dtype)

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

    # Effect of each block on what enters it: the product of its steps.
    effect = np.broadcast_to(np.eye(labels, dtype=step.dtype), (len(emission), labels, labels)).copy()
    for t in range(BLOCK_WORDS):
        on = real[:, t]
        moved = (effect[on].reshape(-1, labels) @ step).reshape(-1, labels, labels)
        effect[on] = scaled(moved * emission[on, t][:, None, :])

    # What enters each block from before and from behind, over all chains at once.
    ahead, behind = np.ones_like(emission[:, 0]), np.ones_like(emission[:, 0])
    for k in range(1, int(blocks.max(initial=0))):
        later = first[:-1][blocks > k] + k
        ahead[later] = scaled(np.einsum("bi,bij->bj", ahead[later - 1], effect[later - 1]))
        earlier = first[1:][blocks > k] - 1 - k
        behind[earlier] = scaled(np.einsum("bij,bj->bi", effect[earlier + 1], behind[earlier + 1]))

    forward = np.empty_like(emission)
    for t in range(BLOCK_WORDS):
        on = real[:, t]
        ahead[on] = scaled((ahead[on] @ step) * emission[on, t])
        forward[:, t] = ahead
    for t in reversed(range(BLOCK_WORDS)):
        on = real[:, t]
        forward[on, t] = scaled(forward[on, t] * behind[on])
        behind[on] = scaled((behind[on] * emission[on, t]) @ step.T)
    return forward.reshape(-1, labels)[rows]


def transition_gradient(evidence: np.ndarray, truth: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """What raises the likelihood of ``truth`` for chains of equal length: its
    pairs of neighbouring labels less those expected, by forward-backward.

    ``evidence`` has an entry for each chain, word and label. Each chain follows a
    word that says nothing, as in ``posteriors``.
    """
    labels = len(transitions)
    emission, step = np.exp(evidence - evidence.max(axis=2, keepdims=True)), np.exp(transitions - transitions.max())
    ahead = [np.ones((len(evidence), labels))]
    for t in range(evidence.shape[1]):
        now = (ahead[-1] @ step) * emission[:, t]
        ahead.append(now / now.sum(axis=1, keepdims=True))
    before = step[:, truth[:, 0]]
    gradient = (before / before.sum(axis=0)) @ np.eye(labels)[truth[:, 0]]
    np.add.at(gradient, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    behind = np.ones((len(evidence), labels))
    for t in reversed(range(evidence.shape[1])):
        behind = emission[:, t] * behind
        pairs = ahead[t][:, :, None] * step * behind[:, None, :]
        gradient -= (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind = behind @ step.T
        behind /= behind.sum(axis=1, keepdims=True)
    return gradient


def fit(examples: list[tuple[str, str]], steps: int = 120, chains: int = 128, rate: float = 0.3, seed: int = 4) -> LanguageModel:
    """Learn from pairs of text and language.

    Chains of two blocks are put together from runs of words of different
    texts, so that the transitions learn what a switch looks like.
    """
    languages = sorted({language for _, language in examples})
    n = len(languages)
    features, hashes, owner = [], [], []
    for value, language in examples:
        for texts in text.slices(pa.array([value])):
            found = text.words(texts)
            features.append(_features(found))
            hashes.append(found.hashes)
            owner.append(np.full(len(found.hashes), languages.index(language)))
    model = LanguageModel(
        languages, np.zeros((1 << BUCKET_BITS, n)), np.zeros(0, np.uint64), np.zeros(0, int), np.zeros((n + 1, n)), np.eye(n)
    )
    if not hashes or not sum(map(len, hashes)):
        return model
    trigrams = np.concatenate([f.trigrams for f in features])
    lengths = np.concatenate([np.diff(f.bounds) for f in features])
    features = Features(np.concatenate([f.columns for f in features]), trigrams, np.concatenate([[0], np.cumsum(lengths)]))
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)

    words, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    by_language = np.bincount(which * n + owner, minlength=len(words) * n).reshape(-1, n)
    listed = (counts >= 5) & (by_language.max(axis=1) == counts)
    model.lexicon, model.lexicon_language = words[listed], by_language[listed].argmax(axis=1)
    in_lexicon = model.in_lexicon(hashes)

    random = np.random.default_rng(seed)
    starts = [np.flatnonzero(owner == i) for i in range(n)]
    run, length = 8, 2 * BLOCK_WORDS
    for number in range(steps):
        # Runs of 8 words; every fourth run changes to any language.
        language = random.integers(0, n, (chains, length // run))
        for k in range(1, length // run):
            language[:, k] = np.where(random.random(chains) < 0.25, language[:, k], language[:, k - 1])
        begin = np.array([random.choice(starts[i]) for i in language.ravel()])
        rows = np.minimum(begin[:, None] + np.arange(run), len(owner) - 1).ravel()
        truth = owner[rows]
        bounds = np.arange(0, len(rows) + 1, length)
        chosen = features.take(rows)
        evidence = model.evidence(chosen, in_lexicon[rows])
        found = posteriors(evidence, bounds, model.transitions)
        error = (np.eye(n)[truth] - found) * rate / (1 + number / steps)
        by_trigram = np.repeat(error, np.diff(chosen.bounds), axis=0)
        for buckets, errors in [*((column, error) for column in chosen.columns.T), (chosen.trigrams, by_trigram)]:
            for i in range(n):
                model.weights[:, i] += np.bincount(buckets, errors[:, i], 1 << BUCKET_BITS) * 0.1
        model.weights[0] = 0
        np.add.at(model.lexicon_weights, in_lexicon[rows], error * 0.01)
        model.lexicon_weights[n] = 0
        pairs = transition_gradient(evidence.reshape(chains, length, n), truth.reshape(chains, length), model.transitions)
        model.transitions += rate * pairs / chains
    model.weights, model.lexicon_weights = model.weights.astype(np.float32), model.lexicon_weights.astype(np.float32)
    return model


def train(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` ``(doc_id, text, lang)``; rows with a null language teach nothing."""
    return fit(training_texts(docs.select("doc_id", "text"), docs.select("doc_id", F.col("lang").alias("label")), MOST_PER_LANGUAGE))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``lang_score`` for its column ``text``; they replace those of that name."""
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # sized by buckets and languages
    place = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(place))
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("lang_score", pa.array(scores, pa.float64()))

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]
    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, *added]))
