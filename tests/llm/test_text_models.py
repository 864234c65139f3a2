"""Text models: gradients against enumeration, and scores that depend on a text alone."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from supplyscore.llm import language, quality, text


def test_transition_gradient_equals_enumeration():
    r = np.random.default_rng(2)
    evidence, transitions = r.normal(size=(3, 4, 2)), r.normal(size=(2, 2))
    truth = r.integers(0, 2, (3, 4))

    def likelihood(steps):
        total = 0.0
        for chain, labels in zip(evidence, truth):
            odds = {}
            for path in itertools.product(range(2), repeat=5):
                odds[path] = np.exp(sum(steps[a, b] for a, b in zip(path, path[1:])) + sum(chain[t, y] for t, y in enumerate(path[1:])))
            total += np.log(sum(o for path, o in odds.items() if path[1:] == tuple(labels)) / sum(odds.values()))
        return total

    want = np.zeros((2, 2))
    for i, j in itertools.product(range(2), repeat=2):
        moved = np.zeros((2, 2))
        moved[i, j] = 1e-5
        want[i, j] = (likelihood(transitions + moved) - likelihood(transitions - moved)) / 2e-5
    assert np.allclose(language.transition_gradient(evidence, truth, transitions), want, atol=1e-6)


def made_up_languages(n, seed, spaces=" "):
    """Texts of two languages that differ in their syllables."""
    r = random.Random(seed)
    for i in range(n):
        syllables = [["ka", "to", "mi", "ru"], ["schl", "ung", "eit", "rk"]][i % 2]
        words = ["".join(r.choices(syllables, k=r.randrange(1, 5))) for _ in range(40)]
        yield spaces.join(words), ["a", "b"][i % 2]


def test_languages_of_switched_texts_and_of_texts_without_spaces():
    model = language.fit(list(made_up_languages(200, 1)))
    unspaced = list(made_up_languages(40, 2, spaces=""))
    names, _ = model.predict(pa.array(["xx" * 5 + t + "xx" * 5 for t, _ in unspaced]))
    assert names == [label for _, label in unspaced]

    (first, _), (second, _) = made_up_languages(2, 3)
    found = text.words(next(text.slices(pa.array([f"{first} {second}"]))))
    evidence = model.evidence(language._features(found), model.in_lexicon(found.hashes))
    labels = language.posteriors(evidence, found.bounds, model.transitions).argmax(axis=1)
    assert labels.tolist() == [0] * 40 + [1] * 40


def test_quality_depends_on_the_text_alone():
    r = random.Random(3)
    texts = ["awful text", "text awful", "awful awful", "", "awful", *(" ".join(r.choices(["awful", "text", "x"], k=5)) for _ in range(50))]
    model = quality.fit([(t, i % 2) for i, t in enumerate(texts)])
    alone = [float(model.scores(pa.array([t]))[0]) for t in texts]
    assert np.allclose(model.scores(pa.array(texts)), alone)
    assert np.allclose(model.scores(pa.array(texts[::-1]))[::-1], alone)
