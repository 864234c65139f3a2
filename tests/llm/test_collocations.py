"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from supplyscore.llm import collocations


def brute_force(rows):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 100}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if p[i:j] != p and a >= f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:2000], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("spread_from", [50, 20_000])
def test_collocations_equal_brute_force(spark, monkeypatch, spread_from):
    monkeypatch.setattr(collocations, "SPREAD_FROM", spread_from)
    r = random.Random(4)
    vocabulary = ["the", "The", "of", "é", "new", "york", "city", "a\x1cb", "中文", *(f"w{i}" for i in range(40))]
    rows = [(None, "en"), ("", None), (" \t\n", "de"), ("the the the " * 300, "en")]
    for _ in range(1500):
        words = []
        for _ in range(r.randrange(1, 40)):
            words += r.choice([["new", "york", "city", "hall"], ["as", "well"], ["one", "two", "three", "four", "five", "six"]]) if r.random() < 0.1 else [r.choice(vocabulary)]
        rows.append(("".join(w + r.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for w in words), r.choice(["en", "en", "en", "de", None, "und"])))
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, phrase string, f int").repartition(5)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == brute_force(rows)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_quicksort_counts_beginnings():
    r = np.random.default_rng(6)
    keys = r.integers(1, 5, (3000, 5)).astype(np.uint64)
    keys[np.arange(5) >= r.integers(2, 6, 3000)[:, None]] = 0
    weights, parts = r.integers(1, 4, 3000), np.sort(r.integers(0, 3, 3000))
    want = Counter()
    for key, weight, part in zip(keys.tolist(), weights.tolist(), parts.tolist()):
        for k in range(1, 6):
            if key[k - 1]:
                want[part, tuple(key[:k])] += weight
    at, depth, count = collocations.count_phrases(keys, weights, parts, np.full(3000, 3))
    got = {(int(parts[a]), tuple(keys[a, :d].tolist())): int(c) for a, d, c in zip(at, depth, count)}
    assert len(got) == len(at) and got == {(part, p): f for (part, p), f in want.items() if len(p) < 3 or f >= 100}


def test_phrases_of_a_block_come_in_parts():
    # Suffixes that are dealt out evenly: none of their phrases is given up, however rare.
    n = 12_000
    suffixes = [f"a{i} b c d e" for i in range(n)]
    block = pa.RecordBatch.from_pydict({
        "lang": ["en"] * n, "suffix": suffixes, "f": [1] * n, "dealt_by": [collocations.LONGEST + 1] * n, "route": [0] * n,
    })
    parts = list(collocations._phrases(block))
    assert max(part.num_rows for part in parts) <= collocations.SAID
    found = [(row["phrase"], row["f"]) for part in parts for row in part.to_pylist()]
    assert sorted(found) == sorted((" ".join(s.split()[:k]), 1) for s in suffixes for k in range(2, 6))
