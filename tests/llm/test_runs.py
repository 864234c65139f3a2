"""Periodic runs against a search of all periods and places."""

from __future__ import annotations

import random

from supplyscore.llm import runs


def brute_force(words):
    """All runs, from each period's stretches of words that are equal one period apart."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - begin >= max(24, 3 * period):
                    found.append((begin, i - begin, period))
                begin = i - period + 1
    smallest = {}
    for begin, length, period in sorted(found, key=lambda run: run[2]):
        smallest.setdefault((begin, length), period)
    return sorted((begin, length, period) for (begin, length), period in smallest.items())


def repetitive_texts(n, seed):
    r = random.Random(seed)
    for _ in range(n):
        words = []
        while len(words) < r.choice([5, 60, 150, 400]):
            part = r.choices("abcAé" if r.random() < 0.8 else "a", k=r.choice([1, 2, 3, 5, 8, 9, 16, 17, 30]))
            words += (part * r.choice([1, 2, 3, 4, 9, 30]))[: r.randrange(1, 200)]
        yield "".join(w + r.choice([" ", "\n\t", "  "]) for w in words)


def test_runs_equal_brute_force(spark):
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a\n" * 25 + "b", "a b " * 12, "é " * 40, *repetitive_texts(300, 5)]
    texts += ["one two three " * 4000, " ".join(map(str, range(30_000)))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a " * 30, "x", 1), (6, "b", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, collapsed int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect()]
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        found = brute_force(words) if len(words) < 10_000 else [(0, 12_000, 3)] if words[0] == "one" else []
        gone = {k for begin, length, period in found for k in range(begin + period, begin + length)}
        want.append((i, found, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_digests_tell_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 12 + "c " * 24 + "d " * 24), (2, None)], "doc_id bigint, text string")
    first, second = runs.run_digests(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 24, 24, 1, 24_000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert runs.run_digests(docs.limit(0)).count() == 0
