"""Approximate queries checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from supplyscore.plans import analytics, scoring

from conftest import sf_dir


def test_quantiles_within_rank_bound(spark):
    store = sf_dir("sf0.01")
    rows = scoring.enriched_assessments(spark, store).where("score IS NOT NULL").select("category", "score").collect()
    by_cat = defaultdict(list)
    for r in rows:
        by_cat[r.category].append(r.score)
    got = {r.category: r for r in analytics.approx_score_quantiles(spark, store).collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for p, v in ((0.1, got[cat].p10), (0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_suppliers_within_five_percent(spark):
    store = sf_dir("sf0.01")
    rows = scoring.enriched_assessments(spark, store).select("indicator_code", "supplier_name").collect()
    names = defaultdict(set)
    counts = Counter()
    for r in rows:
        names[r.indicator_code].add(r.supplier_name)
        counts[r.indicator_code] += 1
    for r in analytics.approx_distinct_suppliers(spark, store).collect():
        exact = len(names[r.indicator_code])
        assert r.assessments == counts[r.indicator_code]
        assert abs(r.approx_suppliers - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark):
    store = sf_dir("odd")
    rows = scoring.enriched_assessments(spark, store).select("supplier_name").collect()
    counts = Counter(r.supplier_name for r in rows)
    total = sum(counts.values())
    got = {r.supplier_name: r.est_count for r in analytics.approx_most_assessed(spark, store).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total
