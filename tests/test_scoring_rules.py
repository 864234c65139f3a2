"""Scoring rules on small hand-built stores: bands, rounding, missing values,
shared names, ties and empty input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from supplyscore.functions import risk_band, round_half_even, text_1dp
from supplyscore.operators import scoring as ops
from supplyscore.plans import analytics, portfolio, scoring
from supplyscore.sources.store import load_store


def a(i, supplier, indicator, score, date="2024-01-15", assessor="Ana"):
    return (i, supplier, indicator, score, None, date, assessor)


def by_name(df, key="supplier_name"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_band_edges(spark):
    values = [29.9, 30.0, 49.9, 50.0, 69.9, 70.0, 84.9, 85.0, -5.0, 120.0, None]
    df = spark.createDataFrame([(v,) for v in values], "s DOUBLE")
    got = [r[0] for r in df.select(risk_band("s")).collect()]
    assert got == ["Critical", "High", "High", "Medium", "Medium", "Good", "Good", "Excellent",
                   "Critical", "Excellent", None]


def test_half_even_rounding_and_text(spark):
    df = spark.createDataFrame([(56.125,), (1.015,), (0.25,), (81.25,), (60.55,), (-0.04,)], "x DOUBLE")
    rows = df.select(
        round_half_even("x", 2).alias("r2"), round_half_even("x", 1).alias("r1"), text_1dp("x").alias("t")
    ).collect()
    assert [r.r2 for r in rows][:2] == [56.12, 1.01]
    assert rows[2].r1 == 0.2
    assert [r.t for r in rows][3:5] == ["81.2", "60.5"]
    assert math.copysign(1.0, rows[5].r1) == 1.0  # no negative zero


def test_six_assessment_example(spark, make_store):
    store = make_store(
        suppliers=[(1, "North"), (2, "South")],
        assessments=[a(1, 1, 1, 80.0), a(2, 1, 2, 75.0), a(3, 1, 3, 90.0),
                     a(4, 2, 1, 40.0), a(5, 2, 2, 35.0), a(6, 2, 3, 20.0)],
    )
    got = by_name(scoring.overall_scores(spark, store))
    assert got["North"]["overall_score"] == 80.75 and got["North"]["risk_level"] == "Good"
    assert got["South"]["overall_score"] == 33.25 and got["South"]["risk_level"] == "High"


def test_shared_name_merges_but_drilldown_splits(spark, make_store):
    store = make_store(
        suppliers=[(1, "Twin"), (2, "Twin")],
        assessments=[a(1, 1, 1, 80.0), a(2, 2, 1, 40.0)],
    )
    overall = scoring.overall_scores(spark, store).collect()
    assert len(overall) == 1 and overall[0].overall_score == 24.0
    drill = {r.supplier_id: r.overall_score for r in scoring.supplier_drilldown_score(spark, store).collect()}
    assert drill == {1: 32.0, 2: 16.0}


def test_missing_and_other_categories(spark, make_store):
    store = make_store(
        suppliers=[(1, "OnlyEnv"), (2, "OnlyEconomic"), (3, "Nulls"), (4, "Mixed")],
        assessments=[
            a(1, 1, 1, 100.0), a(2, 2, 4, 90.0), a(3, 3, 1, None), a(4, 3, 2, None),
            a(5, 4, 1, 60.0), a(6, 4, 1, None), a(7, 4, 1, float("nan")),
        ],
    )
    overall = by_name(scoring.overall_scores(spark, store))
    assert overall["OnlyEnv"]["overall_score"] == 40.0 and overall["OnlyEnv"]["risk_level"] == "High"
    assert overall["OnlyEconomic"]["overall_score"] == 0.0 and overall["OnlyEconomic"]["risk_level"] == "Critical"
    assert "Nulls" not in overall
    assert overall["Mixed"]["environmental_score"] == 60.0
    cats = {(r.supplier_name, r.category): r for r in scoring.category_scores(spark, store).collect()}
    assert cats[("Nulls", "Environmental")].avg_score is None and cats[("Nulls", "Environmental")].risk_level is None
    heat = {(r.supplier_name, r.category): r.heat for r in scoring.risk_heatmap(spark, store).collect()}
    assert heat[("OnlyEconomic", "Economic")] == 90.0
    assert heat[("OnlyEnv", "Economic")] == 0.0
    assert not any(name == "Nulls" for name, _ in heat)


def test_rounding_decides_band(spark, make_store):
    store = make_store(
        suppliers=[(1, "Edge")],
        assessments=[a(1, 1, 1, 69.996), a(2, 1, 2, 69.996), a(3, 1, 3, 69.996)],
    )
    row = scoring.overall_scores(spark, store).collect()[0]
    assert row.overall_score == 70.0 and row.risk_level == "Good"
    bands = {r.risk_level for r in scoring.category_scores(spark, store).collect()}
    assert bands == {"Medium"}


def test_ties_go_to_smaller_name(spark, make_store):
    store = make_store(
        suppliers=[(1, "Beta"), (2, "Alpha"), (3, "Gamma")],
        assessments=[a(1, 1, 1, 50.0), a(2, 2, 1, 50.0), a(3, 3, 1, 10.0)],
    )
    top = scoring.top_performer(spark, store).collect()
    assert [r.supplier_name for r in top] == ["Alpha"]
    board = [(r.rank, r.supplier_name) for r in scoring.supplier_leaderboard(spark, store).orderBy("rank").collect()]
    assert board == [(1, "Alpha"), (2, "Beta"), (3, "Gamma")]


def test_registered_versus_scored(spark, make_store):
    store = make_store(suppliers=[(1, "Scored"), (2, "Idle")], assessments=[a(1, 1, 1, 90.0)])
    kpi = portfolio.portfolio_kpis(spark, store).collect()[0]
    assert kpi.registered_suppliers == 2 and kpi.assessment_count == 1
    report = portfolio.report_summary(spark, store).collect()[0]
    assert report.suppliers_assessed == 1 and report.top_name == "Scored"


def test_histogram_bins(spark, make_store):
    store = make_store(
        suppliers=[(1, "S")],
        assessments=[a(1, 1, 1, 0.0), a(2, 1, 1, 5.0), a(3, 1, 1, 100.0), a(4, 1, 1, None), a(5, 1, 1, 101.0),
                     a(6, 1, 1, -1.0)],
    )
    counts = {r.bin: r.assessment_count for r in analytics.score_histogram(spark, store).collect()}
    assert len(counts) == 20
    assert counts[1] == 1 and counts[2] == 1 and counts[20] == 1 and sum(counts.values()) == 3


def test_trend_keeps_times_and_drops_bad_dates(spark, make_store):
    store = make_store(
        suppliers=[(1, "S")],
        assessments=[a(1, 1, 1, 50.0, "2024-02-30"), a(2, 1, 1, 60.0, "2024-02-10 09:00:00"),
                     a(3, 1, 1, 70.0, "2024-02-10 17:00:00"), a(4, 1, 1, 80.0, "31/12/2024"),
                     a(5, 1, 1, 90.0, "2024-02-10")],
    )
    points = analytics.score_trend(spark, store).collect()
    assert [p.mean_score for p in points] == [90.0, 60.0, 70.0]


def test_overall_from_category_table_matches_partials(spark, make_store):
    store = make_store(
        suppliers=[(1, "A"), (2, "B")],
        assessments=[a(1, 1, 1, 70.0), a(2, 1, 1, 71.5), a(3, 1, 2, 88.0), a(4, 2, 3, 12.0)],
    )
    s = load_store(spark, store)
    direct = sorted(ops.overall_scores(s).collect())
    via_table = sorted(ops.overall_from_category_scores(ops.category_scores(s)).collect())
    assert direct == via_table


def test_missing_column_is_refused(spark):
    df = spark.createDataFrame([("x", 1.0)], "supplier_name STRING, score DOUBLE")
    with pytest.raises(ValueError, match="missing columns"):
        ops.overall_from_category_scores(df)


def test_recent_assessments_skip_orphans(spark, make_store):
    from supplyscore.plans import views

    rows = [a(i, 1, 1, 50.0) for i in range(1, 121)] + [a(i, 99, 1, 50.0) for i in range(121, 221)]
    store = make_store(suppliers=[(1, "S")], assessments=rows)
    got = [r.id for r in views.recent_assessments(spark, store).collect()]
    assert sorted(got) == list(range(71, 121))
