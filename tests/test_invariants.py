"""Invariants over the regular test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplyscore.plans import ingest, portfolio, quality, scoring
from supplyscore.sources.store import read_table

from conftest import sf_dir


def test_band_counts_sum_to_scored_names(spark):
    store = sf_dir("sf0.01")
    total = portfolio.risk_distribution(spark, store).agg(F.sum("supplier_count")).collect()[0][0]
    assert total == scoring.overall_scores(spark, store).count()


def test_validation_splits_every_row(spark, scratch):
    store = sf_dir("sf0.01")
    checked = quality.validate_assessments(spark, store, out_dir=scratch + "/va")
    counts = {r.valid: r["count"] for r in checked.groupBy("valid").count().collect()}
    assert sum(counts.values()) == read_table(spark, store, "esg_assessments").count()
    assert counts.get(True, 0) > 0 and counts.get(False, 0) > 0


def test_resolved_and_unresolved_cover_the_feed(spark):
    store = sf_dir("sf0.01")
    resolved = ingest.resolve_assessment_keys(spark, store).count()
    unresolved = ingest.unresolved_assessments(spark, store).count()
    assert resolved + unresolved == ingest.read_assessment_feed(spark, store).count()


def test_fresh_ids_are_dense_after_the_stored_maximum(spark):
    store = sf_dir("sf0.01")
    top = read_table(spark, store, "esg_assessments").agg(F.max("id")).collect()[0][0]
    ids = sorted(r.new_id for r in ingest.assign_ids(spark, store).collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_entry_accepts_plus_rejects_equal_submissions(spark, scratch):
    store = sf_dir("sf0.01")
    out = ingest.assessment_entry(spark, store, target_root=scratch + "/entry")
    counts = {r.accepted: r["count"] for r in out.groupBy("accepted").count().collect()}
    assert sum(counts.values()) == ingest.read_assessment_feed(spark, store).count()
    reasons = {r.reason for r in out.select("reason").distinct().collect()}
    assert reasons <= {None, "unknown supplier", "unknown indicator", "bad score", "blank assessor", "bad date"}
