"""Creating tables, appends with parent checks, catalogue seeding, and report projections."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from supplyscore.operators.views import report_projection
from supplyscore.plans import store_writes as sw
from supplyscore.sources.tables import SegmentedStore


def test_create_tables_is_repeatable(spark, scratch):
    store = SegmentedStore(spark, os.path.join(scratch, "new"))
    assert sorted(sw.create_tables(store)) == sorted(["suppliers", "gri_indicators", "esg_assessments", "evidence_files"])
    assert sw.create_tables(store) == []
    assert store.read("suppliers").count() == 0


def test_appends_keep_repeats_and_check_parents(spark, scratch):
    store = SegmentedStore(spark, os.path.join(scratch, "s"))
    sw.create_tables(store)
    sw.seed_disclosure_catalogue(store)
    ids = sw.seed_topic_catalogue(store).collect()
    assert len(ids) == 30 and len({r.id for r in ids}) == 30
    rows = spark.createDataFrame([("Acme", "Lyon", "Steel"), ("Acme", "Lyon", "Steel")], "name STRING, location STRING, sector STRING")
    added = sw.append_suppliers(store, rows).collect()
    assert sorted(r.id for r in added) == [1, 2]
    code = {r.code: r.id for r in ids}
    good = spark.createDataFrame(
        [(1, code["GRI 302-1"], 72.5, None, "2024-01-01", "Ana", 1), (1, code["GRI 302-1"], 72.5, None, "2024-01-01", "Ana", 2)],
        "supplier_id BIGINT, indicator_id BIGINT, score DOUBLE, evidence_notes STRING, assessed_date STRING, assessor STRING, seq INT",
    )
    assert sorted(r.id for r in sw.append_assessments(store, good).collect()) == [1, 2]
    bad = good.withColumn("supplier_id", F.lit(99).cast("bigint"))
    with pytest.raises(sw.ParentKeyError):
        sw.append_assessments(store, bad)
    assert store.read("esg_assessments").count() == 2


def test_report_projection(spark):
    df = spark.createDataFrame([("A", 81.25, "Good")], "supplier_name STRING, overall_score DOUBLE, risk_level STRING")
    out = report_projection(df, keep=["supplier_name", "overall_score", "missing"], headings={"supplier_name": "Supplier"})
    assert out.columns == ["Supplier", "Overall Score"]
    assert report_projection(df, drop=["risk_level"]).columns == ["Supplier Name", "Overall Score"]
