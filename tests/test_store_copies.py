"""Cleaned, compared and consolidated stores, on small stores built for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supplyscore.plans import cleanup, comparison, consolidate, scoring
from supplyscore.sources.store import Store, load_store, read_table

from conftest import INDICATORS, SCHEMAS, sf_dir

T = dt.datetime(2024, 1, 1)


def assessment(i, supplier, indicator=1, score=50.0, notes=None):
    return (i, supplier, indicator, score, notes, "2024-01-01", "A")


@pytest.fixture()
def repeated(make_store):
    """Assessments 1 and 2 are equal once the two spellings are one supplier."""
    return make_store(
        suppliers=[(1, "acme  ltd"), (2, "Acme Ltd"), (3, "Other"), (4, " ")],
        assessments=[assessment(1, 1), assessment(2, 2), assessment(3, 2, score=90.0), assessment(4, 3, score=None), assessment(5, 9)],
        evidence=[(1, 2, "a.pdf", b"\x00a", T), (2, None, "b.pdf", None, T), (3, 1, "c.pdf", b"", T)],
    )


def test_clean_store(spark, repeated, scratch):
    got = {r[0]: tuple(r)[1:] for r in cleanup.clean_store(spark, repeated, f"{scratch}/clean").collect()}
    assert got == {
        "acme  ltd": (1, 0, 20.0, "Critical", None, None),
        "Acme Ltd": (2, 2, 28.0, "Critical", 28.0, "Critical"),
        "Other": (1, 1, None, None, None, None),
    }
    evidence = {r["id"]: (r["assessment_id"], r["file_data"]) for r in read_table(spark, f"{scratch}/clean", "evidence_files").collect()}
    assert evidence == {1: (1, b"\x00a"), 2: (None, None), 3: (1, b"")}
    with pytest.raises(FileExistsError):
        cleanup.clean_store(spark, repeated, f"{scratch}/clean")


def test_cleaning_twice_changes_nothing(spark, scratch):
    cleanup.clean_store(spark, sf_dir("odd"), f"{scratch}/once")
    cleanup.clean_store(spark, f"{scratch}/once", f"{scratch}/twice")
    assert comparison.compare_store_copies(spark, f"{scratch}/once", f"{scratch}/twice").isEmpty()


def test_compare_store_copies(spark, make_store, repeated):
    other = make_store(
        suppliers=[(1, "acme ltd"), (2, "Acme Ltd"), (3, "Other"), (5, "New")],
        assessments=[assessment(1, 1, score=-0.0, notes=""), assessment(2, 2), assessment(3, 2, score=90.0), assessment(4, 3, score=float("nan"))],
        evidence=[(1, 2, "a.pdf", b"\x00b", T), (2, None, "b.pdf", b"", T), (3, 1, "c.pdf", b"", T)],
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in comparison.compare_store_copies(spark, repeated, other).collect()}
    assert got == {
        ("suppliers", 1): ("changed", ["name"]), ("suppliers", 4): ("removed", []), ("suppliers", 5): ("added", []),
        ("esg_assessments", 1): ("changed", ["score", "evidence_notes"]), ("esg_assessments", 4): ("changed", ["score"]),
        ("esg_assessments", 5): ("removed", []),
        ("evidence_files", 1): ("changed", ["file_data"]), ("evidence_files", 2): ("changed", ["file_data"]),
    }
    back = {(r[0], r[1]): r[2] for r in comparison.compare_store_copies(spark, other, repeated).collect()}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {key: swapped[change] for key, (change, _) in got.items()}


def test_equal_values_are_no_change(spark, make_store):
    zero, minus = (make_store(suppliers=[(1, "A")], assessments=[assessment(1, 1, score=x), assessment(2, 1, score=float("nan"))]) for x in (0.0, -0.0))
    assert comparison.compare_store_copies(spark, zero, minus).isEmpty()


def test_consolidated_ids_never_meet(spark, scratch):
    def table(name, by_store):
        rows = [row + (store,) for store, found in by_store.items() for row in found]
        return spark.createDataFrame(rows, SCHEMAS[name] + ", store STRING")

    stores = Store(
        table("suppliers", {"a": [(1, "X", None, None, T), (2, "Y", None, None, T)], "b": [(1, "X", None, None, T), (2, "Z", None, None, T)]}),
        # The codes of b stand in another order.
        table("gri_indicators", {"a": INDICATORS, "b": [(5 - i, *rest) for i, *rest in INDICATORS]}),
        # The third assessment of a names a supplier that a lacks, the fourth such an indicator.
        table("esg_assessments", {"a": [assessment(1, 1, 1, 80.0), assessment(2, 2, 2), assessment(3, 3), assessment(4, 1, 9)], "b": [assessment(1, 1, 4, 60.0)]}),
        table("evidence_files", {"a": [(1, 2, "y.pdf", b"y", T), (2, None, "n.pdf", b"n", T)], "b": [(1, 1, "x.pdf", b"x", T), (2, 1, "x.pdf", b"x", T)]}),
    )
    got = {r[0]: tuple(r)[1:5] for r in consolidate.consolidate_stores(spark, stores, f"{scratch}/one").collect()}
    assert got == {"X": (2, 2, 3, 2), "Y": (1, 1, 1, 1), "Z": (1, 1, 0, 0)}
    merged = load_store(spark, f"{scratch}/one", evidence=True)
    for rows, count in ((merged.suppliers, 4), (merged.indicators, 4), (merged.assessments, 5), (merged.evidence, 4)):
        assert rows.count() == rows.select("id").distinct().count() == count
    enriched = scoring.enriched_assessments(spark, f"{scratch}/one").select("supplier_name", "indicator_code", "score")
    assert {tuple(r) for r in enriched.collect()} == {("X", "GRI 302-1", 80.0), ("Y", "GRI 401-1", 50.0), ("X", "GRI 302-1", 60.0)}
    owners = merged.evidence.join(merged.assessments.select(F.col("id").alias("assessment_id"), "score"), "assessment_id")
    assert {(r["filename"], bytes(r["file_data"]), r["score"]) for r in owners.collect()} == {("y.pdf", b"y", 50.0), ("x.pdf", b"x", 60.0)}
