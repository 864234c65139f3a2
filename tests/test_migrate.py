"""Moving a store into a new one: refusals reach from parents to children."""

from __future__ import annotations

import os

import pytest

from supplyscore.plans import migrate, scoring
from supplyscore.sources.store import read_table


def test_refused_parents_take_their_children_along(spark, make_store, scratch):
    store = make_store(
        suppliers=[(1, "Acme"), (2, None), (3, "Acme")],
        indicators=[(1, "GRI 1", "Energy", "Social", None), (2, "GRI 1", "Again", "Social", None),
                    (3, "GRI 3", None, "Social", None), (4, "gri 1", "Water", "Social", None)],
        assessments=[(10, 1, 1, 250.0, None, "never", None), (11, 2, 1, 5.0, None, None, None), (12, 1, 2, 5.0, None, None, None),
                     (13, None, 4, 5.0, None, None, None), (14, 3, 4, None, None, None, None), (15, 9, 9, 5.0, None, None, None)],
        evidence=[(20, 10, "a.exe", b"\x00\x01", None), (21, 11, "b.pdf", b"b", None), (22, None, "c.pdf", None, None),
                  (23, 14, None, b"d", None), (24, 99, "e.pdf", b"", None), (25, 14, "f.pdf", b"", None)],
    )
    new = os.path.join(scratch, "new")
    counts = {r.table_name: tuple(r)[1:] for r in migrate.migrate_store(spark, store, new).collect()}
    assert counts == {"suppliers": (3, 2, 1), "gri_indicators": (4, 2, 2), "esg_assessments": (6, 2, 4), "evidence_files": (6, 3, 3)}
    refused = {(r.table_name, r.id, r.reason) for r in read_table(spark, new, migrate.REFUSED).collect()}
    assert refused == {
        ("suppliers", 2, "missing value"), ("gri_indicators", 2, "repeated code"), ("gri_indicators", 3, "missing value"),
        ("esg_assessments", 11, "unknown supplier"), ("esg_assessments", 12, "unknown indicator"),
        ("esg_assessments", 13, "unknown supplier"), ("esg_assessments", 15, "unknown supplier"),
        ("evidence_files", 21, "unknown assessment"), ("evidence_files", 23, "missing value"), ("evidence_files", 24, "unknown assessment"),
    }
    files = {r.id: r.file_data and bytes(r.file_data) for r in read_table(spark, new, "evidence_files").collect()}
    assert files == {20: b"\x00\x01", 22: None, 25: b""}
    assert scoring.overall_scores(spark, new).count() == 1
    with pytest.raises(FileExistsError):
        migrate.migrate_store(spark, store, new)


def test_an_empty_store_gets_all_tables(spark, make_store, scratch):
    new = os.path.join(scratch, "empty")
    counts = migrate.migrate_store(spark, make_store(indicators=()), new).collect()
    assert len(counts) == 4 and all(tuple(r)[1:] == (0, 0, 0) for r in counts)
    assert spark.read.parquet(f"{new}/esg_assessments.parquet").columns[:3] == ["id", "supplier_id", "indicator_id"]
