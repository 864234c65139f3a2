"""Store clean-up, evidence files, report tables and score history on small
hand-computed stores."""

from __future__ import annotations

import os

from supplyscore.functions.scores import plain_number
from supplyscore.plans import cleanup, evidence, history, reports, scoring
from supplyscore.sources.store import read_table

from conftest import rows_of_spark

NAN = float("nan")


def feed_row(file, line, name, score, code="GRI 302-1", location="Oslo"):
    return (file, line, name, location, "Food", code, "Energy", "Environmental", score, None, "2024-01-01", "Ana")


def test_repeats_go_and_their_evidence_moves(spark, make_store, scratch):
    row = (1, 1, NAN, None, "2024-01-01", "Ana")
    store = make_store(
        suppliers=[(1, "A")],
        assessments=[(5, *row), (3, *row), (9, *row), (4, 1, 1, NAN, "", "2024-01-01", "Ana")],
        evidence=[(1, 9, "a.pdf", b"x", None), (2, 3, "b.pdf", b"y", None), (3, None, "c.pdf", b"", None)],
    )
    out = os.path.join(scratch, "clean")
    assert sorted(map(tuple, cleanup.remove_repeated_assessments(spark, store, out).collect())) == [(5, 3, 0), (9, 3, 1)]
    assert sorted(r.id for r in read_table(spark, out, "esg_assessments").collect()) == [3, 4]
    files = read_table(spark, out, "evidence_files").select("id", "assessment_id", "file_data").collect()
    assert sorted((r[0], r[1], bytes(r[2])) for r in files) == [(1, 3, b"x"), (2, 3, b"y"), (3, None, b"")]
    assert cleanup.remove_repeated_assessments(spark, out, os.path.join(scratch, "again")).count() == 0


def test_suppliers_differing_in_case_and_space_merge(spark, make_store, scratch):
    store = make_store(
        suppliers=[(1, "Acme  Foods"), (2, " ACME foods\n"), (3, "AcmeFoods"), (4, " "), (5, "\t")],
        assessments=[(1, 1, 1, 50.0, None, None, None), (2, 2, 1, 60.0, None, None, None), (3, 77, 1, 1.0, None, None, None)],
    )
    out = os.path.join(scratch, "merged")
    merged = cleanup.merge_duplicate_suppliers(spark, store, out).collect()
    assert [tuple(r) for r in merged] == [(1, "Acme  Foods", 2, " ACME foods\n", 1)]
    assert sorted(r.id for r in read_table(spark, out, "suppliers").collect()) == [2, 3, 4, 5]
    links = read_table(spark, out, "esg_assessments").select("id", "supplier_id").collect()
    assert sorted(map(tuple, links)) == [(1, 2), (2, 2), (3, 77)]
    assert cleanup.merge_duplicate_suppliers(spark, out, os.path.join(scratch, "again")).count() == 0


def test_evidence_files_are_stored_with_exact_bytes(spark, make_store, scratch):
    store = make_store(
        suppliers=[(1, "A")], assessments=[(1, 1, 1, 50.0, None, None, None)],
        evidence=[(40, 1, "old.pdf", b"old", None)],
    )
    files = [("in/é 1%20.PDF", b"\x00\xff"), ("in/empty.png", b""), ("in.pdf/x", b"1"), ("big.jpg", b"12345")]
    spark.createDataFrame(files, "path STRING, content BINARY").write.parquet(f"{store}/delivered_files.parquet")
    manifest = [
        (1, "in/é 1%20.PDF", 1), (2, "in/é 1%20.PDF", None), (3, "in/empty.png", 8), (4, "in.pdf/x", 1),
        (5, "big.jpg", 1), (6, None, 1), (7, "in/É 1%20.PDF", 1), (8, "in/empty.png", 1),
    ]
    spark.createDataFrame(manifest, "id BIGINT, file_path STRING, assessment_id BIGINT").write.parquet(f"{store}/evidence_manifest.parquet")
    out = os.path.join(scratch, "evidence")
    got = {r.id: r.reason for r in evidence.ingest_evidence_files(spark, store, out, max_bytes=4, run_id="a").collect()}
    assert got == {
        1: None, 2: None, 3: "unknown assessment", 4: "bad extension", 5: "too large", 6: "missing file",
        7: "missing file", 8: None,
    }
    stored = spark.read.parquet(f"{out}/evidence_files/*").orderBy("id").collect()
    assert [(r.id, r.assessment_id, bytes(r.file_data)) for r in stored] == [(41, 1, b"\x00\xff"), (42, None, b"\x00\xff"), (43, 1, b"")]


def test_history_has_a_version_for_each_change(spark, make_store, scratch):
    feed = [
        feed_row("a", 2, "A", "50"), feed_row("b", 2, "A", "50"), feed_row("c", 2, "A", "80"), feed_row("c", 3, "B", "n/a"),
        feed_row("d", 2, "A", "20"), feed_row("d", 3, "A", "70", code="unknown"),
    ]
    out = os.path.join(scratch, "history")
    first = make_store(feed=feed[:4])
    assert history.supplier_score_history(spark, first, out).count() == 2
    versions = history.supplier_score_history(spark, make_store(feed=feed), out).orderBy("valid_from").collect()
    assert [tuple(r) for r in versions] == [
        ("A", "a", "c", False, 20.0, "Critical"), ("A", "c", "d", False, 24.0, "Critical"), ("A", "d", None, True, 20.0, "Critical"),
    ]


def test_report_cells(spark, make_store, scratch):
    store = make_store(suppliers=[(1, " A")], assessments=[(1, 1, 1, 1e8, None, "2024-01-01", None)])
    cells = {(r.report, r.position): r.cells for r in reports.report_tables(spark, store, os.path.join(scratch, "r")).collect()}
    assert len(cells) == 6  # no evidence files: no table, no headings
    assert cells["suppliers", 0] == ["Id", "Name", "Location", "Sector"]
    assert cells["suppliers", 1] == ["1", " A", None, None]
    assert cells["recent_assessments", 1] == [" A", "GRI 302-1", "Energy", "Environmental", "100000000.0", None, "2024-01-01"]
    assert cells["overall_scores", 1][1:5] == ["100000000.0", "0.0", "0.0", "40000000.0"]


def test_plain_numbers_have_no_exponent(spark):
    values = {72.0: "72.0", 72.25: "72.25", 1.5e20: "150000000000000000000.0", -12345678.5: "-12345678.5", 1.2e-4: "0.00012", 0.0: "0.0"}
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE").select("v", plain_number("v").alias("t"))
    assert {r.v: r.t for r in df.collect()} == values


def test_coverage_counts_backed_assessments_once(spark, make_store):
    store = make_store(
        suppliers=[(1, "A"), (2, "A")],
        assessments=[(1, 1, 1, 50.0, None, None, None), (2, 2, 1, 100.0, None, None, None), (3, 2, 1, None, None, None, None)],
        evidence=[(1, 1, "a.pdf", b"x", None), (2, 1, "b.pdf", b"y", None), (3, 99, "c.pdf", b"", None), (4, None, "d", b"", None)],
    )
    assert [tuple(r) for r in evidence.evidence_coverage(spark, store).collect()] == [("A", "Environmental", 3, 1, 2, 1 / 3, 75.0, 50.0)]
    assert rows_of_spark(scoring.category_scores(spark, store)) == {("A", "Environmental", 75.0, "Good"): 1}
