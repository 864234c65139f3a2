"""Plan shape: pushdown and pruning reach the scan, no Python in the scoring
path, raw assessments are combined map-side before any shuffle."""

from __future__ import annotations

import contextlib
import io

from supplyscore.operators.joins import evidence_with_suppliers
from supplyscore.plans import analytics, scoring
from supplyscore.sources.store import load_store, read_evidence

from conftest import sf_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_evidence_index_never_reads_bytes(spark):
    store = sf_dir("sf0.001")
    rows = evidence_with_suppliers(read_evidence(spark, store), load_store(spark, store))
    plan = plan_text(rows)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and not any("file_data" in line for line in scans)


def test_scoring_stays_in_the_jvm_and_combines_early(spark):
    plan = plan_text(scoring.overall_scores(spark, sf_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The assessments scan reads only the scoring columns.
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "supplier_id" in line][0]
    assert "evidence_notes" not in scan and "assessor" not in scan
    assert "partial_sum" in plan


def test_score_range_filter_reaches_the_scan(spark):
    plan = plan_text(analytics.score_histogram(spark, sf_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line and "score" in line]
    assert scan and "GreaterThanOrEqual(score,0.0)" in scan[0] and "LessThanOrEqual(score,100.0)" in scan[0]


def test_numbering_gathers_only_partition_counts(spark):
    from supplyscore.plans import views

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        views.list_suppliers(spark, sf_dir("sf0.001")).explain()
    lines = [line.strip(" :+-") for line in buf.getvalue().splitlines()]
    singles = [i for i, line in enumerate(lines) if line.startswith("Exchange SinglePartition")]
    assert singles
    for i in singles:
        # What reaches one task is the count per sorted partition, nothing else.
        assert lines[i + 1].startswith("HashAggregate") and "count(1)" in lines[i + 1]
