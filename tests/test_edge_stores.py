"""Stores that data rarely shows: empty ones, extreme scores, band edges and
assessments that arrive out of order."""

from __future__ import annotations

import datetime as dt

import pytest

from supplyscore.cli import jobs
from supplyscore.config import FEED_COLUMNS
from supplyscore.plans import analytics, portfolio
from supplyscore.streaming.scores import stream_risk_band_changes

TS = dt.datetime(2024, 1, 1)


def assessment(id, supplier, indicator, score):
    return (id, supplier, indicator, float(score), None, "2024-01-01", None)


@pytest.fixture(scope="module")
def empty_store(spark, tmp_path_factory):
    from conftest import SCHEMAS

    root = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return f"file:{root}"


@pytest.mark.parametrize("name", sorted(jobs()))
def test_every_job_runs_on_an_empty_store_named_by_a_url(spark, empty_store, name, tmp_path):
    files = []
    if name == "load_csv_files":
        (tmp_path / "none.csv").write_text(",".join(FEED_COLUMNS) + "\n")
        files = [[f"file:{tmp_path}/none.csv"]]
    jobs()[name](spark, empty_store, *files).write.format("noop").mode("overwrite").save()


def test_portfolio_figures_survive_any_stored_score(spark, make_store):
    store = make_store([(1, "A"), (2, "B")], [assessment(1, 1, 1, 1e20), assessment(2, 2, 1, 50)])
    assert portfolio.portfolio_kpis(spark, store).first()["average_overall"] == pytest.approx(0.4 * (1e20 + 50) / 2)
    for job in (portfolio.portfolio_category_means, portfolio.report_summary, portfolio.export_statistics, portfolio.sector_risk_profile):
        assert job(spark, store).count() > 0


def test_a_band_that_stays_gives_no_alert(spark, make_store):
    # Social scores alone: 0.35 * 85.7 and 0.35 * 76.05 are both Critical.
    store = make_store([(1, "A")], [assessment(1, 1, 2, 85.7), assessment(2, 1, 2, 66.4)])
    alerts = analytics.risk_band_changes(spark, store).collect()
    assert [(r.assessment_id, r.previous_band, r.new_band) for r in alerts] == [(1, None, "Critical")]


def test_band_alerts_do_not_depend_on_the_order_of_arrival(spark, make_store):
    import os

    rows = [assessment(i, 1 + i % 2, 1 + i % 3, s) for i, s in enumerate([90, 10, 95, 99, 5, 100, 80, 0, 100, 100, 3, 97])]
    store = make_store([(1, "A"), (2, "B")], rows)
    expected = {tuple(r) for r in analytics.risk_band_changes(spark, store).collect()}
    late_first = make_store([(1, "A"), (2, "B")])
    folder = os.path.join(late_first, "esg_assessments.parquet")
    table = spark.read.parquet(os.path.join(store, "esg_assessments.parquet"))
    for low in (8, 4, 0):
        table.where(f"id >= {low} and id < {low + 4}").coalesce(1).write.mode("append").parquet(folder)
    got = [tuple(r) for r in stream_risk_band_changes(spark, late_first, max_files_per_trigger=1).collect()]
    assert len(got) == len(expected) and set(got) == expected
