"""Chart and statistics jobs: score histogram and trend, approximate
quantiles, distinct counts and heavy hitters, monthly score snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyscore.operators import analytics as an
from supplyscore.sources.store import load_store


def score_histogram(spark: SparkSession, store_dir: str) -> DataFrame:
    """Assessment scores in twenty bins of width five on 0..100."""
    return an.score_histogram(load_store(spark, store_dir))


def score_trend(spark: SparkSession, store_dir: str) -> DataFrame:
    """Mean raw score per supplier name at each assessment time, oldest first."""
    return an.score_trend(load_store(spark, store_dir))


def approx_score_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th score percentiles per category."""
    return an.score_quantiles(load_store(spark, store_dir))


def approx_distinct_suppliers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Approximate distinct supplier names assessed on each indicator code."""
    return an.distinct_suppliers_per_code(load_store(spark, store_dir))


def approx_most_assessed(spark: SparkSession, store_dir: str) -> DataFrame:
    """Supplier names holding at least one percent of all assessments."""
    return an.heavy_hitters(load_store(spark, store_dir))


def monthly_score_snapshots(spark: SparkSession, store_dir: str) -> DataFrame:
    """Overall score and band of each supplier name as of every month end."""
    return an.monthly_snapshots(load_store(spark, store_dir))


def risk_band_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every assessment after which its supplier name's overall band changed,
    over the whole history in id order (the batch form of the alert stream)."""
    return an.band_changes(load_store(spark, store_dir))


def assessor_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Who scored what: per assessor, assessments, suppliers, mean score, first
    and last assessment time."""
    return an.assessor_activity(load_store(spark, store_dir))


def indicator_score_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per catalogued indicator: use, mean, range and out-of-range scores."""
    return an.indicator_score_summary(load_store(spark, store_dir))
