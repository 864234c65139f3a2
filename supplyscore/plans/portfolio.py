"""Portfolio jobs: dashboard KPIs, band counts, report and export figures,
load statistics and the most assessed suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscore.config import AT_RISK_BANDS
from supplyscore.operators import portfolio as pf
from supplyscore.operators import scoring as ops
from supplyscore.sources.store import load_store


def _scored(spark: SparkSession, store_dir: str):
    store = load_store(spark, store_dir)
    named = ops.named_partials(store)
    return store, named, ops.overall_from_partials(named)


def risk_distribution(spark: SparkSession, store_dir: str) -> DataFrame:
    """Scored suppliers per risk band, always five rows."""
    _, _, overall = _scored(spark, store_dir)
    return pf.band_counts(overall)


def _per_name(spark: SparkSession, store_dir: str):
    """Per supplier name, scored or not: overall score, band and row counts."""
    store = load_store(spark, store_dir)
    return store, ops.overall_from_partials(ops.named_partials(store), keep_unscored=True)


def portfolio_kpis(spark: SparkSession, store_dir: str) -> DataFrame:
    """Registered suppliers, mean overall score, assessments, suppliers at risk.

    One aggregate over the per-name scores gives all figures but the
    registration count, so the assessments are read once.
    """
    store, per_name = _per_name(spark, store_dir)
    scored = F.col("scored_rows") > 0
    agg = per_name.agg(
        F.coalesce(F.avg(F.when(scored, F.col("overall_score"))), F.lit(0.0)).alias("average_overall"),
        F.coalesce(F.sum("assessment_rows"), F.lit(0)).cast("bigint").alias("assessment_count"),
        F.count_if(scored & F.col("risk_level").isin(*AT_RISK_BANDS)).cast("bigint").alias("at_risk"),
    )
    return agg.select(
        pf.row_count(store.suppliers).cast("bigint").alias("registered_suppliers"),
        "average_overall", "assessment_count", "at_risk",
    )


def portfolio_category_means(spark: SparkSession, store_dir: str) -> DataFrame:
    """Average rounded E, S and G score across scored suppliers (radar chart)."""
    _, _, overall = _scored(spark, store_dir)
    return pf.category_means(overall)


def report_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report figures: scored names, average score, band counts, top performer."""
    _, _, overall = _scored(spark, store_dir)
    return pf.report_figures(overall)


def export_statistics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Export page figures: registrations, assessments, average, top performer."""
    store, per_name = _per_name(spark, store_dir)
    scored = F.col("scored_rows") > 0
    agg = per_name.agg(
        F.coalesce(F.sum("assessment_rows"), F.lit(0)).cast("bigint").alias("assessment_count"),
        F.coalesce(F.avg(F.when(scored, F.col("overall_score"))), F.lit(0.0)).alias("average_overall"),
        pf.top_struct(among=scored).alias("top"),
    )
    return agg.select(
        pf.row_count(store.suppliers).cast("bigint").alias("registered_suppliers"),
        "assessment_count", "average_overall",
        F.col("top.supplier_name").alias("top_name"), F.col("top.overall_score").alias("top_score"),
    )


def assessment_statistics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Supplier and assessment counts with mean, minimum and maximum raw score."""
    store = load_store(spark, store_dir)
    named = ops.named_partials(store)
    agg = named.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("assessment_count"),
        F.when(F.sum("scored") > 0, F.sum("total") / F.sum("scored")).alias("mean_score"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )
    return agg.select(
        pf.row_count(store.suppliers).cast("bigint").alias("supplier_count"),
        "assessment_count", "mean_score", "min_score", "max_score",
    )


def category_statistics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Assessment count and mean raw score per indicator category."""
    named = ops.named_partials(load_store(spark, store_dir))
    grouped = named.groupBy("category").agg(
        F.sum("rows").alias("assessment_count"), F.sum("total").alias("t"), F.sum("scored").alias("n")
    )
    return grouped.select(
        "category",
        F.col("assessment_count").cast("bigint"),
        F.when(F.col("n") > 0, F.col("t") / F.col("n")).alias("mean_score"),
    )


def most_assessed_suppliers(spark: SparkSession, store_dir: str) -> DataFrame:
    """The five names with the most assessments; ties to the latest assessment id."""
    named = ops.named_partials(load_store(spark, store_dir))
    counts = named.groupBy("supplier_name").agg(
        F.sum("rows").cast("bigint").alias("assessment_count"), F.max("last_id").alias("last_id")
    )
    top = counts.orderBy(F.desc("assessment_count"), F.desc("last_id")).limit(5)
    # The window only ever sees the five rows kept by the top-k.
    order = Window.orderBy(F.desc("assessment_count"), F.desc("last_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "supplier_name", "assessment_count"
    )


def sector_risk_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per supplier sector: scored names, mean overall score and band counts."""
    store, _, overall = _scored(spark, store_dir)
    return pf.sector_profile(overall, store.suppliers)
