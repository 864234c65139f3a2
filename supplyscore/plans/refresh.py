"""Page refresh jobs: recompute a whole page's data in one job.

Each job scans every source table once. The scan feeds a compact
intermediate (partial score sums per supplier and category) that is written
to the output folder; the page's tables are derived from what was written,
never from a second scan of the sources.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.operators import analytics as an
from supplyscore.operators import portfolio as pf
from supplyscore.operators import scoring as ops
from supplyscore.session import new_output_folder
from supplyscore.sources.store import load_store


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dashboard_refresh(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard figures in one job: totals, average score, band counts, mean E/S/G.

    Writes ``overall_scores`` and ``risk_distribution`` under ``out_dir``.
    """
    out_dir = out_dir or new_output_folder(spark, "dashboard")
    store = load_store(spark, store_dir)
    partials = ops.score_partials(store)
    suppliers = store.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    # Every registration appears, with NULL partials when it has no assessment.
    per_supplier = _write(suppliers.join(partials, "supplier_id", "left"), os.path.join(out_dir, "supplier_partials"))
    named = per_supplier.where(F.col("category").isNotNull())
    overall = _write(ops.overall_from_partials(named), os.path.join(out_dir, "overall_scores"))
    _write(pf.band_counts(overall), os.path.join(out_dir, "risk_distribution"))
    figures = overall.agg(
        F.coalesce(F.avg("overall_score"), F.lit(0.0)).alias("average_overall"),
        *[c.cast("bigint") for c in pf.band_count_columns()],
        pf.at_risk_count().cast("bigint").alias("at_risk"),
        F.avg("environmental_score").alias("avg_environmental"),
        F.avg("social_score").alias("avg_social"),
        F.avg("governance_score").alias("avg_governance"),
    )
    totals = per_supplier.agg(
        F.count_distinct("supplier_id").alias("registered_suppliers"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("assessment_count"),
    )
    return figures.select(
        totals.select(F.col("registered_suppliers").cast("bigint")).scalar().alias("registered_suppliers"),
        totals.select("assessment_count").scalar().alias("assessment_count"),
        "average_overall", "critical", "high", "medium", "good", "excellent", "at_risk",
        "avg_environmental", "avg_social", "avg_governance",
    )


def scoring_page_refresh(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scoring page data in one job: leaderboard with E, S and G scores.

    Writes ``category_scores``, ``score_trend`` and ``risk_heatmap`` under
    ``out_dir``. The assessments are summed once, per supplier, category and
    time; the category scores and the trend come from those sums, and the
    overall scores and the heatmap from the written category scores.
    """
    out_dir = out_dir or new_output_folder(spark, "scoring_page")
    store = load_store(spark, store_dir)
    partials = _write(an.dated_partials(store), os.path.join(out_dir, "dated_partials"))
    named = ops.named_partials(store, partials.groupBy("supplier_id", "category").agg(
        F.sum("total").alias("total"), F.sum("scored").alias("scored")
    ))
    category = _write(ops.category_scores_from_partials(named), os.path.join(out_dir, "category_scores"))
    _write(an.score_trend_from_partials(partials, an.supplier_names(store)), os.path.join(out_dir, "score_trend"))
    scored = category.where(F.col("avg_score").isNotNull())
    per_name = scored.groupBy("supplier_name").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "avg_score"))).alias("means")
    )
    observed = scored.select(F.sort_array(F.collect_set("category"))).scalar()
    heat = per_name.select("supplier_name", "means", F.explode(observed).alias("category")).select(
        "supplier_name", "category",
        F.coalesce(F.try_element_at(F.col("means"), F.col("category")), F.lit(0.0)).alias("heat"),
    )
    _write(heat, os.path.join(out_dir, "risk_heatmap"))
    overall = ops.overall_from_category_scores(category)
    board = ops.leaderboard(overall)
    return board.select(
        F.col("rank").cast("bigint"), "supplier_name", "environmental_score", "social_score",
        "governance_score", "overall_score", "risk_level",
    )
