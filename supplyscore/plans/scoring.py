"""Scoring jobs over a store folder: enrichment, category and overall scores,
bands, rankings and the per-supplier score views.

Each job takes the Spark session and the store folder and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.config import SCORED_CATEGORIES
from supplyscore.functions.scores import band_colour, clean_nan, risk_band, round_half_even, text_1dp
from supplyscore.operators import scoring as ops
from supplyscore.operators.joins import enriched_assessments as enrich
from supplyscore.session import pin
from supplyscore.sources.store import load_store


def enriched_assessments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every assessment with its supplier's name and its indicator's code,
    title and category: the base relation of scoring and charts."""
    return enrich(load_store(spark, store_dir))


def category_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """Mean score and band per supplier name and category, all history."""
    return ops.category_scores(load_store(spark, store_dir))


def overall_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """Weighted ESG score and band per supplier name (the flagship)."""
    return ops.overall_scores(load_store(spark, store_dir))


def supplier_leaderboard(spark: SparkSession, store_dir: str) -> DataFrame:
    """All scored suppliers ranked by rounded overall score, ties by name."""
    board = ops.leaderboard(overall_scores(spark, store_dir))
    return board.select(F.col("rank").cast("bigint"), "supplier_name", "overall_score", "risk_level")


def top_performer(spark: SparkSession, store_dir: str) -> DataFrame:
    """The best-scoring supplier, its score and band."""
    return ops.top_performer(overall_scores(spark, store_dir))


def classify_risk(spark: SparkSession, store_dir: str) -> DataFrame:
    """The risk band of every stored assessment score."""
    a = load_store(spark, store_dir).assessments
    score = clean_nan("score")
    return a.select("id", F.col("score"), risk_band(score).alias("risk_level"))


def round_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """Category means rounded to 2 places for tables and 1 place for labels."""
    cs = category_scores(spark, store_dir).where(F.col("avg_score").isNotNull())
    return cs.select(
        "supplier_name",
        "category",
        round_half_even("avg_score", 2).alias("score_2dp"),
        round_half_even("avg_score", 1).alias("score_1dp"),
    )


def supplier_drilldown_score(spark: SparkSession, store_dir: str) -> DataFrame:
    """Overall scores per supplier registration id, shared names kept apart."""
    return ops.drilldown_scores(load_store(spark, store_dir))


def risk_heatmap(spark: SparkSession, store_dir: str) -> DataFrame:
    """Supplier x category matrix of mean scores in long form, gaps as 0.0.

    Each name gathers its own (category, mean) pairs, at most one per
    category, and the list of observed categories comes in as a scalar
    subquery. Every name is then expanded over that list, so no join of
    names with categories is needed.
    """
    # One row per name and category, checkpointed so the category list and
    # the per-name maps both read it rather than the assessments again.
    cs = pin(category_scores(spark, store_dir).where(F.col("avg_score").isNotNull()))
    per_name = cs.groupBy("supplier_name").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "avg_score"))).alias("means")
    )
    observed = cs.select(F.sort_array(F.collect_set("category"))).scalar()
    cells = per_name.select("supplier_name", "means", F.explode(observed).alias("category"))
    return cells.select(
        "supplier_name",
        "category",
        F.coalesce(F.try_element_at(F.col("means"), F.col("category")), F.lit(0.0)).alias("heat"),
    )


def category_comparison(spark: SparkSession, store_dir: str) -> DataFrame:
    """E, S and G side by side per supplier, with one-decimal text labels."""
    overall = overall_scores(spark, store_dir)
    long = overall.unpivot(
        "supplier_name",
        [F.col("environmental_score").alias("Environmental"),
         F.col("social_score").alias("Social"),
         F.col("governance_score").alias("Governance")],
        "category",
        "score",
    )
    return long.select(
        "supplier_name", "category", "score", text_1dp(round_half_even("score", 1)).alias("label")
    )


def supplier_risk_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Name, overall score, band and the band's display colour per supplier."""
    overall = overall_scores(spark, store_dir)
    return overall.select(
        "supplier_name", "overall_score", "risk_level", band_colour("risk_level").alias("colour")
    )


def category_coverage_gaps(spark: SparkSession, store_dir: str) -> DataFrame:
    """Scored suppliers lacking a scored E, S or G category, which score 0 there.

    The gaps come from the same single aggregation as the overall score.
    """
    named = ops.named_partials(load_store(spark, store_dir))
    scored = ops.overall_from_partials(named, keep_counts=True)
    missing = F.filter(
        F.array(*[F.when(F.col(f"scored_{c}") == 0, F.lit(c)) for c in SCORED_CATEGORIES]),
        lambda x: x.isNotNull(),
    )
    return (
        scored.select("supplier_name", missing.alias("missing"), "overall_score")
        .where(F.size("missing") > 0)
        .select("supplier_name", "missing", F.size("missing").cast("int").alias("missing_count"), "overall_score")
    )
