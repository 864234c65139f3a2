"""Category scores, weighted overall scores, risk bands and rankings.

Scoring never shuffles raw assessments. Each map task first sums the scores
of its rows per (supplier id, category) after a broadcast lookup of the
category, so one shuffle carries at most one partial row per supplier id and
category per task, however many assessments a hot supplier holds. The partial
sums are then keyed by supplier name (or kept by id for the drilldown).
Means are taken as sum / count once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.config import CATEGORY_WEIGHTS
from supplyscore.functions.scores import clean_nan, risk_band, round_half_even
from supplyscore.operators.joins import indicator_lookup
from supplyscore.operators.ordering import with_position
from supplyscore.schemas import require_columns
from supplyscore.sources.store import Store

SCORE_COLUMNS = ("environmental_score", "social_score", "governance_score")
OVERALL_COLUMNS = ("supplier_name",) + SCORE_COLUMNS + ("overall_score", "risk_level")


def score_partials(store: Store) -> DataFrame:
    """Per (supplier_id, category): score total, non-NULL score count, row count,
    lowest and highest score and the last assessment id.

    NaN scores count as missing. Assessments whose indicator is unknown are
    left out here; unknown suppliers drop out at the supplier join.
    """
    facts = store.assessments.select(
        "id", "supplier_id", "indicator_id", clean_nan("score").alias("score")
    )
    categories = indicator_lookup(store.indicators).select("indicator_id", "category")
    return (
        facts.join(categories, "indicator_id")
        .groupBy("supplier_id", "category")
        .agg(
            F.sum("score").alias("total"),
            F.count("score").alias("scored"),
            F.count(F.lit(1)).alias("rows"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.max("id").alias("last_id"),
        )
    )


def named_partials(store: Store, partials: DataFrame | None = None) -> DataFrame:
    """Score partials with the supplier's name; partials of unknown ids drop."""
    partials = score_partials(store) if partials is None else partials
    names = store.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return partials.join(names, "supplier_id")


def _mean(total: Column, scored: Column) -> Column:
    return F.when(scored > 0, total / scored)


def category_scores_from_partials(named: DataFrame, keys: Sequence[str] = ("supplier_name",)) -> DataFrame:
    """Unrounded mean score and band per key and category; NULL when all are NULL."""
    grouped = named.groupBy(*keys, "category").agg(
        F.sum("total").alias("total"), F.sum("scored").alias("scored")
    )
    avg = _mean(F.col("total"), F.col("scored"))
    return grouped.select(*keys, "category", avg.alias("avg_score"), risk_band(avg).alias("risk_level"))


def category_scores(store: Store) -> DataFrame:
    """Mean score per (supplier_name, category) over all history, with its band.

    Suppliers sharing a name merge; every category is kept, Economic included.
    """
    return category_scores_from_partials(named_partials(store))


def _weighted(means: dict[str, Column]) -> Column:
    total = None
    for category, weight in CATEGORY_WEIGHTS:
        term = F.lit(weight) * F.coalesce(means[category], F.lit(0.0))
        total = term if total is None else total + term
    return total


def overall_from_means(
    df: DataFrame, keys: Sequence[str], means: dict[str, Column], extra: Sequence[str] = ()
) -> DataFrame:
    overall = round_half_even(_weighted(means))
    cols = [F.col(k) for k in keys] + [F.col(c) for c in extra]
    for (category, _), name in zip(CATEGORY_WEIGHTS, SCORE_COLUMNS):
        cols.append(round_half_even(F.coalesce(means[category], F.lit(0.0))).alias(name))
    cols.append(overall.alias("overall_score"))
    out = df.select(*cols)
    return out.withColumn("risk_level", risk_band("overall_score"))


def overall_from_partials(
    named: DataFrame, keys: Sequence[str] = ("supplier_name",), keep_counts: bool = False,
    keep_unscored: bool = False,
) -> DataFrame:
    """Weighted overall score per key, straight from score partials.

    One aggregation keyed by the supplier; the per-category sums are
    conditional, so no pivot and no second shuffle are needed. Keys with no
    non-NULL score at all are left out. Missing categories count 0 and the
    weights are not renormalised. ``keep_counts`` keeps the non-NULL score
    count of each scored category as ``scored_<Category>``. ``keep_unscored``
    keeps every key, adding ``scored_rows`` (non-NULL scores) and
    ``assessment_rows`` (all rows), so figures over scored keys and over all
    rows come from one pass.
    """
    aggs = [F.sum("scored").alias("__any"), F.sum("rows").alias("__rows")]
    for category, _ in CATEGORY_WEIGHTS:
        is_cat = F.col("category") == F.lit(category)
        aggs.append(F.sum(F.when(is_cat, F.col("total"))).alias(f"__t_{category}"))
        aggs.append(F.sum(F.when(is_cat, F.col("scored"))).alias(f"__n_{category}"))
    grouped = named.groupBy(*keys).agg(*aggs)
    extra = []
    if keep_unscored:
        grouped = grouped.withColumn("scored_rows", F.col("__any")).withColumn("assessment_rows", F.col("__rows"))
        extra += ["scored_rows", "assessment_rows"]
    else:
        grouped = grouped.where(F.col("__any") > 0)
    means = {c: _mean(F.col(f"__t_{c}"), F.col(f"__n_{c}")) for c, _ in CATEGORY_WEIGHTS}
    if keep_counts:
        for c, _ in CATEGORY_WEIGHTS:
            grouped = grouped.withColumn(f"scored_{c}", F.coalesce(F.col(f"__n_{c}"), F.lit(0)))
            extra.append(f"scored_{c}")
    return overall_from_means(grouped, keys, means, extra)


def overall_from_category_scores(category_scores_df: DataFrame) -> DataFrame:
    """Overall scores from a category score table (supplier_name, category, avg_score).

    Rows with a NULL mean are dropped; repeated (name, category) rows are
    averaged. Names left with no row are absent from the result.
    """
    require_columns(category_scores_df, ("supplier_name", "category", "avg_score"), "category scores")
    rows = category_scores_df.where(F.col("avg_score").isNotNull() & ~F.isnan("avg_score"))
    aggs = [
        F.avg(F.when(F.col("category") == F.lit(c), F.col("avg_score"))).alias(f"__m_{c}")
        for c, _ in CATEGORY_WEIGHTS
    ]
    grouped = rows.groupBy("supplier_name").agg(*aggs)
    means = {c: F.col(f"__m_{c}") for c, _ in CATEGORY_WEIGHTS}
    return overall_from_means(grouped, ("supplier_name",), means)


def overall_scores(store: Store) -> DataFrame:
    """0.40 E + 0.35 S + 0.25 G per supplier name, each rounded to 2 places, banded."""
    return overall_from_partials(named_partials(store))


def drilldown_scores(store: Store) -> DataFrame:
    """Overall scores per supplier registration (id) rather than per name."""
    named = named_partials(store)
    out = overall_from_partials(named, keys=("supplier_id", "supplier_name"))
    return out.select("supplier_id", *OVERALL_COLUMNS)


def leaderboard(overall: DataFrame) -> DataFrame:
    """Rank 1, 2, ... by overall score, best first, ties by name (code point order)."""
    ranked = with_position(
        overall, [F.desc("overall_score"), F.asc("supplier_name")], name="rank"
    )
    return ranked


def top_performer(overall: DataFrame) -> DataFrame:
    """The single best supplier (ties to the smallest name); no row when none is scored.

    A top-1 is a per-task top-k and a merge, never a full sort.
    """
    return (
        overall.orderBy(F.desc("overall_score"), F.asc("supplier_name"))
        .limit(1)
        .select("supplier_name", "overall_score", "risk_level")
    )
