"""History of the overall scores over the loads of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscore.config import CATEGORY_WEIGHTS
from supplyscore.functions.coerce import parse_score
from supplyscore.functions.scores import clean_nan
from supplyscore.operators.scoring import overall_from_means
from supplyscore.plans.ingest import read_assessment_feed
from supplyscore.session import new_output_folder
from supplyscore.sources.store import read_table
from supplyscore.sources.tables import SegmentedStore

VERSIONS = "supplier_name STRING, valid_from STRING, overall_score DOUBLE, risk_level STRING"


def scores_after_loads(feed: DataFrame, indicators: DataFrame) -> DataFrame:
    """Overall score and band of each supplier name after each load that scores it.

    Rows are summed per name and load first, so a window holds one row for each
    load of a name, whatever the number of its assessments.
    """
    categories = indicators.groupBy(F.col("code").alias("gri_indicator_code")).agg(F.min_by("category", "id").alias("category"))
    rows = (
        feed.where("supplier_name is not null")
        .select("supplier_name", "feed_file", "gri_indicator_code", clean_nan(parse_score("score")).alias("score"))
        .where("score is not null").join(categories, "gri_indicator_code")
    )
    names = [category for category, _ in CATEGORY_WEIGHTS]
    sums = []
    for category in names:
        score = F.when(F.col("category") == category, F.col("score"))
        sums += [F.sum(score).alias(f"total_{category}"), F.count(score).alias(f"scored_{category}")]
    per_load = rows.groupBy("supplier_name", "feed_file").agg(*sums)
    so_far = Window.partitionBy("supplier_name").orderBy("feed_file").rowsBetween(Window.unboundedPreceding, 0)
    running = per_load.select(
        "supplier_name", "feed_file", *[F.sum(f"{part}_{c}").over(so_far).alias(f"{part}_{c}") for c in names for part in ("total", "scored")]
    )
    means = {c: F.when(F.col(f"scored_{c}") > 0, F.col(f"total_{c}") / F.col(f"scored_{c}")) for c in names}
    return overall_from_means(running, ("supplier_name", "feed_file"), means)


def supplier_score_history(spark: SparkSession, store_dir: str, target_root: str | None = None) -> DataFrame:
    """Versions of each supplier's overall score, with the loads between which each held.

    Only the start of each version is stored, so a further load adds rows and
    changes none: a version ends where the next one of its name begins. Pass
    the same ``target_root`` again to continue a history.
    """
    store = SegmentedStore(spark, target_root or new_output_folder(spark, "score_history"))
    scores = scores_after_loads(read_assessment_feed(spark, store_dir), read_table(spark, store_dir, "gri_indicators"))
    by_load = Window.partitionBy("supplier_name").orderBy("feed_file")
    state = F.struct("overall_score", "risk_level")
    begins = scores.withColumn("before", F.lag(state).over(by_load)).where(~F.col("before").eqNullSafe(state))
    stored = store.read("score_versions", VERSIONS)
    last = stored.select(F.max("valid_from")).scalar()
    new = begins.where(last.isNull() | (F.col("feed_file") > last)).select(
        "supplier_name", F.col("feed_file").alias("valid_from"), "overall_score", "risk_level"
    )
    store.write_segment("score_versions", f"run-{len(store.segments('score_versions')) + 1}", new)
    following = F.lead("valid_from").over(Window.partitionBy("supplier_name").orderBy("valid_from"))
    return store.read("score_versions", VERSIONS).withColumn("valid_to", following).select(
        "supplier_name", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "overall_score", "risk_level"
    )
