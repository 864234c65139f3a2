"""Upsert of the stored overall score table with a batch of new assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.operators import incremental as inc
from supplyscore.operators import scoring as ops
from supplyscore.session import new_output_folder
from supplyscore.sources.store import Store, load_store
from supplyscore.sources.tables import SegmentedStore


# Merges into one score table between two compactions.
COMPACT_EVERY = 32


def default_cutoff(assessments: DataFrame) -> int:
    """An assessment id leaving the newest tenth of the id range as the batch."""
    row = assessments.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if row["hi"] is None:
        return 0
    return int(row["hi"] - (row["hi"] - row["lo"]) // 10)


def sums_of(store: Store) -> DataFrame:
    return inc.name_sums(ops.named_partials(store))


def merge_overall_scores(
    spark: SparkSession, store_dir: str, cutoff: int | None = None, target_root: str | None = None
) -> DataFrame:
    """Build the score table from assessments up to ``cutoff``, then upsert it
    with the assessments after it. Returns the merged table with ``change``.

    Only names the batch touches are rescored; only new or changed score
    rows are written, and the merge becomes visible all at once.
    """
    store = load_store(spark, store_dir)
    cutoff = default_cutoff(store.assessments) if cutoff is None else cutoff
    seg = SegmentedStore(spark, target_root or new_output_folder(spark, "score_table"))
    old_rows = Store(store.suppliers, store.indicators, store.assessments.where(F.col("id") <= F.lit(cutoff)))
    new_rows = Store(store.suppliers, store.indicators, store.assessments.where(F.col("id") > F.lit(cutoff)))
    inc.merge_batch(seg, sums_of(old_rows), f"upto-{cutoff}")
    decided = inc.merge_batch(seg, sums_of(new_rows), f"after-{cutoff}")
    if inc.segments_since_compaction(seg) >= COMPACT_EVERY:
        inc.compact(seg, f"after-{cutoff}")
    changes = decided.select("supplier_name", "change")
    return inc.stored_scores(seg).join(changes, "supplier_name", "left").select(
        *ops.OVERALL_COLUMNS, F.coalesce("change", F.lit("unchanged")).alias("change")
    )
