"""Incremental overall scores: keep per-name score sums and upsert the score
table as new assessments arrive.

The state is, per supplier name, the total and count of non-NULL scores of
each scored category plus the count over all categories. A batch adds its
own sums to the stored sums of the names it touches; only those names are
rescored, and only names whose scores or band changed get a new score row.

A merge writes two segments (sums of the touched names, changed score rows)
and then a commit record. Readers only use segments whose label has a
commit record, so a merge that stops half way is invisible, and repeating it
under the same label finishes it without writing anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.config import CATEGORY_WEIGHTS
from supplyscore.operators import scoring as ops
from supplyscore.sources.tables import COMPACT_PREFIX, SEGMENT_COLUMN, SegmentedStore, latest_per_key

SUM_COLUMNS = ["any_n"] + [f"{p}_{c}" for c, _ in CATEGORY_WEIGHTS for p in ("t", "n")]
SCORE_TABLE = "overall_scores"
SUMS_TABLE = "score_sums"
COMMITS = "score_commits"
SUMS_SCHEMA = "supplier_name STRING, " + ", ".join(
    f"{c} {'DOUBLE' if c.startswith('t_') else 'BIGINT'}" for c in SUM_COLUMNS
)
SCORES_SCHEMA = (
    "supplier_name STRING, environmental_score DOUBLE, social_score DOUBLE, governance_score DOUBLE, "
    "overall_score DOUBLE, risk_level STRING"
)


def name_sums(named_partials: DataFrame) -> DataFrame:
    """Per supplier name: the score sums the overall score is made from."""
    aggs = [F.sum("scored").cast("bigint").alias("any_n")]
    for c, _ in CATEGORY_WEIGHTS:
        is_cat = F.col("category") == F.lit(c)
        aggs.append(F.coalesce(F.sum(F.when(is_cat, F.col("total"))), F.lit(0.0)).alias(f"t_{c}"))
        aggs.append(F.coalesce(F.sum(F.when(is_cat, F.col("scored"))), F.lit(0)).cast("bigint").alias(f"n_{c}"))
    return named_partials.groupBy("supplier_name").agg(*aggs)


def add_sums(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sums of two sum tables, name by name."""
    both = a.select("supplier_name", *SUM_COLUMNS).unionByName(b.select("supplier_name", *SUM_COLUMNS))
    return both.groupBy("supplier_name").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def scores_from_sums(sums: DataFrame) -> DataFrame:
    """Overall score rows of the names with at least one non-NULL score."""
    scored = sums.where(F.col("any_n") > 0)
    means = {
        c: F.when(F.col(f"n_{c}") > 0, F.col(f"t_{c}") / F.col(f"n_{c}")) for c, _ in CATEGORY_WEIGHTS
    }
    return ops.overall_from_means(scored, ("supplier_name",), means)


def _committed_labels(store: SegmentedStore) -> list[str]:
    return [label for _, label, _ in store.segments(COMMITS)]


def _visible(store: SegmentedStore, table: str, schema: str, exclude: str | None = None) -> DataFrame:
    """Latest committed row per name; uncommitted segments are not read, and
    the store skips whatever a committed compaction already holds."""
    labels = set(_committed_labels(store)) - {exclude}
    hidden = tuple(lab for _, lab, _ in store.segments(table) if lab not in labels)
    df = store.read(table, schema, with_segment=True, exclude_labels=hidden)
    return latest_per_key(df, "supplier_name")


def stored_scores(store: SegmentedStore) -> DataFrame:
    """The committed score table: per name, its latest committed score row."""
    return _visible(store, SCORE_TABLE, SCORES_SCHEMA)


def stored_sums(store: SegmentedStore, exclude: str | None = None) -> DataFrame:
    return _visible(store, SUMS_TABLE, SUMS_SCHEMA, exclude)


def merge_batch(store: SegmentedStore, batch_sums: DataFrame, label: str) -> DataFrame:
    """Upsert the score table with a batch's per-name sums, all or nothing.

    Returns the touched names with their new scores and ``change``:
    'inserted', 'updated' or 'unchanged'.
    """
    before_sums = stored_sums(store, exclude=label)
    before_scores = _visible(store, SCORE_TABLE, SCORES_SCHEMA, exclude=label)
    touched = batch_sums.select("supplier_name")
    merged = add_sums(before_sums.join(touched, "supplier_name", "left_semi"), batch_sums)
    sums_path = store.write_segment(SUMS_TABLE, label, merged)
    merged = store.spark.read.parquet(sums_path)

    new = scores_from_sums(merged)
    old = before_scores.select(
        "supplier_name", *[F.col(c).alias(f"old_{c}") for c in ops.OVERALL_COLUMNS[1:]]
    )
    compared = new.join(old, "supplier_name", "left")
    differs = None
    for c in ops.OVERALL_COLUMNS[1:]:
        d = ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("old_risk_level").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    decided = compared.select(*ops.OVERALL_COLUMNS, change.alias("change"))
    store.write_segment(
        SCORE_TABLE, label, decided.where(F.col("change") != F.lit("unchanged")).select(*ops.OVERALL_COLUMNS)
    )
    store.write_segment(COMMITS, label, store.spark.range(1).select(F.lit(label).alias("label")))
    return decided


def drop_segment_column(df: DataFrame) -> DataFrame:
    return df.drop(SEGMENT_COLUMN) if SEGMENT_COLUMN in df.columns else df


def segments_since_compaction(store: SegmentedStore) -> int:
    """Committed merges since the score table was last compacted."""
    labels = _committed_labels(store)
    last = max((i for i, lab in enumerate(labels) if lab.startswith(COMPACT_PREFIX)), default=-1)
    return len(labels) - last - 1


def compact(store: SegmentedStore, label: str) -> None:
    """Rewrite the committed sums and scores as one segment each, then commit.

    Later reads start at the compaction, so the number of segments a read
    touches stays bounded however many merges ran before.
    """
    label = f"{COMPACT_PREFIX}{label}"
    sums = stored_sums(store, exclude=label)
    scores = _visible(store, SCORE_TABLE, SCORES_SCHEMA, exclude=label)
    store.write_segment(SUMS_TABLE, label, sums)
    store.write_segment(SCORE_TABLE, label, scores)
    store.write_segment(COMMITS, label, store.spark.range(1).select(F.lit(label).alias("label")))
