"""Clean a store of repeats. Each job writes the changed tables as a new store
folder and leaves the given one as it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.functions.text import name_key
from supplyscore.operators.scoring import named_partials, overall_from_partials
from supplyscore.session import new_output_folder
from supplyscore.sources.store import Store, load_store, new_store, read_evidence, read_table, table_path

ASSESSMENT_CONTENT = ("supplier_id", "indicator_id", "score", "evidence_notes", "assessed_date", "assessor")


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = table_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _without_repeats(assessments: DataFrame, evidence: DataFrame, out_dir: str) -> DataFrame:
    """Write both tables without repeated assessments; return the removed ids with the id kept."""
    repeated = assessments.groupBy(*ASSESSMENT_CONTENT).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    a, r = assessments.alias("a"), repeated.alias("r")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ASSESSMENT_CONTENT])
    removed = _written(a.join(r, same).where("a.id > r.kept_id").select("a.id", "r.kept_id"), out_dir, "removed_assessments")
    _written(assessments.join(removed, "id", "left_anti"), out_dir, "esg_assessments")
    moves = removed.withColumnRenamed("id", "assessment_id")
    _written(
        evidence.join(moves, "assessment_id", "left")
        .withColumn("assessment_id", F.coalesce("kept_id", "assessment_id")).select(*evidence.columns),
        out_dir, "evidence_files",
    )
    return removed


def _without_retired(suppliers: DataFrame, assessments: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the suppliers without retired ones; return those, and the assessments under surviving ids."""
    named = suppliers.select("id", "name", name_key("name").alias("key")).where("key <> ''")
    survivors = named.groupBy("key").agg(
        F.max("id").alias("surviving_id"), F.max_by("name", "id").alias("surviving_name"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    retired = _written(
        named.join(survivors, "key").where("id < surviving_id").select("id", "name", "surviving_id", "surviving_name"),
        out_dir, "retired_suppliers",
    )
    _written(suppliers.join(retired, "id", "left_anti"), out_dir, "suppliers")
    moves = retired.select(F.col("id").alias("supplier_id"), "surviving_id")
    moved = assessments.join(moves, "supplier_id", "left").withColumn("supplier_id", F.coalesce("surviving_id", "supplier_id"))
    return retired, moved.select(*assessments.columns)


def remove_repeated_assessments(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove assessments that were stored again under new ids.

    The lowest id of each set of equal assessments stays and gets the evidence
    files of the others. Returns the removed ids, each with the id kept.
    """
    out_dir = out_dir or new_output_folder(spark, "without_repeats")
    evidence = read_evidence(spark, store_dir)
    removed = _without_repeats(read_table(spark, store_dir, "esg_assessments"), evidence, out_dir)
    moves = removed.withColumnRenamed("id", "assessment_id")
    moved = evidence.join(moves, "assessment_id", "left_semi").groupBy(F.col("assessment_id").alias("id")).agg(
        F.count(F.lit(1)).alias("evidence_moved")
    )
    return removed.join(moved, "id", "left").select("id", "kept_id", F.coalesce("evidence_moved", F.lit(0)).cast("bigint").alias("evidence_moved"))


def merge_duplicate_suppliers(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge registrations whose names differ at most in case and white space.

    The latest registration of each name survives and gets the assessments of
    the others, so each supplier is scored once. Returns the retired ones.
    """
    out_dir = out_dir or new_output_folder(spark, "merged_suppliers")
    suppliers, assessments = read_table(spark, store_dir, "suppliers"), read_table(spark, store_dir, "esg_assessments")
    retired, merged = _without_retired(suppliers, assessments, out_dir)
    _written(merged, out_dir, "esg_assessments")
    per_id = assessments.groupBy(F.col("supplier_id").alias("id")).agg(F.count(F.lit(1)).alias("moved"))
    return retired.join(per_id, "id", "left").select(
        "id", "name", "surviving_id", "surviving_name", F.coalesce("moved", F.lit(0)).cast("bigint").alias("assessments_moved")
    )


def _scores(store: Store, when: str) -> DataFrame:
    """Assessments, overall score and band of each assessed name; unscored names have no score."""
    found = overall_from_partials(named_partials(store), keep_unscored=True)
    scored = F.col("scored_rows") > 0
    return found.select(
        "supplier_name", F.col("assessment_rows").alias(f"assessments_{when}"),
        F.when(scored, F.col("overall_score")).alias(f"score_{when}"), F.when(scored, F.col("risk_level")).alias(f"risk_{when}"),
    )


def clean_store(spark: SparkSession, store_dir: str, new_store_dir: str | None = None) -> DataFrame:
    """Merge duplicate suppliers, then remove repeated assessments, and compare the scores.

    Assessments that only the merge makes equal are repeats too. The cleaned
    store appears as a whole at ``new_store_dir``, which must not exist yet.
    Returns each supplier name with its assessments, score and band before and
    after; a retired spelling ends with none.
    """
    target = new_store_dir or new_output_folder(spark, "clean_store")
    with new_store(spark, target) as incoming:
        # Retired suppliers are few, so the merged assessments are read anew rather than stored in between.
        _, merged = _without_retired(
            read_table(spark, store_dir, "suppliers"), read_table(spark, store_dir, "esg_assessments"), incoming
        )
        _without_repeats(merged, read_evidence(spark, store_dir), incoming)
        _written(read_table(spark, store_dir, "gri_indicators"), incoming, "gri_indicators")
    before, after = _scores(load_store(spark, store_dir), "before"), _scores(load_store(spark, target), "after")
    counts = {f"assessments_{when}": F.coalesce(f"assessments_{when}", F.lit(0)).cast("bigint") for when in ("before", "after")}
    return before.join(after, "supplier_name", "full").withColumns(counts).select(
        "supplier_name", "assessments_before", "assessments_after", "score_before", "risk_before", "score_after", "risk_after"
    )
