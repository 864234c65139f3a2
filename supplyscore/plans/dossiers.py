"""Publish one document per supplier for auditors and other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.operators.joins import assessments_with_indicators
from supplyscore.operators.scoring import drilldown_scores
from supplyscore.session import new_output_folder
from supplyscore.sources.store import load_store

ENTRY = ("id", "indicator_code", "indicator_name", "category", "score", "evidence_notes", "assessed_date", "assessor", "files")


def supplier_dossiers(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each registered supplier with its score, all its assessments and their files' names.

    Assessments come in the order of category, code and id, file names in that of
    their ids; NULL values stay. The documents are written to ``out_dir`` as
    tables (``documents.parquet``) and as JSON, a line each (``json``). File bytes
    are never read. A document is one row, so a supplier's assessments have to
    fit a task.
    """
    out_dir = out_dir or new_output_folder(spark, "dossiers")
    store = load_store(spark, store_dir, evidence=True)

    def listed(*fields: str) -> F.Column:
        return F.sort_array(F.collect_list(F.struct(*fields)))

    files = store.evidence.where("assessment_id is not null").groupBy(F.col("assessment_id").alias("id")).agg(
        listed("id", "filename")["filename"].alias("files")
    )
    rows = assessments_with_indicators(store).join(files, "id", "left")
    rows = rows.withColumn("files", F.coalesce("files", F.array().cast("array<string>")))
    order = ("category", "indicator_code", "id")
    entries = rows.groupBy("supplier_id").agg(listed(*order, *[c for c in ENTRY if c not in order]).alias("found"))
    entries = entries.select(
        F.col("supplier_id").alias("id"),
        F.transform("found", lambda x: F.struct(*[x[c].alias(c) for c in ENTRY])).alias("assessments"),
    )
    scores = drilldown_scores(store).select(F.col("supplier_id").alias("id"), "overall_score", "risk_level")
    documents = store.suppliers.join(scores, "id", "left").join(entries, "id", "left").select(
        "id", "name", "location", "sector", "overall_score", "risk_level",
        F.coalesce("assessments", F.array().cast(entries.schema["assessments"].dataType)).alias("assessments"),
    )
    documents.write.parquet(f"{out_dir}/documents.parquet")
    written = spark.read.parquet(f"{out_dir}/documents.parquet")
    written.write.option("ignoreNullFields", "false").json(f"{out_dir}/json")
    return written
