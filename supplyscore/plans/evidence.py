"""Evidence jobs: load delivered files, and show which scores they support."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.config import EVIDENCE_EXTENSIONS, MAX_EVIDENCE_BYTES
from supplyscore.functions.scores import clean_nan
from supplyscore.functions.text import extension_of
from supplyscore.operators import ingest as ing
from supplyscore.operators.joins import indicator_lookup
from supplyscore.operators.validation import first_reason
from supplyscore.schemas import EVIDENCE
from supplyscore.session import new_output_folder, pin
from supplyscore.sources.store import load_store, read_evidence, read_table
from supplyscore.sources.tables import SegmentedStore


def ingest_evidence_files(
    spark: SparkSession, store_dir: str, target_root: str | None = None, max_bytes: int = MAX_EVIDENCE_BYTES,
    now: dt.datetime | None = None, run_id: str | None = None,
) -> DataFrame:
    """Store delivered files, each linked to the assessment its manifest row names.

    Size and digest are taken where a file is read, so every check runs on rows
    without bytes; the bytes move once, to the accepted rows that name them.
    Rejected manifest rows are written to ``evidence_rejects`` with the reason.
    """
    store = SegmentedStore(spark, target_root or new_output_folder(spark, "evidence"), base_dir=store_dir)
    label = f"files-{run_id or uuid.uuid4().hex}"
    files = read_table(spark, store_dir, "delivered_files").where("content is not null")
    facts = files.select(
        F.col("path").alias("file_path"), F.length("content").cast("bigint").alias("byte_length"),
        F.sha2("content", 256).alias("sha256"),
    )
    known = read_table(spark, store_dir, "esg_assessments").select(F.col("id").alias("assessment_id"), F.lit(True).alias("known"))
    entries = read_table(spark, store_dir, "evidence_manifest").join(facts, "file_path", "left").join(known, "assessment_id", "left")
    filename = F.substring_index("file_path", "/", -1)
    extension = F.coalesce(extension_of(filename), F.lit(""))
    reason = first_reason([
        (F.col("byte_length").isNull(), "missing file"),
        (~extension.isin(*EVIDENCE_EXTENSIONS), "bad extension"),
        (F.col("byte_length") > max_bytes, "too large"),
        (F.col("assessment_id").isNotNull() & F.col("known").isNull(), "unknown assessment"),
    ])
    decided = spark.read.parquet(store.write_segment("evidence_decisions", label, entries.select(
        "id", "file_path", filename.alias("filename"), "assessment_id", "byte_length", "sha256", reason.alias("reason"),
    )))
    if store.committed("evidence_files", label) is None:
        before = store.read("evidence_files", EVIDENCE, exclude_labels=(label,))
        numbered = ing.next_ids(decided.where("reason is null"), ["id"], ing.max_id(before), name="new_id")
        uploaded = F.lit(ing.whole_seconds(now or dt.datetime.now(dt.timezone.utc))).cast("timestamp")
        store.write_segment("evidence_files", label, numbered.join(files, F.col("file_path") == F.col("path")).select(
            F.col("new_id").alias("id"), "assessment_id", "filename", F.col("content").alias("file_data"),
            uploaded.alias("uploaded_at"),
        ))
    store.write_segment("evidence_rejects", label, decided.where("reason is not null"))
    return decided.select(
        "id", "filename", "byte_length", "sha256", F.col("reason").isNull().alias("accepted"), "reason"
    )


def evidence_coverage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per supplier name and category, how many assessments evidence files back.

    ``backed_avg_score`` beside ``avg_score`` shows what the score would be
    without unsupported claims. File bytes are never read.
    """
    store = load_store(spark, store_dir)
    attached = read_evidence(spark, store_dir).where("assessment_id is not null").groupBy(F.col("assessment_id").alias("id")).agg(
        F.count(F.lit(1)).alias("files")
    )
    rows = (
        store.assessments.select("id", "supplier_id", "indicator_id", clean_nan("score").alias("score"))
        .join(indicator_lookup(store.indicators).select("indicator_id", "category"), "indicator_id")
        .join(attached, "id", "left")
    )
    backed_score = F.when(F.col("files").isNotNull(), F.col("score"))
    # Summed per registration first, so few rows meet the suppliers.
    sums = rows.groupBy("supplier_id", "category").agg(
        F.count(F.lit(1)).alias("assessments"), F.count("files").alias("backed_assessments"),
        F.coalesce(F.sum("files"), F.lit(0)).alias("evidence_files"),
        F.sum("score").alias("total"), F.count("score").alias("scored"),
        F.sum(backed_score).alias("backed_total"), F.count(backed_score).alias("backed_scored"),
    )
    names = store.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    counts = ("assessments", "backed_assessments", "evidence_files")
    totals = ("total", "scored", "backed_total", "backed_scored")
    grouped = sums.join(names, "supplier_id").groupBy("supplier_name", "category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts], *[F.sum(c).alias(c) for c in totals]
    )
    return grouped.select(
        "supplier_name", "category", *counts,
        (F.col("backed_assessments") / F.col("assessments")).alias("backed_share"),
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("avg_score"),
        F.when(F.col("backed_scored") > 0, F.col("backed_total") / F.col("backed_scored")).alias("backed_avg_score"),
    )


def reused_evidence(spark: SparkSession, store_dir: str) -> DataFrame:
    """Documents handed in for more than one supplier name, stored or newly delivered.

    Files with equal bytes are one document, whatever they are called. Bytes are
    digested where they are read; empty files and links to unknown assessments
    don't count. Returns a row for each document and supplier name.
    """
    digest = F.sha2("bytes", 256).alias("sha256")
    stored = read_evidence(spark, store_dir).select("assessment_id", "filename", F.col("file_data").alias("bytes"))
    stored = stored.where("assessment_id is not null and length(bytes) > 0").select("assessment_id", "filename", digest)
    delivered = read_table(spark, store_dir, "delivered_files").select(F.col("path").alias("file_path"), F.col("content").alias("bytes"))
    delivered = read_table(spark, store_dir, "evidence_manifest").select("file_path", "assessment_id").distinct().join(
        delivered.where("length(bytes) > 0").select("file_path", digest), "file_path"
    )
    uses = stored.unionByName(delivered.select("assessment_id", F.substring_index("file_path", "/", -1).alias("filename"), "sha256"))
    assessments = read_table(spark, store_dir, "esg_assessments").select(F.col("id").alias("assessment_id"), "supplier_id")
    names = read_table(spark, store_dir, "suppliers").select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    # Kept, so that the files are read and digested once.
    named = pin(uses.join(assessments, "assessment_id").join(names, "supplier_id").select("sha256", "supplier_name", "assessment_id", "filename").distinct())
    shared = named.groupBy("sha256").agg(F.min("supplier_name").alias("first"), F.max("supplier_name").alias("last")).where("first <> last")
    return named.join(shared, "sha256", "left_semi").groupBy("sha256", "supplier_name").agg(
        F.countDistinct("assessment_id").alias("assessments"), F.sort_array(F.collect_set("filename")).alias("filenames")
    )
