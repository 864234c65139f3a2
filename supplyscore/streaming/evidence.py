"""Streaming evidence index: attach each uploaded file to its supplier."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.session import new_output_folder
from supplyscore.sources.store import read_table
from supplyscore.streaming.sources import DEFAULT_FILES_PER_TRIGGER, run_available, table_stream

INDEX_SCHEMA = "id BIGINT, assessment_id BIGINT, filename STRING, uploaded_at TIMESTAMP, supplier_name STRING"


def stream_evidence_index(
    spark: SparkSession, store_dir: str, target_root: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Index rows for evidence files as they are uploaded, bytes never read.

    Stream-static left joins keep every file; the file sink's own log makes
    each micro-batch's output appear exactly once, also after a restart.
    """
    root = target_root or new_output_folder(spark, "stream_evidence")
    links = read_table(spark, store_dir, "esg_assessments").select(
        F.col("id").alias("assessment_id"), "supplier_id"
    )
    names = read_table(spark, store_dir, "suppliers").select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name")
    )
    uploads = table_stream(spark, store_dir, "evidence_files", max_files_per_trigger).select(
        "id", "assessment_id", "filename", "uploaded_at"
    )
    index = uploads.join(links, "assessment_id", "left").join(names, "supplier_id", "left").select(
        "id", "assessment_id", "filename", "uploaded_at", "supplier_name"
    )
    out = os.path.join(root, "evidence_index")
    query = (
        index.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    run_available(query)
    return spark.read.schema(INDEX_SCHEMA).parquet(out)
