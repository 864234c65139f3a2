"""Data-quality jobs: validation of stored rows against the entry rules and
the store's constraints, with the failing rows written aside."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.config import MAX_EVIDENCE_BYTES
from supplyscore.operators import validation as val
from supplyscore.session import new_output_folder
from supplyscore.sources.store import read_table


def _write_split(checked: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted and rejected rows as two datasets; return both, read back."""
    checked.write.mode("errorifexists").partitionBy("valid").parquet(os.path.join(out_dir, "checked"))
    spark = checked.sparkSession
    # An empty result has no files to take the schema from.
    return spark.read.schema(checked.schema).parquet(os.path.join(out_dir, "checked")).select(*checked.columns)


def validate_suppliers(
    spark: SparkSession,
    store_dir: str,
    allowed_locations: Sequence[str] | None = None,
    allowed_sectors: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Check every registration against the registration rules.

    Accepted and rejected rows are written as the two partitions
    ``valid=true`` and ``valid=false`` of one dataset under ``out_dir``.
    """
    checked = val.check_suppliers(read_table(spark, store_dir, "suppliers"), allowed_locations, allowed_sectors)
    return _write_split(checked, out_dir or new_output_folder(spark, "validate_suppliers"))


def validate_assessments(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every assessment: whole score 0..100, named assessor, real date."""
    checked = val.check_assessments(read_table(spark, store_dir, "esg_assessments"))
    return _write_split(checked, out_dir or new_output_folder(spark, "validate_assessments"))


def validate_evidence(
    spark: SparkSession, store_dir: str, max_bytes: int = MAX_EVIDENCE_BYTES
) -> DataFrame:
    """Check every evidence file: present, allowed extension, within the size limit."""
    return val.check_evidence(read_table(spark, store_dir, "evidence_files"), max_bytes)


def _store_tables(spark: SparkSession, store_dir: str):
    return [read_table(spark, store_dir, t) for t in
            ("suppliers", "gri_indicators", "esg_assessments", "evidence_files")]


def constraint_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored row breaking a store constraint, once per rule."""
    return val.constraint_violations(*_store_tables(spark, store_dir))


def store_integrity_audit(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row and violation counts per table and rule (eleven rows); the
    violating rows are written to ``out_dir/violations``."""
    tables = _store_tables(spark, store_dir)
    out_dir = out_dir or new_output_folder(spark, "store_integrity_audit")
    counted_path = os.path.join(out_dir, "violation_counts")
    val.violations_with_counts(*tables).write.mode("errorifexists").parquet(counted_path)
    counted = spark.read.parquet(counted_path)
    counted.select("table_name", "row_id", "rule").distinct().write.mode("errorifexists").parquet(
        os.path.join(out_dir, "violations")
    )
    per_rule = counted.groupBy("table_name", "rule").agg(F.sum("rows").alias("violating_rows"))
    names = ("suppliers", "gri_indicators", "esg_assessments", "evidence_files")
    sizes = {n: t.select(F.count(F.lit(1))).scalar() for n, t in zip(names, tables)}
    rules = spark.createDataFrame(
        [(i, t, r) for i, (t, r) in enumerate(val.AUDIT_RULES)], "ord INT, table_name STRING, rule STRING"
    )
    table_rows = F.lit(None).cast("bigint")
    for n in names:
        table_rows = F.when(F.col("table_name") == F.lit(n), sizes[n]).otherwise(table_rows)
    # At most eleven count rows: a bounded broadcast.
    return rules.join(F.broadcast(per_rule), ["table_name", "rule"], "left").select(
        "table_name", "rule", table_rows.cast("bigint").alias("table_rows"),
        F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows"),
    )
