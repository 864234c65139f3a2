"""Create a new store from the tables of an existing one.

Tables are moved parents first, and a row may only refer to rows that were
moved. So a refused supplier takes its assessments with it, and they their
evidence. All tables are written to a folder beside the new store, which gets
its name once they are complete: readers see a whole store or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.operators.validation import first_reason
from supplyscore.schemas import TABLE_SCHEMAS
from supplyscore.session import new_output_folder, pin
from supplyscore.sources.store import new_store, read_table, table_path

REFUSED = "refused_rows"


def _unknown(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The values of ``column`` that are no parent's id: few as a rule, so that
    Spark can broadcast them and the rows stay where they are read."""
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    unknown = values.join(parents.select(F.col("id").alias(column)), column, "left_anti")
    return pin(unknown.withColumn(f"unknown_{column}", F.lit(True)))


def _missing(*columns: str) -> tuple[Column, str]:
    return F.expr(" or ".join(f"{c} is null" for c in columns)), "missing value"


def _move_tables(spark: SparkSession, store_dir: str, incoming: str) -> dict[str, DataFrame]:
    """Write the rows that may be moved, and those refused, to ``incoming``; return the old tables."""

    def move(name: str, checked: DataFrame, reasons: list[tuple[Column, str]]) -> DataFrame:
        decided = checked.withColumn("reason", first_reason(reasons))
        decided.where("reason is null").select(*TABLE_SCHEMAS[name].names).write.parquet(table_path(incoming, name))
        refused = decided.where("reason is not null").select(F.lit(name).alias("table_name"), "id", "reason")
        refused.write.mode("append").parquet(table_path(incoming, REFUSED))
        return read_table(spark, incoming, name)

    old = {name: read_table(spark, store_dir, name) for name in TABLE_SCHEMAS}
    suppliers = move("suppliers", old["suppliers"], [_missing("name")])

    required = _missing("code", "name", "category")
    first = old["gri_indicators"].where(~required[0]).groupBy("code").agg(F.min("id").alias("first_id"))
    indicators = move("gri_indicators", old["gri_indicators"].join(first, "code", "left"), [
        required, (F.col("id") > F.col("first_id"), "repeated code"),
    ])

    rows = old["esg_assessments"]
    keyed = rows.join(_unknown(rows, "supplier_id", suppliers), "supplier_id", "left").join(
        _unknown(rows, "indicator_id", indicators), "indicator_id", "left"
    )
    assessments = move("esg_assessments", keyed, [
        (F.col("supplier_id").isNull() | F.col("unknown_supplier_id").isNotNull(), "unknown supplier"),
        (F.col("indicator_id").isNull() | F.col("unknown_indicator_id").isNotNull(), "unknown indicator"),
    ])

    rows = old["evidence_files"]
    linked = rows.join(_unknown(rows, "assessment_id", assessments), "assessment_id", "left")
    move("evidence_files", linked, [_missing("filename"), (F.col("unknown_assessment_id").isNotNull(), "unknown assessment")])
    return old


def migrate_store(spark: SparkSession, store_dir: str, new_store_dir: str | None = None) -> DataFrame:
    """Move the four tables of ``store_dir`` into a new store and count the rows of each.

    Ids and values stay as they are. Refused are rows without a required value,
    indicators whose code a row with a lower id has, and rows that refer to a
    row that is not stored; ``refused_rows`` in the new store lists them with
    table, id and reason. ``new_store_dir`` must not exist yet.
    """
    target = new_store_dir or new_output_folder(spark, "store")
    with new_store(spark, target) as incoming:
        old = _move_tables(spark, store_dir, incoming)
    refused = spark.read.parquet(table_path(target, REFUSED)).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_refused"))
    counts = None
    for name in TABLE_SCHEMAS:
        stored = read_table(spark, target, name).agg(F.count(F.lit(1)).alias("rows_stored"))
        read = old[name].select(F.count(F.lit(1))).scalar()
        row = stored.select(F.lit(name).alias("table_name"), read.alias("rows_read"), "rows_stored")
        counts = row if counts is None else counts.unionByName(row)
    return counts.join(refused, "table_name", "left").select(
        "table_name", "rows_read", "rows_stored", F.coalesce("rows_refused", F.lit(0)).cast("bigint").alias("rows_refused")
    )
