"""Put the stores that several sites keep into one store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.operators.ingest import next_ids
from supplyscore.operators.ordering import running_totals
from supplyscore.operators.scoring import overall_scores
from supplyscore.schemas import TABLE_SCHEMAS
from supplyscore.session import new_output_folder
from supplyscore.sources.store import Store, load_store, new_store, table_path


def _ids_before(name: str, *uses: tuple[DataFrame, str]) -> DataFrame:
    """For each store, the ids that the stores before it take up, references
    included, so that one to a row that is missing never meets another row."""
    ids = reduce(DataFrame.unionByName, [rows.select("store", F.col(column).alias("id")) for rows, column in uses])
    most = ids.groupBy("store").agg(F.coalesce(F.max("id"), F.lit(0)).alias("ids"))
    return running_totals(most, [], ["store"], ["ids"]).select("store", (F.col("ids_run") - F.col("ids")).alias(name))


def consolidate_stores(spark: SparkSession, stores: Store, new_store_dir: str | None = None) -> DataFrame:
    """Merge stores whose ids collide and score suppliers over all of them.

    Each table of ``stores`` holds the rows of all stores and has one more
    column, ``store``, which is never NULL. Ids are positive. Each store's ids
    are moved past those of the stores before it, which needs no sort of the
    rows. Indicators with the same code become one, with the title and category
    of the lowest id; an assessment of an indicator that its store lacks gets
    the indicator id 0. All other rows are kept. The merged store appears as a
    whole at ``new_store_dir``. Returns a row for each supplier name.
    """
    target = new_store_dir or new_output_folder(spark, "consolidated")
    suppliers, indicators, assessments, evidence = stores.suppliers, stores.indicators, stores.assessments, stores.evidence
    with new_store(spark, target) as incoming:
        def write(name: str, rows: DataFrame) -> None:
            rows.select(*TABLE_SCHEMAS[name].names).write.parquet(table_path(incoming, name))

        first = indicators.groupBy("code").agg(
            F.min_by(F.struct("name", "category", "description"), F.struct("id", "store")).alias("first")
        )
        write("gri_indicators", next_ids(first, ["code"], F.lit(0), "id").select("id", "code", "first.*"))
        merged = spark.read.parquet(table_path(incoming, "gri_indicators")).select(F.col("id").alias("merged_id"), "code")
        codes = indicators.select("store", F.col("id").alias("indicator_id"), "code").join(merged, "code").drop("code")

        supplier_ids = _ids_before("suppliers_before", (suppliers, "id"), (assessments, "supplier_id"))
        assessment_ids = _ids_before("assessments_before", (assessments, "id"), (evidence, "assessment_id"))
        evidence_ids = _ids_before("files_before", (evidence, "id"))
        write("suppliers", suppliers.join(supplier_ids, "store").withColumn("id", F.expr("id + suppliers_before")))
        write("esg_assessments", (
            assessments.join(assessment_ids, "store").join(supplier_ids, "store").join(codes, ["store", "indicator_id"], "left")
            .withColumns({
                "id": F.expr("id + assessments_before"), "supplier_id": F.expr("supplier_id + suppliers_before"),
                "indicator_id": F.expr("coalesce(merged_id, 0)"),
            })
        ))
        write("evidence_files", (
            evidence.join(evidence_ids, "store").join(assessment_ids, "store")
            .withColumns({"id": F.expr("id + files_before"), "assessment_id": F.expr("assessment_id + assessments_before")})
        ))

    whole = load_store(spark, target, evidence=True)
    files = whole.evidence.where("assessment_id is not null").groupBy(F.col("assessment_id").alias("id")).agg(F.count(F.lit(1)).alias("files"))
    held = whole.assessments.select("id", "supplier_id").join(files, "id", "left").groupBy(F.col("supplier_id").alias("id")).agg(
        F.count(F.lit(1)).alias("assessments"), F.sum("files").alias("files")
    )
    registered = suppliers.groupBy(F.col("name").alias("supplier_name")).agg(F.countDistinct("store").alias("stores"))
    counts = whole.suppliers.select("id", F.col("name").alias("supplier_name")).join(held, "id", "left").groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.coalesce(F.sum("assessments"), F.lit(0)).alias("assessments"), F.coalesce(F.sum("files"), F.lit(0)).alias("evidence_files"),
    )
    scores = overall_scores(whole).select("supplier_name", "overall_score", "risk_level")
    return registered.join(counts, "supplier_name").join(scores, "supplier_name", "left").select(
        "supplier_name", "stores", "registrations", "assessments", "evidence_files", "overall_score", "risk_level"
    )
