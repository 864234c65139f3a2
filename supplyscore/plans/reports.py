"""Report tables as they are published: chosen columns, headings and formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.functions.scores import plain_number, text_1dp
from supplyscore.operators import scoring as ops
from supplyscore.operators import views as vw
from supplyscore.operators.ordering import with_position
from supplyscore.plans.export import as_csv_text, write_csv
from supplyscore.session import new_output_folder
from supplyscore.sources.store import load_store, read_evidence, table_path

# Column and heading of each report, in order.
HEADINGS = {
    "suppliers": {"id": "Id", "name": "Name", "location": "Location", "sector": "Sector"},
    "recent_assessments": {
        "supplier_name": "Supplier Name", "indicator_code": "Indicator Code", "indicator_name": "Indicator Name",
        "category": "Category", "score": "Score", "assessor": "Assessor", "assessed_date": "Assessed Date",
    },
    "overall_scores": {
        "supplier_name": "Supplier", "environmental_score": "Environmental (40%)", "social_score": "Social (35%)",
        "governance_score": "Governance (25%)", "overall_score": "Overall Score", "risk_level": "Risk Level",
    },
    "evidence_files": {
        "id": "File ID", "filename": "Filename", "supplier_name": "Supplier", "assessment_id": "Assessment ID",
        "uploaded_at": "Uploaded At",
    },
}


def report_tables(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four report tables as ``<report>.csv`` and return their cells.

    Position 0 of a report holds its headings. A report without rows is left
    out of the result.
    """
    out_dir = out_dir or new_output_folder(spark, "reports")
    store = load_store(spark, store_dir)
    overall = ops.leaderboard(ops.overall_scores(store)).withColumnRenamed("rank", "position")
    scores = [c for c in HEADINGS["overall_scores"] if c.endswith("_score")]
    tables = {
        "suppliers": vw.list_ordered(store.suppliers, ["name", "id"]),
        "recent_assessments": with_position(vw.recent(store), [F.desc("id")]).withColumn("score", plain_number("score")),
        "overall_scores": overall.withColumns({c: text_1dp(c) for c in scores}),
        "evidence_files": vw.evidence_listing(read_evidence(spark, store_dir), store),
    }
    parts = []
    for report, rows in tables.items():
        headings = HEADINGS[report]
        path = table_path(out_dir, report)
        as_csv_text(rows.select("position", *headings)).withColumn("position", F.col("position").cast("bigint")).write.parquet(path)
        rows = spark.read.parquet(path)
        write_csv(vw.report_projection(rows.orderBy("position"), keep=list(headings), headings=headings), f"{out_dir}/{report}.csv")
        parts.append(rows.select(F.lit(report).alias("report"), "position", F.array(*headings).alias("cells")))
        parts.append(rows.limit(1).select(
            F.lit(report).alias("report"), F.lit(0).cast("bigint").alias("position"),
            F.array(*[F.lit(h) for h in headings.values()]).alias("cells"),
        ))
    return reduce(DataFrame.unionByName, parts)
