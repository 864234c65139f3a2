"""Schemas of the four stored tables, the raw feed and the derived relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from supplyscore.config import FEED_COLUMNS

SUPPLIERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("location", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
])

INDICATORS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("description", T.StringType()),
])

ASSESSMENTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("supplier_id", T.LongType(), False),
    T.StructField("indicator_id", T.LongType(), False),
    T.StructField("score", T.DoubleType()),
    T.StructField("evidence_notes", T.StringType()),
    T.StructField("assessed_date", T.StringType()),
    T.StructField("assessor", T.StringType()),
])

EVIDENCE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("assessment_id", T.LongType()),
    T.StructField("filename", T.StringType(), False),
    T.StructField("file_data", T.BinaryType()),
    T.StructField("uploaded_at", T.TimestampType(), False),
])

FEED = T.StructType(
    [T.StructField("feed_file", T.StringType(), False),
     T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

CATEGORY_SCORES = T.StructType([
    T.StructField("supplier_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("avg_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
])

OVERALL_SCORES = T.StructType([
    T.StructField("supplier_name", T.StringType()),
    T.StructField("environmental_score", T.DoubleType()),
    T.StructField("social_score", T.DoubleType()),
    T.StructField("governance_score", T.DoubleType()),
    T.StructField("overall_score", T.DoubleType()),
    T.StructField("risk_level", T.StringType()),
])

TABLE_SCHEMAS = {
    "suppliers": SUPPLIERS,
    "gri_indicators": INDICATORS,
    "esg_assessments": ASSESSMENTS,
    "evidence_files": EVIDENCE,
}


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Raise ``ValueError`` naming the absent columns. Reads only the schema."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")
