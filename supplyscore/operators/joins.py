"""Joins of the star schema: assessments to suppliers and indicators, evidence
to assessments.

Suppliers grow with the data, so their join is left to the planner: adaptive
execution broadcasts them only when their measured size is small, and
otherwise runs a sort-merge join whose skewed partitions (one supplier may
hold a large share of all assessments) it splits. The same holds for the small
indicator catalogue, which is broadcast as long as it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.sources.store import Store


def indicator_lookup(indicators: DataFrame) -> DataFrame:
    """id, code, name and category of every indicator. Spark broadcasts it by its measured size."""
    return indicators.select(
        F.col("id").alias("indicator_id"),
        F.col("code").alias("indicator_code"),
        F.col("name").alias("indicator_name"),
        "category",
    )


ENRICHED_COLUMNS = (
    "id", "supplier_name", "indicator_code", "indicator_name", "category", "score",
    "evidence_notes", "assessed_date", "assessor", "supplier_id", "indicator_id",
)


def enriched_assessments(store: Store) -> DataFrame:
    """Every assessment whose supplier and indicator exist, with their details.

    Inner joins on ``supplier_id`` and ``indicator_id``; values unchanged.
    """
    suppliers = store.suppliers.select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name")
    )
    facts = store.assessments.select(
        "id", "supplier_id", "indicator_id", "score", "evidence_notes", "assessed_date", "assessor"
    )
    return (
        facts.join(indicator_lookup(store.indicators), "indicator_id")
        .join(suppliers, "supplier_id")
        .select(*ENRICHED_COLUMNS)
    )


def assessments_with_indicators(store: Store) -> DataFrame:
    """Assessments joined to the catalogue only: unknown supplier ids stay."""
    return store.assessments.join(indicator_lookup(store.indicators), "indicator_id")


def evidence_with_suppliers(evidence: DataFrame, store: Store) -> DataFrame:
    """Evidence rows with the name of their assessment's supplier, bytes never read.

    Two left joins, so every evidence row stays once; the name is NULL when
    the assessment link is NULL or unknown or its supplier is unknown.
    """
    files = evidence.select("id", "assessment_id", "filename", "uploaded_at")
    links = store.assessments.select(
        F.col("id").alias("assessment_id"), F.col("supplier_id")
    )
    names = store.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return (
        files.join(links, "assessment_id", "left")
        .join(names, "supplier_id", "left")
        .select("id", "assessment_id", "filename", "uploaded_at", "supplier_name")
    )
