"""Table views and lookups: ordered listings, key lookups, name resolution,
drilldown rows and pick-list labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.config import SCORED_CATEGORIES
from supplyscore.functions.text import label_text
from supplyscore.operators.joins import (
    assessments_with_indicators,
    enriched_assessments,
    evidence_with_suppliers,
)
from supplyscore.operators.ordering import with_position
from supplyscore.sources.store import Store

DASH = "—"  # em dash used in labels


def rows_by_ids(table: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Rows of ``table`` whose id is in ``ids``, each row at most once.

    A Python list becomes an ``IN`` filter that reaches the Parquet scan. A
    DataFrame of ids is de-duplicated map-side and semi-joined, which never
    repeats a row whatever repeats the ids hold.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("id")).distinct()
        return table.join(wanted, "id", "left_semi")
    values = sorted({int(i) for i in ids})
    return table.where(F.col("id").isin(values)) if values else table.limit(0)


def list_ordered(table: DataFrame, order: list[Column | str]) -> DataFrame:
    """Every row of ``table`` with a 1-based ``position`` in the given order."""
    return with_position(table, order).select("position", *table.columns)


def indicators_of_category(indicators: DataFrame, category: str, strict: bool = False) -> DataFrame:
    """Indicators of one category (exact text), numbered by code.

    ``strict`` refuses anything but the three scored categories, before any
    job runs.
    """
    if strict and category not in SCORED_CATEGORIES:
        raise ValueError(
            f"category {category!r} is not one of {', '.join(SCORED_CATEGORIES)}"
        )
    chosen = indicators.where(F.col("category") == F.lit(category))
    return list_ordered(chosen, ["code", "id"])


def name_index(suppliers: DataFrame) -> DataFrame:
    """One row per exact name: the highest id (latest registration) and the count."""
    return suppliers.groupBy("name").agg(
        F.max("id").alias("supplier_id"), F.count(F.lit(1)).alias("registrations")
    )


def shared_names(store: Store) -> DataFrame:
    """Names held by two or more registrations, with their ids and assessments."""
    per_name = store.suppliers.groupBy("name").agg(
        F.count(F.lit(1)).alias("registrations"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    ).where(F.col("registrations") >= 2)
    shared_ids = store.suppliers.select(F.col("id").alias("supplier_id"), "name").join(
        per_name.select("name"), "name", "left_semi"
    )
    per_id = store.assessments.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"))
    counted = shared_ids.join(per_id, "supplier_id", "left").groupBy("name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("assessment_count")
    )
    return per_name.join(counted, "name").select(
        "name", F.col("registrations").cast("bigint"), "min_id", "max_id", "assessment_count"
    )


DETAIL_COLUMNS = (
    "id", "indicator_code", "indicator_name", "category", "score", "assessor", "assessed_date",
)


def drilldown_detail(store: Store) -> DataFrame:
    """For every name, the assessments of its highest-id registration only."""
    chosen = name_index(store.suppliers).select("supplier_id")
    rows = enriched_assessments(store).join(chosen, "supplier_id", "left_semi")
    return rows.select("supplier_name", *DETAIL_COLUMNS)


def recent(store: Store, n: int = 50) -> DataFrame:
    """The ``n`` enriched assessments with the highest ids.

    Assessments of unknown suppliers or indicators are dropped by semi-joins on
    the id columns alone; the ``n`` ids that stay on top are then fetched with
    an ``IN`` filter, which the Parquet scan uses to skip row groups.
    """
    known = (
        store.assessments.select("id", "supplier_id", "indicator_id")
        .join(store.indicators.select(F.col("id").alias("indicator_id")), "indicator_id", "left_semi")
        .join(store.suppliers.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    )
    ids = [r.id for r in known.select("id").orderBy(F.desc("id")).limit(n).collect()]
    subset = Store(store.suppliers, store.indicators, store.assessments.where(F.col("id").isin(ids)))
    rows = enriched_assessments(subset).orderBy(F.desc("id"))
    return rows.select(
        "id", "supplier_name", "indicator_code", "indicator_name", "category", "score", "assessor",
        "assessed_date",
    )


def by_supplier(store: Store) -> DataFrame:
    """Each supplier id's assessments with indicator details, numbered within
    the supplier by category, code and id. Suppliers are not consulted."""
    rows = assessments_with_indicators(store).select(
        "supplier_id", "id", "indicator_code", "indicator_name", "category", "score",
        "evidence_notes", "assessed_date", "assessor",
    )
    numbered = with_position(rows, ["category", "indicator_code", "id"], partition_by=["supplier_id"])
    return numbered.select(
        "supplier_id", "position", "id", "indicator_code", "indicator_name", "category", "score",
        "evidence_notes", "assessed_date", "assessor",
    )


def evidence_listing(evidence: DataFrame, store: Store) -> DataFrame:
    """All evidence files with their supplier name, newest upload first."""
    rows = evidence_with_suppliers(evidence, store)
    numbered = with_position(rows, [F.desc("uploaded_at"), F.desc("id")])
    return numbered.select("position", "id", "assessment_id", "filename", "uploaded_at", "supplier_name")


def labels(store: Store) -> DataFrame:
    """Pick-list texts of every enriched assessment; NULL prints as None."""
    suppliers = store.suppliers.select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), "location"
    )
    rows = assessments_with_indicators(store).join(suppliers, "supplier_id")
    sep = F.lit(f" {DASH} ")
    return rows.select(
        "id",
        F.concat(label_text("supplier_name"), F.lit(" ("), label_text("location"), F.lit(")")).alias(
            "supplier_label"
        ),
        F.concat(
            label_text("indicator_code"), sep, label_text("indicator_name"), F.lit(" ["),
            label_text("category"), F.lit("]"),
        ).alias("indicator_label"),
        F.concat(
            F.lit("[ID "), label_text("id"), F.lit("] "), label_text("supplier_name"), sep,
            label_text("indicator_code"), F.lit(" ("), label_text("assessed_date"), F.lit(")"),
        ).alias("assessment_label"),
    )


def report_projection(
    df: DataFrame,
    keep: list[str] | None = None,
    drop: list[str] = (),
    headings: dict[str, str] | None = None,
    title_case: bool = True,
) -> DataFrame:
    """Columns for a report table: pick ``keep`` (or all) minus ``drop``,
    ignoring names the frame lacks, then rename each to its heading in
    ``headings`` or to Title Case ('overall_score' -> 'Overall Score')."""
    chosen = [c for c in (keep or df.columns) if c in df.columns and c not in drop]
    headings = headings or {}

    def heading(c: str) -> str:
        if c in headings:
            return headings[c]
        return " ".join(w.capitalize() for w in c.split("_")) if title_case else c

    return df.select(*[F.col(c).alias(heading(c)) for c in chosen])
