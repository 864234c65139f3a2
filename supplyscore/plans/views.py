"""Listing and lookup jobs: ordered tables, key lookups, name resolution,
drilldown rows, recent assessments, evidence index and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.functions.text import strip_unicode
from supplyscore.operators import views as vw
from supplyscore.sources.store import load_store, read_evidence, read_table


def list_suppliers(spark: SparkSession, store_dir: str) -> DataFrame:
    """All supplier registrations numbered by name (code point order), then id."""
    return vw.list_ordered(read_table(spark, store_dir, "suppliers"), ["name", "id"])


def list_indicators(spark: SparkSession, store_dir: str) -> DataFrame:
    """The indicator catalogue numbered by code as text, then id."""
    return vw.list_ordered(read_table(spark, store_dir, "gri_indicators"), ["code", "id"])


def supplier_by_id(
    spark: SparkSession, store_dir: str, ids: Iterable[int] | DataFrame | None = None
) -> DataFrame:
    """Supplier registrations for a list of ids, each at most once.

    Without ``ids``, looks up every supplier id that assessments refer to,
    repeats and unknown ids included.
    """
    suppliers = read_table(spark, store_dir, "suppliers")
    if ids is None:
        ids = read_table(spark, store_dir, "esg_assessments").select("supplier_id")
    return vw.rows_by_ids(suppliers, ids).select(
        "id", "name", "location", "sector", "created_at"
    )


def indicators_by_category(
    spark: SparkSession, store_dir: str, category: str = "Environmental", strict: bool = False
) -> DataFrame:
    """Indicators of one category ordered by code; strict refuses unscored ones."""
    return vw.indicators_of_category(read_table(spark, store_dir, "gri_indicators"), category, strict)


def evidence_payload(
    spark: SparkSession, store_dir: str, ids: Iterable[int] | DataFrame | None = None
) -> DataFrame:
    """File name and exact bytes of evidence files for a list of ids.

    Without ``ids``, fetches the payload of every stored evidence file.
    """
    evidence = read_evidence(spark, store_dir)
    rows = evidence if ids is None else vw.rows_by_ids(evidence, ids)
    return rows.select(
        "id", "filename", "file_data", F.length("file_data").cast("bigint").alias("byte_length")
    )


def recent_assessments(spark: SparkSession, store_dir: str) -> DataFrame:
    """The fifty most recently recorded assessments (highest ids)."""
    return vw.recent(load_store(spark, store_dir))


def supplier_name_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """One supplier id per exact name: the latest registration wins."""
    return vw.name_index(read_table(spark, store_dir, "suppliers"))


def shared_supplier_names(spark: SparkSession, store_dir: str) -> DataFrame:
    """Names registered under several ids, whose name-keyed scores merge."""
    return vw.shared_names(load_store(spark, store_dir))


def supplier_drilldown_detail(spark: SparkSession, store_dir: str) -> DataFrame:
    """Detail rows of the one registration the drilldown picks per name."""
    return vw.drilldown_detail(load_store(spark, store_dir))


def assessments_by_supplier(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each supplier id's assessments numbered by category, code and id."""
    return vw.by_supplier(load_store(spark, store_dir))


def evidence_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """All evidence files with their supplier, newest first; bytes never read."""
    store = load_store(spark, store_dir)
    return vw.evidence_listing(read_evidence(spark, store_dir), store)


def format_labels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Supplier, indicator and assessment label texts for every assessment."""
    return vw.labels(load_store(spark, store_dir))


def clean_text(spark: SparkSession, store_dir: str) -> DataFrame:
    """Assessors and notes without leading or trailing Unicode white space."""
    a = read_table(spark, store_dir, "esg_assessments")
    return a.select(
        "id", strip_unicode("assessor").alias("assessor_clean"), strip_unicode("evidence_notes").alias("notes_clean")
    )
