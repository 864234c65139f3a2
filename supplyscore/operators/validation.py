"""Validation rules for suppliers, assessments and evidence, and the store's
referential constraints.

Rules produce a row-level outcome (``valid`` and ``reasons``) computed with
column expressions only; splitting into accepted and rejected rows is a
filter on that outcome. Constraint checks are anti joins and grouped counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.config import EVIDENCE_EXTENSIONS, MAX_EVIDENCE_BYTES
from supplyscore.functions.coerce import is_iso_date
from supplyscore.functions.text import extension_of, strip_unicode

REASON_SEPARATOR = "; "


def reasons_of(checks: Sequence[tuple[Column, str]]) -> Column:
    """Labels of the failing checks joined with '; ' in check order; NULL when none fail."""
    labels = F.array_compact(F.array(*[F.when(failed, F.lit(label)) for failed, label in checks]))
    return F.when(F.size(labels) > 0, F.array_join(labels, REASON_SEPARATOR))


def first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first failing check; NULL when all pass."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def split_valid(checked: DataFrame, flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a checked frame."""
    return checked.where(F.col(flag)), checked.where(~F.col(flag))


def _blank(text: Column) -> Column:
    cleaned = strip_unicode(text)
    return cleaned.isNull() | (cleaned == F.lit(""))


def check_suppliers(
    suppliers: DataFrame,
    allowed_locations: Sequence[str] | None = None,
    allowed_sectors: Sequence[str] | None = None,
) -> DataFrame:
    """Registration rules: a non-blank name; location and sector from lists when given."""
    checks = [(_blank(F.col("name")), "blank name")]
    if allowed_locations is not None:
        ok = F.coalesce(F.col("location").isin(*allowed_locations), F.lit(False))
        checks.append((~ok, "unknown location"))
    if allowed_sectors is not None:
        ok = F.coalesce(F.col("sector").isin(*allowed_sectors), F.lit(False))
        checks.append((~ok, "unknown sector"))
    reasons = reasons_of(checks)
    return suppliers.select(
        "id", strip_unicode("name").alias("clean_name"), reasons.isNull().alias("valid"), reasons.alias("reasons")
    )


def bad_score(score: Column) -> Column:
    """Not a whole number in 0..100 (NULL and NaN included)."""
    whole = (score == F.floor(score)) & score.between(0.0, 100.0) & ~F.isnan(score)
    return ~F.coalesce(whole, F.lit(False))


def check_assessments(assessments: DataFrame) -> DataFrame:
    """Entry-form rules: whole score 0..100, a named assessor, a real yyyy-MM-dd date."""
    reasons = reasons_of([
        (bad_score(F.col("score")), "bad score"),
        (_blank(F.col("assessor")), "blank assessor"),
        (~is_iso_date(F.col("assessed_date")), "bad date"),
    ])
    return assessments.select("id", reasons.isNull().alias("valid"), reasons.alias("reasons"))


def evidence_checks(max_bytes: int = MAX_EVIDENCE_BYTES) -> tuple[Column, Column, list[tuple[Column, str]]]:
    """(extension, byte_length, checks) of the upload policy for an evidence frame."""
    ext = extension_of(F.col("filename"))
    size = F.length(F.col("file_data")).cast("bigint")
    checks = [
        (F.col("file_data").isNull(), "missing file"),
        (~F.coalesce(ext.isin(*EVIDENCE_EXTENSIONS), F.lit(False)), "bad extension"),
        (F.coalesce(size > F.lit(max_bytes), F.lit(False)), "too large"),
    ]
    return ext, size, checks


def check_evidence(evidence: DataFrame, max_bytes: int = MAX_EVIDENCE_BYTES) -> DataFrame:
    """Upload policy: a file present, an allowed extension, at most ``max_bytes``."""
    ext, size, checks = evidence_checks(max_bytes)
    reasons = reasons_of(checks)
    return evidence.select(
        "id", ext.alias("extension"), size.alias("byte_length"),
        reasons.isNull().alias("valid"), reasons.alias("reasons"),
    )


# (table, rule) pairs the store constraints apply to, in report order.
AUDIT_RULES = (
    ("suppliers", "missing value"),
    ("suppliers", "duplicate id"),
    ("gri_indicators", "missing value"),
    ("gri_indicators", "duplicate code"),
    ("gri_indicators", "duplicate id"),
    ("esg_assessments", "orphan supplier"),
    ("esg_assessments", "orphan indicator"),
    ("esg_assessments", "duplicate id"),
    ("evidence_files", "missing value"),
    ("evidence_files", "orphan assessment"),
    ("evidence_files", "duplicate id"),
)

REQUIRED_COLUMNS = {
    "suppliers": ("name",),
    "gri_indicators": ("code", "name", "category"),
    "evidence_files": ("filename",),
}


def _tagged(df: DataFrame, table: str, rule: str, rows: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col("id").cast("bigint").alias("row_id"),
        F.lit(rule).alias("rule"),
        (rows if rows is not None else F.lit(1)).cast("bigint").alias("rows"),
    )


def _duplicate_keys(df: DataFrame, table: str, key: str, rule: str) -> DataFrame:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if key == "id":
        return _tagged(dup, table, rule, F.col("n"))
    # Every row carrying a duplicated key is reported under its own id.
    rows = df.join(dup.select(key), key, "left_semi")
    return _tagged(rows, table, rule)


def violations_with_counts(
    suppliers: DataFrame, indicators: DataFrame, assessments: DataFrame, evidence: DataFrame
) -> DataFrame:
    """(table_name, row_id, rule, rows): one line per violating row, except that
    rows sharing a duplicated id are one line counting them."""
    tables = {
        "suppliers": suppliers.select("id", *REQUIRED_COLUMNS["suppliers"]),
        "gri_indicators": indicators.select("id", *REQUIRED_COLUMNS["gri_indicators"]),
        "esg_assessments": assessments.select("id", "supplier_id", "indicator_id"),
        "evidence_files": evidence.select("id", "assessment_id", *REQUIRED_COLUMNS["evidence_files"]),
    }
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        missing = None
        for c in required:
            missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
        parts.append(_tagged(tables[table].where(missing), table, "missing value"))
    # Both orphan rules of the assessments come from one pass over them: the
    # two parent lookups flag each row, and the failing rules are exploded.
    a = tables["esg_assessments"]
    supplier_ids = suppliers.select(F.col("id").alias("supplier_id"), F.lit(True).alias("__has_supplier")).distinct()
    indicator_ids = indicators.select(F.col("id").alias("indicator_id"), F.lit(True).alias("__has_indicator")).distinct()
    flagged = a.join(supplier_ids, "supplier_id", "left").join(indicator_ids, "indicator_id", "left")
    rules = F.array_compact(F.array(
        F.when(F.col("__has_supplier").isNull(), F.lit("orphan supplier")),
        F.when(F.col("__has_indicator").isNull(), F.lit("orphan indicator")),
    ))
    orphans = flagged.select("id", F.explode(rules).alias("rule")).select(
        F.lit("esg_assessments").alias("table_name"), F.col("id").cast("bigint").alias("row_id"), "rule",
        F.lit(1).cast("bigint").alias("rows"),
    )
    parts.append(orphans)
    assessment_ids = assessments.select(F.col("id").alias("assessment_id"))
    linked = tables["evidence_files"].where(F.col("assessment_id").isNotNull())
    parts.append(_tagged(linked.join(assessment_ids, "assessment_id", "left_anti"), "evidence_files", "orphan assessment"))
    parts.append(_duplicate_keys(tables["gri_indicators"].select("id", "code"), "gri_indicators", "code", "duplicate code"))
    for table, df in tables.items():
        parts.append(_duplicate_keys(df.select("id"), table, "id", "duplicate id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(
    suppliers: DataFrame, indicators: DataFrame, assessments: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Every (table_name, row_id, rule) that breaks a store constraint, once."""
    v = violations_with_counts(suppliers, indicators, assessments, evidence)
    return v.select("table_name", "row_id", "rule").distinct()
