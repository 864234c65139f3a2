"""Writing the store: create tables, append suppliers and assessments with
fresh ids, and seed either catalogue.

All writes are committed segments of a ``SegmentedStore``. Appends check
their parent keys before anything is written, and write parents first.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.config import DISCLOSURE_CODES, SEED_TITLES, TOPIC_CODES
from supplyscore.operators import ingest as ing
from supplyscore.schemas import ASSESSMENTS, INDICATORS, SUPPLIERS, TABLE_SCHEMAS
from supplyscore.sources.tables import SegmentedStore


class ParentKeyError(ValueError):
    """Rows refer to parent rows that do not exist; nothing was written."""


def create_tables(store: SegmentedStore) -> list[str]:
    """Create the four tables, empty, where they do not exist yet; repeatable.

    Returns the names of the tables created by this call.
    """
    created = []
    for name, schema in TABLE_SCHEMAS.items():
        if store.base_path(name) is None and not store.segments(name):
            store.write_segment(name, "create", store.spark.createDataFrame([], schema))
            created.append(name)
    return created


def _stamp(now: dt.datetime | None) -> dt.datetime:
    return ing.whole_seconds(now or dt.datetime.now(dt.timezone.utc))


def append_suppliers(
    store: SegmentedStore, rows: DataFrame, label: str | None = None, now: dt.datetime | None = None,
    order: list | None = None,
) -> DataFrame:
    """Append (name, location, sector) rows as new suppliers with fresh ids.

    Names are not deduplicated: registering a name again gives a new id.
    Returns the committed rows.
    """
    label = label or f"suppliers-{uuid.uuid4().hex}"
    before = store.read("suppliers", SUPPLIERS, exclude_labels=(label,))
    keyed = rows.select("name", "location", "sector")
    ided = ing.next_ids(keyed, order or ["name", "location", "sector"], ing.max_id(before), name="id")
    path = store.write_segment(
        "suppliers", label,
        ided.select("id", "name", "location", "sector", F.lit(_stamp(now)).cast("timestamp").alias("created_at")),
    )
    return store.spark.read.parquet(path)


def append_assessments(store: SegmentedStore, rows: DataFrame, label: str | None = None) -> DataFrame:
    """Append assessments with fresh ids after checking both parent keys.

    ``rows`` carries supplier_id, indicator_id, score, evidence_notes,
    assessed_date, assessor and optionally ``seq`` (arrival order). Repeats
    are kept. Raises ``ParentKeyError`` without writing when a supplier or
    indicator does not exist.
    """
    label = label or f"assessments-{uuid.uuid4().hex}"
    suppliers = store.read("suppliers", SUPPLIERS).select(F.col("id").alias("supplier_id"))
    indicators = store.read("gri_indicators", INDICATORS).select(F.col("id").alias("indicator_id"))
    orphans = (
        rows.join(suppliers, "supplier_id", "left_anti").limit(1).count()
        + rows.join(indicators, "indicator_id", "left_anti").limit(1).count()
    )
    if orphans:
        raise ParentKeyError("assessments refer to unknown suppliers or indicators")
    before = store.read("esg_assessments", ASSESSMENTS, exclude_labels=(label,))
    order = ["seq"] if "seq" in rows.columns else ["supplier_id", "indicator_id", "assessed_date"]
    ided = ing.next_ids(rows, order, ing.max_id(before), name="id")
    path = store.write_segment(
        "esg_assessments", label,
        ided.select("id", "supplier_id", "indicator_id", F.col("score").cast("double"),
                    "evidence_notes", "assessed_date", "assessor"),
    )
    return store.spark.read.parquet(path)


def _seed(store: SegmentedStore, catalogue: dict[str, tuple[str, ...]], label: str) -> DataFrame:
    spark = store.spark
    rows = [(code, SEED_TITLES[code], cat) for cat, codes in catalogue.items() for code in codes]
    candidates = spark.createDataFrame(rows, "code STRING, name STRING, category STRING")
    before = store.read("gri_indicators", INDICATORS, exclude_labels=(label,))
    new = ing.absent_codes(candidates, before)
    store.write_segment("gri_indicators", label, ing.catalogue_rows(new, ing.max_id(before)))
    return store.read("gri_indicators", INDICATORS)


def seed_disclosure_catalogue(store: SegmentedStore, run_id: str = "seed") -> DataFrame:
    """Insert the 17 disclosure codes the catalogue lacks; stored codes never change."""
    return _seed(store, DISCLOSURE_CODES, f"disclosures-{run_id}").select("code", "name", "category")


def seed_topic_catalogue(store: SegmentedStore, run_id: str = "seed") -> DataFrame:
    """Insert the 13 topic codes the catalogue lacks; returns code -> id of
    every stored indicator."""
    return _seed(store, TOPIC_CODES, f"topics-{run_id}").select("code", "id")
