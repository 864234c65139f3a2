"""Ingest jobs: read and type feeds, register suppliers, resolve keys, assign
ids, seed the catalogue, and load whole feeds into a store.

Writes go to a ``SegmentedStore`` rooted at ``target_root`` whose base is the
store folder being read: new rows are committed segments on top of the
existing tables, which are never rewritten. Parent tables are always written
before the tables that refer to them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.config import DISCLOSURE_CODES, FEED_COLUMNS, MAX_EVIDENCE_BYTES, SEED_TITLES, TOPIC_CODES
from supplyscore.functions.coerce import is_iso_date, parse_score
from supplyscore.functions.scores import clean_nan
from supplyscore.functions.text import strip_unicode
from supplyscore.operators import ingest as ing
from supplyscore.operators.validation import bad_score, evidence_checks, first_reason
from supplyscore.schemas import EVIDENCE, INDICATORS, SUPPLIERS, ASSESSMENTS
from supplyscore.session import new_output_folder, pin
from supplyscore.sources.feed import FEED_OUTPUT, bind_feed, read_feed_csv
from supplyscore.sources.store import read_feed_table, read_table
from supplyscore.sources.tables import SegmentedStore

LOAD_COUNTS = ("rows_read", "suppliers_created", "indicators_inserted", "assessments_loaded", "rows_rejected")


class LoadInterrupted(RuntimeError):
    """Raised by ``stop_after``: the run stops as if killed after that step."""


def _store(spark: SparkSession, store_dir: str, target_root: str | None, job: str) -> SegmentedStore:
    return SegmentedStore(spark, target_root or new_output_folder(spark, job), base_dir=store_dir)


def _now(now: dt.datetime | None) -> dt.datetime:
    return ing.whole_seconds(now or dt.datetime.now(dt.timezone.utc))


def read_assessment_feed(spark: SparkSession, store_dir: str) -> DataFrame:
    """The delivered feed rows as text, bound by column name."""
    return bind_feed(read_feed_table(spark, store_dir))


def coerce_fields(spark: SparkSession, store_dir: str) -> DataFrame:
    """Score and date text of every feed row as typed values, with a score flag."""
    return ing.coerce_feed(read_assessment_feed(spark, store_dir))


def distinct_suppliers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct supplier triples of the feed, numbered by first appearance."""
    return ing.numbered_triples(read_assessment_feed(spark, store_dir))


def resolve_assessment_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Feed rows whose supplier name and indicator code both resolve, with ids."""
    keyed = ing.with_keys(
        read_assessment_feed(spark, store_dir),
        read_table(spark, store_dir, "suppliers"),
        read_table(spark, store_dir, "gri_indicators"),
    )
    return keyed.where(F.col("supplier_id").isNotNull() & F.col("indicator_id").isNotNull()).select(
        "feed_file", "line_no", "supplier_id", "indicator_id"
    )


def unresolved_assessments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Feed rows whose supplier or indicator does not resolve, with the reason."""
    keyed = ing.with_keys(
        read_assessment_feed(spark, store_dir),
        read_table(spark, store_dir, "suppliers"),
        read_table(spark, store_dir, "gri_indicators"),
    )
    reason = ing.unresolved_reason()
    return keyed.where(reason.isNotNull()).select(
        "feed_file", "line_no", "supplier_name", "gri_indicator_code", reason.alias("reason")
    )


def assign_ids(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fresh assessment ids for feed rows in arrival order, after the stored maximum."""
    feed = read_assessment_feed(spark, store_dir)
    start = ing.max_id(read_table(spark, store_dir, "esg_assessments"))
    return ing.next_ids(feed, ing.feed_order(), start).select("feed_file", "line_no", "new_id")


def _insert_codes(store: SegmentedStore, label: str, candidates: DataFrame) -> DataFrame:
    """Append candidate codes the catalogue lacks; returns the catalogue after."""
    before = store.read("gri_indicators", INDICATORS, exclude_labels=(label,))
    if store.committed("gri_indicators", label) is None:
        new = ing.absent_codes(candidates, before)
        # Usually every code is already stored; the empty step is still
        # committed, so a restart sees it as done.
        rows = _empty_rows(store, INDICATORS) if new.isEmpty() else ing.catalogue_rows(new, ing.max_id(before))
        store.write_segment("gri_indicators", label, rows)
    return store.read("gri_indicators", INDICATORS)


def _empty_rows(store: SegmentedStore, schema) -> DataFrame:
    return store.spark.createDataFrame([], schema)


def insert_indicators_if_absent(
    spark: SparkSession, store_dir: str, target_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Add indicator codes named in the feed that the catalogue lacks.

    The first candidate in feed order gives a new code's title and category;
    stored codes never change. Returns the catalogue with ``is_new``.
    """
    store = _store(spark, store_dir, target_root, "catalogue")
    label = f"feed-codes-{run_id or uuid.uuid4().hex}"
    candidates = ing.feed_indicator_candidates(read_assessment_feed(spark, store_dir))
    after = _insert_codes(store, label, candidates)
    inserted = spark.read.parquet(store.committed("gri_indicators", label)).select(
        "code", F.lit(True).alias("is_new")
    )
    return after.join(inserted, "code", "left").select(
        "code", "name", "category", F.coalesce("is_new", F.lit(False)).alias("is_new")
    )


def seed_catalogue(spark: SparkSession) -> DataFrame:
    """All disclosure and topic codes with their category and a title."""
    rows = []
    for catalogue in (DISCLOSURE_CODES, TOPIC_CODES):
        for category, codes in catalogue.items():
            rows.extend((code, SEED_TITLES[code], category) for code in codes)
    return spark.createDataFrame(rows, "code STRING, name STRING, category STRING")


def seed_indicator_catalogue(
    spark: SparkSession, store_dir: str, target_root: str | None = None, run_id: str = "seed"
) -> DataFrame:
    """Ensure the 17 disclosure and 13 topic codes are catalogued; first write wins."""
    store = _store(spark, store_dir, target_root, "catalogue")
    after = _insert_codes(store, f"seed-{run_id}", seed_catalogue(spark))
    return after.select("code", "name", "category")


def supplier_onboarding(
    spark: SparkSession, store_dir: str, target_root: str | None = None, now: dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate the distinct suppliers named in the feed and register accepted ones.

    Accepted candidates are appended to suppliers under their cleaned name,
    even when that name is already registered; rejected candidates are
    written to ``supplier_rejects`` with the reason.
    """
    store = _store(spark, store_dir, target_root, "onboarding")
    label = f"onboard-{run_id or uuid.uuid4().hex}"
    candidates = ing.triples(read_assessment_feed(spark, store_dir))
    clean_name = strip_unicode("supplier_name")
    blank = clean_name.isNull() | (clean_name == F.lit(""))
    decided = candidates.select(
        *ing.TRIPLE, "first_file", "first_line", clean_name.alias("clean_name"),
        (~blank).alias("accepted"), F.when(blank, F.lit("blank name")).alias("reason"),
    )
    before = store.read("suppliers", SUPPLIERS, exclude_labels=(label,))
    accepted = decided.where("accepted")
    new = ing.next_ids(accepted, ["first_file", "first_line"], ing.max_id(before), name="id")
    store.write_segment(
        "suppliers", label,
        new.select("id", F.col("clean_name").alias("name"), "location", "sector",
                   F.lit(_now(now)).cast("timestamp").alias("created_at")),
    )
    store.write_segment("supplier_rejects", label, decided.where(~F.col("accepted")))
    return decided.select(*ing.TRIPLE, "clean_name", "accepted", "reason")


def _entry_decisions(feed: DataFrame, suppliers: DataFrame, indicators: DataFrame) -> DataFrame:
    keyed = ing.with_keys(feed, suppliers, indicators)
    score = parse_score("score")
    assessor = strip_unicode("assessor")
    reason = first_reason([
        (F.col("supplier_id").isNull(), "unknown supplier"),
        (F.col("indicator_id").isNull(), "unknown indicator"),
        (bad_score(score), "bad score"),
        (assessor.isNull() | (assessor == F.lit("")), "blank assessor"),
        (~is_iso_date("assessed_date"), "bad date"),
    ])
    return keyed.select(
        *FEED_OUTPUT, "supplier_id", "indicator_id", score.alias("score_value"),
        assessor.alias("assessor_clean"), strip_unicode("evidence_notes").alias("notes_clean"),
        reason.alias("reason"),
    )


def assessment_entry(
    spark: SparkSession, store_dir: str, target_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Validate feed rows as entry-form submissions and append the accepted ones.

    Parent keys come from the stored suppliers and catalogue, so accepted
    rows never point at a missing parent. Rejected rows are written to
    ``entry_rejects`` with the first failing check.
    """
    store = _store(spark, store_dir, target_root, "entry")
    label = f"entry-{run_id or uuid.uuid4().hex}"
    decided = _entry_decisions(
        read_assessment_feed(spark, store_dir),
        read_table(spark, store_dir, "suppliers"),
        read_table(spark, store_dir, "gri_indicators"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    before = store.read("esg_assessments", ASSESSMENTS, exclude_labels=(label,))
    accepted = decided.where(F.col("reason").isNull())
    new = ing.next_ids(accepted, ing.feed_order(), ing.max_id(before), name="id")
    store.write_segment(
        "esg_assessments", label,
        new.select("id", "supplier_id", "indicator_id", F.col("score_value").alias("score"),
                   F.col("notes_clean").alias("evidence_notes"), "assessed_date",
                   F.col("assessor_clean").alias("assessor")),
    )
    store.write_segment("entry_rejects", label, decided.where(F.col("reason").isNotNull()))
    decided.unpersist()
    return decided.select(
        "feed_file", "line_no", "supplier_id", "indicator_id", F.col("score_value").alias("score"),
        F.col("assessor_clean").alias("assessor"), F.col("notes_clean").alias("evidence_notes"),
        "assessed_date", F.col("reason").isNull().alias("accepted"), "reason",
    )


def evidence_intake(
    spark: SparkSession, store_dir: str, target_root: str | None = None,
    max_bytes: int = MAX_EVIDENCE_BYTES, now: dt.datetime | None = None, run_id: str | None = None,
) -> DataFrame:
    """Validate uploads against the file policy and link rules; store accepted
    files with their bytes unchanged, fresh ids and the upload time.

    Uploads are read from the store's evidence table; accepted files go to a
    separate evidence store under ``target_root``.
    """
    store = SegmentedStore(spark, target_root or new_output_folder(spark, "evidence"))
    label = f"intake-{run_id or uuid.uuid4().hex}"
    uploads = read_table(spark, store_dir, "evidence_files")
    known = read_table(spark, store_dir, "esg_assessments").select(F.col("id").alias("assessment_id"))
    # Only the unknown links meet the uploads: a small table as a rule, so that
    # the file bytes stay where they are read.
    links = uploads.select("assessment_id").where("assessment_id is not null").distinct()
    unknown = spark.read.parquet(
        store.write_segment("unknown_links", label, links.join(known, "assessment_id", "left_anti"))
    )
    linked = uploads.join(unknown.withColumn("__unknown", F.lit(True)), "assessment_id", "left")
    ext, size, checks = evidence_checks(max_bytes)
    reason = first_reason(checks + [(F.col("__unknown").isNotNull(), "unknown assessment")])
    decided = linked.select(
        "id", "assessment_id", "filename", "file_data", ext.alias("extension"), size.alias("byte_length"),
        reason.alias("reason"),
    )
    before = store.read("evidence_files", EVIDENCE, exclude_labels=(label,))
    last = ing.max_id(uploads.select("id").unionByName(before.select("id")))
    # Ids with gaps need no sort, which would move the bytes.
    store.write_segment(
        "evidence_files", label,
        decided.where(F.col("reason").isNull()).select(
            (last + 1 + F.monotonically_increasing_id()).alias("id"), "assessment_id", "filename", "file_data",
            F.lit(_now(now)).cast("timestamp").alias("uploaded_at"),
        ),
    )
    store.write_segment(
        "evidence_rejects", label,
        decided.where(F.col("reason").isNotNull()).select("id", "assessment_id", "filename", "byte_length", "reason"),
    )
    return decided.select(
        "id", "extension", "byte_length", F.col("reason").isNull().alias("accepted"), "reason"
    )


# -- bulk loads -----------------------------------------------------------------

def suppliers_by_name(created: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The supplier that each name of a feed stands for: that of its triple that first appeared last.

    With ``scope`` ``["feed_file"]``, names stand for suppliers of their own file.
    """
    appeared = F.struct("first_file", "first_line", "location", "sector")
    return created.groupBy(*[F.col("first_file").alias(c) for c in scope], F.col("name").alias("supplier_name")).agg(
        F.max_by("id", appeared).alias("supplier_id")
    )


def load_feed(
    spark: SparkSession,
    store: SegmentedStore,
    feed: DataFrame,
    load_id: str,
    now: dt.datetime | None = None,
    stop_after: str | None = None,
    per_file: bool = False,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Load feed rows into ``store`` under ``load_id``; returns the counts.

    Steps, each one committed segment labelled by the load: topic codes, new
    suppliers, assessments, rejected rows, and the counts record. A restart
    with the same ``load_id`` skips committed steps and reuses their rows, so
    ids stay stable and no row is loaded twice; a completed load returns its
    recorded counts and changes nothing.

    With ``per_file`` every delivered file is its own load: suppliers are
    created per distinct triple within a file, names resolve within the
    file, and the counts come back per ``feed_file``. ``earlier`` holds suppliers
    ``(id, name, location, sector, first_file, first_line)`` that earlier rows
    of these files have created: they are used again instead of created anew.
    """
    label = f"load-{load_id}"
    counts_table = "file_loads" if per_file else "loads"
    done = store.committed(counts_table, label)
    if done is not None:
        return spark.read.parquet(done)
    feed = bind_feed(feed)
    scope = ["feed_file"] if per_file else []
    stamp = _now(now)

    def step_done(step: str) -> None:
        if stop_after == step:
            raise LoadInterrupted(f"stopped after {step}")

    catalogue = _insert_codes(store, label, ing.topic_catalogue(spark))
    step_done("indicators")

    # One supplier per distinct triple among named rows (per file when scoped),
    # numbered by first appearance.
    named = feed.where(F.col("supplier_name").isNotNull())
    first = F.min(F.struct("feed_file", "line_no"))
    triples = named.groupBy(*scope, *ing.TRIPLE).agg(first.alias("__first")).select(
        *scope, *ing.TRIPLE,
        F.col("__first.feed_file").alias("first_file"), F.col("__first.line_no").alias("first_line"),
    )
    if per_file:
        triples = triples.drop("feed_file").withColumnRenamed("first_file", "feed_file").withColumn(
            "first_file", F.col("feed_file")
        )
    if earlier is not None:
        # Grouped and not joined: a group takes null places and sectors as equal.
        known = earlier.select("first_file", F.col("name").alias("supplier_name"), "location", "sector", "first_line", "id")
        triples = triples.withColumn("id", F.lit(None).cast("bigint")).unionByName(known, allowMissingColumns=True)
        triples = triples.groupBy("first_file", *ing.TRIPLE).agg(F.min("first_line").alias("first_line"), F.max("id").alias("id"))
        triples = triples.where(F.col("id").isNull()).drop("id")
    supplier_path = store.committed("suppliers", label)
    if supplier_path is None:
        before = store.read("suppliers", SUPPLIERS, exclude_labels=(label,))
        ordered = ing.next_ids(triples, ["first_file", "first_line", *ing.TRIPLE], ing.max_id(before), name="id")
        supplier_path = store.write_segment(
            "suppliers", label,
            ordered.select("id", F.col("supplier_name").alias("name"), "location", "sector",
                           F.lit(stamp).cast("timestamp").alias("created_at"), "first_file", "first_line"),
        )
    step_done("suppliers")

    created = spark.read.parquet(supplier_path)
    if earlier is not None:
        created = created.unionByName(earlier, allowMissingColumns=True)
    name_map = suppliers_by_name(created, scope)
    keyed = feed.join(name_map, [*scope, "supplier_name"], "left").join(
        ing.code_to_id(catalogue), "gri_indicator_code", "left"
    )
    reason = first_reason([
        (F.col("supplier_name").isNull(), "missing supplier name"),
        (F.col("indicator_id").isNull(), "unknown indicator"),
        (~ing.score_check("score"), "bad score"),
    ])
    # Kept for the assessment, reject and count steps; lost blocks are
    # recomputed from the plan.
    decided = keyed.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    assessments_path = store.committed("esg_assessments", label)
    if assessments_path is None:
        before = store.read("esg_assessments", ASSESSMENTS, exclude_labels=(label,))
        loaded = ing.next_ids(decided.where(F.col("reason").isNull()), ing.feed_order(), ing.max_id(before), "id")
        assessments_path = store.write_segment(
            "esg_assessments", label,
            loaded.select("id", "supplier_id", "indicator_id", parse_score("score").alias("score"),
                          "evidence_notes", "assessed_date", "assessor", "feed_file"),
        )
    step_done("assessments")

    rejects_path = store.write_segment(
        "feed_rejects", label, decided.where(F.col("reason").isNotNull()).select(*FEED_OUTPUT, "reason")
    )
    step_done("rejects")

    def count_by(df: DataFrame, key: str | None, name: str) -> DataFrame:
        if key is None:
            return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))
        return df.groupBy(F.col(key).alias("feed_file")).agg(F.count(F.lit(1)).cast("bigint").alias(name))

    seg = spark.read.parquet
    if per_file:
        parts = [
            count_by(feed, "feed_file", "rows_read"),
            count_by(seg(supplier_path), "first_file", "suppliers_created"),
            count_by(seg(assessments_path), "feed_file", "assessments_loaded"),
            count_by(seg(rejects_path), "feed_file", "rows_rejected"),
        ]
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.join(p, "feed_file", "left")
        counts = counts.select(
            "feed_file", "rows_read",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("suppliers_created", "assessments_loaded", "rows_rejected")],
        )
    else:
        def n(path: str) -> F.Column:
            return seg(path).select(F.count(F.lit(1))).scalar().cast("bigint")

        counts = spark.range(1).select(
            feed.select(F.count(F.lit(1))).scalar().cast("bigint").alias("rows_read"),
            n(supplier_path).alias("suppliers_created"),
            n(store.committed("gri_indicators", label)).alias("indicators_inserted"),
            n(assessments_path).alias("assessments_loaded"),
            n(rejects_path).alias("rows_rejected"),
        )
    path = store.write_segment(counts_table, label, counts)
    decided.unpersist()
    return spark.read.parquet(path)


def bulk_load(
    spark: SparkSession, store_dir: str, target_root: str | None = None, load_id: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load the store's assessment feed into the store: seed topic codes,
    create suppliers, resolve keys, append assessments, quarantine rejects.

    Writes go under ``target_root`` (a new folder in the shared folder by
    default) on top of the tables in ``store_dir``.
    """
    store = _store(spark, store_dir, target_root, "store")
    counts = load_feed(spark, store, read_feed_table(spark, store_dir), load_id or uuid.uuid4().hex, now)
    return counts.select(*LOAD_COUNTS)


def resume_bulk_load(
    spark: SparkSession, store_dir: str, target_root: str | None = None, load_id: str = "feed",
    stop_after: str | None = None,
) -> DataFrame:
    """Start or restart the load ``load_id``; the store ends as after one
    uninterrupted load. ``stop_after`` ends the run after a step, as a crash
    there would, so restarts can be rehearsed."""
    store = _store(spark, store_dir, target_root, "store")
    counts = load_feed(spark, store, read_feed_table(spark, store_dir), load_id, stop_after=stop_after)
    return counts.select(*LOAD_COUNTS)


def load_csv_files(
    spark: SparkSession, store_dir: str, paths: Sequence[str], target_root: str | None = None, load_id: str | None = None,
) -> DataFrame:
    """Load delivered CSV files in one run under the rules of ``bulk_load``.

    All files' columns are checked before anything is stored. Empty fields are
    read as NULL. Returns the counts of the load and its score statistics.
    """
    feed = read_feed_csv(spark, paths)
    feed = feed.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in FEED_COLUMNS})
    store = _store(spark, store_dir, target_root, "store")
    load_id = load_id or uuid.uuid4().hex
    counts = load_feed(spark, store, pin(feed), load_id)
    loaded = spark.read.parquet(store.committed("esg_assessments", f"load-{load_id}"))
    score = clean_nan("score")
    return counts.select(
        F.lit(len(paths)).cast("bigint").alias("files_read"),
        "rows_read", "suppliers_created", "assessments_loaded", "rows_rejected",
        *[loaded.select(f(score)).scalar().alias(f"{f.__name__}_score") for f in (F.mean, F.min, F.max)],
    )
