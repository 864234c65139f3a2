"""Streaming feed ingestion: every delivered file is loaded as it arrives.

A file may go on arriving after its first rows were loaded. What is kept for
each file, its suppliers and its counts, lets further rows join the same load:
only they are read, and nothing that is stored gets a new id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.plans.ingest import load_feed, suppliers_by_name
from supplyscore.schemas import ASSESSMENTS
from supplyscore.session import new_output_folder, pin
from supplyscore.sources.feed import bind_feed
from supplyscore.sources.tables import COMPACT_PREFIX, SegmentedStore, compact_latest, latest_per_key, read_latest
from supplyscore.streaming.buckets import in_buckets, with_bucket, write_bucketed
from supplyscore.streaming.sources import DEFAULT_FILES_PER_TRIGGER, run_available, table_stream

# Loads between two compactions of the stored tables.
COMPACT_EVERY = 32

COUNTS = ("rows_read", "suppliers_created", "assessments_loaded", "rows_rejected")
FILE_LOADS = "feed_file STRING, " + ", ".join(f"{c} BIGINT" for c in COUNTS)
# Suppliers that each file has created, with the first line that names each, in buckets of file and name.
SUPPLIER = ["first_file", "name", "location", "sector"]
FILE_SUPPLIERS = "id BIGINT, first_file STRING, name STRING, location STRING, sector STRING, first_line BIGINT, bucket INT"
# Suppliers whose assessments have gone over to another one of the same name.
MOVED_SUPPLIERS = "supplier_id BIGINT, now_id BIGINT"


def file_counts(store: SegmentedStore, exclude: str | None = None) -> DataFrame:
    """The counts of each file, over all loads that brought rows of it."""
    loads = store.read("file_loads", FILE_LOADS, exclude_labels=(exclude,))
    return loads.groupBy("feed_file").agg(*[F.sum(c).alias(c) for c in COUNTS])


def loaded_assessments(store: SegmentedStore, include_base: bool = True) -> DataFrame:
    """The stored assessments with the supplier that each one's name stands for now.

    A later part of a file can register a name again, which then counts for all
    rows of the file. Such changes are stored as a row for each supplier, and
    applied here and whenever the table is compacted.
    """
    moved = read_latest(store, "moved_suppliers", ["supplier_id"], MOVED_SUPPLIERS)
    rows = store.read("esg_assessments", ASSESSMENTS, include_base=include_base)
    current = rows.join(moved, "supplier_id", "left").withColumn("supplier_id", F.coalesce("now_id", "supplier_id"))
    return current.select(rows.columns)


def _earlier_suppliers(store: SegmentedStore, rows: DataFrame, label: str) -> DataFrame:
    """Suppliers that earlier loads created for the files and names of ``rows``."""
    continued = rows.join(file_counts(store, exclude=label), "feed_file", "left_semi").where("supplier_name is not null")
    names = continued.select(F.col("feed_file").alias("first_file"), F.col("supplier_name").alias("name")).distinct()
    names = pin(with_bucket(names, ["first_file", "name"]))
    stored = store.read("file_suppliers", FILE_SUPPLIERS, with_segment=True, exclude_labels=(label,))
    return latest_per_key(in_buckets(stored, names), [*SUPPLIER, "bucket"]).join(names, ["first_file", "name", "bucket"], "left_semi")


def _with_new_lines(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """``earlier`` with the first line of each supplier, which later rows may precede."""
    lines = rows.select(
        F.lit(None).cast("bigint").alias("id"), F.col("feed_file").alias("first_file"), F.col("supplier_name").alias("name"),
        "location", "sector", F.col("line_no").alias("first_line"),
    )
    first = earlier.drop("bucket").unionByName(lines).groupBy(*SUPPLIER)
    return first.agg(F.max("id").alias("id"), F.min("first_line").alias("first_line")).where("id is not null")


def load_arrived(spark: SparkSession, store: SegmentedStore) -> None:
    """Load the rows that arrived since the last load, each file by itself.

    A load is named after the last arrived segment it covers, so one that was
    cut off is taken up again with the same rows. It is complete once the
    suppliers of its files are stored. Further rows of a file loaded earlier use
    that file's suppliers; rows loaded before are neither read nor written.
    """
    arrived = store.segments("feed_rows")
    loaded = max((int(label.rsplit("-", 1)[1]) for _, label, _ in store.segments("file_suppliers")), default=0)
    new = [path for seq, _, path in arrived if seq > loaded]
    if not new:
        return
    name = f"{arrived[-1][0]:08d}"
    label = f"load-{name}"
    rows = spark.read.parquet(*new)
    before = pin(_earlier_suppliers(store, rows, label))
    earlier = pin(_with_new_lines(before, rows))
    load_feed(spark, store, rows, name, per_file=True, earlier=earlier)

    created = spark.read.parquet(store.committed("suppliers", label)).select("id", *SUPPLIER, "first_line")
    suppliers = created.unionByName(earlier)
    then = suppliers_by_name(before, ["feed_file"]).withColumnRenamed("supplier_id", "then_id")
    changed = then.join(suppliers_by_name(suppliers, ["feed_file"]), ["feed_file", "supplier_name"]).where("then_id != supplier_id")
    changed = changed.select(F.col("feed_file").alias("first_file"), F.col("supplier_name").alias("name"), F.col("supplier_id").alias("now_id"))
    moved = before.join(changed, ["first_file", "name"]).select(F.col("id").alias("supplier_id"), "now_id")
    store.write_segment("moved_suppliers", label, moved)
    write_bucketed(store, "file_suppliers", label, suppliers, ["first_file", "name"])
    if store.segments_since_compaction("file_loads") >= COMPACT_EVERY:
        _compact(store, name)


def _compact(store: SegmentedStore, name: str) -> None:
    label = f"{COMPACT_PREFIX}{name}"
    for table in ("suppliers", "feed_rejects"):
        store.compact_appends(table, name)
    store.write_segment("esg_assessments", label, loaded_assessments(store, include_base=False))
    compact_latest(store, "moved_suppliers", ["supplier_id"], MOVED_SUPPLIERS, name)
    suppliers = read_latest(store, "file_suppliers", [*SUPPLIER, "bucket"], FILE_SUPPLIERS)
    write_bucketed(store, "file_suppliers", label, suppliers, ["first_file", "name"])
    store.write_segment("file_loads", label, file_counts(store))


def stream_feed_ingest(
    spark: SparkSession, store_dir: str, target_root: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Load feed files as they arrive, each file one load under the bulk-load rules.

    The stream stores arriving rows, each micro-batch under its own id, so a
    batch replayed after a restart repeats nothing. Once it has taken all that
    is there, the files are loaded; a load that an earlier run left unfinished
    is finished first. Returns the counts of each file.
    """
    root = target_root or new_output_folder(spark, "stream_feed")
    store = SegmentedStore(spark, f"{root}/tables", base_dir=store_dir)
    load_arrived(spark, store)

    def keep(batch: DataFrame, batch_id: int) -> None:
        store.write_segment("feed_rows", f"batch-{batch_id:012d}", bind_feed(batch))

    query = (
        table_stream(spark, store_dir, "assessment_feed", max_files_per_trigger)
        .writeStream.foreachBatch(keep)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    load_arrived(spark, store)
    return file_counts(store)
