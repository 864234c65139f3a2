"""Streaming score maintenance: the overall score table, daily category
figures, and risk band change alerts, as assessments arrive.

Each stream keeps its progress in a checkpoint folder, and each micro-batch
writes its results as segments labelled by the batch id, so a restarted
stream that replays a batch rewrites nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.config import CATEGORY_WEIGHTS
from supplyscore.functions.coerce import parse_timestamp
from supplyscore.functions.scores import clean_nan
from supplyscore.operators import incremental as inc
from supplyscore.operators import scoring as ops
from supplyscore.operators.joins import indicator_lookup
from supplyscore.operators.analytics import BAND_STATE_SCHEMA, band_changes_of_batch
from supplyscore.session import new_output_folder
from supplyscore.sources.store import Store, read_table
from supplyscore.sources.tables import (
    COMPACT_PREFIX,
    SEGMENT_COLUMN,
    SegmentedStore,
    compact_latest,
    latest_per_key,
    read_latest,
    segments_since_compaction,
)
from supplyscore.streaming.buckets import in_buckets as _in_buckets
from supplyscore.streaming.buckets import write_bucketed
from supplyscore.streaming.sources import DEFAULT_FILES_PER_TRIGGER, run_available, table_stream


# Merges between two compactions of the stream's score table.
COMPACT_EVERY = 32


def stream_overall_scores(
    spark: SparkSession, store_dir: str, target_root: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep the overall score table current as assessments stream in.

    Every micro-batch is reduced to per-name score sums and merged into the
    stored table (only touched names are rescored; the merge is all or
    nothing). No row is dropped as late: sums do not depend on arrival order.
    Returns the table once all available rows are processed.
    """
    root = target_root or new_output_folder(spark, "stream_scores")
    seg = SegmentedStore(spark, f"{root}/tables")
    suppliers = read_table(spark, store_dir, "suppliers")
    indicators = read_table(spark, store_dir, "gri_indicators")

    def merge(batch: DataFrame, batch_id: int) -> None:
        sums = inc.name_sums(ops.named_partials(Store(suppliers, indicators, batch)))
        inc.merge_batch(seg, sums, f"batch-{batch_id:012d}")
        if inc.segments_since_compaction(seg) >= COMPACT_EVERY:
            inc.compact(seg, f"batch-{batch_id:012d}")

    stream = table_stream(spark, store_dir, "esg_assessments", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return inc.stored_scores(seg).select(*ops.OVERALL_COLUMNS)


def stream_daily_scores(
    spark: SparkSession, store_dir: str, target_root: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Daily assessment count and mean score per category, late rows included.

    A streaming aggregation without a watermark keeps one state row per day
    and category, so a back-dated row updates its old day. Each micro-batch
    writes the updated (day, category) rows as a segment; the current result
    is the latest row per key.
    """
    root = target_root or new_output_folder(spark, "stream_daily")
    seg = SegmentedStore(spark, f"{root}/tables")
    categories = indicator_lookup(read_table(spark, store_dir, "gri_indicators")).select("indicator_id", "category")
    stream = table_stream(spark, store_dir, "esg_assessments", max_files_per_trigger)
    rows = stream.join(categories, "indicator_id").select(
        parse_timestamp("assessed_date").cast("date").alias("day"), "category", clean_nan("score").alias("score")
    ).where(F.col("day").isNotNull())
    daily = rows.groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("assessment_count"), F.sum("score").alias("total"), F.count("score").alias("scored")
    )

    schema = "day DATE, category STRING, assessment_count BIGINT, total DOUBLE, scored BIGINT"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        seg.write_segment("daily_scores", f"batch-{batch_id:012d}", batch)
        if segments_since_compaction(seg, "daily_scores") >= COMPACT_EVERY:
            compact_latest(seg, "daily_scores", ["day", "category"], schema, f"batch-{batch_id:012d}")

    query = (
        daily.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    latest = read_latest(seg, "daily_scores", ["day", "category"], schema)
    return latest.select(
        "day", "category", F.col("assessment_count").cast("bigint"),
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("mean_score"),
    )


BAND_CHANGE_SCHEMA = (
    "supplier_name STRING, assessment_id BIGINT, previous_band STRING, new_band STRING, overall_score DOUBLE"
)
BAND_ROWS_SCHEMA = "supplier_name STRING, id BIGINT, category STRING, score DOUBLE, bucket INT"


def _committed(seg: SegmentedStore, table: str, schema: str, exclude: str | None = None) -> DataFrame:
    done = {label for _, label, _ in seg.segments("band_commits")} - {exclude}
    hidden = tuple(label for _, label, _ in seg.segments(table) if label not in done)
    return seg.read(table, schema, with_segment=True, exclude_labels=hidden)


def _write_bucketed(seg: SegmentedStore, table: str, label: str, rows: DataFrame) -> DataFrame:
    return write_bucketed(seg, table, label, rows, ["supplier_name"])


def _band_state(seg: SegmentedStore, exclude: str | None = None) -> DataFrame:
    return _committed(seg, "band_state", f"{BAND_STATE_SCHEMA}, bucket INT", exclude)


def stream_risk_band_changes(
    spark: SparkSession, store_dir: str, target_root: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Alert whenever an assessment moves a supplier name's overall band.

    Each micro-batch is scored on top of the committed per-name sums; its
    alerts and the updated sums are written as segments labelled by the
    batch id and then committed together, so a replayed batch neither
    repeats nor loses an alert. When a name gets an assessment with a lower id
    than one it already has, all its assessments are scored anew and the new
    alerts replace its earlier ones; so the order of arrival makes no
    difference. Sums and assessments lie in buckets of names: a batch opens the
    sums of its names' buckets, and earlier assessments only for such late names.
    """
    root = target_root or new_output_folder(spark, "stream_bands")
    seg = SegmentedStore(spark, f"{root}/tables")
    suppliers = read_table(spark, store_dir, "suppliers").select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name")
    )
    indicators = read_table(spark, store_dir, "gri_indicators")

    def commit(label: str) -> None:
        seg.write_segment("band_commits", label, spark.range(1).select(F.lit(label).alias("label")))

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:012d}"
        if seg.committed("band_commits", label) is not None:
            return
        categories = indicator_lookup(indicators).select("indicator_id", "category")
        rows = batch.join(categories, "indicator_id").join(suppliers, "supplier_id").select(
            "supplier_name", "id", "category", clean_nan("score").alias("score")
        )
        rows = _write_bucketed(seg, "band_rows", label, rows)
        prior = latest_per_key(_in_buckets(_band_state(seg, exclude=label), rows), ["supplier_name", "bucket"])
        first = rows.groupBy("supplier_name").agg(F.min("id").alias("first_id"))
        prior = prior.join(first, "supplier_name")
        late = prior.where("first_id < last_id").select("supplier_name", "bucket", F.lit(batch_id).cast("bigint").alias("batch"))
        late = spark.read.parquet(seg.write_segment("band_restarts", label, late))
        if not late.isEmpty():
            earlier = _in_buckets(_committed(seg, "band_rows", BAND_ROWS_SCHEMA, exclude=label), late).drop(SEGMENT_COLUMN)
            rows = rows.unionByName(earlier.join(late, "supplier_name", "left_semi"))
        alerts, state = band_changes_of_batch(rows, prior.where("first_id > last_id").drop("first_id"))
        seg.write_segment("band_alerts", label, alerts.withColumn("batch", F.lit(batch_id).cast("bigint")))
        _write_bucketed(seg, "band_state", label, state)
        commit(label)
        if seg.segments_since_compaction("band_state") >= COMPACT_EVERY:
            _write_bucketed(seg, "band_state", f"{COMPACT_PREFIX}{label}", latest_per_key(_band_state(seg), ["supplier_name", "bucket"]))
            commit(f"{COMPACT_PREFIX}{label}")

    stream = table_stream(spark, store_dir, "esg_assessments", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    alerts = _committed(seg, "band_alerts", BAND_CHANGE_SCHEMA + ", batch BIGINT").drop(SEGMENT_COLUMN)
    restarts = _committed(seg, "band_restarts", "supplier_name STRING, bucket INT, batch BIGINT")
    restarts = restarts.groupBy("supplier_name").agg(F.max("batch").alias("restart"))
    current = alerts.join(restarts, "supplier_name", "left").where("restart is null or batch >= restart")
    return current.drop("batch", "restart")
