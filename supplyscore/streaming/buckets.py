"""State of streams in folders by key, so that a batch only opens those of its keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.sources.tables import SegmentedStore

BUCKETS = 64


def with_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))


def write_bucketed(seg: SegmentedStore, table: str, label: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write ``rows`` as a segment, dealt to folders by ``keys``, and return them as stored."""
    # Few files a bucket, while a bucket with a very frequent key is still split.
    balanced = with_bucket(rows, keys).hint("rebalance", "bucket")
    # Without rows there are no folders, and the schema would be lost.
    folders = [] if rows.isEmpty() else ["bucket"]
    return seg.spark.read.parquet(seg.write_segment(table, label, balanced, partition_by=folders))


def in_buckets(table: DataFrame, keyed: DataFrame) -> DataFrame:
    """The rows of ``table`` in the buckets of ``keyed``; other folders are not read."""
    return table.where(F.col("bucket").isin([r[0] for r in keyed.select("bucket").distinct().collect()]))
