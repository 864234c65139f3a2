"""Writable tables made of committed Parquet segments.

Parquet files have no transactions, so every write goes to a new segment
directory of its table, and a segment counts only once Spark's job commit
has written its ``_SUCCESS`` marker. Readers therefore never see a partly
written segment, and each write is all-or-nothing.

A segment is named by the writer (for example ``load-<id>``), so a restarted
job can see which of its writes already committed and skip them. A table
may also start from a read-only base dataset (the initial store), which is
read in place and never copied.

Tables keyed by a column can be upserted: an upsert writes only new and
changed rows as a segment, and reading keeps, per key, the row of the
latest segment (see ``latest_per_key``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SEGMENT = re.compile(r"^(\d{8})-(.+)$")
SEGMENT_COLUMN = "__segment"
COMPACT_PREFIX = "compact-"


class SegmentedStore:
    """Tables under ``root``, each optionally on top of ``base_dir``'s dataset."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- file system helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(self._Path(path)) if st.isDirectory())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def base_path(self, name: str) -> str | None:
        if self.base_dir is None:
            return None
        path = os.path.join(self.base_dir, f"{name}.parquet")
        return path if self._exists(path) else None

    # -- segments --------------------------------------------------------------
    def segments(self, name: str, committed_only: bool = True) -> list[tuple[int, str, str]]:
        """(sequence, label, path) of the table's segments in write order."""
        out = []
        for child in self._children(self.table_dir(name)):
            m = _SEGMENT.match(child)
            if not m:
                continue
            path = f"{self.table_dir(name)}/{child}"
            if committed_only and not self._exists(f"{path}/_SUCCESS"):
                continue
            out.append((int(m.group(1)), m.group(2), path))
        return out

    def committed(self, name: str, label: str) -> str | None:
        """Path of the committed segment with ``label``, if any."""
        for _, lab, path in self.segments(name):
            if lab == label:
                return path
        return None

    def write_segment(self, name: str, label: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the segment ``label``; a no-op when it already committed.

        An earlier, uncommitted attempt under the same label is replaced,
        keeping its sequence number.
        """
        done = self.committed(name, label)
        if done is not None:
            return done
        existing = [s for s in self.segments(name, committed_only=False) if s[1] == label]
        if existing:
            path = existing[0][2]
        else:
            seqs = [s[0] for s in self.segments(name, committed_only=False)]
            path = f"{self.table_dir(name)}/{(max(seqs) + 1 if seqs else 1):08d}-{label}"
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return path

    def read(
        self, name: str, schema=None, with_segment: bool = False, exclude_labels=(), include_base: bool = True,
    ) -> DataFrame | None:
        """The table: its base dataset and its committed segments, unioned by name.

        A compaction segment (label ``compact-...``) holds the rows of every
        segment written before it, so those are skipped; the base dataset is
        never part of a compaction and is always read.
        """
        parts = []
        base = self.base_path(name) if include_base else None
        if base is not None:
            df = self.spark.read.parquet(base)
            parts.append(df.withColumn(SEGMENT_COLUMN, F.lit(0)) if with_segment else df)
        visible = [(seq, label, path) for seq, label, path in self.segments(name) if label not in exclude_labels]
        compactions = [seq for seq, label, _ in visible if label.startswith(COMPACT_PREFIX)]
        start = max(compactions) if compactions else 0
        for seq, label, path in visible:
            if seq < start:
                continue
            df = self.spark.read.parquet(path)
            parts.append(df.withColumn(SEGMENT_COLUMN, F.lit(seq)) if with_segment else df)
        if not parts:
            if schema is None:
                return None
            df = self.spark.createDataFrame([], schema)
            return df.withColumn(SEGMENT_COLUMN, F.lit(0)) if with_segment else df
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def compact_appends(self, name: str, label: str, schema=None) -> str:
        """Rewrite the table's segments (not its base) as one compaction segment."""
        rows = self.read(name, schema, include_base=False)
        return self.write_segment(name, f"{COMPACT_PREFIX}{label}", rows)

    def segments_since_compaction(self, name: str) -> int:
        labels = [label for _, label, _ in self.segments(name)]
        last = max((i for i, lab in enumerate(labels) if lab.startswith(COMPACT_PREFIX)), default=-1)
        return len(labels) - last - 1


def read_latest(store: SegmentedStore, name: str, keys: list[str], schema) -> DataFrame:
    """Latest row per key of an upserted table (later segments win over the
    base, compactions and earlier segments)."""
    return latest_per_key(store.read(name, schema, with_segment=True), keys)


def compact_latest(store: SegmentedStore, name: str, keys: list[str], schema, label: str) -> str:
    """Write the latest row per key of the table's segments as one segment
    that later reads start from (the base stays as it is)."""
    rows = latest_per_key(store.read(name, schema, with_segment=True, include_base=False), keys)
    return store.write_segment(name, f"{COMPACT_PREFIX}{label}", rows)


def segments_since_compaction(store: SegmentedStore, name: str) -> int:
    return store.segments_since_compaction(name)


def snapshot(store: SegmentedStore):
    """The four store tables as they stand, for the scoring operators."""
    from supplyscore.schemas import TABLE_SCHEMAS
    from supplyscore.sources.store import Store

    read = {name: store.read(name, schema) for name, schema in TABLE_SCHEMAS.items()}
    return Store(read["suppliers"], read["gri_indicators"], read["esg_assessments"], read["evidence_files"])


def latest_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Per key, the row from the latest segment (the upserted state)."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if c not in keys and c != SEGMENT_COLUMN]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(SEGMENT_COLUMN)).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols])


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
