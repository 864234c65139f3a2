"""Assessment feeds: delivered CSV files, or feed rows already kept as a table.

Every feed value is text exactly as delivered. Columns are bound by header
name, never by position, and a feed missing any of the ten feed columns is
refused before any job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.config import FEED_COLUMNS
from supplyscore.operators.ordering import with_position
from supplyscore.schemas import require_columns
from supplyscore.sources.csv import CSV_READ_OPTIONS, restore_empty, write_csv_text

FEED_OUTPUT = ("feed_file", "line_no") + FEED_COLUMNS


def bind_feed(df: DataFrame) -> DataFrame:
    """Feed rows with the ten feed columns as text, selected by name.

    Extra columns are dropped and any column order is accepted; a missing
    feed column raises ``ValueError``.
    """
    require_columns(df, ("feed_file", "line_no") + FEED_COLUMNS, "assessment feed")
    return df.select(
        F.col("feed_file").cast("string"),
        F.col("line_no").cast("bigint"),
        *[F.col(c).cast("string") for c in FEED_COLUMNS],
    )


def _plain_path(path: F.Column) -> F.Column:
    """Local files are reported as ``file:/...``; keep the plain path."""
    return F.regexp_replace(path, r"^file:(//)?", "")


def _header(spark: SparkSession, path: str) -> str:
    """The first line of a file, without reading the rest."""
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def read_feed_csv(spark: SparkSession, paths: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read delivered CSV files as feed rows with ``feed_file`` and ``line_no``.

    Files are bound by their own header: files sharing a header line are
    read together, and groups with different column orders are unioned by
    name, so they stay aligned. ``line_no`` counts the header as line 1, for
    records without embedded line breaks. ``multi_line`` allows quoted line
    breaks; it makes each file a single task, so very large single-line
    feeds may turn it off (line numbers then follow the order of splits).
    """
    if not paths:
        raise ValueError("no feed files given")
    groups: dict[str, list[str]] = {}
    for path in paths:
        groups.setdefault(_header(spark, path), []).append(path)
    frames = []
    for group_paths in groups.values():
        raw = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(group_paths)
        require_columns(raw, FEED_COLUMNS, f"feed files {', '.join(group_paths)}")
        tagged = raw.select(
            _plain_path(F.col("_metadata.file_path")).alias("feed_file"),
            *[restore_empty(c) for c in FEED_COLUMNS],
            F.monotonically_increasing_id().alias("__order"),
        )
        numbered = with_position(tagged, ["__order"], partition_by=["feed_file"], name="__record")
        frames.append(
            numbered.select(
                "feed_file", (F.col("__record") + F.lit(1)).cast("bigint").alias("line_no"), *FEED_COLUMNS,
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_feed_csv(feed: DataFrame, path: str) -> None:
    """Write feed rows (without position columns) as CSV with a header."""
    write_csv_text(feed.select(*FEED_COLUMNS), path)
