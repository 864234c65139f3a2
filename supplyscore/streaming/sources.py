"""Stored tables read as streams of appended files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from supplyscore.sources.store import table_path
from supplyscore.sources.tables import is_directory


# Files taken per micro-batch. A backlog is worked off in bounded batches, so
# per-batch state updates (and any per-key group) stay bounded by this size.
DEFAULT_FILES_PER_TRIGGER = 64


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, and a table kept
    as a single file as a one-file pattern."""
    if is_directory(spark, path):
        return path
    parent, base = posixpath.split(path)
    return f"{parent}/[{base[0]}]{base[1:]}"


def table_stream(
    spark: SparkSession, store_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of a stored table as they arrive (schema from the table)."""
    path = table_path(store_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_available(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
