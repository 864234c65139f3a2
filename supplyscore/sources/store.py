"""The store: the four tables of a supplier sustainability store as DataFrames.

A store is a folder holding one Parquet dataset per table. Reading is lazy,
so every query only scans the columns and rows it needs: Parquet column
pruning keeps evidence bytes out of any plan that does not select them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from supplyscore.schemas import TABLE_SCHEMAS, require_columns

TABLES = ("suppliers", "gri_indicators", "esg_assessments", "evidence_files")


def table_path(store_dir: str, name: str) -> str:
    """Location of one table inside a store folder (``<name>.parquet``)."""
    return os.path.join(store_dir, f"{name}.parquet")


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read one stored table by name.

    The four store tables are read with their declared schema, so no file
    footer has to be read to plan a query; columns bind by name. Anything
    else (the delivered feed) keeps the schema found in its files, so a
    missing column is noticed rather than read as NULL.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(store_dir, name))


@dataclass(frozen=True)
class Store:
    """The four stored tables. Any field may be replaced for a what-if run."""

    suppliers: DataFrame
    indicators: DataFrame
    assessments: DataFrame
    evidence: DataFrame | None = None


def load_store(spark: SparkSession, store_dir: str, evidence: bool = False) -> Store:
    """Open the store tables in ``store_dir``; evidence only when asked for."""
    suppliers = read_table(spark, store_dir, "suppliers")
    indicators = read_table(spark, store_dir, "gri_indicators")
    assessments = read_table(spark, store_dir, "esg_assessments")
    require_columns(suppliers, ("id", "name"), "suppliers")
    require_columns(indicators, ("id", "code", "category"), "gri_indicators")
    require_columns(assessments, ("id", "supplier_id", "indicator_id", "score"), "esg_assessments")
    ev = read_table(spark, store_dir, "evidence_files") if evidence else None
    return Store(suppliers, indicators, assessments, ev)


def read_evidence(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_table(spark, store_dir, "evidence_files")


def read_feed_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The delivered assessment feed kept as a table of text columns."""
    return read_table(spark, store_dir, "assessment_feed")


@contextmanager
def new_store(spark: SparkSession, target: str) -> Iterator[str]:
    """A folder to write a store's tables to, which becomes ``target`` at the end.

    The folder lies beside ``target`` and gets that name once the block has ended
    without an error: readers see a whole store or none. ``target`` must not exist.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(target)):
        raise FileExistsError(f"{target} exists already")
    incoming = f"{target}-{uuid.uuid4().hex}"
    yield incoming
    if not files.rename(path(incoming), path(target)):
        raise OSError(f"{incoming} could not be renamed to {target}")
