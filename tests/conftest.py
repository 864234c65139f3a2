"""Shared fixtures: one local Spark session for the whole run, DuckDB views
over the same Parquet tables, and a row-multiset comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

# Python workers find the library where the tests found it.
_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))

STORE_TABLES = ("suppliers", "gri_indicators", "esg_assessments", "evidence_files", "assessment_feed",
                "delivered_files", "evidence_manifest")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("supplyscore-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(store_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        path = os.path.join(store_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


SCHEMAS = {
    "suppliers": "id BIGINT, name STRING, location STRING, sector STRING, created_at TIMESTAMP",
    "gri_indicators": "id BIGINT, code STRING, name STRING, category STRING, description STRING",
    "esg_assessments": (
        "id BIGINT, supplier_id BIGINT, indicator_id BIGINT, score DOUBLE, evidence_notes STRING, "
        "assessed_date STRING, assessor STRING"
    ),
    "evidence_files": "id BIGINT, assessment_id BIGINT, filename STRING, file_data BINARY, uploaded_at TIMESTAMP",
    "assessment_feed": (
        "feed_file STRING, line_no BIGINT, supplier_name STRING, location STRING, sector STRING, "
        "gri_indicator_code STRING, gri_indicator_name STRING, gri_category STRING, score STRING, "
        "evidence_notes STRING, assessed_date STRING, assessor STRING"
    ),
    "delivered_files": "path STRING, content BINARY",
    "evidence_manifest": "id BIGINT, file_path STRING, assessment_id BIGINT",
}

# A small catalogue: one indicator per category.
INDICATORS = [
    (1, "GRI 302-1", "Energy", "Environmental", None),
    (2, "GRI 401-1", "Hiring", "Social", None),
    (3, "GRI 205-1", "Corruption", "Governance", None),
    (4, "GRI 201", "Economic performance", "Economic", None),
]


@pytest.fixture()
def make_store(spark, scratch):
    """Write small tables as a store folder; missing tables are written empty."""
    import datetime as dt

    def build(suppliers=(), assessments=(), indicators=INDICATORS, evidence=(), feed=(), files_per_table=1):
        root = tempfile.mkdtemp(prefix="store-", dir=scratch)
        ts = dt.datetime(2024, 1, 1)
        sup = [(r + (None, None, ts))[:5] if len(r) == 2 else r for r in suppliers]
        tables = {
            "suppliers": sup,
            "gri_indicators": list(indicators),
            "esg_assessments": list(assessments),
            "evidence_files": list(evidence),
            "assessment_feed": list(feed),
        }
        for name, rows in tables.items():
            df = spark.createDataFrame(rows, SCHEMAS[name])
            if name == "esg_assessments" and files_per_table > 1:
                df = df.repartitionByRange(files_per_table, "id")
            else:
                df = df.coalesce(1)
            df.write.parquet(os.path.join(root, f"{name}.parquet"))
        return root

    return build
