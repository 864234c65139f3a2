"""Feed ingestion: typed values, supplier triples, key resolution, fresh ids,
catalogue inserts and the rules of a bulk load.

Feed order is (feed_file, line_no). A file delivered twice repeats whole
rows under the same position; such rows are identical, so which of them
comes first cannot change any result. Numbering pins the order it used
with a checkpoint, so ties never resolve differently between passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.config import SEED_TITLES, TOPIC_CODES
from supplyscore.functions.coerce import parse_score, parse_timestamp, score_parses
from supplyscore.operators.ordering import with_position

TRIPLE = ("supplier_name", "location", "sector")


def feed_order() -> list[Column]:
    """Arrival order of feed rows: delivered file, then line."""
    return [F.col("feed_file").asc(), F.col("line_no").asc()]


def coerce_feed(feed: DataFrame) -> DataFrame:
    """Typed score and timestamp per feed row; failures flagged, not raised."""
    return feed.select(
        "feed_file", "line_no",
        parse_score("score").alias("score_value"),
        score_parses("score").alias("score_ok"),
        parse_timestamp("assessed_date").alias("assessed_at"),
    )


def triples(feed: DataFrame) -> DataFrame:
    """Distinct (name, location, sector) with first position and row count.

    Text compares exactly and NULLs group together. The first position is a
    partial aggregate (min of a struct), so a hot supplier costs one row per
    task in the shuffle.
    """
    first = F.min(F.struct("feed_file", "line_no"))
    return feed.groupBy(*TRIPLE).agg(first.alias("__first"), F.count(F.lit(1)).alias("rows")).select(
        *TRIPLE,
        F.col("__first.feed_file").alias("first_file"),
        F.col("__first.line_no").alias("first_line"),
        F.col("rows").cast("bigint"),
    )


def numbered_triples(feed: DataFrame) -> DataFrame:
    """Triples numbered 1, 2, ... by first appearance in feed order."""
    t = triples(feed)
    # Distinct triples never share a first row, so this order is total.
    numbered = with_position(t, ["first_file", "first_line"])
    return numbered.select("position", *TRIPLE, "first_file", "first_line", "rows")


def name_to_latest_id(suppliers: DataFrame) -> DataFrame:
    """supplier_name -> highest suppliers.id with exactly that name."""
    return suppliers.groupBy(F.col("name").alias("supplier_name")).agg(F.max("id").alias("supplier_id"))


def code_to_id(indicators: DataFrame) -> DataFrame:
    """gri_indicator_code -> lowest id with exactly that code: the first row stored for a code counts."""
    return indicators.groupBy(F.col("code").alias("gri_indicator_code")).agg(F.min("id").alias("indicator_id"))


def with_keys(feed: DataFrame, suppliers: DataFrame, indicators: DataFrame) -> DataFrame:
    """Feed rows with supplier_id and indicator_id by exact lookup, NULL when unknown.

    Left joins keep every feed row; a NULL name or code never matches.
    """
    return (
        feed.join(name_to_latest_id(suppliers), "supplier_name", "left")
        .join(code_to_id(indicators), "gri_indicator_code", "left")
    )


def unresolved_reason() -> Column:
    return (
        F.when(F.col("supplier_id").isNull(), F.lit("unknown supplier"))
        .when(F.col("indicator_id").isNull(), F.lit("unknown indicator"))
    )


def next_ids(df: DataFrame, order: list[Column | str], start: Column, name: str = "new_id") -> DataFrame:
    """``start`` + 1, 2, ... over ``order``: dense, distinct, increasing ids.

    The numbering is a distributed sort plus per-partition offsets, so it
    does not depend on how the input is partitioned.
    """
    numbered = with_position(df, order, name="__k")
    return numbered.withColumn(name, (start + F.col("__k")).cast("bigint")).drop("__k")


def max_id(table: DataFrame | None, column: str = "id") -> Column:
    """Scalar: the largest id of a table, 0 when it is empty."""
    if table is None:
        return F.lit(0).cast("bigint")
    return F.coalesce(table.select(F.max(column)).scalar(), F.lit(0)).cast("bigint")


def whole_seconds(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def topic_catalogue(spark) -> DataFrame:
    """The topic-level codes with their category and a title."""
    rows = [(code, SEED_TITLES[code], cat) for cat, codes in TOPIC_CODES.items() for code in codes]
    return spark.createDataFrame(rows, "code STRING, name STRING, category STRING")


def absent_codes(candidates: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Candidate (code, name, category) rows whose code the catalogue lacks."""
    return candidates.join(catalogue.select("code"), "code", "left_anti")


def catalogue_rows(new: DataFrame, start: Column) -> DataFrame:
    """New catalogue rows with fresh ids, numbered in code order."""
    ided = next_ids(new, ["code"], start, name="id")
    return ided.select(
        "id", "code", "name", "category",
        F.concat(F.lit("Indicator "), F.col("code"), F.lit(": "), F.col("name")).alias("description"),
    )


def feed_indicator_candidates(feed: DataFrame) -> DataFrame:
    """Per code named in the feed (code, title and category all present), the
    first title and category in feed order (ties: smallest title, category)."""
    rows = feed.where(
        F.col("gri_indicator_code").isNotNull()
        & F.col("gri_indicator_name").isNotNull()
        & F.col("gri_category").isNotNull()
    )
    key = F.struct("feed_file", "line_no", "gri_indicator_name", "gri_category")
    first = F.min_by(F.struct("gri_indicator_name", "gri_category"), key)
    grouped = rows.groupBy(F.col("gri_indicator_code").alias("code")).agg(first.alias("__first"))
    return grouped.select(
        "code", F.col("__first.gri_indicator_name").alias("name"), F.col("__first.gri_category").alias("category")
    )


def score_check(text: Column | str) -> Column:
    """True when a feed score is a number or a missing-score token."""
    return score_parses(text)

