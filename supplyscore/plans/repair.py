"""Rows of the feed that name no known supplier or indicator: load those that only
case or white space keeps apart, and suggest suppliers for misspelt names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.functions.coerce import parse_score
from supplyscore.functions.text import code_key, name_key
from supplyscore.operators import ingest as ing
from supplyscore.operators.validation import first_reason
from supplyscore.schemas import ASSESSMENTS
from supplyscore.session import new_output_folder
from supplyscore.sources.feed import FEED_OUTPUT
from supplyscore.sources.store import read_feed_table, read_table
from supplyscore.sources.tables import SegmentedStore

#: Pieces that names are cut into for comparing, less one for each edit, as the ways to leave pieces out grow with the edits.
PIECES = 12


def repair_feed_rows(
    spark: SparkSession, store_dir: str, target_root: str | None = None, run_id: str | None = None,
) -> DataFrame:
    """Load the feed rows whose supplier or indicator differs from a stored one in case or white space only.

    Exact matches come first. Repaired rows are appended to ``esg_assessments``
    under fresh ids, the others written to ``repair_rejects`` with the reason.
    A run repeated with the same ``run_id`` stores nothing twice. Returns every
    row that did not resolve exactly.
    """
    store = SegmentedStore(spark, target_root or new_output_folder(spark, "repair"), base_dir=store_dir)
    label = f"repair-{run_id or uuid.uuid4().hex}"
    suppliers, indicators = read_table(spark, store_dir, "suppliers"), read_table(spark, store_dir, "gri_indicators")
    unresolved = ing.with_keys(read_feed_table(spark, store_dir), suppliers, indicators).where("supplier_id is null or indicator_id is null")
    names = suppliers.groupBy(name_key("name").alias("name_key")).agg(F.max("id").alias("near_supplier")).where("name_key <> ''")
    codes = indicators.groupBy(code_key("code").alias("code_key")).agg(F.min("id").alias("near_indicator")).where("code_key <> ''")
    found = (
        unresolved.withColumns({"name_key": name_key("supplier_name"), "code_key": code_key("gri_indicator_code")})
        .join(names, "name_key", "left").join(codes, "code_key", "left")
        .withColumns({
            "supplier_id": F.coalesce("supplier_id", "near_supplier"), "indicator_id": F.coalesce("indicator_id", "near_indicator"),
        })
    )
    reason = first_reason([
        (F.col("supplier_id").isNull(), "unknown supplier"),
        (F.col("indicator_id").isNull(), "unknown indicator"),
        (~ing.score_check("score"), "bad score"),
    ])
    decided = spark.read.parquet(store.write_segment(
        "repair_decisions", label, found.select(*FEED_OUTPUT, "supplier_id", "indicator_id", reason.alias("reason"))
    ))
    if store.committed("esg_assessments", label) is None:
        last = ing.max_id(store.read("esg_assessments", ASSESSMENTS, exclude_labels=(label,)))
        repaired = ing.next_ids(decided.where("reason is null"), ing.feed_order(), last, name="id")
        store.write_segment("esg_assessments", label, repaired.withColumn("score", parse_score("score")).select(*ASSESSMENTS.names))
    store.write_segment("repair_rejects", label, decided.where("reason is not null").select(*FEED_OUTPUT, "reason"))
    return decided.select("feed_file", "line_no", "supplier_id", "indicator_id", "reason")


def _marked(names: DataFrame, most: int, moves: Iterable[int]) -> DataFrame:
    """``names`` by the hash of each text that is left of ``key`` without ``most`` of its pieces.

    A name is cut into equal pieces. At most ``most`` edits touch no more than
    that many of them; the others stay whole, but move with the characters put
    in or taken out before them. ``moves`` is how far to look for the pieces of
    another name: 0 alone gives the marks of a name itself.
    """
    pieces = max(PIECES - most, most + 1)
    ways = [
        f"struct(array({', '.join(map(str, (-1, *taken, pieces)))}) as taken, array({', '.join(map(str, (0, *moved)))}) as moved)"
        for taken in combinations(range(pieces), most)
        for moved in product(moves, repeat=most)
        if sum(abs(b - a) for a, b in pairwise((0, *moved))) <= most
    ]
    left = [
        f"substring(key, int((taken[{i}] + 1) * other div {pieces} + moved[{i}] + 1), "
        f"int(taken[{i + 1}] * other div {pieces} - (taken[{i}] + 1) * other div {pieces}))"
        for i in range(most + 1)
    ]
    # Names alone are small enough for adaptive execution to put them into one task, which would make all their marks.
    spread = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = spread.select("*", F.expr(f"inline(array({', '.join(ways)}))"))
    rows = rows.withColumn("other", F.expr(f"length(key) - moved[{most}]")).where("other > 0")
    return rows.select(*names.columns, F.expr(f"xxhash64(other, taken, {', '.join(left)})").alias("mark"))


def _distance(most: int) -> Column:
    return F.levenshtein("key", "near_key", most)


def suggest_supplier_matches(spark: SparkSession, store_dir: str, max_distance: int = 2) -> DataFrame:
    """For each name of the feed that is not registered, the registered supplier it probably misspells.

    Names are compared without regard to case and outer or repeated white space.
    The closest supplier within ``max_distance`` edits is suggested, the latest
    of equally close ones. Only names that share a mark are compared, and names
    that close always share one, so none is missed and no name meets all others.
    Names are joined by sorting: size estimates leave out that a name has many
    marks, and Spark would send them all through its driver.
    """
    suppliers = read_table(spark, store_dir, "suppliers")
    keyed = suppliers.groupBy(name_key("name").alias("near_key")).agg(
        F.max("id").alias("suggested_id"), F.max_by("name", "id").alias("suggested_name")
    ).where("near_key <> ''")
    feed = read_feed_table(spark, store_dir).groupBy("supplier_name").agg(F.count(F.lit(1)).alias("feed_rows"))
    unknown = feed.join(suppliers.select(F.col("name").alias("supplier_name")).hint("merge"), "supplier_name", "left_anti")
    unknown = unknown.withColumn("key", name_key("supplier_name")).where("key <> ''")

    marks = _marked(unknown.select("key").distinct(), max_distance, range(-max_distance, max_distance + 1))
    near_marks = _marked(keyed.select(F.col("near_key").alias("key")), max_distance, [0]).withColumnRenamed("key", "near_key")
    pairs = marks.join(near_marks.hint("merge"), "mark").select("key", "near_key", _distance(max_distance).alias("distance")).where("distance >= 0")
    closest = pairs.distinct().join(keyed.hint("merge"), "near_key").groupBy("key").agg(
        F.min_by(F.struct("suggested_id", "suggested_name", "distance"), F.struct("distance", -F.col("suggested_id"))).alias("best")
    )
    return unknown.join(closest, "key").select("supplier_name", "feed_rows", "best.*")
