"""Interleave sources so that every stretch of the result has the target weights.

Each source is cut into blocks of equal text length, and each block gets a slot
of its own. Sources are joined two by two, the lightest first, into a tree.
Where two branches with the weights a and b meet, the heavier one takes
round(n * b / (a + b)) of any first n slots and the other one the rest; so the
slot of a block follows from its number alone, step by step up the tree. Each
step is half a slot off at most, and less and less of that reaches a source
below it: after any number of slots, each source is less than two blocks away
from its target, however many sources there are. A source that runs out leaves
its slots empty, and the others go on in their own proportions.

Rows are handled in DataFrame and SQL expressions alone. Every row is kept.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.operators.ordering import running_totals

#: Characters of a block.
BLOCK_CHARS = 65_536
#: Weights are whole numbers that add up to about this.
WEIGHT_UNITS = 1 << 24
#: Share of a source without a weight, as a part of all weights.
LEAST_SHARE = 0.001

_STEPS = pa.list_(pa.struct([("both", pa.int64()), ("own", pa.int64()), ("heavier", pa.int64())]))


def steps_to_slots(weights: Mapping[str, float]) -> dict[str, list[tuple[int, int, int]]]:
    """For each source, the steps from its blocks to slots: the weight of both
    branches that meet, that of its own, and 1 if its own is the heavier one."""
    total = sum(weights.values())
    least = LEAST_SHARE * total or 1.0
    shares = {source: weight or least for source, weight in weights.items()}
    unit = sum(shares.values()) / WEIGHT_UNITS
    branches = [(max(1, round(share / unit)), i, [source]) for i, (source, share) in enumerate(sorted(shares.items()))]
    heapq.heapify(branches)
    steps: dict[str, list[tuple[int, int, int]]] = {source: [] for source in weights}
    number = len(branches)
    while len(branches) > 1:
        light, heavy = heapq.heappop(branches), heapq.heappop(branches)
        both = light[0] + heavy[0]
        for heavier, (own, _, sources) in enumerate((light, heavy)):
            for source in sources:
                steps[source].append((both, own, heavier))
        heapq.heappush(branches, (both, number, light[2] + heavy[2]))
        number += 1
    return steps


def mixing_schedule(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Return ``(doc_id, source, block, slot, within)``, a row for each row of ``docs``.

    Reading by ``slot``, then ``within``, gives the mixture. Within a source,
    documents come in an order drawn from their ids. ``weights`` are relative;
    a source that it does not name has a thousandth of their sum, and without it sources
    weigh as the square root of their length. Null sources count as the empty
    name, null texts as empty. A document longer than a block takes the time of
    as many blocks. Rows that repeat an id are scheduled one by one.
    """
    narrow = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("bigint").alias("chars"),
    )
    totals = narrow.groupBy("source").agg(F.sum("chars").alias("chars"))
    # A row for each source.
    given = {r["source"]: float((r["chars"] + 1) ** 0.5 if weights is None else weights.get(r["source"], 0)) for r in totals.collect()}
    steps = steps_to_slots(given)
    table = pa.table({"source": pa.array(steps, pa.string()), "steps": pa.array(
        [[dict(zip(("both", "own", "heavier"), step)) for step in own] for own in steps.values()], _STEPS)})
    paths = docs.sparkSession.createDataFrame(table)
    placed = running_totals(narrow, ["source"], [F.xxhash64("doc_id"), "doc_id"], ["chars"])
    before = F.col("chars_run") - F.col("chars")
    placed = placed.withColumn("block", F.floor(before / block_chars)).withColumn("within", before)
    slot = F.expr("aggregate(steps, block, (n, s) -> ((2 * n + 1) * s.both - s.heavier) div (2 * s.own))")
    return placed.join(F.broadcast(paths), "source").select("doc_id", "source", "block", slot.alias("slot"), "within")


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, **names) -> DataFrame:
    """``docs`` in the order of the mixture, all rows and columns as they were.

    Files written from the result hold the mixture when read in order of their
    names. Rows that repeat an id stand together.
    """
    id_col = names.get("id_col", "doc_id")
    order = mixing_schedule(docs, weights, **names).groupBy("doc_id").agg(F.min(F.struct("slot", "source", "within")).alias("place"))
    # Whole rows stand in one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"))
    return rows.join(order, F.col("id").eqNullSafe(F.col("doc_id"))).orderBy("place").select("row.*")
