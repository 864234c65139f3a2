"""Periodic runs of words in whole texts, such as a passage said many times over.

For each power of two L, words L apart in number are named so that equal
stretches of L words in a text have equal names: a name stands for a pair of
names of half the length. A stretch that stands again d words later, L/2 < d <= L,
with no copy between, proposes the period d; proposals at neighbouring places
with the same d belong to one run.

Such a run of at least three periods needs no more work. Each place in it, up to
L + d words before its end, has its next copy exactly d words later, as a closer
one would give the run a smaller period; so the proposals cover it from end to
end, and only the length L with L/2 < d <= L proposes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.text import Texts, Words, slices, words

LEAST_WORDS, LEAST_PERIODS = 24, 3

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def find_runs(names: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Rows ``(begin, end, period)`` of all runs, by begin and period. ``names``
    says which words are equal, and ``text_of`` which text each word is in."""
    places, size, found = np.arange(len(names)), 1, [np.zeros((0, 3), np.int64)]
    names = np.unique(names + text_of * (names.max(initial=0) + 1), return_inverse=True)[1]
    while len(places):
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        distance = np.zeros(len(places), np.int64)
        distance[order[:-1][again]] = (places[order[1:]] - places[order[:-1]])[again]

        near = np.flatnonzero((distance > size // 2) & (distance <= size))
        at, period = places[near], distance[near]
        new = np.ones(len(near), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(period) != 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(near))[: len(first)] - 1
        found.append(np.column_stack([at[first], at[last] + size + period[first], period[first]]))

        # Stretches of twice the length can only stand again if both halves do.
        repeated = np.zeros(len(places), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        places, names = places[repeated], names[repeated]
        second = np.searchsorted(places, places + size)
        both = second < len(places)
        both[both] = places[second[both]] == places[both] + size
        both[both] = text_of[places[both]] == text_of[places[both] + size]
        pairs = names[both] * (names.max(initial=0) + 1) + names[second[both]]
        places, names, size = places[both], np.unique(pairs, return_inverse=True)[1], 2 * size
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(texts: Texts, found: Words, keep: np.ndarray, text_of: np.ndarray) -> pa.Array:
    """The kept words of each text with a space between them."""
    kept = np.flatnonzero(keep)
    starts, ends = found.starts[kept], found.ends[kept]
    spaced = np.zeros(len(kept), bool)
    spaced[:-1] = text_of[kept[1:]] == text_of[kept[:-1]]
    data = texts.data.copy()
    data[ends[spaced]] = ord(" ")
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends + spaced, 1)
    chosen = np.cumsum(edges[:-1], dtype=np.int8) > 0
    offsets = np.concatenate([[0], np.cumsum(chosen)])[texts.offsets].astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[chosen])]
    return pa.LargeStringArray.from_buffers(len(texts), *buffers[1:]).cast(pa.string())


def _runs_of(texts: Texts) -> tuple[pa.Array, pa.Array]:
    found = words(texts, fold_case=False)
    text_of = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    runs = find_runs(np.unique(found.hashes, return_inverse=True)[1], text_of)
    edges = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edges, runs[:, 1], 1)

    begins = found.bounds[text_of[runs[:, 0]]]
    columns = [runs[:, 0] - begins, runs[:, 1] - runs[:, 0], runs[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    offsets = np.searchsorted(runs[:, 0], found.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), structs), _joined(texts, found, np.cumsum(edges[:-1]) == 0, text_of)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, runs, collapsed)`` for each row.

    A run is a stretch of words, as long as can be, in which words ``period``
    apart are identical, with ``period`` as small as can be. ``runs`` holds those
    of at least 24 words and three periods, by start (in words from 0) and period.
    ``collapsed`` has the words left when each run is cut to its first period,
    joined by spaces. Words are separated by ASCII white space; they count as
    identical if their 64-bit hashes are. A null text has no words. Rows with a
    null or repeated id are handled like any other; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                ids = batch.column(0).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *_runs_of(texts)], ["doc_id", "runs", "collapsed"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(search, f"doc_id {id_type}, runs array<{RUN}>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with most periods, the first of several; null without runs."""
    def more(a: Column, b: Column) -> Column:
        return a["length"] * b["period"] > b["length"] * a["period"]

    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and SHA-256 digests of its runs and collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
