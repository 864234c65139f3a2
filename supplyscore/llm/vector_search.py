"""Approximate nearest neighbours by cosine, over balanced posting lists.

Lists are the cells of centroids that come from halving the largest cluster of
a bounded sample again and again, which keeps them alike in size. A vector near
a boundary is put in several lists: in those whose centroid is nearly as near
as its nearest one. A search reads the lists with the nearest centroids. How
many it takes depends on the vectors and on the number of lists, so it is
measured: some queries are compared with every vector, and all queries read as
many lists as hold nearly all of the neighbours found so. A query whose lists
have too few members reads further ones. Members are compared on the original
vectors, in double precision.

A list of many members, such as one around a vector with many copies, is split
into chunks that search in parallel.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.llm.groups import group_bounds, whole_groups
from supplyscore.session import pin

#: Bound of the sample that the centroids are made from, in vectors.
MOST_SAMPLED = 20_000
#: Members that a list should have, as long as the sample allows enough lists.
LIST_MEMBERS, MOST_LISTS = 400, 4000
#: Lists of a vector: at most so many, and within this ratio of the nearest distance.
MOST_COPIES, COPY_RATIO = 4, 1.08
#: Share of the true neighbours that the lists of a query should hold, and how
#: many neighbours, of how many queries at least, it is measured on.
FOUND, TRIED_NEIGHBOURS, TRIED_QUERIES = 0.98, 2000, 20
CHUNK_MEMBERS = 4000


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / scale
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def balanced_centroids(sample: np.ndarray, k: int, seed: int = 8) -> np.ndarray:
    """Up to ``k`` unit centroids, by halving the largest cluster until there are enough."""
    random = np.random.default_rng(seed)
    heap = [(-len(sample), 0, np.arange(len(sample)))]
    done: list[np.ndarray] = []
    number = 0
    while heap and len(heap) + len(done) < k:
        _, _, rows = heapq.heappop(heap)
        own = sample[rows]
        pair = own[random.choice(len(own), 2, replace=False)] if len(own) > 1 else own
        for _ in range(6):
            lean = own @ (pair[0] - pair[-1])
            side = lean > np.median(lean)
            if not side.any():
                break
            pair = np.stack([own[side].mean(axis=0), own[~side].mean(axis=0)])
        if not side.any():  # copies of one vector
            done.append(rows)
            continue
        for part in (rows[side], rows[~side]):
            number += 1
            heapq.heappush(heap, (-len(part), number, part))
    means = np.stack([sample[rows].mean(axis=0) for rows in [*done, *(rows for _, _, rows in heap)]])
    lengths = np.sqrt((means**2).sum(axis=1, keepdims=True))
    return means / np.where(lengths > 0, lengths, 1)


def own_lists(centroids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists nearest to each unit vector, and which of them it is put in."""
    near = vectors @ centroids.T
    most = min(MOST_COPIES, len(centroids))
    found = np.argpartition(-near, most - 1, axis=1)[:, :most]
    distances = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, found, axis=1), 0))
    return found, distances <= distances.min(axis=1, keepdims=True) * COPY_RATIO + 1e-9


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64, copy=False)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)``: for each row that ``queries``
    selects, the ``k`` other rows found nearest by cosine, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without an id. All others must have one length. Ids
    should be unique; rows that repeat one are one candidate. Without usable
    vectors, or with one alone, the result is empty.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(kind).alias("vector"), queries.alias("asks"))
    given = given.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    n = given.count()
    result = f"query_id {id_type}, vec_id {id_type}, score double"
    if n < 2:
        return vectors.sparkSession.createDataFrame([], result.replace(", vec_id", ", rank int, vec_id"))
    fits = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, MOST_SAMPLED / n)) + 1
    sample = unit(_matrix(given.where(fits).select("vector").toArrow().column(0).combine_chunks()))
    lists = min(MOST_LISTS, max(1, n // LIST_MEMBERS), max(1, len(sample) // 4))
    centroids = balanced_centroids(sample, lists)
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found, taken = own_lists(shared.value, unit(_matrix(part.column("vector"))))
            yield _with_lists(part, found, taken)

    schema = f"id {id_type}, vector {given.schema['vector'].dataType.simpleString()}, lists array<bigint>"
    each = ["id", "vector", F.explode("lists").alias("list")]
    members = pin(given.mapInArrow(assign, schema)).select(*each, F.lit(False).alias("asks"))

    least = lists_to_read(given, centroids, k)
    sizes = np.zeros(len(centroids), np.int64)
    for row in members.groupBy("list").agg(F.countDistinct("id").alias("n")).collect():  # at most a row for each list
        sizes[row["list"]] = row["n"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            order = np.argsort(-(unit(_matrix(part.column("vector"))) @ shared.value.T), axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            # So many members are k others and the query itself, each in all its lists.
            yield _with_lists(part, order, (np.arange(len(sizes)) < least) | (before < MOST_COPIES * (k + 1)))

    asked = pin(given.where("asks").mapInArrow(ask, schema)).select(*each, F.lit(True).alias("asks"))

    # Members and queries of a list meet chunk by chunk. At most a row for each list.
    def chunks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("id") / CHUNK_MEMBERS).alias(name))

    dealing = F.broadcast(chunks(members, "member_chunks").join(chunks(asked, "query_chunks"), "list"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_chunks") - 1))
        split = df.join(dealing, "list").withColumn(f"{own}_chunk", F.pmod(F.xxhash64("id"), f"{own}_chunks"))
        return split.withColumn(f"{other}_chunk", every).select("list", "member_chunk", "query_chunk", "asks", "id", "vector")

    keys = ["list", "member_chunk", "query_chunk"]
    met = dealt(members, "member", "query").union(dealt(asked, "query", "member")).repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, keys):
            for begin, end in group_bounds(batch, keys):
                yield _best_of_list(batch.slice(begin, end - begin), k)

    pairs = met.mapInArrow(compare, result).dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _with_lists(part: pa.RecordBatch, found: np.ndarray, taken: np.ndarray) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum(taken.sum(axis=1))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[taken].astype(np.int64)))
    return part.select(["id", "vector"]).append_column("lists", lists)


def lists_to_read(given: DataFrame, centroids: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query has to read to meet ``FOUND`` of its ``k`` neighbours.

    Measured on some queries of ``given`` ``(id, vector, asks)``, which are
    compared with all of its vectors.
    """
    tried = given.where("asks").orderBy(F.xxhash64("id"), "id").limit(max(TRIED_QUERIES, TRIED_NEIGHBOURS // k))
    tried = tried.select("id", "vector").toArrow().combine_chunks()
    if not tried.num_rows:
        return 1
    names = tried.column("id").to_numpy()
    queries = unit(_matrix(tried.column("vector").combine_chunks()))
    # The place of each list in the order in which a query reads them.
    places = np.argsort(np.argsort(-(queries @ centroids.T), axis=1), axis=1)
    shared = given.sparkSession.sparkContext.broadcast((centroids, names, queries, places))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, names, queries, places = shared.value
        for part in _parts(batches, 10_000):
            vectors = unit(_matrix(part.column("vector")))
            near = queries @ vectors.T
            near[names[:, None] == part.column("id").to_numpy(zero_copy_only=False)] = -2
            most = min(k, len(vectors))
            best = np.argpartition(-near, most - 1, axis=1)[:, :most].ravel()
            rows = np.repeat(np.arange(len(queries)), most)
            met, which = np.unique(best, return_inverse=True)
            found, taken = own_lists(centroids, vectors[met])
            place = np.where(taken[which], places[rows[:, None], found[which]], len(centroids)).min(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(near[rows, best]), pa.array(place)], ["query", "score", "place"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "place")
    pairs = given.mapInArrow(compare, "query bigint, score double, place bigint").where("score > -1.5")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    reached = best.groupBy("place").count().orderBy("place").toPandas()  # at most a row for each list
    if reached.empty:
        return 1
    share = reached["count"].cumsum() / reached["count"].sum()
    return int(reached["place"][share >= FOUND].iloc[0]) + 1


def _best_of_list(own: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` best members for each query of a list."""
    asks, ids, vectors = own.column("asks").to_numpy(zero_copy_only=False), own.column("id"), _matrix(own.column("vector"))
    queries, members = np.flatnonzero(asks), np.flatnonzero(~asks)
    names = ids.to_numpy(zero_copy_only=False)
    members = members[np.argsort(names[members], kind="stable")]
    lengths = np.sqrt((vectors**2).sum(axis=1))
    rows, found = [], []
    directions = vectors[members] / lengths[members, None]
    for begin in range(0, len(queries), 200):
        some = queries[begin : begin + 200]
        # Rounded, so that copies tie and the smaller id wins.
        close = np.round(vectors[some] / lengths[some, None] @ directions.T, 12)
        for query, near in zip(some, close):
            near[names[members] == names[query]] = -2
            least = np.partition(near, -k)[-k] if len(near) > k else -1.5
            better, equal = np.flatnonzero(near > least), np.flatnonzero(near == least)
            best = np.concatenate([better, equal[: k - len(better)]])
            best = best[near[best] > -1.5]
            rows += [query] * len(best)
            found.append(members[best])
    found = np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)
    rows = np.array(rows, np.int64)
    scores = (vectors[rows] * vectors[found]).sum(axis=1) / (lengths[rows] * lengths[found])
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), ids.take(pa.array(found)), pa.array(scores)], ["query_id", "vec_id", "score"])
