"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct five-word shingles. Its signature holds
70 MinHash symbols of 16 bits, cut into 14 chunks of 5. Two signatures that
differ in at most 27 symbols have, by the pigeonhole principle, a chunk with
at most one error; so each chunk is indexed under the five keys that leave one
symbol out, and every pair below that distance meets under some key. Documents
at a similarity of 0.75 differ in 17.5 symbols on average and miss each other
in all chunks with a probability below one in a million.

What meets is confirmed on the full shingle sets. Documents with equal sets
count as one from the start. Within a key, members are first compared with the
smallest one, so a large group of copies costs one comparison for each member,
not one for each pair. Only where members of a key are still in different
components afterwards are they compared with each other: inside tasks that get
two blocks of the key's members, return confirmed links alone and pass over
what is linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.llm import text
from supplyscore.llm.groups import group_bounds, whole_groups
from supplyscore.llm.graphs import connected_components
from supplyscore.session import pin

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS = 14, 5
#: Links need 100 * shared shingles >= SIMILARITY_PERCENT * shingles in either.
SIMILARITY_PERCENT = 75
#: Documents at that similarity differ in more symbols with a probability of one in a million.
MOST_ERRORS = 35
#: Members of a key that one task compares with each other or with as many others.
BLOCK_MEMBERS = 1000

_RNG = np.random.default_rng(20)
_FACTORS = (_RNG.integers(1, 1 << 32, CHUNKS * CHUNK_SYMBOLS, np.uint32) | np.uint32(1))[:, None]
_PLACES = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_KEY_TAGS = _RNG.integers(1, 1 << 63, (CHUNKS, CHUNK_SYMBOLS), np.uint64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, in order.

    A text with fewer than five words is one shingle, one without words none.
    """
    for texts in text.slices(column):
        found = text.words(texts)
        padded = np.concatenate([found.hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
        n = len(found.hashes)
        summed = sum(padded[i : i + n] * place for i, place in enumerate(_PLACES)) if n else padded[:0]
        shingles = text.mix(summed)
        for begin, end in zip(found.bounds[:-1], found.bounds[1:]):
            if end - begin >= SHINGLE_WORDS:
                own = np.sort(shingles[begin : end - SHINGLE_WORDS + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif end > begin:
                short = (found.hashes[begin:end] * _PLACES[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
                yield text.mix(np.array([short]))
            else:
                yield padded[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash symbols (16 bits each) of a set of shingle hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[None, i : i + 1024] * _FACTORS).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, one key for each chunk and left-out symbol."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
    keys = np.empty(chunks.shape, np.uint64)
    for error in range(CHUNK_SYMBOLS):
        kept = [i for i in range(CHUNK_SYMBOLS) if i != error]
        packed = sum(chunks[:, :, i] << np.uint64(16 * place) for place, i in enumerate(kept))
        keys[:, :, error] = text.mix(packed ^ _KEY_TAGS[:, error])
    return keys.reshape(len(signatures), -1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks, signatures = [], [], []
        for own in shingle_sets(batch.column(1)):
            sizes.append(len(own))
            marks.append(own.sum(dtype=np.uint64).tobytes() + text.mix(own).sum(dtype=np.uint64).tobytes())
            signatures.append(signature(own).tobytes() if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "n_shingles", "mark", "signature"],
        )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
            found = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16).reshape(part.num_rows, -1)
            keys = index_keys(found)
            ids = part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), keys.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), ids], ["key", "id"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for texts in text.slices(batch.column(1)):
            part = batch.slice(begin, len(texts))
            begin += len(texts)
            own = list(shingle_sets(part.column(1)))
            ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own).view(np.int64)))],
                ["id", "shingles"],
            )


def _sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    id_type = docs.schema["id"].dataType.simpleString()
    wanted = docs.join(ids.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    return pin(wanted.mapInArrow(_sets, f"id {id_type}, shingles array<bigint>"))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _sets_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), docs)
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    )
    either = F.size("of_a") + F.size("of_b") - F.col("shared")
    return both.where(F.col("shared") * 100 >= either * SIMILARITY_PERCENT).select("a", "b")


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < SIMILARITY_PERCENT * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared)


def _links_between(key: int, own: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Rows of linked members of one key that were in different components."""
    shingles = own.column("shingles")
    sets = [shingles[i].values.to_numpy(zero_copy_only=False).view(np.uint64) for i in range(own.num_rows)]
    signatures = np.stack([signature(x) for x in sets])
    keys = index_keys(signatures).view(np.int64)
    component = np.unique(own.column("component").to_numpy(zero_copy_only=False), return_inverse=True)[1]
    block, across = own.column("block").to_numpy(), own.column("low")[0].as_py() != own.column("high")[0].as_py()
    for i in range(own.num_rows - 1):
        other = component[i + 1 :] != component[i]
        if across:
            other &= block[i + 1 :] != block[i]
        rows = np.flatnonzero(other) + i + 1
        rows = rows[(signatures[rows] != signatures[i]).sum(axis=1) <= MOST_ERRORS]
        # A pair that meets under several keys is compared under the first of them.
        rows = rows[keys[i][(keys[rows] == keys[i]).argmax(axis=1)] == key]
        for j in rows:
            if component[j] != component[i] and _similar(sets[i], sets[j]):
                component[component == component[j]] = component[i]
                yield i, j


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, ["key", "low", "high"]):
        a, b = [], []
        for begin, end in group_bounds(batch, ["key", "low", "high"]):
            for i, j in _links_between(batch.column("key")[begin].as_py(), batch.slice(begin, end - begin)):
                a.append(begin + i)
                b.append(begin + j)
        ids = batch.column("id")
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(a, pa.int64())), ids.take(pa.array(b, pa.int64()))], ["a", "b"])


def _links_across(members: DataFrame, components: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between members of a key that ``components`` has apart."""
    id_type = docs.schema["id"].dataType.simpleString()
    apart = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (
        apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("id").alias("n"))
        .where("low < high and n > 2").select("key", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"))
    )
    apart = pin(apart.where("id <> least").join(mixed, "key").select("key", "id", "component", "blocks"))
    dealt = (
        apart.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "component")
        .join(_sets_of(apart, docs), "id")
    )
    parts = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return parts.mapInArrow(_links, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)``, a row for each row of ``docs``.

    ``component_id`` is the smallest id among all documents that a chain of
    links reaches, and ``kept`` marks the document with that id. Texts without
    words (null, empty or white space only) have no shingles and no links.
    Rows that repeat an id are one document and should repeat its text; a row
    without an id has a null component and is kept. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = pin(docs.mapInArrow(_sketch, f"id {id_type}, n_shingles bigint, mark binary, signature binary"))

    classes = pin(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("mark").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    )
    indexed = classes.select("id", "signature").mapInArrow(_keys, f"key bigint, id {id_type}")
    shared = indexed.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    members = pin(indexed.join(shared.select("key", "least"), "key"))

    tried = pin(members.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct())
    links = pin(_confirmed(tried, docs))
    links = links.union(pin(_links_across(members, connected_components(links), docs)))
    components = connected_components(links)

    owners = classes.join(components, "id", "left").select("mark", F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n_shingles", "mark").join(owners, "mark", "left")
        .select(
            F.col("id").alias("doc_id"), "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were."""
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped.distinct(), id_col, "left_anti").select(*docs.columns)
