"""Exact duplicates by Patricia tries that remember the owner of each text.

Texts are equal when they are identical after all ASCII white space is deleted.
Of equal texts the one with the most code points stays, then the smallest id.

Rows are dealt out by the length and content hash of the normalised text, so
equal texts meet. There each full byte string goes into a compressed radix
trie whose terminal nodes hold the best row so far. A trie ends with its
length and hash, so the rows of a partition never stand in one trie. Before
the shuffle, each batch of a few megabytes runs through a trie of its own that
passes on one row per text, so few of a text's copies reach the shuffle.
When that trie outgrows its bytes, it is emptied; the owners merge after the
shuffle, as they would from another batch. There the owner of a text waits for
the text's next copies, so a text found everywhere takes no more memory than
one found once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscore.llm.groups import group_bounds, joined
from supplyscore.llm.text import WHITE_SPACE, small_batches

#: Label bytes that a batch's trie may hold before it is emptied.
TRIE_BYTES = 2 << 20


class Trie:
    """A compressed radix trie from byte strings to owners.

    A node is ``[label, children by first byte, owner or None]``.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.held = 0

    def insert(self, key: bytes, owner: tuple, merge) -> None:
        """Set the owner of ``key``, or merge it with the one that is there."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, owner]
                self.held += len(key) - at
                return
            label = child[0]
            if not key.startswith(label, at):
                same = _common(label, key[at : at + len(label)])
                child[0] = label[same:]
                child = node[1][key[at]] = [label[:same], {label[same]: child}, None]
                label = child[0]
            node, at = child, at + len(label)
        node[2] = owner if node[2] is None else merge(node[2], owner)

    def owners(self) -> Iterator[tuple]:
        """All owners, subtree by subtree."""
        waiting = [self.root]
        while waiting:
            _, children, owner = waiting.pop()
            if owner is not None:
                yield owner
            waiting.extend(children.values())


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two byte strings that differ."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def normalised(value: str | None) -> bytes:
    return (value or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def _better(a: tuple, b: tuple) -> tuple:
    """The owner of two: (code points, id, row, group size); a missing id comes last."""
    first = min(a, b, key=lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0))
    return (*first[:3], a[3] + b[3])


def _owners(batch: pa.RecordBatch, texts: list[bytes], groups: list[tuple[int, int]], most: float) -> pa.RecordBatch:
    """One row for each distinct text of each group of rows."""
    chars, ids, sizes = (batch.column(c).to_pylist() for c in ("chars", "id", "size"))
    rows, counts = [], []
    for begin, end in groups:
        trie = Trie()
        for row in range(begin, end):
            trie.insert(texts[row], (chars[row], ids[row], row, sizes[row]), _better)
            if trie.held > most or row == end - 1:
                for _, _, kept, size in trie.owners():
                    rows.append(kept)
                    counts.append(size)
                trie = Trie()
    found = batch.take(pa.array(rows, pa.int64()))
    place = batch.schema.get_field_index("size")
    return found.set_column(place, "size", pa.array(counts, pa.int64()))


def _within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        values = batch.column("text").to_pylist()
        texts = [normalised(x) for x in values]
        digests = [hashlib.sha256(x).digest() for x in texts]
        batch = batch.append_column("length", pa.array(map(len, texts), pa.int64()))
        batch = batch.append_column("hash", pa.array(digests, pa.binary()))
        batch = batch.append_column("chars", pa.array([len(x or "") for x in values], pa.int64()))
        batch = batch.append_column("size", pa.array([1] * len(texts), pa.int64()))
        yield _owners(batch, texts, [(0, batch.num_rows)], TRIE_BYTES)


def _across_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owners of sorted rows. Those of a batch's last group go on to the next batch."""
    keys = ["length", "hash"]
    waiting: pa.RecordBatch | None = None
    for batch in small_batches(batches, "text"):
        if waiting is not None:
            batch = joined([waiting, batch])
        texts = [normalised(x) for x in batch.column("text").to_pylist()]
        found = _owners(batch, texts, group_bounds(batch, keys), float("inf"))
        last = group_bounds(found, keys)[-1][0]
        yield found.slice(0, last)
        waiting = found.slice(last)
    if waiting is not None:
        yield waiting


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        found = [hashlib.sha256(normalised(x)).digest() for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "hash"])


def _kept_rows(given: DataFrame) -> DataFrame:
    """The row that stays of each group, with the ``hash`` and ``size`` of the group.

    ``given`` has the columns ``id`` and ``text``, and whatever is to be kept in ``row``.
    """
    added = {"length": T.LongType(), "hash": T.BinaryType(), "chars": T.LongType(), "size": T.LongType()}
    fields = T.StructType([*given.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])
    return (
        given.mapInArrow(_within_batches, fields)
        .repartition("length", "hash").sortWithinPartitions("length", "hash")
        .mapInArrow(_across_batches, fields)
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)``, a row for each row of ``docs``.

    ``keep_id`` is the id of the row that stays of the group and ``group_size``
    counts the group's rows, repeated ones too. Null counts as an empty text,
    and empty and white-space texts form one group. A row without an id stays
    only if no other row of its group has as many code points. Rows that
    repeat an id are all returned, marked alike. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    groups = _kept_rows(narrow.withColumnRenamed("doc_id", "id")).select(
        "hash", F.col("id").alias("keep_id"), F.col("size").alias("group_size")
    )
    return (
        narrow.mapInArrow(_digests, f"doc_id {id_type}, hash binary").join(groups, "hash")
        .select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("hash")).alias("text_sha256"),
        )
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns as they were."""
    # The text goes along once, outside of the other columns.
    others = F.struct(*(c for c in docs.columns if c != text_col)).alias("row")
    kept = _kept_rows(docs.select(others, F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    return kept.select(*((F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
