"""Token counts of whole texts, without building the tokens.

A compiled transducer reads each text (see ``token_transducer``). Long texts are
cut into chunks that tasks read independently. White space takes the transducer
back to its start, so what a chunk does to any state is said by three values: the
word it may finish, the tokens after that, and the word it leaves open. Such maps
are composed in pairs, as in the first half of a parallel prefix scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.llm.text import small_batches
from supplyscore.llm.token_transducer import Transducer
from supplyscore.llm.tokens import read_definition

#: Characters of a chunk.
CHUNK = 1 << 20

_SPACE = re.compile("[ \t-\r]")


@lru_cache(maxsize=1)
def _machine(definition: str) -> Transducer:
    """The transducer of a Python worker, which its tasks go on compiling."""
    return Transducer(definition)


class ChunkMap(NamedTuple):
    """What a chunk adds to a text: ``tokens`` is null if no white space is in the chunk, which is all ``head`` then."""

    head: str
    tokens: int | None
    tail: str


def chunk_map(text: str, count: Callable[[str], int]) -> ChunkMap:
    first = _SPACE.search(text)
    if first is None:
        return ChunkMap(text, None, "")
    last = max(text.rfind(space) for space in " \t\n\v\f\r")
    return ChunkMap(text[: first.start()], count(text[first.start() : last]), text[last + 1 :])


def compose(a: ChunkMap, b: ChunkMap, count: Callable[[str], int]) -> ChunkMap:
    """The map of two chunks that follow each other."""
    if a.tokens is None:
        return ChunkMap(a.head + b.head, b.tokens, b.tail)
    if b.tokens is None:
        return ChunkMap(a.head, a.tokens, a.tail + b.head)
    return ChunkMap(a.head, a.tokens + count(a.tail + b.head) + b.tokens, b.tail)


def total(maps: list[ChunkMap], count: Callable[[str], int]) -> int:
    """The tokens of a text with these chunks."""
    while len(maps) > 1:
        pairs = [compose(a, b, count) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[2 * len(pairs) :]
    whole = maps[0]
    return count(whole.head) + (whole.tokens or 0) + count(whole.tail)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row: UTF-8 bytes and tokens of its text.

    Tokens are those that the tokenizer's library gives without begin, end or
    added special tokens; a control string inside a text is one token. Null
    counts as an empty text, which has none. Rows with a null or repeated id are
    counted like any other, and other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _machine(definition.value).count
        for batch in small_batches(batches, "text"):
            found = pa.array([count(text) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), found], ["doc_id", "n_bytes", "n_tokens"])

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _machine(definition.value).count
        for batch in small_batches(batches, "text"):
            maps = [chunk_map(text, count) for text in batch.column("text").to_pylist()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "head", "tokens", "tail"])

    def compose_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _machine(definition.value).count
        for batch in batches:
            found = [total([ChunkMap(m["head"], m["tokens"], m["tail"]) for m in maps.as_py()], count) for maps in batch.column("maps")]
            yield batch.drop_columns(["maps"]).append_column("n_tokens", pa.array(found, pa.int64()))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("*", F.octet_length("text").cast("long").alias("n_bytes"))
    short = texts.where(F.length("text") <= chunk).mapInArrow(count_texts, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")

    long = texts.where(F.length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "*")
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(chunk))
    chunks = long.select("*", F.posexplode(starts).alias("place", "start"))
    chunks = chunks.withColumn("text", F.expr(f"substring(text, start, {chunk})")).drop("start").repartition("row", "place")
    maps = chunks.mapInArrow(
        map_chunks, f"row bigint, doc_id {id_type}, n_bytes bigint, place int, head string, tokens bigint, tail string"
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "head", "tokens", "tail"))).alias("maps")
    whole = maps.groupBy("row", "doc_id", "n_bytes").agg(ordered).drop("row")
    return short.unionByName(whole.mapInArrow(compose_maps, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint"))
