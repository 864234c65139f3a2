"""Token ids of documents in Parquet files made for selective reads.

A row is a document: ``doc_id``, ``n_tokens`` and ``ids``, a list of integers.
Files and rows are in ascending ``doc_id`` order. Row groups are small and
pages hold few rows, with the page indexes that Spark's writer adds; so a read
of some ids opens the pages that hold them, and a read of ``n_tokens`` leaves
the token pages alone. A vocabulary fits a dictionary page, which packs an id
into two bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscore.llm.text import small_batches
from supplyscore.llm.tokens import Encoder, read_definition

WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": 1 << 20,
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the token files to ``path``, a new folder.

    Null counts as an empty text, which holds the end id alone. Rows without an
    id come first; rows that repeat an id are all written. Other columns are
    ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_one = Encoder(definition.value).encode
        for batch in small_batches(batches, 1):
            found = [encode_one(x) for x in batch.column(1).to_pylist()]
            lengths = np.array([len(x) // 4 for x in found], np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), ids], ["doc_id", "n_tokens", "ids"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Sorting comes first, as drawing the ranges reads its input twice.
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, ids array<int>")
    encoded.write.options(**WRITE_OPTIONS).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values = ids.values.to_numpy().astype("<u4", copy=False)
        ends = ids.offsets.to_numpy()
        found = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(found, pa.int64()))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)`` for each document in token files.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit integers. Counts are
    summed within each file; only a row for each file meets in one task.
    """
    files = spark.read.parquet(path).select("*", "_metadata.file_name", "_metadata.row_index")
    id_type = files.schema["doc_id"].dataType.simpleString()
    # Longer names come later, as the numbers in them have more digits.
    earlier = Window.orderBy(F.length("file_name"), "file_name").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("file_name").agg(F.sum("n_tokens").alias("own"))
    offsets = totals.select("file_name", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    schema = f"doc_id {id_type}, n_tokens bigint, file_name string, row_index bigint, ids_crc32 bigint"
    within = Window.partitionBy("file_name").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    return (
        files.mapInArrow(_checksums, schema)
        .withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(offsets, "file_name")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
