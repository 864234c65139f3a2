"""The corpus pipeline's result, its columns, and texts that are found everywhere."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from supplyscore.llm import exact_dedup, mixing

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def test_pipeline_keeps_one_clean_document_of_each_text(spark, tmp_path):
    # The texts are made up, and "zzvile" stands for a toxic word.
    draw = random.Random(11)
    texts = [" ".join(draw.choices(WORDS, k=80)) for _ in range(600)]
    texts = [t + " zzvile zzvile zzvile" if i % 4 == 0 else t for i, t in enumerate(texts)]
    copied = texts[1]
    near = copied.rsplit(" ", 1)[0] + " other"
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate([*texts, copied + "\n", copied, near])]
    clashing = {name: F.lit(name) for name in ("__id", "__length", "__hash", "__place", "toxicity", "row", "id", "size", "place", "file")}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns(clashing)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    given = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, given, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        given = spark.read.parquet(f"{tmp_path}/{number}")
        assert given.columns == docs.columns
        assert given.exceptAll(docs).isEmpty()
    kept = {r["doc_id"] for r in given.select("doc_id").collect()}
    copies = {1, 600, 601, 602}
    assert len(kept & copies) == 1
    assert kept - copies == {i for i in range(600) if i % 4} - copies
    packed = corpus_pipeline.STAGES[-1][1](spark, given, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == kept
    placed = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for (a, offset, length), (b, following, _) in zip(placed, placed[1:]):
        assert following == (offset + length if a == b else 0)


def test_a_text_of_every_batch_waits_as_one_row():
    text = "x" * 1000
    hashed = hashlib.sha256(text.encode()).digest()
    held = []

    def batches():
        for i in range(200):
            held.append(pa.total_allocated_bytes())
            rows = {"id": [1000 - i, i], "text": [text, text], "length": [1000] * 2, "hash": [hashed] * 2, "chars": [1000] * 2, "size": [3, 4]}
            yield pa.RecordBatch.from_pydict(rows)

    found = [row for batch in exact_dedup._across_batches(batches()) for row in batch.to_pylist()]
    assert [(r["id"], r["size"]) for r in found] == [(0, 1400)]
    assert max(held) - held[0] < 100_000


def test_columns_may_have_any_name(spark):
    names = ("__id", "__length", "__text", "length", "hash", "size", "doc_id_", "place")
    docs = spark.createDataFrame([(7, "a b", "s"), (9, "ab", "s"), (8, None, "t")], "doc_id int, text string, source string")
    docs = docs.withColumns({name: F.col("doc_id") * 2 for name in names})
    assert sorted(exact_dedup.without_exact_duplicates(docs).collect()) == sorted(docs.where("doc_id <> 9").collect())
    assert sorted(map(str, mixing.mixed(docs).collect())) == sorted(map(str, docs.collect()))
