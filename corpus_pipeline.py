"""Turn raw documents into packed training sequences.

Toxic documents go, then all but one of each group of exact and of near
duplicates; what stays is interleaved by source and packed into sequences.
Each stage is written as Parquet and read back before the next one starts, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from supplyscore.llm.queries import WORD_TOKENIZER, read, tokenizer_file
from supplyscore.session import new_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic."""
    model = toxicity.train(docs.select("doc_id", "text"), read(spark, sf_dir, "labels"))
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return toxicity.score_toxicity(docs, model, name).where(F.col(name) < toxicity.TOXIC_SCORE).drop(name)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that holds the target weights of their sources."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in training sequences, in the order of the stored mixture."""
    file = F.col("_metadata.file_name")
    # Longer names come later, as the numbers in them have more digits.
    stored = docs.select("doc_id", "text", F.length(file).alias("digits"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    return packing.pack_documents(stored, tokenizer_file(WORD_TOKENIZER), order_by=["digits", "file", "row"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    folder = new_output_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
