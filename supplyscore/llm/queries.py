"""Each operator applied to the whole tables of a folder.

Functions take ``(spark, store_dir)``, where ``store_dir`` holds a Parquet
dataset for each table. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.llm import collocations, exact_dedup, language, mixing, near_dedup, packing, quality
from supplyscore.llm import token_counts, token_files, toxicity, vector_search
from supplyscore.llm.training import held_out
from supplyscore.session import new_output_folder
from supplyscore.sources.store import table_path

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(store_dir, table))


def find_near_duplicates(spark: SparkSession, store_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_dedup.near_duplicates(read(spark, store_dir, "documents"))


def pack_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, store_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def identify_languages(spark: SparkSession, store_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = read(spark, store_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_language(docs.select("doc_id", "text"), language.train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def write_and_index_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write all documents as token files and return their index, read from the files."""
    path = new_output_folder(spark, "tokens")
    token_files.write_token_files(read(spark, store_dir, "documents"), path, tokenizer_file(BYTE_TOKENIZER))
    return token_files.token_index(spark, path)


def find_exact_duplicates(spark: SparkSession, store_dir: str) -> DataFrame:
    """The document that stays for each document, of those with an equal text."""
    return exact_dedup.exact_duplicates(read(spark, store_dir, "documents"))


def schedule_mixture(spark: SparkSession, store_dir: str) -> DataFrame:
    """The slot of each document in a mixture of all sources."""
    return mixing.mixing_schedule(read(spark, store_dir, "documents"))


def search_neighbours(spark: SparkSession, store_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return vector_search.nearest_neighbours(read(spark, store_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def score_quality(spark: SparkSession, store_dir: str) -> DataFrame:
    """The quality of each document, learned from the labelled ones that are not held out."""
    docs = read(spark, store_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.train(docs, read(spark, store_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality.GOOD_SCORE).cast("int").alias("predicted"),
    )


def score_toxicity(spark: SparkSession, store_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labelled ones that are not held out."""
    docs = read(spark, store_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, read(spark, store_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
    )


def count_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """The bytes and tokens of each document, and whether it is longer than a sequence."""
    counts = token_counts.count_tokens(read(spark, store_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)


def mine_collocations(spark: SparkSession, store_dir: str) -> DataFrame:
    """The best phrases of each language."""
    return collocations.collocations(read(spark, store_dir, "documents"))
