"""Choose labelled documents to learn from, and mark those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 3, 1


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """Up to ``per_label`` pairs ``(text, label)`` of each label, drawn by a hash of the id.

    ``docs`` has ``(doc_id, text)`` and ``labels`` ``(doc_id, label)``; rows
    with a null id, text or label and held-out documents teach nothing. Ids and
    labels alone are ranked; only the texts chosen reach the driver.
    """
    usable = labels.where("doc_id is not null and label is not null").where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    # Hashes are even: about twice as many rows as asked for lie below this share of them.
    sizes = usable.groupBy("label").agg((F.lit(2.0 * per_label + 100) / F.count(F.lit(1))).alias("share"))
    low = usable.join(sizes, "label").where((F.xxhash64("doc_id") / 2.0**64 + 0.5) < F.col("share"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    # At most per_label rows for each label.
    found = docs.where("text is not null").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
    return sorted((r["text"], r["label"]) for r in found.select("text", "label").collect())
