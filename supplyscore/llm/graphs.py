"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscore.session import pin


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every id in the links ``(a, b)``.

    ``component`` is the smallest id that can be reached. In each step every
    node points to its smallest neighbour, the pointers are followed twice and
    the links between merged nodes go, so a chain of n nodes takes about
    log(n) steps and a star takes one. No step gathers the links of a node.
    Links with a null end and links of a node to itself say nothing and are
    left out; without links the result is empty.
    """
    kind = links.schema["a"].dataType.simpleString()
    links = pin(links.select("a", "b").where("a <> b").distinct())
    labels = pin(
        links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("component", F.col("id"))
    )
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        first = pin(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")))
        second = first.select(F.col("a").alias("to"), F.col("to").alias("further"))
        jump = pin(first.join(second, "to", "left").select("a", F.coalesce("further", "to").cast(kind).alias("to")))
        labels = pin(
            labels.join(jump.withColumnRenamed("a", "component"), "component", "left")
            .select("id", F.coalesce("to", "component").alias("component"))
        )
        moved = links.join(jump, "a").select(F.col("to").alias("a"), "b")
        moved = moved.join(jump.select(F.col("a").alias("b"), F.col("to").alias("end")), "b").select("a", F.col("end").alias("b"))
        links = pin(moved.where("a <> b").distinct())
    return labels
