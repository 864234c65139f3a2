"""Compare two copies of a store row by row, to check what a load or a clean-up did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.schemas import TABLE_SCHEMAS
from supplyscore.sources.store import Store, load_store


def _comparable(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One struct for each id. Bytes are digested where they are read, so no file moves."""
    values = [F.sha2(c, 256).alias(c) if rows.schema[c].dataType.typeName() == "binary" else F.col(c) for c in columns]
    return rows.select("id", F.struct(*values).alias("row"))


def changed_rows(earlier: Store, later: Store) -> DataFrame:
    """Return ``(table_name, id, change, changed_columns)`` for each row that differs.

    Rows are matched by table and id, which is unique in a table. NULL equals
    NULL only, and NaN equals NaN; case, white space and every byte count.
    """
    pairs = zip(
        TABLE_SCHEMAS.items(),
        (earlier.suppliers, earlier.indicators, earlier.assessments, earlier.evidence),
        (later.suppliers, later.indicators, later.assessments, later.evidence),
    )
    found = []
    for (table, schema), old, new in pairs:
        columns = [c for c in schema.names if c != "id"]
        both = _comparable(old, columns).withColumnRenamed("row", "old").join(
            _comparable(new, columns).withColumnRenamed("row", "new"), "id", "full"
        )
        differing = F.array_compact(F.array(*[
            F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns
        ]))
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        none = F.array().cast("array<string>")
        found.append(both.select(
            F.lit(table).alias("table_name"), "id", change.alias("change"),
            F.when(change == "changed", differing).otherwise(none).alias("changed_columns"),
        ).where("change <> 'changed' or size(changed_columns) > 0"))
    return reduce(DataFrame.unionByName, found)


def compare_store_copies(spark: SparkSession, earlier_dir: str, later_dir: str) -> DataFrame:
    """The rows that were added, removed or changed between two copies of the store."""
    return changed_rows(load_store(spark, earlier_dir, evidence=True), load_store(spark, later_dir, evidence=True))
