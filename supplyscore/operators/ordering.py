"""Dense 1-based positions over a total order, without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-partitioned by a distributed sort instead;
each partition numbers its own rows, and a table with one row per partition
(so its size is bounded by the partition count) supplies the offsets.

The sorted rows are checkpointed to the shared folder first. That pins the
partition boundaries and row order, so the counts and the numbering always
see the same partitions, also when an executor is lost and a stage reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.session import pin

_TAG = "__row_tag"
_PART = "__part"
_BEFORE = "__rows_before"


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_by`` order, restarting per ``partition_by`` group.

    ``order_by`` must make the order total (end it with a unique key) for the
    numbering to be deterministic.
    """
    if partition_by:
        # Within a group the position is a running count, which running_totals
        # computes without gathering a hot group into one task.
        counted = running_totals(df.withColumn("__one", F.lit(1).cast("bigint")), partition_by, order_by, ["__one"])
        return counted.withColumnRenamed("__one_run", name).drop("__one")
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = pin(df.orderBy(*keys).withColumn(_TAG, F.monotonically_increasing_id()))

    # monotonically_increasing_id holds the partition index in its upper bits
    # and the row's index within the partition in the lower 33 bits.
    part = F.shiftright(F.col(_TAG), 33)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias(_BEFORE))

    # One offset row per partition: a broadcast bounded by the partition count.
    return (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART)
        .withColumn(
            name,
            F.col(_BEFORE) + (F.col(_TAG) - F.shiftleft(F.col(_PART), 33)) + F.lit(1),
        )
        .drop(_TAG, _PART, _BEFORE)
    )


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    suffix: str = "_run",
    before_suffix: str | None = None,
) -> DataFrame:
    """Running sums of ``value_cols`` per ``partition_by`` group in ``order_by``.

    A window per group would put a hot group's rows in one task. Instead the
    rows are range-partitioned by (group, order), so a hot group spans many
    partitions. Each partition sums its own slice of each group; a small
    table of per-(partition, group) totals gives each slice the sum of the
    group's earlier slices, and the two are added. Windows only ever see one
    partition's slice, or one row per partition of a group. NULL keys form a
    group as well. ``before_suffix`` adds the sums without the row itself:
    those that the row before has, which a subtraction could miss by a bit.
    """
    keys = [F.col(c) for c in partition_by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = pin(df.orderBy(*keys).withColumn(_TAG, F.monotonically_increasing_id()))
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_TAG), 33))

    slice_totals = tagged.groupBy(_PART, *partition_by).agg(*[F.sum(c).alias(f"__s_{c}") for c in value_cols])
    earlier = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carries = slice_totals.select(
        _PART, *partition_by,
        *[F.coalesce(F.sum(f"__s_{c}").over(earlier), F.lit(0)).alias(f"__c_{c}") for c in value_cols],
    )
    within = Window.partitionBy(_PART, *partition_by).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select("*", *[F.sum(c).over(within).alias(f"__l_{c}") for c in value_cols])
    if before_suffix is not None:
        order = Window.partitionBy(_PART, *partition_by).orderBy(_TAG)
        local = local.select("*", *[F.lag(f"__l_{c}").over(order).alias(f"__b_{c}") for c in value_cols])
    carries = carries.select(F.struct(_PART, *partition_by).alias("__of"), *[f"__c_{c}" for c in value_cols])
    joined = local.join(carries, F.struct(_PART, *partition_by).eqNullSafe(F.col("__of")))
    sums = [(F.col(f"__c_{c}") + F.col(f"__l_{c}")).alias(f"{c}{suffix}") for c in value_cols]
    if before_suffix is not None:
        sums += [(F.col(f"__c_{c}") + F.coalesce(f"__b_{c}", F.lit(0))).alias(f"{c}{before_suffix}") for c in value_cols]
    return joined.select(*df.columns, *sums)
