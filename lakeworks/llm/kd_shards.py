"""Shards of near-equal size by a k-d tree over document metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.staging import stage


def category(value: Column) -> Column:
    """A category's place on an axis from 0 to 1; null has place 0."""
    return F.when(value.isNull(), 0.0).otherwise(F.pmod(F.xxhash64(value), F.lit(1 << 20)) / (1 << 20))


def magnitude(value: Column) -> Column:
    """A size's place on an axis: 0 to 1 for 0 to 2**20, by logarithm; null counts as 0."""
    return F.log2(F.coalesce(value, F.lit(0)) + 1.0) / 20


def kd_shards(items: DataFrame, axes: list[str], weight: str, order: list[str], shards: int) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (0 and up, without gaps, in each shard) to `items`.

    The items start as one leaf. Every leaf of over one shard's share of the weight is split at the weighted
    median of the axis on which its items spread widest. Items with the same place are split in
    the order of the columns `order`, so a group that holds a third of all rows can be
    divided too, and a leaf misses its share by less than one item for each split. Put a hash of
    the text first in `order` to keep copies side by side. Medians come from running sums over range
    partitions, so no leaf ever lies in one task. An empty table gives no rows.
    """
    leaves = items.withColumns({"_first": F.lit(0), "_end": F.lit(shards)})
    places = F.array(*axes)
    for _ in range((shards - 1).bit_length()):
        spread = leaves.groupBy("_first").agg(
            F.array(*[F.max(a) - F.min(a) for a in axes]).alias("_widths"), F.sum(weight).alias("_total")
        )
        widest = F.array_position("_widths", F.array_max("_widths")).cast("int")
        # One row for each leaf, and so at most one for each shard.
        placed = leaves.join(F.broadcast(spread), "_first").withColumn("_place", F.element_at(places, widest))
        run = running_sum(placed, ["_first"], ["_place", *order], weight)
        middle = F.floor((F.col("_first") + F.col("_end")) / 2).cast("int")
        share = F.col("_total") * (middle - F.col("_first")) / (F.col("_end") - F.col("_first"))
        lower = F.col("_sum") - F.col(weight) / 2 <= share
        alone = F.col("_end") - F.col("_first") == 1
        leaves = run.select(
            *items.columns,
            F.when(alone | lower, F.col("_first")).otherwise(middle).alias("_first"),
            F.when(alone | ~lower, F.col("_end")).otherwise(middle).alias("_end"),
        )
    numbered = running_sum(leaves.withColumn("_one", F.lit(1)), ["_first"], order, "_one")
    return numbered.select(*items.columns, F.col("_first").alias("shard"), (F.col("_sum") - 1).alias("slot"))


def running_sum(rows: DataFrame, group: list[str], order: list[str], value: str) -> DataFrame:
    """Add `_sum`, the sum of `value` over the group's rows up to and including this one.

    Rows are dealt by range, so a large group is spread over many partitions; each partition then starts
    from what the partitions before it hold of the group.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id())
    ranged = stage(ranged, "running-sum")
    parts = ranged.groupBy(*group, "_part").agg(F.sum(value).alias("_held"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*group, "_part", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_within", F.sum(value).over(within))
        .join(starts, [*group, "_part"])
        .withColumn("_sum", F.col("_start") + F.col("_within"))
    )
