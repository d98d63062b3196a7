"""Running totals and neighbouring rows within groups, over many tasks.

A window over a whole group puts all its rows into one task. Here a group is cut into blocks by
its order column, a whole number that (nearly) no two rows share, so a block has about
``BLOCK`` rows at most. Windows run within blocks; between blocks, only one row for each passes on
what the next ones need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000
BEFORE = (Window.unboundedPreceding, -1)


def _blocks(df: DataFrame, order: Sequence[str], block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(order[0]) / block))


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], amount: str, name: str, block: int = BLOCK) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``order`` starts with a whole number; further columns break ties. Keys are never null.
    """
    rows, keys = _blocks(df, order, block), [*group, "_block"]
    totals = rows.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy(*group).orderBy("_block").rowsBetween(*BEFORE))
    within = F.sum(amount).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*BEFORE))
    return (rows.withColumn("_within", F.coalesce(within, F.lit(0)))
                .join(totals.select(*keys, F.coalesce(earlier, F.lit(0)).alias("_earlier")), keys)
                .withColumn(name, F.col("_within") + F.col("_earlier")).select(*df.columns, name))


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str, block: int = BLOCK) -> DataFrame:
    """Adds ``name``: ``value`` (never null) of the row before this one in its group, null for the first."""
    rows, keys = _blocks(df, order, block).withColumn("_value", value), [*group, "_block"]
    lasts = rows.groupBy(*keys).agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    before = lasts.select(*keys, F.lag("_last").over(Window.partitionBy(*group).orderBy("_block")).alias("_before"))
    return (rows.withColumn("_near", F.lag("_value").over(Window.partitionBy(*keys).orderBy(*order)))
                .join(before, keys).withColumn(name, F.coalesce("_near", "_before")).select(*df.columns, name))


def latest_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, name: str, block: int = BLOCK) -> DataFrame:
    """Adds ``name``: the last ``value`` that isn't null at or before this row in its group, null if there is none."""
    rows, keys = _blocks(df, order, block).withColumn("_value", value), [*group, "_block"]
    lasts = rows.groupBy(*keys).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_last"))
    earlier = F.last("_last", ignorenulls=True).over(Window.partitionBy(*group).orderBy("_block").rowsBetween(*BEFORE))
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_near", F.last("_value", ignorenulls=True).over(here))
                .join(lasts.select(*keys, earlier.alias("_before")), keys)
                .withColumn(name, F.coalesce("_near", "_before")).select(*df.columns, name))


def overlaps(left: DataFrame, right: DataFrame, group: str, left_id: str, right_id: str, block: int = BLOCK) -> DataFrame:
    """``(group, left_id, right_id, shared)``: how long the ranges of both sides overlap.

    Both sides have ``start`` and ``size`` (at least 1), and within a group one side's ranges
    follow each other without gaps from 0. So every point lies in one range of each side at
    most, and walking the starts of both sides in order finds all overlaps without comparing pairs.
    The number line of a group is cut into blocks, so a large group is walked by many tasks.
    """
    other = {left_id: right_id, right_id: left_id}
    limit = None
    for side in (left, right):
        ends = side.groupBy(group).agg(F.max(F.col("start") + F.col("size")).alias("end"))
        limit = ends if limit is None else limit.unionByName(ends).groupBy(group).agg(
            F.min("end").alias("limit"), F.count("*").alias("sides")).filter("sides = 2").drop("sides")
    both = left.select(group, "start", "size", left_id, F.lit(None).cast("long").alias(right_id)).unionByName(
        right.select(group, "start", "size", right_id, F.lit(None).cast("long").alias(left_id)))
    inside = both.join(limit, group).filter("start < limit").withColumn("end", F.least("limit", F.col("start") + F.col("size")))
    cut = inside.withColumn("_block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    cut = cut.withColumn("start", F.greatest("start", F.col("_block") * block)) \
             .withColumn("stop", F.least("limit", (F.col("_block") + 1) * block))
    walk = Window.partitionBy(group, "_block").orderBy("start")
    here = walk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = cut.select(group, *[F.last(side, ignorenulls=True).over(here).alias(side) for side in other],
                        (F.coalesce(F.lead("start").over(walk), "stop") - F.col("start")).alias("shared"))
    return pieces.filter("shared > 0").groupBy(group, left_id, right_id).agg(F.sum("shared").alias("shared"))
