"""Row mutations as functions from one snapshot to the next.

``UPDATE`` and ``DELETE`` become one narrow projection or filter each: no shuffle, and the
same SQL null rules (a null predicate leaves a row alone). ``SET`` expressions see the old
row, and results are cast back to the column's type. Serial ids are assigned in parallel
from range partitions and their running offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .rules import quote

HIT = "_matched"


def matched(predicate: Column) -> Column:
    """True only where the predicate is true; null counts as no match."""
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET c = e, ... WHERE p`` over a snapshot."""
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    hit = matched(predicate)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(quote(c))).cast(types[c]).alias(c) if c in assignments
        else F.col(quote(c))
        for c in df.columns])


def update_returning(df: DataFrame, predicate: Column, assignments: Mapping[str, Column],
                     returning: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """``UPDATE ... RETURNING``: the new snapshot, and the new values of every matched row.

    Rows are matched on their old values; what is returned is read after the update, so a
    row that no longer satisfies the predicate is still returned.
    """
    flagged = df.withColumn(HIT, matched(predicate))
    updated = update_where(flagged, F.col(HIT), assignments)
    return updated.drop(HIT), updated.filter(F.col(HIT)).select(*returning)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: keeps rows where ``p`` is false or null."""
    return df.filter(~matched(predicate))


def fill_defaults(batch: DataFrame, schema: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """``INSERT INTO t (cols)``: omitted columns take their default, or null; given nulls stay null."""
    out = []
    for f in schema.fields:
        if f.name in batch.columns:
            out.append(F.col(quote(f.name)).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            out.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*out)


def assign_serial(batch: DataFrame, order_by: Sequence[str], start: int, id_column: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, without a single-task sort.

    The batch is range-partitioned on the order (every column breaks ties, so equal keys can
    still be split), and checkpointed so partition membership is fixed even if tasks rerun.
    Each partition numbers its own rows; a partition's offset is the running total of the
    counts of earlier partitions, a table with one row per partition that is safe to
    broadcast.
    """
    order = [F.col(quote(c)) for c in order_by] + [F.col(quote(c)) for c in batch.columns if c not in order_by]
    ranged = batch.repartitionByRange(*order).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = ranged.join(F.broadcast(offsets), "_bucket").withColumn(
        id_column, (F.lit(start) + F.col("_offset") + local).cast("long"))
    return numbered.drop("_bucket", "_offset")
