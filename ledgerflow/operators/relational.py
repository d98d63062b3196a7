"""Relational building blocks: set operations, quantified comparison and top rows per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """SQL ``UNION ALL``: stack frames by column position, keeping duplicates."""
    if not frames:
        raise ValueError("union_all needs at least one input")
    return reduce(DataFrame.union, frames)


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """SQL ``UNION``: stack by position, then one ``distinct`` (nulls equal) over the whole result."""
    return union_all(frames).distinct()


def concat_frames(spark: SparkSession, frames: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """Stack same-schema frames by name; no input gives an empty frame of ``schema``."""
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def at_least_all(value: Column, subquery: DataFrame, column: str) -> Column:
    """``value >= ALL (SELECT column FROM subquery)`` as a filter condition.

    Semantics of SQL's quantified comparison: an empty subquery passes every row, a null in
    the subquery passes none, ties all pass. The subquery runs once, as a one-row aggregate
    Spark evaluates as a scalar subquery; no join or single-partition window is involved.
    """
    stats = subquery.select(F.struct(F.count(F.lit(1)).alias("n"),
                                     F.count(F.col(column)).alias("n_non_null"),
                                     F.max(F.col(column)).alias("top")).alias("s")).scalar()
    return (stats.getField("n") == 0) | (
        (stats.getField("n") == stats.getField("n_non_null")) & (value >= stats.getField("top")))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order), with ``rank``.

    Two rounds keep a large group from landing in one task: rows are first ranked within
    (group, hash bucket) and only each bucket's top ``k`` survive, then the survivors (at most
    ``k * buckets`` per group) are ranked per group. With a total order the result equals
    a single ranking.
    """
    from pyspark.sql import Window

    key_cols = [F.col(g) for g in group]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    first = (df.withColumn("_bucket", bucket)
               .withColumn("_r", F.row_number().over(Window.partitionBy(*key_cols, F.col("_bucket")).orderBy(*order)))
               .filter(F.col("_r") <= k).drop("_bucket", "_r"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order)))
                 .filter(F.col("rank") <= k))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` equals the largest value, ties kept (``>= ALL`` over itself)."""
    return df.filter(at_least_all(F.col(column), df, column))


def scalar_lookup(df: DataFrame, key: str, value, column: str) -> Column:
    """``(SELECT column FROM df WHERE key = value)`` as a scalar subquery; null when no row matches."""
    return df.filter(F.col(key) == F.lit(value)).select(F.max(F.col(column))).scalar()


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """``VALUES (...), (...)`` typed by ``schema``: every literal is read as text and cast.

    Quoted numbers such as ``'175.50'`` are coerced to the column type; text that does not fit
    (``'abc'`` into a number) raises under ANSI casts instead of becoming null.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    as_text = [tuple(None if v is None else str(v) for v in row) for row in rows]
    return spark.createDataFrame(as_text, text).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
