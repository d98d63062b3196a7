"""Nearest neighbours by inner product, with shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each with a
projection and shift of its own. Spark range-partitions the orderings; a query meets the vectors
in the windows around it, and what the windows of all curves hold is merged and ranked by the
original vectors. A bounded sample of queries is also searched exactly: curves are added until
they find ``RECALL`` of its true neighbours, so recall is the same for small and large tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored
from ledgerflow.operators.mutations import assign_serial

# Curves to start with, and the fewest to add while too few neighbours are found.
CURVES = 4
DIMENSIONS, BITS = 8, 7
# Vectors in a block. A window is a query's own block with the one before and the one after.
BLOCK = 1024
# Share of true neighbours to find, and the number of queries on which it is measured.
RECALL, SAMPLE = 0.95, 256
# Allowance for rounding when scores from different products are compared.
SLACK = 1e-9

PAIRS = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each row of ``points`` (cells of 2**BITS per side) along the Hilbert curve.

    Works bit by bit from the top: undo the rotations that the curve makes in each cell, then
    read the cells in Gray-code order.
    """
    x, one = [c.copy() for c in points.astype(np.int64).T], np.int64(1)
    bit = one << BITS - 1
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            inverted = (x[i] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros_like(x[0]), one << BITS - 1
    while bit > 1:
        flip = np.where(x[-1] & bit, flip ^ (bit - 1), flip)
        bit >>= 1
    key = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for c in x:
            key = key << 1 | ((c ^ flip) >> b & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys along one of the curves. Only directions count, as they do most for inner products."""
    rng = np.random.default_rng(curve)
    projected = vectors @ rng.normal(size=(vectors.shape[1], DIMENSIONS)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = (projected / 6 + 0.5 + rng.uniform(-0.1, 0.1, DIMENSIONS)) * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of ``vectors``."""
    scores = queries @ vectors.T
    limit = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(queries), -np.inf)
    q, v = np.nonzero(scores >= limit[:, None] - SLACK)
    # Row by row, so that a pair gets the same score in every window.
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": (queries[q] * vectors[v]).sum(axis=1)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)``, v in double precision, without null, zero or non-finite vectors.

    An id is one vector: of rows that repeat an id, the smallest vector counts. Vectors of
    another length than most have can't be compared and are left out too.
    """
    v = F.col("v")
    fine = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
    rows = (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("v"))
                   .filter(F.col("vec_id").isNotNull() & v.isNotNull()).filter(fine))
    length = rows.agg(F.mode(F.size(v), True)).first()[0]
    return rows.filter(F.size(v) == F.lit(length)).groupBy("vec_id").agg(F.min("v").alias("v"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.float64)


def window_neighbours(vectors: DataFrame, k: int, curves: range, block: int = BLOCK) -> DataFrame:
    """``PAIRS``: the nearest vectors in the windows around each vector that ``asks``, on each of the curves.

    Spark sorts the keys of all curves and numbers them, so that windows don't depend on where
    its partitions end. Then every vector goes to its own block, and one that asks also to the
    block before and the block after.
    """
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch["v"])
                for curve in curves:
                    yield pd.DataFrame({"curve": curve, "key": curve_keys(rows, curve), "vec_id": batch["vec_id"]})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asking, here = rows[rows["asks"]], rows[rows["own"] == rows["near"]]
        if asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best(asking["vec_id"].to_numpy(), _matrix(asking["v"]), here["vec_id"].to_numpy(), _matrix(here["v"]), k)

    size = vectors.count()
    # Equal keys are spread by id.
    keys = vectors.select("vec_id", "v").mapInPandas(keyed, "curve int, key long, vec_id long").withColumn("spread", F.xxhash64("vec_id"))
    # Each curve holds every vector once, so its places follow from those among all curves.
    places = assign_serial(keys, ["curve", "key", "spread"], -1, "place").select(
        "vec_id", "curve", F.expr(f"place % {size}L div {block}").alias("own"))
    near = F.when(F.col("asks"), F.sequence(F.greatest(F.col("own") - 1, F.lit(0)), F.least(F.col("own") + 1, F.lit((size - 1) // block)))) \
            .otherwise(F.array("own"))
    return vectors.join(places, "vec_id").select("vec_id", "v", "asks", "curve", "own", F.explode(near).alias("near")) \
        .groupBy("curve", "near").applyInPandas(search, PAIRS)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``PAIRS``: the true ``k`` nearest vectors of a bounded number of queries, which every task gets."""
    asked = queries.select("vec_id", "v").toPandas()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(asked):
                yield best(asked["vec_id"].to_numpy(), _matrix(asked["v"]), batch["vec_id"].to_numpy(), _matrix(batch["v"]), k)

    return closest(vectors.select("vec_id", "v").mapInPandas(search, PAIRS), k)


def closest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best different pairs of each query."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    once = pairs.repartition("query_id").dropDuplicates(["query_id", "vec_id"])
    return once.withColumn("place", place).filter(F.col("place") <= k).drop("place")


def curve_neighbours(vectors: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """``PAIRS``: the ``k`` nearest that the curves find for each vector that ``asks``.

    Where vectors have no structure at all, the number of curves grows with the table.
    """
    sample = vectors.filter("asks").orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    true = stored(exact_neighbours(vectors, sample, k).filter("query_id != vec_id"), "neighbours-true")
    wanted, found, curves = true.count(), None, 0
    while found is None or found.join(true, ["query_id", "vec_id"], "left_semi").count() < RECALL * wanted:
        more = range(curves, curves + max(curves // 2, CURVES))
        met = window_neighbours(vectors, k, more, block)
        found = stored(closest(met if found is None else met.unionByName(found), k), "neighbours-found")
        curves = more.stop
    return found


def nearest(vectors: DataFrame, k: int = 20, query_every: int = 20, block: int = BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query.

    Queries are the vectors whose id is divisible by ``query_every``; all others but itself are
    candidates. Ties go to the smaller id. Fewer candidates than ``k`` are all returned if the
    table fits a window. Equal vectors are searched once, as one vector with its ``k + 1``
    smallest ids, however many there are.
    """
    rows = stored(usable(vectors), "neighbours-vectors")
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    different = stored(rows.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("v").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("first_id", F.col("ids")[0]), "neighbours-different")
    queries = stored(rows.filter(F.col("vec_id") % query_every == 0).join(different, "v").select("vec_id", "first_id"), "neighbours-queries")
    asking = queries.select(F.col("first_id").alias("vec_id")).distinct().withColumn("asks", F.lit(True))
    searched = stored(different.select(F.col("first_id").alias("vec_id"), "v").join(asking, "vec_id", "left").fillna(False, ["asks"]),
                      "neighbours-searched")

    # One list per different query: nearest first, equal scores by id.
    near = curve_neighbours(searched, k + 1, block).join(different.select(F.col("first_id").alias("vec_id"), "ids"), "vec_id") \
        .select(F.col("query_id").alias("first_id"), F.explode("ids").alias("vec_id"), (-F.col("score")).alias("minus")) \
        .groupBy("first_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("minus", "vec_id"))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)
    return queries.join(near, "first_id").select(F.col("vec_id").alias("query_id"), F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.minus")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"))
