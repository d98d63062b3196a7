"""How filters interact: what each one removes in every order they can run in.

A set of filters that has already run is a state of a lattice; running one more filter is an
edge to the next state. What an edge removes depends on its state only, not on the order that
led there. So the documents are counted once per edge, and each of the ``n!`` orders reads its
steps from the same ``n * 2 ** (n - 1)`` edges. Paths counted forward from the empty state and
backward from the full one say how many orders use an edge; these weights add up a filter's
removals over all orders (its Shapley value times the number of orders).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table

SPACE = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
REPEATED = "E"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """What each filter rejects: A short texts, B repetitive ones, C capitals, D symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, good, toxic, docs)``: documents by language, failed filters (bits) and labels.

    A null text counts as empty, a null language as the empty string. Filter E rejects a text
    that some document of smaller id has too. Repeated rows count one by one: rows of one id are
    no copies of each other. A document without an id is never rejected as a copy and makes no
    other one a copy. Documents without a label count as neither good nor toxic; of several
    labels for one id, any that says so counts.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    bits = sum((F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in text_failures(text).items()),
               F.lit(0))
    slim = docs.select(docs["doc_id"].alias("id"), F.coalesce(docs["lang"], F.lit("")).alias("part"), bits.alias("fails"),
                       F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"))
    marks = labels.groupBy(labels["doc_id"].alias("id")).agg(
        F.coalesce(F.max(labels["quality"] == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(labels["toxic"] == 1), F.lit(False)).alias("toxic"))
    kinds = ["text_a", "text_b", "part", "fails", "good", "toxic"]
    rows = slim.join(marks, "id", "left").fillna(False, ["good", "toxic"]).groupBy("id", *kinds).agg(F.count("*").alias("rows"))
    # Copies fold before they meet: a text has few kinds, however many documents hold it.
    folded = rows.groupBy(*kinds).agg(F.sum("rows").alias("docs"), F.min("id").alias("first"), F.min_by("rows", "id").alias("firsts"),
                                      F.sum(F.when(F.col("id").isNull(), F.col("rows")).otherwise(0)).alias("nameless"))
    originals = F.col("nameless") + F.when(F.col("first") == F.min("first").over(Window.partitionBy("text_a", "text_b")),
                                           F.col("firsts")).otherwise(0)
    split = folded.withColumn("originals", originals).select(*kinds[2:], F.inline(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("originals").alias("n")),
        F.struct(F.lit(1 << FILTERS.index(REPEATED)).alias("copy"), (F.col("docs") - F.col("originals")).alias("n")))))
    return split.filter("n > 0").groupBy("part", (F.col("fails") + F.col("copy")).alias("fails"), "good", "toxic").agg(
        F.sum("n").alias("docs"))


def lattice(n: int) -> list[tuple[int, int, int]]:
    """``(state, bit, orders)`` of each edge: the filters that ran, the next one, the orders through it."""
    full = (1 << n) - 1
    bits = [1 << i for i in range(n)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full):
        for bit in bits:
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return [(state, bit, reaching[state] * leaving[state | bit]) for state in range(full) for bit in bits if not state & bit]


def edge_counts(counts: DataFrame, n: int) -> DataFrame:
    """The measures of every edge ``(part, state, bit)``, and ``shapley`` of its filter."""
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(bit).alias("bit"), F.lit(orders).alias("orders"))
                      for state, bit, orders in lattice(n)])
    met = counts.select("*", F.inline(edges))
    fails, earlier = F.expr("fails & bit != 0"), F.expr("fails & state != 0")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("docs")).otherwise(0)).cast("long")

    removed = fails & ~earlier
    sums = met.groupBy("part", "state", "bit", "orders").agg(
        total(~fails & ~earlier).alias("kept"), total(removed).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"))
    return sums.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, filter order and step, steps that remove nothing included.

    An empty ``docs`` gives no rows. See :func:`failure_counts` for null and repeated rows.
    """
    steps = [("".join(order), step, sum(1 << FILTERS.index(f) for f in order[:step - 1]), 1 << FILTERS.index(order[step - 1]))
             for order in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return edge_counts(failure_counts(docs, labels), len(FILTERS)).join(F.broadcast(orders), ["state", "bit"]).select(
        "part", "filter_order", "step", *MEASURES, "shapley")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
