"""Mix sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled but repeatable order. A document's virtual finish
time is the number of its source's words up to it, divided by the source's target; of its own
words half count, so the document at the end is taken only if most of it fits the target. Taking documents of all sources in order of that time, until the total budget is
spent, gives each source its share at every moment. A source whose target exceeds its size
queues again, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import WORD, read_table, stored, whole_row

# Each source's queue is cut into this many stretches, so no task holds a whole source.
STRETCHES = 4096
# Virtual time is cut into slots of 1/SLOTS of the budget; later than LAST_SLOT never runs.
SLOTS = 1024
LAST_SLOT = 4 * SLOTS


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn. A target stops at
    ``max_repeats`` times its source's size; the excess is shared again by weight until no
    source is above. Only sums reach the Spark driver.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
                         .withColumn("most", F.col("source_size") * max_repeats), "mix-sources")
    level, open_sources = 0.0, F.lit(True)
    while True:
        words, most, weight = ranked.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(~open_sources, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(open_sources, F.col("weight"))), F.lit(0.0))).first()
        if not words or not weight:
            break
        level = (words - most) / weight
        above = open_sources & (F.col("weight") * level > F.col("most"))
        if not ranked.filter(above).limit(1).count():
            break
        open_sources = F.col("weight") * level <= F.col("most")
    target = F.least(F.col("weight") * F.lit(level), F.col("most").cast("double"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
        keep: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (the columns named by ``keep``, default all), ``size`` (words), ``source``,
    ``source_size``, ``target``, ``finish`` (first virtual finish time), ``turn`` (place among
    equal times) and ``repeats``, one row per input row. A null text has no words. Documents without words cost nothing and are
    taken when their turn comes. A source without any words has target 0 and repeats 0. Rows
    equal in every column are interchangeable; otherwise reruns give the same answer.
    """
    kept = docs.select(*[docs[f"`{c}`"] for c in (keep or docs.columns)])
    rows = stored(docs.select(
        F.struct(*[docs[f"`{c}`"] for c in kept.columns]).alias("row"), docs["source"].alias("source"),
        F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _turn(docs, seed).alias("turn"))
        .withColumn("stretch", F.pmod(F.shiftright("turn", 40), F.lit(STRETCHES))), "mix-rows")

    lengths = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    starts = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")) \
                   .select("s.*", "source_size", "target")

    queue = Window.partitionBy("source", "stretch").orderBy("turn", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    queued = rows.withColumn("upto", F.sum("size").over(queue)).alias("r").join(
        starts.alias("s"), F.expr("r.source <=> s.source and r.stretch = s.stretch")).select(
        "r.row", "r.source", "r.size", "r.turn", "source_size", "target",
        F.try_divide(F.col("before") + F.col("upto") - F.col("size") / 2, "target").alias("finish"))
    last = _last_taken(queued, max_repeats)
    taken = [F.when(F.col("finish").isNotNull() & (_entry(n) <= last), 1).otherwise(0) for n in range(max_repeats)] if last is not None else [F.lit(0)]
    return queued.select("row", "size", "source", "source_size", "target", "finish", "turn",
                         sum(taken[1:], taken[0]).alias("repeats"))


def _turn(docs: DataFrame, seed: int) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def _entry(repeat: int):
    """Place in the global order of a document's turn in the given pass over its source."""
    return F.struct((F.col("finish") + F.try_divide(repeat * F.col("source_size"), "target")).alias("finish"),
                    F.col("turn").alias("turn"))


def _last_taken(queued: DataFrame, max_repeats: int):
    """The last entry that fits the budget (all words of the corpus), as a literal struct.

    Slots of virtual time are ranges of the global order: their sums tell in which slot the
    budget ends, and only that slot is sorted row by row.
    """
    entries = queued.filter("target > 0").select(
        "size", F.explode(F.array(*[_entry(n) for n in range(max_repeats)])).alias("at")).withColumn(
        "slot", F.least(F.floor(F.col("at.finish") * SLOTS), F.lit(LAST_SLOT)))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    upto = F.sum("words").over(Window.orderBy("slot"))
    cut = (entries.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("upto", upto)
                  .filter(F.col("upto") >= budget).orderBy("slot").select("slot", F.col("upto") - F.col("words")).first())
    if cut is None:
        return None
    slot, before = cut
    running = F.sum("size").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = (entries.filter(F.col("slot") == slot).select("at", running.alias("upto"))
                  .filter(F.col("upto") <= budget - before).agg(F.max("at")).first()[0])
    finish, turn = (end.finish, end.turn) if end else (slot / SLOTS, -2 ** 63)
    return F.struct(F.lit(finish).alias("finish"), F.lit(turn).cast("long").alias("turn"))


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The documents the mix takes, each repeated as often as it is taken, with their own columns.

    The mix is settled on sizes alone; the texts are shuffled once, to meet its decisions. Rows of
    one id and text share what the mix takes of them evenly.
    """
    taken = mix(docs, seed=seed, keep=["doc_id"], **options).groupBy("turn").agg(
        F.count("*").alias("rows"), F.sum("repeats").alias("times")).filter("times > 0")
    place = F.row_number().over(Window.partitionBy("turn").orderBy(F.xxhash64("row")))
    met = docs.select(whole_row(docs), _turn(docs, seed).alias("turn")).join(taken, "turn").withColumn("place", place)
    repeats = F.expr("times div rows + if(place <= times % rows, 1, 0)")
    return met.select("row", repeats.alias("repeats")).filter("repeats > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of each document, with its source's size and target."""
    return mix(read_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
