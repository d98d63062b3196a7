"""Connected components of an edge list, by smallest-label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint: bool = True) -> DataFrame:
    """``(id, component)`` for every node of the undirected graph given by ``edges``.

    Each round, every node takes the smallest label among itself and its neighbours (one
    join and one aggregate), then jumps to its label's own label (one more join), so labels
    travel about twice as far per round. Rounds repeat until no label changes. Labels are
    checkpointed each round, so the plan stays the same size however many rounds it takes,
    and the convergence test reads the checkpointed rows.
    """
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                 .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
                 .filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    if checkpoint:
        both = both.checkpoint()
    labels = both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    while True:
        offered = both.join(labels, both.a == labels.id).select(F.col("b").alias("id"), "component",
                                                               F.lit(None).cast("long").alias("old"))
        current = labels.select("id", "component", F.col("component").alias("old"))
        step = (offered.unionByName(current).groupBy("id")
                       .agg(F.min("component").alias("component"), F.max("old").alias("old")))
        hop = step.select(F.col("id").alias("_via"), F.col("component").alias("_hop"))
        jumped = (step.join(hop, step.component == hop._via, "left")
                      .select("id", F.least("component", F.coalesce("_hop", "component")).alias("component"), "old"))
        if checkpoint:
            jumped = jumped.checkpoint()
        changed = jumped.filter(F.col("component") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            return labels
