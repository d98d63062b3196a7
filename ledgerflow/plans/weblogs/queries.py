"""Web-log analytics over the recorded records: first arrivals, distinct visitors, top paths.

The stream jobs in :mod:`ledgerflow.streaming.weblogs` keep these tables up to date
incrementally; the functions here compute the same results from the whole record table in
one batch, which is also how the streaming outputs are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...session import run_folder, table_path
from ...sources.files import read_table


# -------------------------------------------------------------------------------- funnel
FUNNEL = [("viewed", "path LIKE '/products/%'"), ("carted", "path = '/cart'"), ("checked_out", "path = '/checkout'")]


def checkout_funnel(hits: DataFrame) -> DataFrame:
    """Per day, the sessions that reach each step at or after their first hit of the step before.

    ``hits`` are those of :func:`ledgerflow.streaming.weblogs.session_hits`. Each step keeps one
    time per session, so a session of very many hits is never ordered in one task.
    """
    session = ["user_id", "session"]
    reached = hits.groupBy(*session).agg(F.to_date(F.min("event_time")).alias("day"))
    before = hits.groupBy(*session).agg(F.min("event_time").alias("since"))
    for name, is_step in FUNNEL:
        before = hits.filter(is_step).join(before, session).filter(F.col("event_time") >= F.col("since")).groupBy(*session).agg(
            F.min("event_time").alias("since"))
        reached = reached.join(before.withColumnRenamed("since", name), session, "left")
    return reached.groupBy("day").agg(F.count("*").alias("sessions"), *[F.count(name).alias(name) for name, _ in FUNNEL])
