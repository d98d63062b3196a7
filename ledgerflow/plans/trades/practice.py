"""A small practice-trade table: created if missing, then a batch of trades appended per run.

Ids are serial: each run's rows continue above the highest id ever issued, so reruns append
and never reuse ids. The literal rows are typed by the table's schema, so quoted numbers are
coerced and text that does not fit fails the insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...operators import mutations
from ...operators.relational import literal_rows
from ...operators.rules import max_length_rule, not_null_rule
from ...tables.catalog import Warehouse
from ...tables.spec import TableSpec

PRACTICE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("stock_id", T.StringType()),
    T.StructField("stock_type", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
])
PRACTICE_SPEC = TableSpec(
    name="practice_trades", schema=PRACTICE_SCHEMA,
    rules=(not_null_rule(["id"]), max_length_rule({"stock_id": 5, "stock_type": 5})),
    key=("id",), key_rule="duplicate_id", serial="id")

def seed_practice_trades(wh: Warehouse, rows: list[tuple]) -> DataFrame:
    """Create the practice table if missing, append ``rows`` with new serial ids; return the table."""
    wh.create_table(PRACTICE_SPEC)
    batch_schema = T.StructType([f for f in PRACTICE_SCHEMA.fields if f.name != "id"])
    batch = literal_rows(wh.spark, rows, batch_schema).withColumn("_order", F.monotonically_increasing_id())
    numbered = mutations.assign_serial(batch, ["_order"], wh.high_water("practice_trades"), "id").drop("_order")
    wh.append("practice_trades", numbered)
    return wh.table("practice_trades")
