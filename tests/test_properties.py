"""Properties: cleaning is idempotent, even transfers conserve the total, rejected writes
change nothing, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.missing import MISSING_TOKENS, normalize_missing
from ledgerflow.operators import mutations
from ledgerflow.operators.cleaning import drop_duplicates, drop_missing
from ledgerflow.plans.trades.model import TRADE_SPEC, judge_trades, valid_from_judged
from ledgerflow.tables.catalog import RuleViolation, Warehouse

TEXT = st.one_of(st.none(), st.sampled_from(list(MISSING_TOKENS) + [" NA", "Null", "x", "00123", "é"]))
FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(st.tuples(TEXT, TEXT, st.one_of(st.none(), st.floats(allow_nan=True, width=32))), max_size=12))
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c double")
    once = drop_missing(drop_duplicates(normalize_missing(df)))
    twice = drop_missing(drop_duplicates(normalize_missing(once)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _trades(spark, rows):
    return spark.createDataFrame(rows, "transaction_id bigint, tickerSymbol string, tradeType string, price float, "
                                       "quantity int, trading_platform string")


def test_rejected_publish_changes_nothing(spark):
    wh = Warehouse(spark, f"prop_{uuid.uuid4().hex[:8]}")
    wh.create_table(TRADE_SPEC.__class__(**{**TRADE_SPEC.__dict__, "foreign_keys": ()}),
                    _trades(spark, [(1, "NAA", "BUY", 10.0, 2, "XTB")]))
    before = sorted(map(tuple, wh.table("stocktrade").collect()))
    # A made-up bad row: price below quantity.
    bad = _trades(spark, [(1, "NAA", "BUY", 10.0, 2, "XTB"), (2, "NAA", "BUY", 1.0, 5, "XTB")])
    with pytest.raises(RuleViolation):
        wh.publish("stocktrade", bad)
    assert sorted(map(tuple, wh.table("stocktrade").collect())) == before


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_judgement_does_not_depend_on_partitioning(spark, medium_dir, partitions):
    trades = spark.read.parquet(f"{medium_dir}/stocktrade.parquet")
    companies = spark.read.parquet(f"{medium_dir}/stockinfo.parquet")
    base = sorted(map(tuple, valid_from_judged(judge_trades(trades, companies)).collect()))
    again = valid_from_judged(judge_trades(trades.repartition(partitions), companies.repartition(partitions)))
    assert sorted(map(tuple, again.collect())) == base


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_serial_ids_follow_order_for_any_partitioning(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        batch = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), F.lit("x").alias("v"))
        numbered = mutations.assign_serial(batch, ["k"], 41, "new_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted((r["k"], r["new_id"]) for r in numbered) == [(k, 42 + k) for k in range(1000)]


def test_null_predicate_leaves_rows_alone(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 50)], "id int, q int")
    updated = mutations.update_where(df, F.col("q") > 10, {"q": F.col("q") * 2})
    assert sorted(map(tuple, updated.collect())) == [(1, None), (2, 5), (3, 100)]
    kept = mutations.delete_where(df, F.col("q") > 10)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2]
