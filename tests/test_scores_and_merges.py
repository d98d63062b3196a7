"""Customer scores, origins of returns, fleet load and merged trade corrections."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import latest_value
from ledgerflow.plans.trades import queries as trades
from ledgerflow.plans.trades.model import COMPANY_SPEC, TRADE_SCHEMA, TRADE_SPEC
from ledgerflow.tables.catalog import Warehouse


def test_latest_value_crosses_block_borders(spark):
    rng = random.Random(6)
    rows = [(g, n, rng.choice([None, None, n * 10])) for g in "ab" for n in rng.sample(range(-40, 60), 35)]
    df = spark.createDataFrame(rows, "g string, n long, x long")
    for g, n, _, latest in latest_value(df, ["g"], ["n"], F.col("x"), "latest", block=7).collect():
        known = sorted((m, x) for h, m, x in rows if h == g and m <= n and x is not None)
        assert latest == (known[-1][1] if known else None)


def line(order, day, customer, product="p", quantity=1, price=1.0):
    return order, product, "made up", quantity, dt.datetime(2026, 3, day), price, float(customer), "France"


def test_corrections_replace_add_and_quarantine(spark, scratch):
    wh = Warehouse(spark, f"merge_{uuid.uuid4().hex[:8]}", scratch)
    wh.create_table(COMPANY_SPEC, spark.createDataFrame([("AB", "Made-up company")], COMPANY_SPEC.schema))
    wh.create_table(TRADE_SPEC, spark.createDataFrame([(n, "AB", "BUY", 900.0, 10, "XTB") for n in (1, 2, 3)], TRADE_SCHEMA))
    delivery = spark.createDataFrame([
        (2, "AB", "SELL", 800.0, 5, "XTB"), (3, "AB", "BUY", 4.0, 5, "XTB"), (4, "AB", "BUY", 700.0, 5, "XTB"),
        (5, "ZZ", "BUY", 700.0, 5, "XTB"), (1, "AB", "BUY", 700.0, 5, "XTB"), (1, "AB", "BUY", 701.0, 5, "XTB")], TRADE_SCHEMA)
    want = [(1, "BUY", 900.0), (2, "SELL", 800.0), (3, "BUY", 900.0), (4, "BUY", 700.0)]
    for _ in range(2):
        merged = trades.merge_corrections(wh, delivery)
        assert sorted((r.transaction_id, r.tradeType, r.price) for r in merged.collect()) == want
    assert sorted(tuple(r) for r in wh.table("correction_quarantine").collect()) == [
        (1, "duplicate_id", 2), (3, "price_above_quantity", 1), (5, "unknown_ticker", 1)]
