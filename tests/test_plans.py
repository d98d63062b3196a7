"""Plan checks: filters and column selections reach the Parquet scan, hot paths stay in the
JVM (no Python UDF), and no window without a partition key runs over table data."""

from __future__ import annotations

import json
import uuid

import pytest

from ledgerflow.plans.customers import queries as customers
from ledgerflow.plans.retail import queries as retail
from ledgerflow.plans.taxi import queries as taxi
from ledgerflow.plans.trades import queries as trades
from ledgerflow.plans.trades.queries import load_trades, point_lookup_in


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYTICS = [trades.price_per_share, trades.totals_by_trade_type, trades.frequent_buys, trades.top_bought,
             trades.price_bands, trades.check_unique, trades.check_foreign_key, taxi.taxi_zone_daily,
             taxi.taxi_quality_report, taxi.approx_fare_quantiles, retail.retail_sales_by_country,
             retail.retail_top_products, customers.customer_address_conflicts]


@pytest.mark.parametrize("query", ANALYTICS, ids=lambda f: f.__name__)
def test_no_python_in_analytics(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


@pytest.mark.parametrize("query", ANALYTICS, ids=lambda f: f.__name__)
def test_no_unpartitioned_window(spark, small_dir, query):
    nodes = json.loads(query(spark, small_dir)._jdf.queryExecution().sparkPlan().toJSON())
    windows = [n for n in nodes if n["class"].endswith(".WindowExec")]
    assert all(n["partitionSpec"] for n in windows)


def test_point_lookup_pushes_key_into_scan(spark, small_dir):
    wh = load_trades(spark, small_dir, f"lookup_{uuid.uuid4().hex[:8]}")
    wh.cluster_by("stocktrade", ["transaction_id", "tickerSymbol"])
    text = plan_text(point_lookup_in(wh, 42, "ABC"))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(tickerSymbol), EqualTo(transaction_id,42)" in text


@pytest.mark.parametrize("query", [trades.price_per_share, trades.frequent_buys, trades._valid], ids=lambda f: f.__name__)
def test_judging_scans_the_trades_once(spark, small_dir, query):
    scans = [line for line in plan_text(query(spark, small_dir)).splitlines()
             if "FileScan parquet" in line and "transaction_id#" in line]
    assert len(scans) == 1
