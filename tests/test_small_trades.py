"""Worked small cases: seven trades of three companies, with answers computed by hand."""

from __future__ import annotations

import pytest
from ledgerflow.plans.trades import queries as q
from ledgerflow.tables.catalog import RuleViolation

# Made-up companies and trades; every price is exact in 32 bits.
COMPANIES = [("NAA", "North Alpha"), ("NBB", "North Beta"), ("SCC", "South Gamma"), ("ZZZ", "Idle")]
TRADES = [(1, "NAA", "BUY", 1000.50, 100, "XTB"), (2, "NAA", "BUY", 2000.00, 200, "XTB"),
          (3, "NAA", "BUY", 50000.00, 300, "XTB"), (4, "NBB", "BUY", 9000.25, 600, "XTB"),
          (5, "NBB", "SELL", 16000.00, 700, "XTB"), (6, "SCC", "SELL", 64000.00, 6000, "XTB"),
          (7, "SCC", "BUY", 1999.75, 8, "XTB")]
TRADE_DDL = ("transaction_id bigint, tickerSymbol string, tradeType string, price float, quantity int, "
             "trading_platform string")


@pytest.fixture(scope="module")
def small_trades(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trades"))
    spark.createDataFrame(TRADES, TRADE_DDL).write.parquet(f"{folder}/stocktrade.parquet")
    spark.createDataFrame(COMPANIES, "tickerSymbol string, company_name string").write.parquet(
        f"{folder}/stockinfo.parquet")
    requests = [(1, 3, 2, 10.0, 10.0, "2026-03-01 00:00:00"), (2, 3, 2, 10.0, 10.0, "2026-03-01 00:00:00"),
                (3, 6, 7, 100.4, 100.6, "2026-03-01 00:01:00"), (4, 5, None, 1.0, 1.0, "2026-03-01 00:02:00"),
                (5, 99, 1, 1.0, 1.0, "2026-03-01 00:03:00"), (6, 4, 4, 1.0, 1.0, "2026-03-01 00:04:00")]
    (spark.createDataFrame(requests, "request_id long, from_id long, to_id long, debit double, credit double, "
                                     "requested_at string")
          .withColumn("requested_at", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp_ntz(
              "requested_at")).write.parquet(f"{folder}/transfer_requests.parquet"))
    return folder


def quantities(df):
    return {r["transaction_id"]: r["quantity"] for r in df.collect()}


def prices(df):
    return {r["transaction_id"]: r["price"] for r in df.collect()}


def test_totals_frequent_and_top(spark, small_trades):
    totals = {r["tradeType"]: (r["tradeSum"], r["priceSum"]) for r in q.totals_by_trade_type(spark, small_trades).collect()}
    assert totals == {"BUY": (1208, 64000.50), "SELL": (6700, 80000.00)}
    assert [tuple(r) for r in q.frequent_buys(spark, small_trades).collect()] == [("NAA", "BUY", 3)]
    assert sorted(tuple(r) for r in q.top_bought(spark, small_trades).collect()) == [("NAA", "BUY", 600),
                                                                                    ("NBB", "BUY", 600)]


def test_price_per_share_and_bands(spark, small_trades):
    got = {r["transaction_id"]: float(r["pricePerShare"]) for r in q.price_per_share(spark, small_trades).collect()}
    assert got == {1: 10.01, 2: 10.00, 3: 166.67, 4: 15.00, 5: 22.86, 6: 10.67, 7: 249.97}
    bands = sorted(r["priceCategory"] for r in q.price_bands(spark, small_trades).collect())
    assert bands == sorted(["Low", "Medium", "High", "Medium", "Medium", "High", "Low"])


def test_update_returning_reports_matched_rows(spark, small_trades):
    got = sorted(r["new_price"] for r in q.update_returning(spark, small_trades, threshold=2000).collect())
    assert got == pytest.approx(sorted([1100.55, 2200.0, 2199.725]), rel=1e-6)


def test_delete_where(spark, small_trades):
    assert sorted(quantities(q.delete_where(spark, small_trades))) == [1, 2, 3, 4, 5, 7]


def test_update_that_breaks_a_rule_fails(spark, small_trades):
    with pytest.raises(RuleViolation):
        q.update_returning(spark, small_trades, factor=0.01)


def test_ids_of_deleted_trades_are_not_issued_again(spark, small_trades):
    wh = q.load_trades(spark, small_trades, with_quarantine=False)
    wh.publish("stocktrade", wh.table("stocktrade").filter("transaction_id < 7"), changed=[])
    batch = wh.table("stocktrade").filter("transaction_id = 1").drop("trading_platform")
    assert [r["transaction_id"] for r in q.insert_trades(wh, batch, ["transaction_id"]).collect()] == [8]


def test_union_all_names_sell_twice(spark, small_trades):
    got = sorted(r["transaction_id"] for r in q.union_all(spark, small_trades).collect())
    assert got == [1, 2, 3, 4, 5, 5, 6, 6, 7]


def test_suffix_update_is_all_or_nothing(spark, tmp_path):
    # Made-up companies: one name is long enough that the suffix would pass 255 characters.
    folder = str(tmp_path)
    spark.createDataFrame(TRADES, TRADE_DDL).write.parquet(f"{folder}/stocktrade.parquet")
    companies = COMPANIES + [("NZZ", "N" * 240)]
    spark.createDataFrame(companies, "tickerSymbol string, company_name string").write.parquet(
        f"{folder}/stockinfo.parquet")
    got = {r["tickerSymbol"]: r["company_name"] for r in q.update_company_suffix(spark, folder).collect()}
    assert got == dict(companies)
    shorter = {r["tickerSymbol"]: r["company_name"]
               for r in q.update_company_suffix(spark, folder, suffix=" (X)").collect()}
    assert shorter["NAA"] == "North Alpha (X)" and shorter["SCC"] == "South Gamma"


def test_drop_column_drops_only_views_that_read_it(spark, small_trades):
    import uuid

    wh = q.load_trades(spark, small_trades, f"drop_{uuid.uuid4().hex[:8]}", with_quarantine=False)
    wh.add_column("stocktrade", q.DESCRIPTION, [q.DESCRIPTION_RULE])
    wh.create_view("tradeDescriptions", f"SELECT transaction_id, description FROM {wh.fqn('stocktrade')}")
    wh.create_view("pricePerShare", q.price_per_share_view_sql(wh))
    after = wh.drop_column("stocktrade", "description")
    assert after.columns == ["transaction_id", "tickerSymbol", "tradeType", "price", "quantity", "trading_platform"]
    assert wh.view_names() == ["pricepershare"] or wh.view_names() == ["pricePerShare"]
    assert [r.name for r in wh.spec("stocktrade").rules if r.name == "description_not_empty"] == []
    assert wh.table("pricePerShare").count() == len(TRADES)
