"""Stock-trade jobs: validated publishing, analytics, rule checks, mutations and transfers.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the ``stocktrade``,
``stockinfo`` and ``transfer_requests`` Parquet tables, and returns a DataFrame.
Read-only analytics run over a lazy plan of the valid trades; jobs that change tables first
publish the validated tables into a fresh namespace (see :func:`load_trades`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.numeric import price_per_share as per_share
from ...functions.numeric import to_float32
from ...operators import mutations
from ...operators.ordered import overlaps, running_total
from ...operators.relational import rows_at_max
from ...operators.rules import (check_rule, key_conflicts, length_violations, null_violations, orphan_keys,
                                predicate_violations)
from ...session import run_folder
from ...sources.files import read_table
from ...tables.catalog import RuleViolation, Warehouse
from ...tables.spec import TableSpec
from .model import (COMPANY_LENGTHS, COMPANY_SPEC, QUARANTINE_SCHEMA, TRADE_COLUMNS, TRADE_LENGTHS,
                    TRADE_ROW_RULES, TRADE_SPEC, judge_trades, published_companies, quarantine_from_judged,
                    valid_from_judged, valid_trades)


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stocktrade"), read_table(spark, data_dir, "stockinfo")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    trades, companies = _raw(spark, data_dir)
    return valid_trades(trades, companies)


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_companies(read_table(spark, data_dir, "stockinfo"))


# --------------------------------------------------------------------------- publishing
def load_trades(spark: SparkSession, data_dir: str, namespace: str | None = None,
                with_quarantine: bool = True) -> Warehouse:
    """Judge incoming trades and companies, then publish companies, valid trades and the quarantine.

    With a quarantine, the judged rows (distinct rows, copy counts, broken rules) are written
    once, and both the published table and the quarantine are read from that write. Jobs that
    only change the valid trades skip the quarantine and write those alone.
    """
    wh = Warehouse(spark, namespace or f"trades_{uuid.uuid4().hex[:10]}")
    trades, companies_raw = _raw(spark, data_dir)
    companies = published_companies(companies_raw)
    judged = judge_trades(trades, companies)
    if with_quarantine:
        judged_path = f"{wh.location}/_judged"
        judged.write.parquet(judged_path)
        judged = spark.read.parquet(judged_path)
    wh.create_table(COMPANY_SPEC, companies)
    # The judge applied every rule of the trade table (row rules, key, foreign key against
    # the same published companies), so the valid rows need no second validation pass.
    wh.create_table(TRADE_SPEC, valid_from_judged(judged), validate=False)
    if with_quarantine:
        wh.create_table(TableSpec("trade_quarantine", QUARANTINE_SCHEMA), quarantine_from_judged(judged),
                        validate=False)
    return wh


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published valid trades: one row per distinct valid trade."""
    return load_trades(spark, data_dir, with_quarantine=False).table("stocktrade")


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected trade rows: one row per (transaction_id, rule_name), with input rows counted."""
    return load_trades(spark, data_dir).table("trade_quarantine")


# ---------------------------------------------------------------------------- analytics
def price_per_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid trade with its price per share (2 places, halves away from zero) and company."""
    valid = _valid(spark, data_dir)
    companies = _companies(spark, data_dir).withColumnRenamed("tickerSymbol", "_ticker")
    joined = valid.join(companies, F.col("tickerSymbol") == F.col("_ticker"))
    return joined.select("transaction_id", "tickerSymbol", "tradeType", "price", "quantity",
                         per_share(F.col("price"), F.col("quantity")).alias("pricePerShare"), "company_name")


def totals_by_trade_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and price of valid trades per trade type (case-sensitive).

    Every valid trade names a published company, so the company join of the original query
    changes nothing and is left out.
    """
    return (_valid(spark, data_dir).groupBy("tradeType")
            .agg(F.sum("quantity").cast("long").alias("tradeSum"),
                 F.sum(F.col("price").cast("double")).alias("priceSum")))


def frequent_buys_of(valid: DataFrame, threshold: int = 3) -> DataFrame:
    return (valid.filter(F.col("tradeType") == "BUY")
                 .groupBy("tickerSymbol").agg(F.count(F.lit(1)).alias("stockCount"))
                 .filter(F.col("stockCount") >= threshold)
                 .select("tickerSymbol", F.lit("BUY").alias("tradeType"), "stockCount")
                 .orderBy(F.col("stockCount").desc_nulls_first(), "tickerSymbol"))


def frequent_buys(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Tickers bought at least ``threshold`` times, most often bought first."""
    return frequent_buys_of(_valid(spark, data_dir), threshold)


def top_bought_of(valid: DataFrame) -> DataFrame:
    """Tickers whose total bought quantity is ``>= ALL`` totals: the maximum, ties kept."""
    totals = (valid.filter(F.col("tradeType") == "BUY").groupBy("tickerSymbol")
                   .agg(F.sum("quantity").cast("long").alias("totalQuantity"))
                   .select("tickerSymbol", F.lit("BUY").alias("tradeType"), "totalQuantity"))
    return rows_at_max(totals, "totalQuantity")


def top_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker or tickers with the largest total bought quantity."""
    return top_bought_of(_valid(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / Medium / High price band per valid trade, with ``NULLIF`` and ``COALESCE`` variants.

    The literals are compared as 32-bit floats, the price's own type, so 12933.6 matches.
    """
    price = F.col("price")
    band = (F.when(price < F.lit(2000).cast("float"), "Low")
             .when(price < F.lit(50000).cast("float"), "Medium").otherwise("High"))
    return _valid(spark, data_dir).select(
        F.col("tickerSymbol").alias("tickersymbol"),
        band.alias("priceCategory"),
        F.nullif(price, F.lit(12933.6).cast("float")).alias("priceValue"),
        F.coalesce(price, F.lit(34548).cast("float")).alias("bonus_value"))


def trade_activity_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company with valid trades: buy and sell counts and quantities, and total traded value.

    Types are compared exactly ('buy' or 'B' count in neither column, but in the value).
    The aggregate runs on the trades first and meets the company names after, so the join
    sees one row per ticker.
    """
    valid = _valid(spark, data_dir)
    buy, sell = F.col("tradeType") == "BUY", F.col("tradeType") == "SELL"
    per_ticker = valid.groupBy("tickerSymbol").agg(
        F.count(F.when(buy, 1)).alias("buys"), F.count(F.when(sell, 1)).alias("sells"),
        F.coalesce(F.sum(F.when(buy, F.col("quantity"))), F.lit(0)).cast("long").alias("bought_quantity"),
        F.coalesce(F.sum(F.when(sell, F.col("quantity"))), F.lit(0)).cast("long").alias("sold_quantity"),
        F.sum(F.col("price").cast("double")).alias("traded_value"))
    companies = _companies(spark, data_dir).withColumnRenamed("tickerSymbol", "_ticker")
    return (per_ticker.join(companies, F.col("tickerSymbol") == F.col("_ticker"))
            .select("tickerSymbol", "company_name", "buys", "sells", "bought_quantity", "sold_quantity",
                    "traded_value"))


def match_lots(trades: DataFrame) -> DataFrame:
    """Match sold shares to bought ones, first in, first out, per ticker: one row per pair of trades.

    The n-th share sold meets the n-th share bought. A trade covers the share numbers that
    follow those of earlier trades of its kind, so matches are overlaps of number ranges.
    """
    legs = trades.filter(F.col("tradeType").isin("BUY", "SELL")).withColumn("size", F.col("quantity").cast("long"))
    numbered = running_total(legs, ["tickerSymbol", "tradeType"], ["transaction_id"], "size", "start")
    sides = {kind: numbered.filter(F.col("tradeType") == kind).withColumnRenamed("transaction_id", name)
             for kind, name in (("BUY", "buy_id"), ("SELL", "sell_id"))}
    matched = overlaps(sides["BUY"], sides["SELL"], "tickerSymbol", "buy_id", "sell_id").withColumnRenamed("shared", "shares")
    for kind, name, value in (("BUY", "buy_id", "cost"), ("SELL", "sell_id", "proceeds")):
        prices = sides[kind].select(name, (F.col("price").cast("double") / F.col("quantity")).alias("each"))
        matched = matched.join(prices, name).withColumn(value, F.col("shares") * F.col("each")).drop("each")
    return matched.select("tickerSymbol", "buy_id", "sell_id", "shares", "cost", "proceeds")


def trade_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and proceeds of the shares sold of each company, matched to the earliest shares bought."""
    folder = run_folder(spark, "trade_lots")
    # Numbering, matching and pricing all start from the valid trades, so they are judged once.
    _valid(spark, data_dir).write.parquet(folder)
    return match_lots(spark.read.parquet(folder))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """``UNION`` of the BUY, SELL, 'B' and SELL branches: distinct rows with those exact types.

    The branches filter one table, so they are read in one scan with one ``IN`` filter
    (pushed into Parquet) before the single ``distinct``; a repeated or empty branch adds nothing.
    """
    trades = read_table(spark, data_dir, "stocktrade").select(*TRADE_COLUMNS)
    return trades.filter(F.col("tradeType").isin("BUY", "SELL", "B")).distinct()


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """``UNION ALL`` of the BUY, SELL, 'B' and SELL branches, duplicates kept."""
    trades = read_table(spark, data_dir, "stocktrade").select(*TRADE_COLUMNS)
    # One scan: SELL is named by two branches, so each of its rows comes out twice.
    times = F.when(F.col("tradeType") == "SELL", F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return trades.filter(F.col("tradeType").isin("BUY", "SELL", "B")).select(*TRADE_COLUMNS, F.explode(times)).drop("col")


# -------------------------------------------------------------------------------- checks
def _row_key_trade() -> F.Column:
    return F.col("transaction_id").cast("string")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required columns of both tables, per (table, column, row key)."""
    trades, companies = _raw(spark, data_dir)
    t = null_violations(trades, TRADE_COLUMNS, _row_key_trade()).select(F.lit("stocktrade").alias("table_name"), "*")
    c = null_violations(companies, ["tickerSymbol", "company_name"], F.col("tickerSymbol")).select(
        F.lit("stockinfo").alias("table_name"), "*")
    return t.unionByName(c).select("table_name", "column_name", "row_key", "n_rows")


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows breaking price_positive, quantity_positive or price_above_quantity, in one pass."""
    trades = read_table(spark, data_dir, "stocktrade")
    rules = [r for r in TRADE_ROW_RULES if r.name in ("price_positive", "quantity_positive", "price_above_quantity")]
    return predicate_violations(trades, rules, "transaction_id").select("rule_name", "transaction_id", "n_rows")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carried by several rows: trade ids and company tickers, with distinct-row counts."""
    trades, companies = _raw(spark, data_dir)
    t = key_conflicts(trades.select(*TRADE_COLUMNS), ["transaction_id"]).select(
        F.lit("stocktrade").alias("table_name"), F.col("transaction_id").cast("string").alias("key_value"),
        "n_rows", "n_distinct_rows")
    c = key_conflicts(companies.select("tickerSymbol", "company_name"), ["tickerSymbol"]).select(
        F.lit("stockinfo").alias("table_name"), F.col("tickerSymbol").alias("key_value"), "n_rows", "n_distinct_rows")
    return t.unionByName(c)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade tickers that equal no company ticker exactly, with their trade-row counts."""
    trades, companies = _raw(spark, data_dir)
    return orphan_keys(trades, "tickerSymbol", companies, "tickerSymbol").select("tickerSymbol", "n_rows")


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text longer than its declared limit, per (table, column, row key, length)."""
    trades, companies = _raw(spark, data_dir)
    t = length_violations(trades, TRADE_LENGTHS, _row_key_trade()).select(F.lit("stocktrade").alias("table_name"), "*")
    c = length_violations(companies, COMPANY_LENGTHS, F.col("tickerSymbol")).select(
        F.lit("stockinfo").alias("table_name"), "*")
    return (t.unionByName(c)
             .select("table_name", "column_name", "row_key", F.col("value_length").cast("int"), "n_rows"))


TICKER_LENGTH_3 = check_rule("ticker_length_3", "char_length(tickerSymbol) = 3", ["tickerSymbol"])
TRADE_TYPE_BUY_SELL = check_rule("trade_type_buy_sell", "tradeType IN ('BUY', 'SELL')", ["tradeType"])


def alter_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 3-letter ticker and BUY/SELL rules (checking every row), then drop BUY/SELL by name.

    Returns the existing valid trades breaking an added rule; empty when both were added.
    """
    wh = load_trades(spark, data_dir, with_quarantine=False)
    broken = wh.add_rules("stocktrade", [TICKER_LENGTH_3, TRADE_TYPE_BUY_SELL], key="transaction_id")
    if "trade_type_buy_sell" in {r.name for r in wh.spec("stocktrade").rules}:
        wh.drop_rule("stocktrade", "trade_type_buy_sell")
    return broken.select("rule_name", "transaction_id")


# ----------------------------------------------------------------------------- mutations
def _publish_or_keep(wh: Warehouse, name: str, snapshot: DataFrame, changed: list[str] | None = None) -> DataFrame:
    """Publish a mutated snapshot; if it breaks the rules, keep (and return) the old one."""
    try:
        return wh.publish(name, snapshot, changed=changed)
    except RuleViolation:
        return wh.table(name)


def update_where(spark: SparkSession, data_dir: str, factor: float = 2, threshold: float = 10000) -> DataFrame:
    """Multiply the price of valid trades priced below ``threshold`` by ``factor``, all or nothing."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    current = wh.table("stocktrade")
    price = F.col("price")
    new = mutations.update_where(current, price < F.lit(threshold),
                                 {"price": to_float32(price.cast("double") * F.lit(float(factor)))})
    return _publish_or_keep(wh, "stocktrade", new, changed=["price"])


def update_company_suffix(spark: SparkSession, data_dir: str, pattern: str = "N%",
                          suffix: str = " (Fresher Data Engineer)") -> DataFrame:
    """Append ``suffix`` to names of companies whose ticker matches ``pattern`` (case-sensitive).

    A new name over 255 characters rejects the whole update.
    """
    wh = load_trades(spark, data_dir, with_quarantine=False)
    current = wh.table("stockinfo")
    new = mutations.update_where(current, F.col("tickerSymbol").like(pattern),
                                 {"company_name": F.concat(F.col("company_name"), F.lit(suffix))})
    return _publish_or_keep(wh, "stockinfo", new, changed=["company_name"])


def update_returning(spark: SparkSession, data_dir: str, factor: float = 1.10, threshold: float = 20000) -> DataFrame:
    """Raise prices at most ``threshold`` by ``factor``; return matched rows' new values.

    The snapshot is published first; one that breaks the rules raises, and nothing is returned.
    """
    wh = load_trades(spark, data_dir, with_quarantine=False)
    current = wh.table("stocktrade")
    price = F.col("price")
    new, returned = mutations.update_returning(
        current, price <= F.lit(threshold), {"price": to_float32(price.cast("double") * F.lit(float(factor)))},
        [F.col("tickerSymbol").alias("tickersymbol"), F.col("tradeType").alias("tradetype"), price.alias("new_price")])
    wh.publish("stocktrade", new, changed=["price"])
    return returned


def busiest_ticker(trades: DataFrame, trade_type: str, above: int) -> str | None:
    """Of the tickers whose trades of this type are all priced above ``above``, that with the most."""
    sums = trades.filter(F.col("tradeType") == trade_type).groupBy("tickerSymbol").agg(
        F.min("price").alias("lowest"), F.count("*").alias("trades"))
    first = sums.filter(F.col("lowest") > above).orderBy(F.col("trades").desc(), "tickerSymbol").first()
    return first and first["tickerSymbol"]


def update_constant_returning(spark: SparkSession, data_dir: str, ticker: str | None = None, trade_type: str = "BUY",
                              quantity: int = 500) -> DataFrame:
    """Set the quantity of all trades of one ticker and type; return the matched rows whole.

    Without a ticker, the busiest one that may take the quantity is chosen (a price must
    exceed the quantity). A snapshot that breaks the rules raises, and nothing changes.
    """
    wh = load_trades(spark, data_dir, with_quarantine=False)
    current = wh.table("stocktrade")
    ticker = ticker or busiest_ticker(current, trade_type, quantity)
    new, returned = mutations.update_returning(
        current, (F.col("tickerSymbol") == F.lit(ticker)) & (F.col("tradeType") == F.lit(trade_type)),
        {"quantity": F.lit(quantity)}, [F.col(c) for c in TRADE_COLUMNS])
    wh.publish("stocktrade", new, changed=["quantity"])
    return returned


def delete_where(spark: SparkSession, data_dir: str, threshold: int = 5000) -> DataFrame:
    """Remove valid trades with quantity above ``threshold`` and publish the rest."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    return wh.publish("stocktrade", mutations.delete_where(wh.table("stocktrade"), F.col("quantity") > threshold),
                      changed=[])


def insert_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch of trades without ids or platform; ids continue above every id ever issued.

    The batch is the valid trades' ticker, type, price and quantity in id order. Ids come
    from the high-water mark kept with the table; the platform takes its default.
    """
    wh = load_trades(spark, data_dir, with_quarantine=False)
    return insert_trades(wh, wh.table("stocktrade").select("transaction_id", "tickerSymbol", "tradeType", "price",
                                                           "quantity"), order_by=["transaction_id"])


def insert_trades(wh: Warehouse, batch: DataFrame, order_by: list[str]) -> DataFrame:
    """``INSERT`` a batch into the trade table with serial ids and defaults, all or nothing."""
    spec = wh.spec("stocktrade")
    numbered = mutations.assign_serial(batch, order_by, wh.high_water("stocktrade"), "_new_id").drop(*[c for c in [spec.serial] if c in batch.columns])
    numbered = numbered.withColumnRenamed("_new_id", spec.serial)
    rows = mutations.fill_defaults(numbered, spec.schema, spec.defaults)
    return wh.append("stocktrade", rows)


def merge_corrections(wh: Warehouse, delivery: DataFrame) -> DataFrame:
    """Merge delivered trades into the trade table: known ids are replaced whole, new ones added.

    Delivered trades that break a rule change nothing; they go to ``correction_quarantine``, which
    holds those of the last delivery. The table is replaced in one step or not at all, and merging
    a delivery again changes nothing.
    """
    judged_path = f"{wh.location}/_corrections-{uuid.uuid4().hex[:8]}"
    judge_trades(delivery, wh.table("stockinfo")).write.parquet(judged_path)
    judged = wh.spark.read.parquet(judged_path)
    wh.replace(TableSpec("correction_quarantine", QUARANTINE_SCHEMA), quarantine_from_judged(judged), validate=False)
    corrected = valid_from_judged(judged)
    unchanged = wh.table("stocktrade").join(corrected.select("transaction_id"), "transaction_id", "left_anti")
    return wh.publish("stocktrade", unchanged.select(*TRADE_COLUMNS).unionByName(corrected), validate=False)


def truncate_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the company table and every table that references it; report rows left."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    emptied = wh.truncate("stockinfo", cascade=True)
    counts = [(t, wh.table(t).count()) for t in emptied]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


DESCRIPTION = T.StructField("description", T.StringType(), True)
DESCRIPTION_RULE = check_rule("description_not_empty", "description <> ''", ["description"])


def table_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nullable ``description`` column with a non-empty rule; old rows get null."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    return wh.add_column("stocktrade", DESCRIPTION, [DESCRIPTION_RULE])


def table_drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, then drop, ``description``: its rule and the views reading it go with it."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    wh.add_column("stocktrade", DESCRIPTION, [DESCRIPTION_RULE])
    wh.create_view("tradeDescriptions", f"SELECT transaction_id, description FROM {wh.fqn('stocktrade')}")
    wh.create_view("pricePerShare", price_per_share_view_sql(wh))
    return wh.drop_column("stocktrade", "description")


# --------------------------------------------------------------------------------- views
def price_per_share_view_sql(wh: Warehouse) -> str:
    return (f"SELECT transaction_id, tickerSymbol, tradeType, price, quantity, "
            f"CAST(round(CAST(CAST(price AS DOUBLE) / CAST(quantity AS DOUBLE) AS DECIMAL(38,10)), 2) "
            f"AS DECIMAL(38,2)) AS pricePerShare_1 FROM {wh.fqn('stocktrade')}")


def top_bought_sql(wh: Warehouse) -> str:
    t = wh.fqn("stocktrade")
    totals = f"SELECT tickerSymbol, SUM(quantity) AS totalQuantity FROM {t} WHERE tradeType = 'BUY' GROUP BY tickerSymbol"
    return (f"SELECT tickerSymbol, 'BUY' AS tradeType, CAST(totalQuantity AS BIGINT) AS totalQuantity "
            f"FROM ({totals}) WHERE totalQuantity >= (SELECT max(totalQuantity) FROM ({totals}))")


def view_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live view ``pricePerShare`` over the published trades."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    return wh.create_view("pricePerShare", price_per_share_view_sql(wh))


def view_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live view ``stockHighestPurchases``: the top-bought tickers over the current trades."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    return wh.create_view("stockHighestPurchases", top_bought_sql(wh))


def matview_refresh(spark: SparkSession, data_dir: str, threshold: int = 5000) -> DataFrame:
    """Store the top-bought result, delete large trades, then refresh the stored result in full."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    wh.materialize("stockHighestPurchases", top_bought_sql(wh))
    wh.publish("stocktrade", mutations.delete_where(wh.table("stocktrade"), F.col("quantity") > threshold),
               changed=[])
    return wh.refresh("stockHighestPurchases")


def point_lookup_in(wh: Warehouse, transaction_id: int, ticker: str | None = None) -> DataFrame:
    cond = F.col("transaction_id") == F.lit(transaction_id)
    if ticker is not None:
        cond = cond & (F.col("tickerSymbol") == F.lit(ticker))
    return wh.table("stocktrade").filter(cond)


def point_lookup(spark: SparkSession, data_dir: str, transaction_id: int | None = None,
                 ticker: str | None = None) -> DataFrame:
    """Find a valid trade by id (and optionally ticker) in a table clustered by (id, ticker).

    Without an id, looks up the smallest valid id with its ticker.
    """
    wh = load_trades(spark, data_dir, with_quarantine=False)
    wh.cluster_by("stocktrade", ["transaction_id", "tickerSymbol"])
    if transaction_id is None:
        first = wh.table("stocktrade").orderBy("transaction_id").select("transaction_id", "tickerSymbol").first()
        if first is None:
            return wh.table("stocktrade").limit(0)
        transaction_id, ticker = first
    return point_lookup_in(wh, transaction_id, ticker)
