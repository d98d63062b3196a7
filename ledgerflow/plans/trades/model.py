"""The stock-trade tables: schemas, rules, and the judgement of incoming trade records.

A trade row is valid when every column has a value, its ticker names a published company
exactly and fits 5 characters, its type fits 4 and its platform 3, and price > 0,
quantity > 0 and price > quantity (the 32-bit price widened exactly). Equal rows count once;
an id carried by two different rows invalidates all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...operators.rules import broken_rules, check_rule, max_length_rule, not_null_rule
from ...tables.spec import ForeignKey, TableSpec

TRADE_COLUMNS = ["transaction_id", "tickerSymbol", "tradeType", "price", "quantity", "trading_platform"]
COMPANY_COLUMNS = ["tickerSymbol", "company_name"]

TRADE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("tickerSymbol", T.StringType()),
    T.StructField("tradeType", T.StringType()),
    T.StructField("price", T.FloatType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("trading_platform", T.StringType()),
])

COMPANY_SCHEMA = T.StructType([
    T.StructField("tickerSymbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
])

# Declared limits, in characters.
TRADE_LENGTHS = {"tickerSymbol": 5, "tradeType": 4, "trading_platform": 3}
COMPANY_LENGTHS = {"tickerSymbol": 5, "company_name": 255}
DEFAULT_PLATFORM = "XTB"

TRADE_ROW_RULES = (
    not_null_rule(TRADE_COLUMNS),
    max_length_rule(TRADE_LENGTHS),
    check_rule("price_positive", "price > 0", ["price"]),
    check_rule("quantity_positive", "quantity > 0", ["quantity"]),
    check_rule("price_above_quantity", "CAST(price AS DOUBLE) > CAST(quantity AS DOUBLE)", ["price", "quantity"]),
)

TRADE_SPEC = TableSpec(
    name="stocktrade",
    schema=TRADE_SCHEMA,
    rules=TRADE_ROW_RULES,
    key=("transaction_id",),
    key_rule="duplicate_id",
    foreign_keys=(ForeignKey("unknown_ticker", "tickerSymbol", "stockinfo", "tickerSymbol"),),
    defaults={"trading_platform": DEFAULT_PLATFORM},
    serial="transaction_id",
)

COMPANY_SPEC = TableSpec(
    name="stockinfo",
    schema=COMPANY_SCHEMA,
    rules=(not_null_rule(COMPANY_COLUMNS), max_length_rule(COMPANY_LENGTHS)),
    key=("tickerSymbol",),
    key_rule="duplicate_ticker",
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def published_companies(stockinfo: DataFrame) -> DataFrame:
    """Companies with a name of at most 255 characters."""
    return (stockinfo.select(*COMPANY_COLUMNS)
                     .filter(F.col("company_name").isNotNull() & (F.char_length("company_name") <= 255)))


def judge_trades(stocktrade: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct trade rows with ``n_copies`` (input rows equal to it) and ``broken_rules``.

    Plan: the trades are scanned once. An aggregate over all columns folds repeated rows
    map-side, then a window on the id counts its versions. Rows without an id are never in
    conflict, so they spread over all tasks however many there are.
    """
    rows = stocktrade.select(*TRADE_COLUMNS).groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    spread = F.when(F.col("transaction_id").isNull(), F.xxhash64(*TRADE_COLUMNS))
    rows = rows.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("transaction_id", spread)))
    known = companies.select(F.col("tickerSymbol").alias("_company_ticker"))
    judged = rows.join(known, F.col("tickerSymbol") == F.col("_company_ticker"), "left")
    unknown = F.when(F.col("tickerSymbol").isNotNull() & F.col("_company_ticker").isNull(), F.lit("unknown_ticker"))
    duplicate = F.when(F.col("transaction_id").isNotNull() & (F.col("_versions") > 1), F.lit("duplicate_id"))
    rules = F.array_compact(F.concat(broken_rules(TRADE_ROW_RULES), F.array(unknown, duplicate)))
    return judged.select(*TRADE_COLUMNS, "n_copies", rules.alias("broken_rules"))


def valid_from_judged(judged: DataFrame) -> DataFrame:
    return judged.filter(F.size("broken_rules") == 0).select(*TRADE_COLUMNS)


def quarantine_from_judged(judged: DataFrame) -> DataFrame:
    """One row per (transaction_id, rule_name) of rejected rows; ``n_rows`` counts input rows."""
    return (judged.filter(F.size("broken_rules") > 0)
                  .select("transaction_id", F.explode("broken_rules").alias("rule_name"), "n_copies")
                  .groupBy("transaction_id", "rule_name").agg(F.sum("n_copies").cast("long").alias("n_rows")))


def valid_trades(stocktrade: DataFrame, stockinfo: DataFrame) -> DataFrame:
    """The distinct valid trades, as a lazy plan."""
    return valid_from_judged(judge_trades(stocktrade, published_companies(stockinfo)))
