"""Single-step trade jobs: each applies one relational operator to the trade tables.

They are the building blocks the named trade queries are made of, runnable on their own:
scans, projections, filters, joins, quantified comparison, lookups, aggregates, sorts,
stacking, scalar functions, inserts with defaults, namespaces, stored results, clustering
and database appends. Each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.numeric import price_per_share as per_share
from ...operators import mutations
from ...operators.relational import at_least_all, concat_frames
from ...sinks.jdbc import write_jdbc
from ...sources.files import read_table
from ...tables.catalog import Warehouse, sql_literal
from ...tables.spec import TableSpec
from .model import TRADE_COLUMNS, TRADE_SCHEMA, TRADE_SPEC, valid_trades
from .queries import load_trades, top_bought_sql


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stocktrade").select(*TRADE_COLUMNS)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trades(read_table(spark, data_dir, "stocktrade"), read_table(spark, data_dir, "stockinfo"))


# ------------------------------------------------------------------ scans and namespaces
def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT * FROM stocktrade`` through the catalog: the Parquet file registered as a table."""
    wh = Warehouse(spark, f"scan_{uuid.uuid4().hex[:10]}")
    spark.sql(f"CREATE TABLE {wh.fqn('stocktrade')} USING parquet "
              f"LOCATION {sql_literal(data_dir.rstrip('/') + '/stocktrade.parquet')}")
    return spark.table(wh.fqn("stocktrade"))


def table_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace, load the valid trades into it, and read them back through it."""
    wh = load_trades(spark, data_dir, f"namespace_{uuid.uuid4().hex[:10]}", with_quarantine=False)
    spark.catalog.setCurrentDatabase(wh.namespace)
    try:
        return spark.table("stocktrade")
    finally:
        spark.catalog.setCurrentDatabase("default")


def table_create_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CREATE TABLE IF NOT EXISTS`` is idempotent: a second create keeps the first rows;
    ``DROP TABLE IF EXISTS`` then removes a scratch table without touching the kept one."""
    wh = Warehouse(spark, f"create_{uuid.uuid4().hex[:10]}")
    wh.create_table(TRADE_SPEC.__class__(**{**TRADE_SPEC.__dict__, "foreign_keys": ()}), _valid(spark, data_dir))
    wh.create_table(TRADE_SPEC, spark.createDataFrame([], TRADE_SCHEMA))
    wh.create_table(TableSpec("scratch", TRADE_SCHEMA))
    wh.drop_table("scratch")
    wh.drop_table("scratch")
    return wh.table("stocktrade")


def matview_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top-bought result as a table (created again: replaced, no error)."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    wh.materialize("stockHighestPurchases", top_bought_sql(wh))
    return wh.materialize("stockHighestPurchases", top_bought_sql(wh))


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid trades stored range-partitioned and sorted by (transaction_id, tickerSymbol)."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    return wh.cluster_by("stocktrade", ["transaction_id", "tickerSymbol"])


# --------------------------------------------------------------- projections and filters
def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified, computed and aliased columns of the valid trades."""
    m = _valid(spark, data_dir).alias("m")
    return m.select(F.col("m.transaction_id"), F.col("m.tickerSymbol").alias("ticker"),
                    (F.col("m.price").cast("double") * F.col("m.quantity")).alias("gross_value"))


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows with price above 10,000 and quantity not equal to 100 (pushed into the scan)."""
    return _trades(spark, data_dir).filter((F.col("price") > 10000) & (F.col("quantity") != 100))


def filter_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows that are buys of more than 1,000 shares, or have no platform."""
    t = _trades(spark, data_dir)
    return t.filter(((F.col("tradeType") == "BUY") & (F.col("quantity") > 1000)) | F.col("trading_platform").isNull())


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose ticker starts with a capital N (case-sensitive ``LIKE 'N%'``)."""
    return read_table(spark, data_dir, "stockinfo").filter(F.col("tickerSymbol").like("N%"))


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows whose type is exactly BUY or SELL."""
    return _trades(spark, data_dir).filter(F.col("tradeType").isin("BUY", "SELL"))


# ---------------------------------------------------------------------- joins and lookups
def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows joined to companies on the exact ticker; both key columns kept."""
    companies = read_table(spark, data_dir, "stockinfo").select(
        F.col("tickerSymbol").alias("company_ticker"), "company_name")
    return _trades(spark, data_dir).join(companies, F.col("tickerSymbol") == F.col("company_ticker"))


def compare_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy totals per ticker (raw rows) that are ``>= ALL`` buy totals, with SQL's null rules.

    A ticker whose quantities are all null has a null total, which makes the comparison
    fail for every row, exactly as the quantified comparison does.
    """
    buys = _trades(spark, data_dir).filter(F.col("tradeType") == "BUY")
    totals = buys.groupBy("tickerSymbol").agg(F.sum("quantity").cast("long").alias("totalQuantity"))
    return totals.filter(at_least_all(F.col("totalQuantity"), totals, "totalQuantity"))


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transfer request with its source trade's quantity, null when no valid trade has the id.

    One keyed value per request: for many keys at once this is a left join on the key.
    """
    requests = read_table(spark, data_dir, "transfer_requests").select("request_id", "from_id").distinct()
    quantities = _valid(spark, data_dir).select(F.col("transaction_id").alias("_id"),
                                                F.col("quantity").alias("source_quantity"))
    return (requests.join(quantities, F.col("from_id") == F.col("_id"), "left")
                    .select("request_id", "from_id", "source_quantity"))


# ------------------------------------------------------------------------------ aggregates
def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of quantity and price per (ticker, type) over the raw trade rows."""
    return (_trades(spark, data_dir).groupBy("tickerSymbol", "tradeType")
            .agg(F.sum("quantity").cast("long").alias("tradeSum"), F.sum(F.col("price").cast("double")).alias("priceSum")))


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null tickers counted per (ticker, type) over the raw trade rows."""
    return _trades(spark, data_dir).groupBy("tickerSymbol", "tradeType").agg(
        F.count("tickerSymbol").alias("stockCount"))


def agg_having(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Tickers with at least ``threshold`` raw BUY rows (an aggregate filtered on its result)."""
    return (_trades(spark, data_dir).filter(F.col("tradeType") == "BUY").groupBy("tickerSymbol")
            .agg(F.count("tickerSymbol").alias("stockCount")).filter(F.col("stockCount") >= threshold))


# ------------------------------------------------------------------------ sorts and stacks
def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows ordered by price descending, nulls first, then by id."""
    return _trades(spark, data_dir).orderBy(F.col("price").desc_nulls_first(), F.col("transaction_id").asc())


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` valid trades with the smallest ids (a top-n, taken per partition then merged)."""
    return _valid(spark, data_dir).orderBy("transaction_id").limit(n)


def concat_frames_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys and sells, each with its columns in a different order, stacked by name."""
    t = _trades(spark, data_dir)
    buys = t.filter(F.col("tradeType") == "BUY")
    sells = t.filter(F.col("tradeType") == "SELL").select(*reversed(TRADE_COLUMNS))
    return concat_frames(spark, [buys, sells], buys.schema)


# ------------------------------------------------------------------------ scalar functions
def fn_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, difference, product and quotient of price (widened to double) and quantity."""
    price, qty = F.col("price").cast("double"), F.col("quantity").cast("double")
    return _valid(spark, data_dir).select("transaction_id", (price + qty).alias("added"), (price - qty).alias("subtracted"),
                                          (price * qty).alias("multiplied"), (price / qty).alias("divided"))


def fn_round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per share rounded to 2 places, halves away from zero, as an exact decimal."""
    return _valid(spark, data_dir).select("transaction_id", per_share(F.col("price"), F.col("quantity")).alias("pricePerShare"))


def fn_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """First matching branch: Low below 2,000, Medium below 50,000, else High (null price: High)."""
    price = F.col("price")
    band = F.when(price < 2000, "Low").when(price < 50000, "Medium").otherwise("High")
    return _trades(spark, data_dir).select("transaction_id", band.alias("priceCategory"))


def fn_nullif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null where the price equals 12,933.6 (as a 32-bit float), else the price."""
    return _trades(spark, data_dir).select("transaction_id", F.nullif("price", F.lit(12933.6).cast("float")).alias("priceValue"))


def fn_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price, or 34,548 where it is null."""
    return _trades(spark, data_dir).select("transaction_id", F.coalesce("price", F.lit(34548).cast("float")).alias("bonus_value"))


def fn_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name followed by its ticker in parentheses; a null name gives null."""
    c = read_table(spark, data_dir, "stockinfo")
    return c.select("tickerSymbol", F.concat("company_name", F.lit(" ("), "tickerSymbol", F.lit(")")).alias("label"))


def fn_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in characters of each company name and ticker."""
    c = read_table(spark, data_dir, "stockinfo")
    return c.select("tickerSymbol", F.char_length("tickerSymbol").alias("ticker_length"),
                    F.char_length("company_name").alias("name_length"))


# ---------------------------------------------------------------------------- inserting
def insert_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert by column list: the valid trades again under new ids, platform omitted so it takes
    its default. Returns the inserted rows."""
    wh = load_trades(spark, data_dir, with_quarantine=False)
    current = wh.table("stocktrade")
    top = current.agg(F.max("transaction_id")).first()[0] or 0
    batch = current.select((F.col("transaction_id") + F.lit(int(top))).alias("transaction_id"),
                           "tickerSymbol", "tradeType", "price", "quantity")
    spec = wh.spec("stocktrade")
    return wh.append("stocktrade", mutations.fill_defaults(batch, spec.schema, spec.defaults))


def write_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid trades to a database table twice (created on the first append); each
    run adds the rows again. Returns the table read back."""
    from ..taxi.queries import embedded_database_url, read_back_jdbc

    url = embedded_database_url(f"trades_{uuid.uuid4().hex[:10]}")
    valid = _valid(spark, data_dir)
    write_jdbc(valid, url, "STOCKTRADE", mode="append")
    write_jdbc(valid, url, "STOCKTRADE", mode="append")
    return read_back_jdbc(spark, url, "STOCKTRADE", TRADE_SCHEMA)

