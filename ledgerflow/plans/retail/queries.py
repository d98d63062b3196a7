"""Online-retail jobs: Latin-1 CSV from object storage, typed load, country sales, top products.

The raw invoice lines are text. The load turns missing tokens into nulls, renames three
columns, casts strictly (a missing or bad quantity or date fails the whole load), merges
equal rows and drops incomplete ones before replacing the target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.formats import fitting_formats, parse_by_format
from ...functions.missing import normalize_missing
from ...functions.numeric import float32_as_shortest_double
from ...operators.cleaning import drop_duplicates, drop_missing, rename_columns
from ...operators.mutations import assign_serial
from ...operators.ordered import latest_value, running_total
from ...operators.relational import top_k_per_group
from ...session import shared_root
from ...sources.files import read_csv_latin1, read_table
from ...tables.catalog import Warehouse
from ...tables.spec import TableSpec

RETAIL_SOURCE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                         "CustomerID", "Country"]
RENAMES = {"InvoiceNo": "OrderID", "StockCode": "ProductID", "InvoiceDate": "OrderDate"}
ORDER_DATE_PATTERN = "M/d/yyyy H:mm"

RETAIL_SCHEMA = T.StructType([
    T.StructField("OrderID", T.StringType()),
    T.StructField("ProductID", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("OrderDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
])


def object_uri(bucket: str, key: str) -> str:
    """The Hadoop URI of an object: ``s3a://bucket/key``, ``gs://...`` or ``file:///...``."""
    return f"{bucket.rstrip('/')}/{key.lstrip('/')}"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Tokens to null, rename, strict casts; raises on a null or unparseable quantity or date.

    Prices and customer ids go through 32-bit floats and are stored as the double whose
    shortest text equals the float's (2.55 stays 2.55).
    """
    renamed = rename_columns(normalize_missing(lines.select(*RETAIL_SOURCE_COLUMNS)), RENAMES)
    quantity = F.col("Quantity")
    order_date = F.col("OrderDate")
    return renamed.select(
        "OrderID", "ProductID", "Description",
        F.when(quantity.isNull(), F.raise_error(F.lit("missing Quantity"))).otherwise(quantity.cast("int"))
         .cast("int").alias("Quantity"),
        F.when(order_date.isNull(), F.raise_error(F.lit("missing InvoiceDate")))
         .otherwise(F.to_timestamp_ntz(order_date, F.lit(ORDER_DATE_PATTERN))).cast("timestamp_ntz").alias("OrderDate"),
        float32_as_shortest_double(F.col("UnitPrice")).alias("UnitPrice"),
        float32_as_shortest_double(F.col("CustomerID")).alias("CustomerID"),
        "Country")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Typed lines, one copy of rows equal after casting, without incomplete rows."""
    return drop_missing(drop_duplicates(typed_lines(lines)))


def scan_csv_latin1(spark: SparkSession, path: str) -> DataFrame:
    """The retail CSV read as ISO-8859-1 text with its header; empty fields become null."""
    return read_csv_latin1(spark, path, RETAIL_SOURCE_COLUMNS)


def cleaned_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned retail lines, as the load publishes them."""
    return clean_lines(read_table(spark, data_dir, "online_retail"))


def retail_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, lines, units and revenue per country (cancellations included).

    The distinct-invoice count aggregates per (country, invoice) first, so a country with
    most of the invoices is spread over many tasks.
    """
    lines = cleaned_retail(spark, data_dir)
    return (lines.groupBy("Country")
                 .agg(F.count_distinct("OrderID").alias("invoices"), F.count(F.lit(1)).alias("lines"),
                      F.sum("Quantity").cast("long").alias("units"),
                      F.sum(F.col("Quantity").cast("double") * F.col("UnitPrice")).alias("revenue")))


def retail_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most units per country; ties broken by product id (binary order)."""
    units = (cleaned_retail(spark, data_dir).groupBy("Country", "ProductID")
             .agg(F.sum("Quantity").cast("long").alias("units")))
    ranked = top_k_per_group(units, ["Country"], [F.col("units").desc(), F.col("ProductID").asc()], k)
    return ranked.select("Country", F.col("rank").cast("int").alias("rank"), "ProductID", "units")


def retail_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer over the cleaned lines: invoices, lines, units, revenue, first and last
    order time, and cancelled lines (invoice ids starting with 'C')."""
    lines = cleaned_retail(spark, data_dir)
    return (lines.groupBy("CustomerID")
                 .agg(F.count_distinct("OrderID").alias("invoices"), F.count(F.lit(1)).alias("lines"),
                      F.sum("Quantity").cast("long").alias("units"),
                      F.sum(F.col("Quantity").cast("double") * F.col("UnitPrice")).alias("revenue"),
                      F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order"),
                      F.count(F.when(F.col("OrderID").startswith("C"), 1)).alias("cancelled_lines")))


def retail_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines and of units (without sign) that were cancelled, per country."""
    units, cancelled = F.abs("Quantity"), F.col("OrderID").startswith("C")
    sums = cleaned_retail(spark, data_dir).groupBy("Country").agg(
        F.count("*").alias("lines"), F.count_if(cancelled).alias("cancelled_lines"), F.sum(units).alias("units"),
        F.coalesce(F.sum(F.when(cancelled, units)), F.lit(0)).alias("cancelled_units"))
    return sums.select("Country", "lines", "cancelled_lines", (F.col("cancelled_lines") / F.col("lines")).alias("line_share"),
                       "units", "cancelled_units", F.try_divide("cancelled_units", "units").alias("unit_share"))


# ------------------------------------------------------------------- customers and returns
MONTH = 30 * 24 * 3600 * 1_000_000  # in microseconds
PURCHASE = "not startswith(OrderID, 'C')"


def score(rows: DataFrame, value: Column, block: int, best: int = 5) -> Column:
    """Score from 1 to ``best`` of a whole-number ``value``, by the share of ``rows`` with a smaller one.

    Equal values get equal scores, so a score is known by the least value that has it. Only those
    few limits reach the driver; the counts behind them are summed in blocks of ``block`` values.
    """
    counts = rows.groupBy(value.alias("value")).agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    below = running_total(counts, ["all"], ["value"], "n", "below", block)
    limits = below.groupBy(F.floor(F.lit(best) * F.col("below") / rows.count()).alias("step")).agg(F.min("value").alias("least"))
    steps = [F.when(value >= least, F.lit(int(step) + 1)) for step, least in limits.collect()]
    return F.array_max(F.array(F.lit(1), *steps)).cast("int")


# ------------------------------------------------------------------------------- baskets
def basket_pairs(lines: DataFrame, percent: float = 1) -> DataFrame:
    """Products found together in at least ``percent`` of all orders, and how much more often than by chance.

    A product of a frequent pair is frequent itself, so rare products leave before pairs are
    made. At most ``100 * b / percent`` products stay, where ``b`` is the mean number of products
    in an order; pairs are counted where they arise and only counts are shuffled.
    """
    items = lines.filter(~F.col("OrderID").startswith("C")).select("OrderID", "ProductID").distinct()
    orders = items.agg(F.count_distinct("OrderID")).first()[0]
    frequent = items.groupBy("ProductID").agg(F.count("*").alias("orders")).filter(100 * F.col("orders") >= percent * orders)
    baskets = items.join(frequent.select("ProductID"), "ProductID").groupBy("OrderID").agg(
        F.sort_array(F.collect_list("ProductID")).alias("products"))
    pairs = F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    both = baskets.select(F.inline(F.flatten(pairs))).groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_both")).filter(100 * F.col("orders_both") >= percent * orders)
    for side in "ab":
        both = both.join(frequent.select(F.col("ProductID").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                         f"product_{side}")
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


def retail_basket_pairs(spark: SparkSession, data_dir: str, percent: float = 1) -> DataFrame:
    """Pairs of products that are often in one order, cancellations left out."""
    return basket_pairs(cleaned_retail(spark, data_dir), percent)


# --------------------------------------------------------------------------- star schema
PRODUCT_SPEC = TableSpec("dim_product", T.StructType([
    T.StructField("product_key", T.LongType()), RETAIL_SCHEMA["ProductID"], T.StructField("product_name", T.StringType())]),
    key=("ProductID",), serial="product_key")
CUSTOMER_SPEC = TableSpec("dim_customer", T.StructType([
    T.StructField("customer_key", T.LongType()), RETAIL_SCHEMA["CustomerID"], RETAIL_SCHEMA["Country"]]),
    key=("CustomerID", "Country"), serial="customer_key")
SALES_SPEC = TableSpec("fact_sales", T.StructType([
    RETAIL_SCHEMA["OrderID"], RETAIL_SCHEMA["OrderDate"], T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()), RETAIL_SCHEMA["Quantity"], RETAIL_SCHEMA["UnitPrice"]]))


def load_dimension(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Merge ``rows``, one per natural key, into a dimension table.

    Known natural keys keep their serial key and take the new values; new ones get keys above
    every key ever given.
    """
    keys = list(spec.key)
    if not wh.exists(spec.name):
        wh.create_table(spec)
    known = wh.table(spec.name)
    added = assign_serial(rows.join(known, keys, "left_anti"), keys, wh.high_water(spec.name), spec.serial)
    values = [c for c in rows.columns if c not in keys]
    renewed = rows.select(*keys, *[F.col(c).alias(f"_{c}") for c in values])
    kept = known.join(renewed, keys, "left").select(
        spec.serial, *keys, *[F.coalesce(f"_{c}", c).alias(c) for c in values])
    return wh.publish(spec.name, kept.unionByName(added))


def product_names(lines: DataFrame) -> DataFrame:
    """Each product with the description on most of its lines; ties go to the smallest text."""
    counts = lines.groupBy("ProductID", "Description").agg(F.count("*").alias("n"))
    return counts.groupBy("ProductID").agg(F.min(F.struct(-F.col("n"), "Description"))["Description"].alias("product_name"))


def load_star(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load cleaned lines as facts with product and customer dimensions; return the facts with both.

    The facts are replaced by the given lines, the dimensions only grow.
    """
    products = load_dimension(wh, PRODUCT_SPEC, product_names(lines))
    customers = load_dimension(wh, CUSTOMER_SPEC, lines.select("CustomerID", "Country").distinct())
    facts = wh.replace(SALES_SPEC, lines.join(products, "ProductID").join(customers, ["CustomerID", "Country"]), validate=False)
    return facts.join(products, "product_key").join(customers, "customer_key").select(
        "OrderID", "OrderDate", "product_key", "ProductID", "product_name", "customer_key", "CustomerID", "Country",
        "Quantity", "UnitPrice")


def retail_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned retail lines in a star schema, read back through its three tables."""
    wh = Warehouse(spark, f"retail_{uuid.uuid4().hex[:10]}")
    cleaned = wh.replace(TableSpec("online_retail", RETAIL_SCHEMA), cleaned_retail(spark, data_dir), validate=False)
    return load_star(wh, cleaned)


# --------------------------------------------------------------------------- mixed dates
DATE_FORMATS = [ORDER_DATE_PATTERN, "d/M/yyyy H:mm"]


def load_mixed_dates(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Read the order dates of each country in the one format that all its dates fit.

    Countries whose dates fit both formats or none are undecided: their lines have no format and
    no date, and are also written to ``quarantine_path``.
    """
    formats = lines.groupBy(F.col("Country").alias("_country")).agg(fitting_formats(F.col("InvoiceDate"), DATE_FORMATS).alias("_fit"))
    judged = lines.join(formats, F.col("Country").eqNullSafe(F.col("_country"))).withColumn(
        "date_format", F.when(F.size("_fit") == 1, F.col("_fit")[0]))
    judged.filter("date_format is null").select(*lines.columns).write.parquet(quarantine_path)
    return judged.select("InvoiceNo", "StockCode", "Country", "InvoiceDate", "date_format",
                         parse_by_format(F.col("InvoiceDate"), F.col("date_format"), DATE_FORMATS).alias("OrderDate"))
