"""Customer-dimension jobs: database extract and load, missing tokens, CSV type inference.

The source table arrives over JDBC (read in parallel key ranges) or as a CSV extract. The
cleaning steps run in a fixed order: missing tokens become null, three columns are dropped,
equal rows merge, incomplete rows go, and text lengths are checked before the target is
replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.missing import MISSING_TOKENS, normalize_missing as null_tokens
from ...operators.cleaning import drop_columns, drop_duplicates, drop_missing
from ...operators.ordered import previous_value, running_total
from ...operators.rules import max_length_rule, quote
from ...sources.files import CSV_DIALECT, read_table
from ...tables.catalog import Warehouse
from ...tables.spec import TableSpec

CUSTOMER_SOURCE_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("customer_fullname", T.StringType()),
    T.StructField("email_of_customer", T.StringType()),
    T.StructField("address_of_customer", T.StringType()),
    T.StructField("address_of_customer2", T.StringType()),
    T.StructField("active_bool", T.BooleanType()),
    T.StructField("active_number", T.IntegerType()),
    T.StructField("create_date", T.DateType()),
    T.StructField("phone_of_customer", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("city_customer", T.StringType()),
    T.StructField("country_customer", T.StringType()),
])

DROPPED_COLUMNS = ["customer_key", "address_of_customer2", "active_number"]

# Declared text limits of the target table, in characters.
CUSTOMER_LENGTHS = {
    "customer_fullname": 256, "email_of_customer": 256, "address_of_customer": 256,
    "phone_of_customer": 20, "district": 20, "postal_code": 10, "city_customer": 50, "country_customer": 50,
}

CUSTOMER_TARGET_SCHEMA = T.StructType([f for f in CUSTOMER_SOURCE_SCHEMA.fields if f.name not in DROPPED_COLUMNS])
CUSTOMER_TARGET_SPEC = TableSpec("customer_detail", CUSTOMER_TARGET_SCHEMA, rules=(max_length_rule(CUSTOMER_LENGTHS),))


def customer_details(extract: DataFrame) -> DataFrame:
    """The extract as the target holds it: tokens to null, three columns dropped."""
    return drop_columns(null_tokens(extract), DROPPED_COLUMNS)


def clean_customers(extract: DataFrame, limit: int | None = None) -> DataFrame:
    """Tokens to null, drop three columns, merge equal rows, drop incomplete rows.

    An optional ``limit`` takes that many source rows first (any rows, as an unordered SQL
    ``LIMIT`` does).
    """
    rows = extract.limit(limit) if limit is not None else extract
    return drop_missing(drop_duplicates(customer_details(rows)))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with missing tokens in text columns turned into nulls; nothing else changes."""
    return null_tokens(read_table(spark, data_dir, "customer_detail"))


def customer_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers loaded with more than one row, and how many distinct addresses they have."""
    cleaned = clean_customers(read_table(spark, data_dir, "customer_detail"))
    return (cleaned.groupBy("customer_id")
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("address_of_customer").alias("n_addresses"))
                   .filter(F.col("n_rows") >= 2))


# ------------------------------------------------------------------------------ history
DETAILS = [f.name for f in CUSTOMER_TARGET_SCHEMA.fields if f.name != "customer_id"]
HISTORY_SPEC = TableSpec("customer_history", T.StructType([
    CUSTOMER_SOURCE_SCHEMA["customer_id"], T.StructField("version", T.IntegerType()), T.StructField("first_key", T.LongType()),
    T.StructField("last_key", T.LongType()), T.StructField("is_current", T.BooleanType()),
    *[CUSTOMER_SOURCE_SCHEMA[name] for name in DETAILS]]), key=("customer_id", "version"))


def customer_versions(states: DataFrame) -> DataFrame:
    """Versions of each customer from its states in ``customer_key`` order.

    Neighbouring states with equal details are one version; details that return make a new one.
    """
    group, order = ["customer_id"], ["customer_key", *DETAILS]
    compared = previous_value(states, group, order, F.struct(*DETAILS), "before")
    changed = compared.withColumn("changed", (~F.struct(*DETAILS).eqNullSafe(F.col("before"))).cast("int")).drop("before")
    numbered = running_total(changed, group, order, "changed", "earlier").withColumn(
        "version", (F.col("earlier") + F.col("changed")).cast("int"))
    versions = numbered.groupBy("customer_id", "version", *DETAILS).agg(
        F.min("customer_key").alias("first_key"), F.max("customer_key").alias("last_key"))
    latest = versions.groupBy("customer_id").agg(F.max("version").alias("latest"))
    return versions.join(latest, "customer_id").withColumn("is_current", F.col("version") == F.col("latest"))


def load_history(wh: Warehouse, extract: DataFrame) -> DataFrame:
    """Merge an extract into the history table; loading the same extract again adds no version.

    A kept version stands for its states by its first and last one, so new states find their
    place among them, late ones too.
    """
    complete = drop_missing(null_tokens(extract).select("customer_id", "customer_key", *DETAILS))
    if wh.exists(HISTORY_SPEC.name):
        kept = wh.table(HISTORY_SPEC.name).withColumn("customer_key", F.explode(F.array("first_key", "last_key")))
        complete = complete.unionByName(kept.select(complete.columns))
    return wh.replace(HISTORY_SPEC, customer_versions(complete.distinct()), validate=False)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's details, the latest marked as current."""
    wh = Warehouse(spark, f"customers_{uuid.uuid4().hex[:10]}")
    return load_history(wh, read_table(spark, data_dir, "customer_detail")).drop("last_key")


# --------------------------------------------------------------------- CSV inference
INFERABLE = ("int", "bigint", "double", "boolean", "date", "timestamp_ntz")


def infer_text_types(df: DataFrame) -> DataFrame:
    """Give text columns the narrowest type every non-null value converts to, in one pass.

    Candidates are tried in order int, bigint, double, boolean, date, timestamp; a column
    stays text if any value fails all of them. Digit strings with a leading zero (postal
    codes) keep the column as text, so no zero is lost; dates and timestamps must look like
    ISO dates, so a number is never read as a year.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df

    def fits(c: str, type_name: str):
        col = F.col(quote(c))
        ok = F.expr(f"try_cast({quote(c)} AS {type_name})").isNotNull()
        if type_name in ("int", "bigint", "double"):
            ok = ok & ~col.rlike(r"^\s*[-+]?0[0-9]")
        if type_name == "boolean":
            ok = ok & F.lower(col).isin("true", "false")
        if type_name == "date":
            ok = ok & col.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
        if type_name == "timestamp_ntz":
            ok = ok & col.rlike(r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}")
        return F.sum(F.when(col.isNotNull() & ~ok, 1).otherwise(0))

    checks = df.agg(*[fits(c, t).alias(f"{c}\u0000{t}") for c in text for t in INFERABLE],
                    *[F.count(F.col(quote(c))).alias(f"{c}\u0000n") for c in text]).first().asDict()
    chosen = {}
    for c in text:
        if checks[f"{c}\u0000n"] == 0:
            continue
        for t in INFERABLE:
            if checks[f"{c}\u0000{t}"] == 0:
                chosen[c] = t
                break
    return df.select(*[F.col(quote(f.name)).cast(chosen[f.name]).alias(f.name) if f.name in chosen
                       else F.col(quote(f.name)) for f in df.schema.fields])


def read_csv_infer(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV with missing tokens as null and column types inferred from the remaining values.

    Values are read as text, tokens turned into nulls, then types chosen by one aggregate
    over all columns; columns that are entirely null stay text.
    """
    raw = spark.read.options(**CSV_DIALECT).option("encoding", encoding).option("inferSchema", "false").csv(path)
    return infer_text_types(null_tokens(raw, tokens=MISSING_TOKENS))
