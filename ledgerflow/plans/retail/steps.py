"""Single-step retail jobs: renaming by mapping, strict casts, and date parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.missing import normalize_missing
from ...operators.cleaning import cast_columns as cast_strict
from ...operators.cleaning import rename_columns as rename_mapped
from ...sources.files import read_table
from .queries import ORDER_DATE_PATTERN, RENAMES


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retail lines with InvoiceNo, StockCode and InvoiceDate renamed, positions kept."""
    return rename_mapped(read_table(spark, data_dir, "online_retail"), RENAMES)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tokens to null, then Quantity to int and UnitPrice and CustomerID to 32-bit float.

    Casts are strict: text that is not a number fails, and a missing quantity fails too.
    """
    lines = normalize_missing(read_table(spark, data_dir, "online_retail"))
    return cast_strict(lines, {"Quantity": "int", "UnitPrice": "float", "CustomerID": "float"})


def fn_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice dates parsed with the pattern M/d/yyyy H:mm into timestamps without zone."""
    lines = read_table(spark, data_dir, "online_retail")
    return lines.select("InvoiceNo", "InvoiceDate",
                        F.to_timestamp_ntz("InvoiceDate", F.lit(ORDER_DATE_PATTERN)).alias("OrderDate"))
