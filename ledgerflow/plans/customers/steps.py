"""Single-step customer job: dropping named columns, where an unknown name is an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ...operators.cleaning import drop_columns as drop_named
from ...sources.files import read_table
from .queries import DROPPED_COLUMNS


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer extract without its surrogate key, second address and active number."""
    return drop_named(read_table(spark, data_dir, "customer_detail"), DROPPED_COLUMNS)
