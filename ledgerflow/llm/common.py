"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import run_folder, table_path

# Has Spark delete a query's shuffle files when the query ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A word: any run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared folder and read back.

    Later steps then start from files every executor sees: nothing is computed twice, and a
    lost executor costs only its running tasks. The shuffle files behind it aren't needed any
    more and go at once, so a job of many steps needs the disk of its largest step only.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, label), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row")
