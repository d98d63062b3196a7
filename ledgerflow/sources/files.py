"""File sources: Parquet with its own schema, and CSV in the dialects the loads meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

# CSV dialect shared by the writers and readers here: a doubled quote escapes a quote inside a
# quoted field, and spaces around values are data, not padding.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``SELECT * FROM name`` over a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the schema stored in its footers; column pruning and filters reach the scan."""
    return spark.read.parquet(path)


def read_csv_schema(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
                    mode: str = "FAILFAST", multiline: bool = False, **options: str) -> DataFrame:
    """A headed CSV read with an explicit schema, matched by position.

    Splits by ``spark.sql.files.maxPartitionBytes`` so a large file is read in bounded pieces
    by many tasks; ``FAILFAST`` fails the read on any value that does not fit its column.
    ``multiLine`` (needed only for fields with embedded line breaks) stops a file from being split.
    """
    reader = (spark.read.options(**CSV_DIALECT).schema(schema).option("encoding", encoding)
                   .option("mode", mode).option("multiLine", str(multiline).lower()))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_csv_latin1(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A headed CSV encoded in ISO-8859-1, every column as text.

    Quoted fields may hold commas, doubled quotes and line breaks, so records are parsed
    across lines. Empty fields read back as null.
    """
    if columns is None:
        return (spark.read.options(**CSV_DIALECT).option("encoding", "ISO-8859-1")
                     .option("multiLine", "true").csv(path))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv_schema(spark, path, schema, encoding="ISO-8859-1", multiline=True)
