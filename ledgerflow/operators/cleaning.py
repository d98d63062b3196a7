"""Cleaning steps of the extract-and-load pipelines, as DataFrame transformations.

All are narrow (no shuffle) except :func:`drop_duplicates`, which is one hash aggregate over
every column with map-side combining, so repeated rows fold before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.missing import any_missing
from .rules import quote


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; naming a column that does not exist is an error (Spark alone ignores it)."""
    columns = list(columns)
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns {unknown}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping, keeping positions; an unknown source column is an error."""
    unknown = [c for c in mapping if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns {unknown}")
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], require_values: bool = True) -> DataFrame:
    """Strict casts: under ANSI mode a value that does not fit raises.

    With ``require_values``, a null reaching an integer cast also raises, as a pandas
    ``astype(int)`` does, instead of passing through.
    """
    out = df
    for name, type_name in types.items():
        c = F.col(quote(name))
        casted = c.cast(type_name)
        if require_values and type_name in ("int", "bigint", "smallint", "tinyint", "integer", "long"):
            casted = F.when(c.isNull(), F.raise_error(F.lit(f"missing value in integer column {name}"))).otherwise(casted)
        out = out.withColumn(name, casted.cast(type_name))
    return out


def drop_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null, or NaN, in any of the columns; empty text is a value."""
    return df.filter(~any_missing(df, columns))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()
