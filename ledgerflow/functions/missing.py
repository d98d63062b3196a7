"""Missing-value handling: pandas-style missing tokens and null/NaN tests as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a CSV hand-over through pandas reads back as missing: the empty string plus
# pandas' default NA tokens, compared exactly (case and surrounding spaces matter).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_token(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """``c`` with exact missing tokens replaced by null; other values untouched."""
    return F.when(~c.isin(list(tokens)), c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_missing(df: DataFrame, columns: Iterable[str] | None = None,
                      tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing tokens into nulls in text columns, keeping every row, column and position.

    A narrow projection: no shuffle, one codegen stage, idempotent.
    """
    chosen = set(string_columns(df) if columns is None else columns)
    tokens = list(tokens)
    return df.select(*[
        null_if_token(F.col(f"`{f.name}`"), tokens).alias(f.name) if f.name in chosen else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def is_missing(df: DataFrame, name: str) -> Column:
    """True when a column is null, or NaN for floating-point columns."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """True when any of the columns is null or NaN."""
    names = list(df.columns if columns is None else columns)
    cond = F.lit(False)
    for name in names:
        cond = cond | is_missing(df, name)
    return cond
