"""Which of several timestamp formats a text column is written in, found from its own values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fitting_formats(text: Column, formats: Sequence[str]) -> Column:
    """An aggregate: the formats in which every value is a real date and time. Nulls fit any format."""
    fits = [F.when(F.coalesce(F.min(text.isNull() | F.try_to_timestamp(text, F.lit(f)).isNotNull()), F.lit(True)), F.lit(f))
            for f in formats]
    return F.array_compact(F.array(*fits))


def parse_by_format(text: Column, chosen: Column, formats: Sequence[str]) -> Column:
    """``text`` read in the format that ``chosen`` names, without zone; null where it names none."""
    parsed = F.lit(None).cast("timestamp_ntz")
    for f in formats:
        parsed = F.when(chosen == f, F.to_timestamp_ntz(text, F.lit(f))).otherwise(parsed)
    return parsed


def infer_timestamp_format(df: DataFrame, column: str, formats: Sequence[str]) -> str:
    """The only one of ``formats`` that all values of the column fit, found in one aggregate.

    Raises ``ValueError`` if none fits, or if the values can't tell several apart.
    """
    fitting = df.agg(fitting_formats(df[column], formats)).first()[0]
    if len(fitting) != 1:
        raise ValueError(f"{column}: {'values fit each of ' + str(fitting) if fitting else 'no format fits all values'}")
    return fitting[0]
