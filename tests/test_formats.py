"""Finding the timestamp format of a column from its values."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.functions.formats import infer_timestamp_format
from ledgerflow.plans.retail.queries import DATE_FORMATS, load_mixed_dates


def column(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_day_first_and_month_first_are_told_apart(spark):
    assert infer_timestamp_format(column(spark, "3/1/2026 8:26", "3/13/2026 18:26", None), "t", DATE_FORMATS) == DATE_FORMATS[0]
    assert infer_timestamp_format(column(spark, "3/1/2026 8:26", "13/3/2026 18:26"), "t", DATE_FORMATS) == DATE_FORMATS[1]


@pytest.mark.parametrize("values", [("3/1/2026 8:26",), ("13/3/2026 8:26", "3/13/2026 8:26"), ("2/30/2026 8:26",), (None,), ()])
def test_undecidable_columns_raise(spark, values):
    with pytest.raises(ValueError):
        infer_timestamp_format(column(spark, *values), "t", DATE_FORMATS)


def test_each_country_has_its_own_format(spark, scratch):
    rows = [("A", "1/2/2026 3:04"), ("A", "1/20/2026 3:04"), ("B", "1/2/2026 3:04"), ("B", "20/1/2026 3:04"), ("C", "1/2/2026 3:04"),
            ("D", "20/1/2026 3:04"), ("D", "1/20/2026 3:04")]
    lines = spark.createDataFrame([("1", "s", c, d) for c, d in rows], "InvoiceNo string, StockCode string, Country string, InvoiceDate string")
    got = {(r.Country, r.InvoiceDate): (r.date_format, r.OrderDate) for r in load_mixed_dates(lines, f"{scratch}/quarantine").collect()}
    assert got["A", "1/2/2026 3:04"] == (DATE_FORMATS[0], dt.datetime(2026, 1, 2, 3, 4))
    assert got["B", "1/2/2026 3:04"] == (DATE_FORMATS[1], dt.datetime(2026, 2, 1, 3, 4))
    assert {k[0] for k, v in got.items() if v == (None, None)} == {"C", "D"}
    assert sorted(r.Country for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == ["C", "D", "D"]
