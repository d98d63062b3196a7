"""Customer jobs: tokens, database extract and load, CSV inference, address conflicts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from ledgerflow.plans.customers import queries as q
from ledgerflow.plans.sql import load_sql

from .compare import assert_matches_sql, assert_rows_equal, duck

PKG = "ledgerflow.plans.customers"


@pytest.mark.parametrize("name", ["normalize_missing", "customer_address_conflicts"])
def test_query_matches_sql_definition(spark, medium_dir, name):
    assert_matches_sql(getattr(q, name)(spark, medium_dir), medium_dir, load_sql(PKG, name))


def test_normalize_is_idempotent_and_keeps_leading_zeros(spark):
    # Made-up customer rows for the test.
    rows = [(1, "NA", " NA", "00123", "Null"), (2, "", "n/a", "#N/A N/A", "x")]
    df = spark.createDataFrame(rows, "k long, a string, b string, c string, d string")
    from ledgerflow.functions.missing import normalize_missing
    once = normalize_missing(df)
    twice = normalize_missing(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r["k"]: tuple(r)[1:] for r in once.collect()}
    assert got == {1: (None, " NA", "00123", "Null"), 2: (None, None, None, "x")}
