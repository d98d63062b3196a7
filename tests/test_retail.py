"""Retail jobs: Latin-1 CSV round trip, typed load, country sales and top products."""

from __future__ import annotations

import uuid

import pytest

from ledgerflow.plans.retail import queries as q
from ledgerflow.plans.sql import load_sql

from .compare import assert_matches_sql

PKG = "ledgerflow.plans.retail"


@pytest.mark.parametrize("name", ["retail_sales_by_country", "retail_top_products", "retail_customer_summary"])
def test_query_matches_sql_definition(spark, medium_dir, name):
    assert_matches_sql(getattr(q, name)(spark, medium_dir), medium_dir, load_sql(PKG, name))
