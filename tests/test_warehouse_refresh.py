"""The nightly refresh of four tables: counts worked out by hand, and all or nothing."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from ledgerflow.plans.customers.queries import CUSTOMER_SOURCE_SCHEMA
from ledgerflow.plans.retail.queries import RETAIL_SOURCE_COLUMNS
from ledgerflow.plans.taxi.queries import TAXI_SCHEMA
from ledgerflow.plans.warehouse.queries import refresh_warehouse
from ledgerflow.tables.catalog import RuleViolation, Warehouse

TABLES = ["taxi_trips", "customer_detail", "online_retail", "artists"]


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, f"nightly_{uuid.uuid4().hex[:8]}", scratch)


def trip(fare, passengers=1.0):
    at = dt.datetime(2026, 1, 1, 8)
    return (1, at, at, passengers, 2.0, 1.0, "N", 4, 5, 1, fare, 0.0, 0.5, 1.0, 0.0, 1.0, 9.0, 2.5, 0.0)


def customer(key, name="Ann", phone="1"):
    """A made-up customer."""
    return (key, 7, name, "a@example.org", "A", None, True, 1, dt.date(2026, 1, 1), phone, "D", "01", "C", "L")


def line(price, customer_id="17850", quantity="6"):
    return "536365", "85123A", "HOLDER", quantity, "12/1/2010 8:26", price, customer_id, "France"


def page(page_id, *artists, status=200, body=None):
    """A made-up answer of the artist search."""
    items = [{"external_urls": {"spotify": "u"}, "followers": {"total": 3}, "genres": genres, "id": name, "name": name,
              "popularity": 5, "type": "artist"} for name, genres in artists]
    return page_id, status, body or json.dumps({"artists": {"items": items}})


def refresh(spark, warehouse, scratch, customers, fare=5.0, quantity="6"):
    nan = float("nan")
    report = refresh_warehouse(
        warehouse,
        spark.createDataFrame([trip(fare), trip(fare), trip(nan), trip(nan), trip(fare, None), trip(7.0)], TAXI_SCHEMA),
        spark.createDataFrame(customers, CUSTOMER_SOURCE_SCHEMA),
        # 2.55 and 2.550 are equal once they are numbers.
        spark.createDataFrame([line("2.55", quantity=quantity), line("2.550"), line("3", "NaN"), line("3")],
                              ", ".join(f"{c} string" for c in RETAIL_SOURCE_COLUMNS)),
        spark.createDataFrame([page(1, ("x", ["pop"]), ("y", [])), page(2, ("x", ["pop"])), page(3, ("z", ["pop"]), status=500),
                               page(4, body='{"artists": ')], "page_id long, http_status int, body string"),
        f"{scratch}/quarantine-{uuid.uuid4().hex[:8]}")
    return sorted(tuple(r) for r in report.collect())


def contents(warehouse):
    return {name: sorted(map(str, warehouse.table(name).collect())) for name in TABLES}


# Customers 1 and 2 differ only in the dropped key; the third lacks a phone number.
CUSTOMERS = [customer(1), customer(2), customer(3, phone="N/A")]


def test_a_failing_load_leaves_all_tables_as_they_were(spark, warehouse, scratch):
    with pytest.raises(RuleViolation):
        refresh(spark, warehouse, scratch, [customer(1, name="x" * 300)])
    assert warehouse.table_names() == []
    refresh(spark, warehouse, scratch, CUSTOMERS)
    before = contents(warehouse)
    with pytest.raises(RuleViolation):
        refresh(spark, warehouse, scratch, [customer(1, name="x" * 300)], fare=6.0)
    with pytest.raises(Exception, match="six"):
        refresh(spark, warehouse, scratch, CUSTOMERS, fare=6.0, quantity="six")
    assert contents(warehouse) == before


@pytest.mark.parametrize("loaded_before", [True, False])
def test_tables_switched_before_a_failure_go_back(spark, warehouse, scratch, monkeypatch, loaded_before):
    if loaded_before:
        refresh(spark, warehouse, scratch, CUSTOMERS)
    before = contents(warehouse) if loaded_before else None
    switch, calls = Warehouse._make_current, []

    def third_fails(self, snapshot):
        calls.append(snapshot.spec.name)
        if len(calls) == 3:
            raise OSError("catalog unreachable")
        switch(self, snapshot)

    monkeypatch.setattr(Warehouse, "_make_current", third_fails)
    with pytest.raises(OSError):
        refresh(spark, warehouse, scratch, CUSTOMERS, fare=6.0)
    assert contents(warehouse) == before if loaded_before else warehouse.table_names() == []
