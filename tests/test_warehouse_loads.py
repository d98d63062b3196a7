"""Tables that later loads extend: customer versions and the retail star schema."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from ledgerflow.plans.customers import queries as customers
from ledgerflow.plans.retail import queries as retail
from ledgerflow.plans.sql import load_sql
from ledgerflow.tables.catalog import Warehouse

from .compare import assert_matches_sql


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, f"loads_{uuid.uuid4().hex[:8]}", scratch)


def customer(key, customer_id, address, phone="1"):
    """A made-up customer state."""
    return (key, customer_id, "Ann", "a@example.org", address, None, True, 1, dt.date(2026, 1, 1), phone, "D", "01", "C", "L")


def test_versions_follow_changes_and_a_second_load_adds_none(spark, warehouse):
    def load(*rows):
        table = customers.load_history(warehouse, spark.createDataFrame(rows, customers.CUSTOMER_SOURCE_SCHEMA))
        return sorted((r.customer_id, r.version, r.first_key, r.is_current, r.address_of_customer) for r in table.collect())

    first = [customer(1, 7, "A"), customer(2, 7, "A"), customer(3, 7, "B"), customer(9, 7, "A"), customer(4, 8, "A"),
             customer(5, 8, "a"), customer(6, 8, "NULL"), customer(6, 8, "C", phone="")]
    versions = [(7, 1, 1, False, "A"), (7, 2, 3, False, "B"), (7, 3, 9, True, "A"), (8, 1, 4, False, "A"), (8, 2, 5, True, "a")]
    assert load(*first) == versions
    assert load(*first) == versions
    assert load(customer(10, 7, "A"), customer(11, 8, "D"), customer(12, 9, "N")) == [
        *versions[:4], (8, 2, 5, False, "a"), (8, 3, 11, True, "D"), (9, 1, 12, True, "N")]


def test_history_matches_its_sql_definition(spark, medium_dir):
    assert_matches_sql(customers.customer_history(spark, medium_dir), medium_dir,
                       load_sql("ledgerflow.plans.customers", "customer_history"))


def line(order, product, name, customer_id=1.0, country="France"):
    return order, product, name, 2, dt.datetime(2026, 3, 1), 1.5, customer_id, country


def test_dimension_keys_survive_later_loads(spark, warehouse):
    def load(*rows):
        return retail.load_star(warehouse, spark.createDataFrame(rows, retail.RETAIL_SCHEMA)).collect()

    first = [line("1", "p", "new name"), line("2", "p", "b"), line("3", "p", "b"), line("4", "q", "z"), line("5", "q", "a", 2.0),
             line("6", "Q", "z", 1.0, "Spain")]
    rows = load(*first)
    assert len(rows) == 6
    assert {(r.ProductID, r.product_name) for r in rows} == {("p", "b"), ("q", "a"), ("Q", "z")}
    products, buyers = ({(r[natural], r.Country if natural == "CustomerID" else None): r[key] for r in rows}
                        for natural, key in (("ProductID", "product_key"), ("CustomerID", "customer_key")))
    assert len(set(products.values())) == 3 and len(set(buyers.values())) == 3
    assert sorted(load(*first)) == sorted(rows)
    later = load(line("9", "n", "x", 3.0), line("8", "q", "renamed"))
    assert {r.ProductID: r.product_key for r in later}["q"] == products["q", None]
    assert {r.product_key for r in later if r.ProductID == "n"}.isdisjoint(products.values())
    assert {r.customer_key for r in later if r.CustomerID == 3.0}.isdisjoint(buyers.values())
    assert warehouse.table("dim_product").count() == 4


def test_star_schema_holds_every_line(spark, medium_dir):
    star = retail.retail_star_schema(spark, medium_dir)
    assert_matches_sql(star.drop("product_key", "customer_key"), medium_dir, load_sql("ledgerflow.plans.retail", "retail_star_lines"))


def test_basket_pairs_at_exactly_the_least_share(spark):
    # 200 made-up orders: a and b share 2 of them (1%), a and c only one.
    baskets = {"1": "ab", "2": "aabc", "3": "ac"} | {str(n): "a" for n in range(4, 201)} | {"C9": "ab"}
    baskets["3"] = "a"
    rows = [line(order, product, str(n)) for order, products in baskets.items() for n, product in enumerate(products)]
    got = retail.basket_pairs(spark.createDataFrame(rows, retail.RETAIL_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("a", "b", 200, 2, 2, 1.0)]


@pytest.mark.parametrize("name", ["retail_basket_pairs", "retail_cancellation_rate"])
def test_retail_reports_match_their_sql_definitions(spark, medium_dir, name):
    assert_matches_sql(getattr(retail, name)(spark, medium_dir), medium_dir, load_sql("ledgerflow.plans.retail", name))
