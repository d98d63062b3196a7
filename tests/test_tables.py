"""Tables: namespaces, create-if-missing, appends with serial ids, literal rows, lookups,
rules added and dropped, views that follow published snapshots."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.relational import literal_rows, scalar_lookup
from ledgerflow.operators.rules import check_rule
from ledgerflow.plans.trades.practice import seed_practice_trades
from ledgerflow.tables.catalog import RuleViolation, Warehouse
from ledgerflow.tables.spec import TableSpec


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, f"tables_{uuid.uuid4().hex[:8]}")


def test_seed_reruns_append_with_new_ids(wh):
    rows = [("QAA", "BUY", "12.25", "3"), ("QBB", "SELL", "7.5", "2")]  # made-up trades
    first = seed_practice_trades(wh, rows)
    assert sorted(r["id"] for r in first.collect()) == [1, 2]
    again = seed_practice_trades(wh, rows)
    assert sorted(r["id"] for r in again.collect()) == [1, 2, 3, 4]
    assert [r["price"] for r in again.filter("stock_id = 'QAA'").collect()] == [12.25, 12.25]


def test_literal_rows_refuse_text_in_numbers(spark):
    schema = T.StructType([T.StructField("p", T.DoubleType())])
    assert literal_rows(spark, [("2725.80",)], schema).first()[0] == 2725.8
    with pytest.raises(Exception):
        literal_rows(spark, [("abc",)], schema).collect()


def test_append_rejects_key_clash_and_keeps_table(wh, spark):
    spec = TableSpec("t", T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())]),
                     key=("k",))
    wh.create_table(spec, spark.createDataFrame([(1, "a")], spec.schema))
    with pytest.raises(RuleViolation):
        wh.append("t", spark.createDataFrame([(1, "b")], spec.schema))
    wh.append("t", spark.createDataFrame([(2, "c")], spec.schema))
    assert sorted(map(tuple, wh.table("t").collect())) == [(1, "a"), (2, "c")]


def test_scalar_lookup_is_null_without_match(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id long, price double")
    got = spark.range(1).select(scalar_lookup(df, "id", 2, "price").alias("a"),
                                scalar_lookup(df, "id", 9, "price").alias("b")).first()
    assert (got["a"], got["b"]) == (20.0, None)


def test_rules_added_only_when_all_rows_pass_and_dropped_by_name(wh, spark):
    spec = TableSpec("t", T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())]))
    wh.create_table(spec, spark.createDataFrame([(1, "BUY"), (2, "B")], spec.schema))
    buy_sell = check_rule("buy_sell", "v IN ('BUY', 'SELL')", ["v"])
    assert [tuple(r) for r in wh.add_rules("t", [buy_sell], key="k").collect()] == [("buy_sell", 2)]
    assert wh.spec("t").rules == ()
    not_empty = check_rule("not_empty", "v <> ''", ["v"])
    assert wh.add_rules("t", [not_empty], key="k").count() == 0
    assert [r.name for r in wh.spec("t").rules] == ["not_empty"]
    wh.drop_rule("t", "not_empty")
    assert wh.spec("t").rules == ()


def test_view_follows_published_snapshot_and_stored_result_waits_for_refresh(wh, spark):
    spec = TableSpec("t", T.StructType([T.StructField("k", T.LongType())]))
    wh.create_table(spec, spark.createDataFrame([(1,), (2,)], spec.schema))
    wh.create_view("v", f"SELECT count(*) AS n FROM {wh.fqn('t')}")
    wh.materialize("m", f"SELECT count(*) AS n FROM {wh.fqn('t')}")
    wh.publish("t", spark.createDataFrame([(1,), (2,), (3,)], spec.schema))
    assert wh.table("v").first()["n"] == 3
    assert wh.table("m").first()["n"] == 2
    assert wh.refresh("m").first()["n"] == 3
    wh.materialize("m", f"SELECT count(*) AS n FROM {wh.fqn('t')}")
    assert wh.table("m").first()["n"] == 3


def test_truncate_refuses_referenced_table_without_cascade(wh, spark):
    from ledgerflow.tables.spec import ForeignKey
    parent = TableSpec("p", T.StructType([T.StructField("k", T.StringType())]), key=("k",))
    child = TableSpec("c", T.StructType([T.StructField("k", T.StringType())]),
                      foreign_keys=(ForeignKey("fk", "k", "p", "k"),))
    wh.create_table(parent, spark.createDataFrame([("a",)], parent.schema))
    wh.create_table(child, spark.createDataFrame([("a",)], child.schema))
    with pytest.raises(RuleViolation):
        wh.truncate("p")
    assert sorted(wh.truncate("p", cascade=True)) == ["c", "p"]
    assert wh.table("c").count() == 0 and wh.table("p").count() == 0
    with pytest.raises(RuleViolation):
        wh.append("c", spark.createDataFrame([("zz",)], child.schema))


def test_ids_of_deleted_rows_are_not_issued_again(wh, spark):
    spec = TableSpec("t", T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())]), key=("k",), serial="k")
    wh.create_table(spec, spark.createDataFrame([(1, "a"), (7, "b")], spec.schema))
    wh.publish("t", wh.table("t").filter("k < 7"), changed=[])
    assert wh.high_water("t") == 7
    wh.publish("t", spark.createDataFrame([(9, "a")], spec.schema), changed=["k"])
    assert wh.high_water("t") == 9
