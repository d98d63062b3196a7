"""Running totals, neighbouring rows and overlapping ranges, cut into tiny blocks, against plain loops."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.operators.ordered import overlaps, previous_value, running_total
from ledgerflow.plans.sql import load_sql
from ledgerflow.plans.trades import queries as trades

from .compare import assert_matches_sql


def test_totals_and_neighbours_cross_block_borders(spark):
    rng = random.Random(1)
    rows = [(g, n, rng.randint(0, 9)) for g in "ab" for n in rng.sample(range(-40, 60), 35)]
    df = spark.createDataFrame(rows, "g string, n long, x long")
    both = previous_value(running_total(df, ["g"], ["n"], "x", "total", block=7), ["g"], ["n"], F.col("x"), "before", block=7)
    for g, n, x, total, before in both.collect():
        earlier = sorted((m, y) for h, m, y in rows if h == g and m < n)
        assert total == sum(y for _, y in earlier)
        assert before == (earlier[-1][1] if earlier else None)


def test_overlaps_equal_comparing_all_pairs(spark):
    rng = random.Random(2)

    def side(first_id, groups):
        rows = []
        for g in groups:
            start = 0
            for _ in range(rng.randint(3, 12)):
                size = rng.choice([1, 2, 3, 50])
                rows.append((g, start, size, first_id + len(rows)))
                start += size
        return rows

    left, right = side(0, "abc"), side(1000, "bcd")
    got = overlaps(spark.createDataFrame(left, "g string, start long, size long, l long"),
                   spark.createDataFrame(right, "g string, start long, size long, r long"), "g", "l", "r", block=10)
    want = {(g, i, j, min(s + n, t + m) - max(s, t)) for g, s, n, i in left for h, t, m, j in right
            if g == h and min(s + n, t + m) > max(s, t)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_shares_are_matched_first_in_first_out(spark):
    # Made-up trades: 10 + 5 shares bought, 4 + 20 sold; a short sale and another ticker take no part.
    rows = [(1, "AAA", "BUY", 100.0, 10), (2, "AAA", "SELL", 80.0, 4), (3, "AAA", "BUY", 25.0, 5), (4, "AAA", "SELL", 100.0, 20),
            (5, "AAA", "SHORT", 99.0, 3), (6, "BBB", "BUY", 99.0, 3)]
    got = trades.match_lots(spark.createDataFrame(rows, "transaction_id long, tickerSymbol string, tradeType string, price float, quantity int"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("AAA", 1, 2, 4, 40.0, 80.0), ("AAA", 1, 4, 6, 60.0, 30.0), ("AAA", 3, 4, 5, 25.0, 25.0)]


def test_matches_of_all_trades_follow_the_sql_definition(spark, medium_dir):
    assert_matches_sql(trades.trade_lot_matching(spark, medium_dir), medium_dir, load_sql("ledgerflow.plans.trades", "trade_lot_matching"))


def test_constant_update_returns_whole_rows_or_changes_nothing(spark, medium_dir):
    sql = load_sql("ledgerflow.plans.trades", "update_constant_returning")
    assert_matches_sql(trades.update_constant_returning(spark, medium_dir), medium_dir, sql)
    assert trades.update_constant_returning(spark, medium_dir, ticker="no such ticker").isEmpty()
