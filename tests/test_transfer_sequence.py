"""Sequential transfers against a plain one-by-one replay of the whole request log."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from ledgerflow.operators.components import connected_components
from ledgerflow.plans.sql import load_sql

from .compare import duck


def half_away(x: float) -> int:
    return int(Decimal(repr(float(x))).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def brute_force(data_dir: str) -> list[tuple]:
    _, trades = duck(data_dir, f"SELECT transaction_id, quantity, price FROM ({load_sql('ledgerflow.plans.trades', 'valid_trades')})")
    _, requests = duck(data_dir, "SELECT DISTINCT request_id, from_id, to_id, debit, credit, requested_at "
                                 "FROM transfer_requests ORDER BY requested_at, request_id")
    quantity = {t: qt for t, qt, _ in trades}
    price = {t: float(p) for t, _, p in trades}
    out = []
    for rid, f, t, debit, credit, _ in requests:
        ok = t is not None and f in quantity and t in quantity and f != t and debit > 0 and credit > 0 \
            and quantity[f] >= debit
        if ok:
            nf, nt = half_away(quantity[f] - debit), half_away(quantity[t] + credit)
            ok = nf > 0 and price[f] > nf and nt > 0 and price[t] > nt
            if ok:
                quantity[f], quantity[t] = nf, nt
        out.append((rid, ok, quantity.get(f), quantity.get(t)))
    return out


def test_components_of_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 5), (6, 6), (7, 3)], "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 4: 4, 5: 4, 6: 6}
