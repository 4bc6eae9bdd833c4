import math

import pyarrow.parquet as pq
import pytest
from shopflow.operators.sequence import running_sum
from shopflow.sources.store import read_table


def _load(folder):
    t = {n: pq.read_table(f"{folder}/{n}.parquet").to_pandas()
         for n in ["order_event", "shop_order", "escrow", "account", "account_role"]}
    events = t["order_event"].sort_values("seq", kind="stable").to_dict("records")
    for e in events:
        for k in ("balance", "wallet", "auth_error", "body"):
            if isinstance(e[k], float) and math.isnan(e[k]):
                e[k] = None
    orders = {int(r.id): {"status": r.status, "amount": r.amount} for r in t["shop_order"].itertuples()}
    escrows = {int(r.order_id): {"customer": r.customer, "paid": bool(r.paid), "courier_set": bool(r.courier_set),
                                 "courier": r.courier} for r in t["escrow"].itertuples()}
    acc, role = t["account"], t["account_role"]

    def emails(rid):
        ids = set(role[role.role_id == rid].account_id)
        return {e.lower() for i, e in zip(acc.id, acc.email) if i in ids}
    return events, orders, escrows, emails(1), emails(2)


def test_running_sum_across_slices(spark):
    rows = [(k, i, i * i - 40) for k in "ab" for i in range(-5, 30)]
    got = running_sum(spark.createDataFrame(rows, "k string, i long, v long"), "i", "v", "total", ["k"], width=4).collect()
    assert {(r.k, r.i): r.total for r in got} == {(k, i): sum(j * j - 40 for j in range(-5, i + 1)) for k, i, _ in rows}
