import numpy as np
import pytest

from shopflow.operators.segments import customer_segments
from shopflow.sources.store import read_store


def test_few_kinds_of_customers(spark, medium):
    store = read_store(spark, medium)
    orders = store.shop_order.where("id <= 40").selectExpr(
        "id", "double(id % 3) AS amount", "status", "DATE '2024-01-01' AS date_created", "concat('c', id, '@x.org') AS email", "address")
    got = {(r.total_amount, r.segment) for r in customer_segments(store.with_tables(shop_order=orders)).collect()}
    assert got == {(2.0, 1), (1.0, 2), (0.0, 3)}
    assert customer_segments(store.with_tables(shop_order=orders.limit(0))).isEmpty()
