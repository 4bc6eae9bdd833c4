"""Golden cases on the small hand-made store."""

import datetime
import json

import pytest

from shopflow import schema as S
from shopflow.operators import money, search
from tests.fixtures import small_store

# made-up wallets standing for the customer (A), a stranger (B) and two couriers (C, D)
A, B, C, D = ("0x" + ch * 40 for ch in "abcd")


@pytest.mark.parametrize("name,category,products,categories", [
    (None, None, [1, 2, 3, 4, 5], ["Coffee", "Drinks", "Gifts", "Seasonal", "Tea", "Teaware"]),
    ("", "tea", [1, 2, 4], ["Tea"]),
    ("tea", None, [1, 2, 4], ["Drinks", "Gifts", "Tea", "Teaware"]),
    ("tea", "gift", [1, 2, 4], ["Gifts"]),
    ("tea", "coffee", [1, 2, 4], []),
    ("m_g", None, [5], ["Gifts"]),
])
def test_search_branches(spark, name, category, products, categories):
    store = small_store(spark)
    got = search.search_products(store, name, category).orderBy("id").collect()
    assert [r.id for r in got] == products
    assert sorted(r.name for r in search.search_categories(store, name, category).collect()) == categories
    if name is None and category is None:
        assert got[2].categories == ["Coffee", "Drinks"]


def test_settlement_shares(spark):
    store = small_store(spark)
    escrow = spark.createDataFrame([(1, 29, A, B, C, True, True), (4, 35, A, B, D, True, True),
                                    (2, 32, A, B, C, True, True)], S.ESCROW)
    got = {r.order_id: (r.amount, r.owner_share, r.courier_share, r.remainder)
           for r in money.payout_settlement(store.with_tables(escrow=escrow)).collect()}
    assert got == {1: (29, 23, 5, 1), 4: (35, 28, 7, 0)}


def test_settlement_overflow_is_an_error(spark):
    store = small_store(spark)
    escrow = spark.createDataFrame([(1, 2 ** 62, A, B, C, True, True)], S.ESCROW)
    with pytest.raises(Exception):
        money.payout_settlement(store.with_tables(escrow=escrow)).collect()
