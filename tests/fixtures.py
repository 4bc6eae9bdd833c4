"""The small hand-made store: five products, six categories, four orders."""

from __future__ import annotations

import datetime

from shopflow import schema as S
from shopflow.sources.store import Store

D = datetime.date


def small_store(spark) -> Store:
    rows = {
        "product": [(1, "Green Tea", 4.5), (2, "Black Tea", 3.25), (3, "Espresso", 7.0),
                    (4, "Teapot", 19.75), (5, "Mug", 6.0)],
        "category": [(1, "Tea"), (2, "Drinks"), (3, "Coffee"), (4, "Teaware"), (5, "Gifts"), (6, "Seasonal")],
        "product_category": [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 2), (5, 3, 3), (6, 3, 2), (7, 4, 4),
                             (8, 4, 5), (9, 5, 5), (10, 3, 3)],
        "shop_order": [(1, 29.5, "COMPLETE", D(2024, 1, 5), "ana@example.com", None),
                       (2, 32.75, "PENDING", D(2024, 1, 6), "ana@example.com", None),
                       (3, 18.5, "CREATED", D(2024, 1, 7), "bo@example.com", None),
                       (4, 35.0, "COMPLETE", D(2024, 1, 8), "bo@example.com", None)],
        "order_line": [(1, 1, 1, 2), (2, 1, 3, 1), (3, 1, 1, 3), (4, 2, 2, 4), (5, 2, 4, 1), (6, 3, 3, 2),
                       (7, 3, 1, 1), (8, 4, 3, 5)],
        "escrow": [],
        "account": [(1, "Shop", "Owner", "owner@shop.example", "c0")],
        "account_role": [(1, 1, 3)],
    }
    return Store(**{n: spark.createDataFrame(rows[n], S.STORE_TABLES[n]) for n in S.STORE_TABLES})
