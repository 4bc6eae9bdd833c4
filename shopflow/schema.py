"""Declared schemas of the store tables and the raw request logs."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, I, B = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Store snapshot.  The third element says whether the column may hold NULL.
CATEGORY = _struct(("id", L, False), ("name", S, False))
PRODUCT = _struct(("id", L, False), ("name", S, False), ("price", D, False))
PRODUCT_CATEGORY = _struct(("id", L, False), ("product_id", L, False), ("category_id", L, False))
ACCOUNT = _struct(("id", L, False), ("forename", S, False), ("surname", S, False),
                  ("email", S, False), ("credential", S, False))
ACCOUNT_ROLE = _struct(("id", L, False), ("account_id", L, False), ("role_id", L, False))
SHOP_ORDER = _struct(("id", L, False), ("amount", D, False), ("status", S, False),
                     ("date_created", T.DateType(), False), ("email", S, False), ("address", S, True))
ORDER_LINE = _struct(("id", L, False), ("order_id", L, False), ("product_id", L, False),
                     ("quantity", I, True))
ESCROW = _struct(("order_id", L, False), ("amount", L, False), ("customer", S, False),
                 ("owner", S, False), ("courier", S, True), ("paid", B, False),
                 ("courier_set", B, False))

# Raw logs, as the services receive them.
CATALOG_UPLOAD = _struct(("upload_id", L, False), ("ts", T.TimestampType(), False),
                         ("email", S, False), ("file_name", S, True), ("content", S, True))
ORDER_REQUEST = _struct(("request_id", L, False), ("ts", T.TimestampType(), False),
                        ("email", S, False), ("body", S, True))
ORDER_EVENT = _struct(("seq", L, False), ("ts", T.TimestampType(), False), ("kind", S, False),
                      ("email", S, False), ("body", S, True), ("wallet", S, True),
                      ("balance", L, True), ("auth_error", S, True))
AUTH_REQUEST = _struct(("request_id", L, False), ("ts", T.TimestampType(), False),
                       ("kind", S, False), ("forename", S, True), ("surname", S, True),
                       ("email", S, True), ("password", S, True), ("credential", S, True))

STORE_TABLES: dict[str, T.StructType] = {
    "product": PRODUCT,
    "category": CATEGORY,
    "product_category": PRODUCT_CATEGORY,
    "shop_order": SHOP_ORDER,
    "order_line": ORDER_LINE,
    "escrow": ESCROW,
    "account": ACCOUNT,
    "account_role": ACCOUNT_ROLE,
}

LOG_TABLES: dict[str, T.StructType] = {
    "catalog_upload": CATALOG_UPLOAD,
    "order_request": ORDER_REQUEST,
    "order_event": ORDER_EVENT,
    "auth_request": AUTH_REQUEST,
}

ALL_TABLES = {**STORE_TABLES, **LOG_TABLES}

# Role ids seeded in the account database, with their names.
ROLE_NAMES = {1: "customer", 2: "courier", 3: "owner"}
CUSTOMER, COURIER, OWNER = 1, 2, 3

# Longest string a stored VARCHAR column accepts.
MAX_STRING_LENGTH = 256

# Order statuses.
CREATED, PENDING, COMPLETE = "CREATED", "PENDING", "COMPLETE"
