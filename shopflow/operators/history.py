"""Order history: the nested view a customer sees, and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key, iso_midnight
from shopflow.schema import CREATED
from shopflow.operators.skew import spread_join
from shopflow.sources.store import Store


def first_order_lines(store: Store) -> DataFrame:
    """One row per (order, product): its lowest-id line, that line's quantity and the line count.

    History shows a product repeated on an order once, with the first line's
    quantity.  ``min_by`` is a partial aggregate, so this is skew safe.
    """
    return (store.order_line.groupBy("order_id", "product_id")
            .agg(F.min("id").alias("line_id"),
                 F.min_by("quantity", "id").alias("quantity"),
                 F.count(F.lit(1)).cast("int").alias("lines")))


FIRST_ORDER_LINES_SQL = """
SELECT order_id, product_id, MIN(id) AS line_id, arg_min_null(quantity, id) AS quantity,
       CAST(COUNT(*) AS INTEGER) AS lines
FROM order_line GROUP BY order_id, product_id
"""


def repeated_order_products(store: Store) -> DataFrame:
    """(order, product) pairs on two or more lines, with the total the history hides."""
    return (store.order_line.groupBy("order_id", "product_id")
            .agg(F.count(F.lit(1)).cast("int").alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
                 F.min_by("quantity", "id").alias("shown_quantity"))
            .where(F.col("lines") >= 2))


REPEATED_ORDER_PRODUCTS_SQL = """
SELECT order_id, product_id, CAST(COUNT(*) AS INTEGER) AS lines,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       arg_min_null(quantity, id) AS shown_quantity
FROM order_line GROUP BY order_id, product_id HAVING COUNT(*) >= 2
"""


def product_categories(store: Store) -> DataFrame:
    """Distinct category names per product, sorted in binary order; empty without links."""
    names = (store.product_category
             .join(store.category.select(F.col("id").alias("category_id"), "name"), "category_id")
             .groupBy("product_id").agg(F.array_sort(F.collect_set("name")).alias("categories")))
    return (store.product.select(F.col("id").alias("product_id"))
            .join(names, "product_id", "left")
            .select("product_id", F.coalesce("categories", F.array().cast("array<string>"))
                    .alias("categories")))


PRODUCT_CATEGORIES_SQL = """
SELECT p.id AS product_id,
       COALESCE((SELECT list_sort(list(DISTINCT c.name)) FROM product_category pc
                 JOIN category c ON c.id = pc.category_id WHERE pc.product_id = p.id), []) AS categories
FROM product p
"""


def order_history(store: Store, email: str | None = None) -> DataFrame:
    """Every order with its products (sorted by id), their categories and first-line quantity.

    With ``email`` only that customer's orders (e-mail ignoring case) are built;
    the filter reaches the order scan and, through the join, the order lines.
    """
    if email is not None:
        mine = store.shop_order.where(email_key(F.col("email")) == email.lower())
        store = store.with_tables(shop_order=mine,
                                  order_line=store.order_line.join(mine.select(F.col("id").alias("order_id")),
                                                                   "order_id", "left_semi"))
    firsts = first_order_lines(store).select("order_id", "product_id", "quantity")
    products = store.product.select(F.col("id").alias("product_id"), "name", "price") \
        .join(product_categories(store), "product_id")
    items = (spread_join(firsts, products, "product_id", like=store.order_line)
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "product_id", "categories", "name", "price", "quantity"))).alias("items")))
    product_type = "array<struct<categories:array<string>,name:string,price:double,quantity:int>>"
    return (store.shop_order.select(F.col("id").alias("order_id"), "email", "amount", "status",
                                    "date_created")
            .join(items, "order_id", "left")
            .select("email", "order_id",
                    F.coalesce(F.transform("items", lambda x: F.struct(
                        x["categories"].alias("categories"), x["name"].alias("name"),
                        x["price"].alias("price"), x["quantity"].alias("quantity"))),
                        F.array().cast(product_type)).alias("products"),
                    F.col("amount").alias("price"), "status",
                    iso_midnight(F.col("date_created")).alias("timestamp")))


def order_history_json(store: Store) -> DataFrame:
    """One JSON document per customer (e-mail ignoring case): {"orders": [...]} by order id.

    A NULL quantity is left out of its product object.
    """
    history = order_history(store)
    per_customer = (history.groupBy(email_key(F.col("email")).alias("email_key"))
                    .agg(F.array_sort(F.collect_list(F.struct(
                        "order_id", "products", "price", "status", "timestamp"))).alias("orders")))
    doc = F.to_json(F.struct(F.transform("orders", lambda o: F.struct(
        o["products"].alias("products"), o["price"].alias("price"),
        o["status"].alias("status"), o["timestamp"].alias("timestamp"))).alias("orders")),
        {"ignoreNullFields": "true"})
    return per_customer.select("email_key", doc.alias("doc"))


def courier_backlog(store: Store) -> DataFrame:
    """Orders waiting for a courier (status CREATED), paid or not."""
    return store.shop_order.where(F.col("status") == CREATED).select("id", "email")


COURIER_BACKLOG_SQL = "SELECT id, email FROM shop_order WHERE status = 'CREATED'"
