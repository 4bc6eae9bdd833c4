"""Sales statistics: units sold and waiting per product, category rankings.

Each job aggregates order lines per product first (a partial, map-side
aggregation, so a best-selling product never lands whole in one task) and
only then joins the small per-product result to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ids import number_rows
from shopflow.schema import COMPLETE
from shopflow.sources.store import Store


def sales_lines(store: Store) -> DataFrame:
    """Order lines joined to their product and order; lines missing either are dropped."""
    lines = store.order_line.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity")
    orders = store.shop_order.select(F.col("id").alias("order_id"), "status")
    products = store.product.select(F.col("id").alias("product_id"), "name")
    return (lines.join(orders, "order_id").join(products, "product_id")
            .select("order_id", "line_id", "product_id", "name", "quantity", "status"))


SALES_LINES_SQL = """
SELECT l.order_id, l.id AS line_id, l.product_id, p.name, l.quantity, o.status
FROM order_line l JOIN shop_order o ON o.id = l.order_id JOIN product p ON p.id = l.product_id
"""


def units_by_status(order_line: DataFrame, shop_order: DataFrame) -> DataFrame:
    """(product_id, sold, waiting) over lines whose order exists; NULL quantities skipped."""
    lines = order_line.where(F.col("quantity").isNotNull()).select("order_id", "product_id", "quantity")
    orders = shop_order.select(F.col("id").alias("order_id"), "status")
    done = F.col("status") == COMPLETE
    return (lines.join(orders, "order_id")
            .groupBy("product_id")
            .agg(F.sum(F.when(done, F.col("quantity")).otherwise(0)).alias("sold"),
                 F.sum(F.when(~done, F.col("quantity")).otherwise(0)).alias("waiting")))


def named_statistics(per_product: DataFrame, product: DataFrame) -> DataFrame:
    """Product names with positive totals."""
    return (per_product.where((F.col("sold") > 0) | (F.col("waiting") > 0))
            .join(product.select(F.col("id").alias("product_id"), "name"), "product_id")
            .select("name", F.col("sold").cast("bigint"), F.col("waiting").cast("bigint")))


def product_statistics(store: Store) -> DataFrame:
    """Units sold (status COMPLETE) and waiting (any other status) per ordered product."""
    return named_statistics(units_by_status(store.order_line, store.shop_order), store.product)


PRODUCT_STATISTICS_SQL = """
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status <> 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS waiting
FROM order_line l JOIN shop_order o ON o.id = l.order_id JOIN product p ON p.id = l.product_id
WHERE l.quantity IS NOT NULL
GROUP BY p.id, p.name
HAVING SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) > 0
    OR SUM(CASE WHEN o.status <> 'COMPLETE' THEN l.quantity ELSE 0 END) > 0
"""


def _completed_lines(store: Store) -> DataFrame:
    orders = store.shop_order.where(F.col("status") == COMPLETE).select(F.col("id").alias("order_id"))
    return store.order_line.join(orders, "order_id")


def _links(store: Store) -> DataFrame:
    """product_category links whose category exists, with the category name."""
    return store.product_category.join(
        store.category.select(F.col("id").alias("category_id"), "name"), "category_id")


def category_sales_lines(store: Store) -> DataFrame:
    """Completed lines fanned out to every category link of their product."""
    lines = _completed_lines(store).select(F.col("id").alias("line_id"), "product_id", "quantity")
    links = _links(store).select(F.col("id").alias("link_id"), "product_id", "name")
    return lines.join(links, "product_id").select("line_id", "link_id", "name", "product_id", "quantity")


CATEGORY_SALES_LINES_SQL = """
SELECT l.id AS line_id, pc.id AS link_id, c.name, l.product_id, l.quantity
FROM order_line l JOIN shop_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
JOIN product_category pc ON pc.product_id = l.product_id JOIN category c ON c.id = pc.category_id
"""


def completed_units_per_product(store: Store) -> DataFrame:
    """(product_id, units) over completed lines; units is NULL when every quantity is NULL."""
    return _completed_lines(store).groupBy("product_id").agg(F.sum("quantity").alias("units"))


def category_delivered(store: Store) -> DataFrame:
    """Delivered units per category name, over names reached by a completed line.

    Lines are summed per product before the fan-out to links, so the join
    multiplies per-product totals instead of every order line.
    """
    return category_delivered_from(completed_units_per_product(store), store)


def category_delivered_from(per_product: DataFrame, store: Store) -> DataFrame:
    """Category totals from per-product completed units (product_id, units)."""
    return (per_product.join(_links(store).select("product_id", "name"), "product_id")
            .groupBy("name")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("delivered")))


CATEGORY_DELIVERED_SQL = """
SELECT c.name, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS delivered
FROM order_line l JOIN shop_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
JOIN product_category pc ON pc.product_id = l.product_id JOIN category c ON c.id = pc.category_id
GROUP BY c.name
"""


def unsold_categories(store: Store) -> DataFrame:
    """Category rows whose exact name no completed line reaches."""
    sold = category_delivered(store).select("name")
    return store.category.join(sold, "name", "left_anti").select("id", "name")


UNSOLD_CATEGORIES_SQL = """
SELECT id, name FROM category
WHERE name NOT IN (
  SELECT c.name FROM order_line l JOIN shop_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_category pc ON pc.product_id = l.product_id JOIN category c ON c.id = pc.category_id)
"""


def zero_filled_categories(store: Store, per_product: DataFrame | None = None) -> DataFrame:
    """Sold names with their units, plus every unsold category row with 0."""
    if per_product is None:
        per_product = completed_units_per_product(store)
    sold = category_delivered_from(per_product, store)
    unsold = store.category.join(sold.select("name"), "name", "left_anti") \
        .select("name", F.lit(0).cast("bigint").alias("delivered"))
    return sold.unionByName(unsold)


def category_statistics(store: Store, per_product: DataFrame | None = None) -> DataFrame:
    """Every category name ranked by delivered units, then name in binary order."""
    ranked = number_rows(zero_filled_categories(store, per_product),
                         [F.col("delivered").desc(), F.col("name").asc()], "rank")
    return ranked.select(F.col("rank").cast("int"), "name", "delivered")


CATEGORY_STATISTICS_SQL = """
WITH sold AS (
  SELECT c.name, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS delivered
  FROM order_line l JOIN shop_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_category pc ON pc.product_id = l.product_id JOIN category c ON c.id = pc.category_id
  GROUP BY c.name),
allrows AS (
  SELECT name, delivered FROM sold
  UNION ALL
  SELECT name, CAST(0 AS BIGINT) FROM category WHERE name NOT IN (SELECT name FROM sold))
SELECT CAST(row_number() OVER (ORDER BY delivered DESC, encode(name) ASC) AS INTEGER) AS rank,
       name, delivered
FROM allrows
"""


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salts: int = 1024) -> DataFrame:
    """Rows ranked 1..k within each ``group`` value by ``order`` (a total order).

    Ranking in two stages keeps a very large group out of a single task: each
    group is first cut into ``salts`` slices that keep their own top ``k``, and
    only those survivors (at most k x salts rows per group) are ranked together.
    """
    from pyspark.sql import Window

    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(salts)))
    first = Window.partitionBy(group, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_slice")
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_products_per_category(store: Store, top: int = 10) -> DataFrame:
    """The ``top`` best-delivered products under each category name.

    A product counts once per name however many links join them.
    """
    per_product = completed_units_per_product(store).where(F.col("units") > 0)
    pairs = (_links(store).select("product_id", F.col("name").alias("category")).distinct()
             .join(per_product, "product_id"))
    ranked = top_k_per_group(pairs, "category", [F.col("units").desc(), F.col("product_id").asc()], top)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", F.col("units").cast("bigint"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH units AS (
  SELECT l.product_id, SUM(l.quantity) AS units
  FROM order_line l JOIN shop_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
  GROUP BY l.product_id),
pairs AS (
  SELECT DISTINCT c.name AS category, pc.product_id
  FROM product_category pc JOIN category c ON c.id = pc.category_id),
ranked AS (
  SELECT p.category, p.product_id, u.units,
         row_number() OVER (PARTITION BY p.category ORDER BY u.units DESC, p.product_id) AS rank
  FROM pairs p JOIN units u ON u.product_id = p.product_id WHERE u.units > 0)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 10
"""


def product_revenue(store: Store) -> DataFrame:
    """Units ordered, units delivered and delivered revenue per product at its current price."""
    lines = store.order_line.join(
        store.shop_order.select(F.col("id").alias("order_id"), "status"), "order_id")
    done = F.col("status") == COMPLETE
    per_product = lines.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(done, F.col("quantity"))), F.lit(0)).cast("bigint").alias("complete_units"),
        F.count_distinct("order_id").alias("orders"))
    return (per_product.join(store.product.select(F.col("id").alias("product_id"), "name", "price"),
                             "product_id")
            .select("product_id", "name", "units", "complete_units",
                    (F.col("complete_units") * F.col("price")).alias("revenue"),
                    F.col("orders").cast("bigint")))


PRODUCT_REVENUE_SQL = """
WITH per AS (
  SELECT l.product_id,
         CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
         CAST(COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity END), 0) AS BIGINT) AS complete_units,
         CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders
  FROM order_line l JOIN shop_order o ON o.id = l.order_id GROUP BY l.product_id)
SELECT per.product_id, p.name, per.units, per.complete_units,
       per.complete_units * p.price AS revenue, per.orders
FROM per JOIN product p ON p.id = per.product_id
"""
