"""Basket analysis: products bought together.

Pair counting must look at the pairs inside each order, but an order with a
very large basket must not land in one task.  Each order's products are cut
into blocks of at most ``BLOCK`` products; a product is copied once per block
pair it takes part in, and each (order, block, block) group yields only the
pairs across those two blocks, so no task sees more than BLOCK x BLOCK pairs
of any order.  Products seen on fewer orders than the threshold are dropped
first, since they cannot be in a frequent pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.lineage import cut

BLOCK = 64


def baskets(order_line: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id)."""
    return order_line.select("order_id", "product_id").distinct()


def basket_pairs(basket: DataFrame) -> DataFrame:
    """(order_id, product_a, product_b) for every pair of distinct products of an order, a < b."""
    sizes = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
    blocked = basket.join(sizes, "order_id").withColumn(
        "_blocks", F.ceil(F.col("_k") / F.lit(BLOCK)).cast("int")).withColumn(
        "_block", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    left = blocked.select("order_id", "_block", other, F.col("product_id").alias("product_a")) \
        .where(F.col("_other") >= F.col("_block")) \
        .select("order_id", F.col("_block").alias("_lo"), F.col("_other").alias("_hi"), "product_a")
    right = blocked.select("order_id", "_block", other, F.col("product_id").alias("product_b")) \
        .where(F.col("_other") <= F.col("_block")) \
        .select("order_id", F.col("_other").alias("_lo"), F.col("_block").alias("_hi"), "product_b")
    joined = left.join(right, ["order_id", "_lo", "_hi"])
    keep = F.when(F.col("_lo") == F.col("_hi"), F.col("product_a") < F.col("product_b")).otherwise(F.lit(True))
    return joined.where(keep).select("order_id", F.least("product_a", "product_b").alias("product_a"),
                                     F.greatest("product_a", "product_b").alias("product_b"))


def product_pairs(order_line: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together on at least ``min_orders`` orders."""
    basket = baskets(order_line)
    frequent = basket.groupBy("product_id").count().where(F.col("count") >= min_orders).select("product_id")
    pairs = basket_pairs(basket.join(frequent, "product_id", "left_semi"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""


def frequent_product_sets(order_line: DataFrame, min_share: float = 0.001, floor_orders: int = 3) -> DataFrame:
    """Sets of 1 to 3 products on at least max(3, ceil(share * baskets)) baskets.

    A set can only be frequent when every smaller set in it is, so pairs are
    formed from frequent products and triples from frequent pairs.
    """
    basket = baskets(order_line)
    n = order_line.select("order_id").distinct().count()
    min_orders = max(floor_orders, math.ceil(min_share * n))

    def frequent(found: DataFrame, *names: str) -> DataFrame:
        return found.groupBy(*names).agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)

    singles = frequent(basket, "product_id")
    kept_pairs = basket_pairs(basket.join(singles, "product_id", "left_semi"))
    pairs = cut(frequent(kept_pairs, "product_a", "product_b"))
    kept_pairs = kept_pairs.join(pairs, ["product_a", "product_b"], "left_semi")
    third = kept_pairs.withColumnRenamed("product_b", "product_c")
    triples = kept_pairs.join(third, ["order_id", "product_a"]).where(F.col("product_b") < F.col("product_c"))
    closing = pairs.select(F.col("product_a").alias("product_b"), F.col("product_b").alias("product_c"))
    triples = frequent(triples.join(closing, ["product_b", "product_c"], "left_semi"), "product_a", "product_b", "product_c")
    sets = [df.select(F.array(*[c for c in df.columns if c != "orders"]).alias("items"), "orders") for df in (singles, pairs, triples)]
    return (sets[0].unionByName(sets[1]).unionByName(sets[2])
            .select("items", F.size("items").alias("size"), "orders", (F.col("orders") / F.lit(max(n, 1))).alias("support")))
