"""Approximate aggregates: HyperLogLog distinct counts and quantile sketches.

Both sketches merge map-side, so hot keys cost no more than cold ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key, utc_date
from shopflow.sources.store import Store

DISTINCT_RSD = 0.01
SKETCH_BITS = 14  # a full sketch has 2^14 registers: a standard error of 0.8 %
QUANTILE_ACCURACY = 10_000


def approx_customers_per_product(store: Store) -> DataFrame:
    """Estimated distinct customers (e-mail ignoring case) per ordered product.

    There may be millions of products, most with few customers, so each one's
    sketch starts as a short list and only grows to full size with its customers.
    """
    orders = store.shop_order.select(F.col("id").alias("order_id"), email_key(F.col("email")).alias("customer"))
    return (store.order_line.select("order_id", "product_id").join(orders, "order_id")
            .groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer", SKETCH_BITS)).cast("bigint").alias("customers")))


def approx_order_amount_quantiles(store: Store) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order amounts per status."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (store.shop_order.groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("status", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_daily_active_customers(order_request: DataFrame, order_event: DataFrame) -> DataFrame:
    """Estimated distinct senders per UTC day across order requests and lifecycle events."""
    senders = order_request.select("ts", "email").unionByName(order_event.select("ts", "email"))
    return (senders.groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct(email_key(F.col("email")), DISTINCT_RSD).cast("bigint")
                 .alias("active")))
