"""Repairing what the store checks report."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow import schema as S
from shopflow.operators.lineage import cut
from shopflow.operators.quality import missing_references
from shopflow.schema import CREATED, PENDING
from shopflow.sources.store import Store


@dataclass(frozen=True)
class Repair:
    store: Store
    changes: DataFrame     # table_name, id, change, new_value
    quarantine: DataFrame  # table_name, id, reason, row (as JSON)


def repair_store(store: Store) -> Repair:
    """Merge category twins, drop rows whose references are missing, and let orders catch up with their escrow.

    All three are judged on the tables as they are.  Of categories whose names
    are equal ignoring case and trailing spaces the lowest id stays, and links
    to the others point to it.
    """
    tables = store.tables()
    named = store.category.where(F.col("name").isNotNull()).select("id", F.rtrim(F.lower("name")).alias("_name"))
    twins = cut(named.join(named.groupBy("_name").agg(F.min("id").alias("kept")), "_name").where(F.col("id") != F.col("kept")).select("id", "kept"))
    removed = cut(missing_references(store).groupBy("table_name", "id").agg(F.array_sort(F.collect_set("column_name")).alias("columns"))
                  .select("table_name", "id", F.concat(F.lit("no row for "), F.array_join("columns", ", ")).alias("reason"))
                  .unionByName(twins.select(F.lit("category").alias("table_name"), "id",
                                            F.concat(F.lit("same name as category "), F.col("kept").cast("string")).alias("reason"))))

    def key(name: str) -> str:
        return S.STORE_TABLES[name].fields[0].name

    def gone(name: str) -> DataFrame:
        return removed.where(F.col("table_name") == name).select(F.col("id").alias(key(name)), "reason")

    left = {name: df.join(gone(name), key(name), "left_anti") for name, df in tables.items()}
    moved = (left["product_category"].join(twins.select(F.col("id").alias("category_id"), "kept"), "category_id")
             .select("id", "kept"))
    lagging = (store.shop_order.where(F.col("status") == CREATED).select("id")
               .join(store.escrow.where("paid AND courier_set").select(F.col("order_id").alias("id")), "id", "left_semi"))
    left["product_category"] = left["product_category"].join(moved, "id", "left").select(
        "id", "product_id", F.coalesce("kept", "category_id").alias("category_id"))
    left["shop_order"] = left["shop_order"].join(lagging.withColumn("_status", F.lit(PENDING)), "id", "left").select(
        "id", "amount", F.coalesce("_status", "status").alias("status"), "date_created", "email", "address")

    def change(name: str, rows: DataFrame, value) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), "id", F.lit("changed").alias("change"), value.cast("string").alias("new_value"))

    changes = (removed.select("table_name", "id", F.lit("removed").alias("change"), F.lit(None).cast("string").alias("new_value"))
               .unionByName(change("product_category", moved, F.col("kept")))
               .unionByName(change("shop_order", lagging, F.lit(PENDING))))
    quarantine = reduce(DataFrame.unionByName, [
        df.join(gone(name), key(name)).select(F.lit(name).alias("table_name"), F.col(key(name)).alias("id"), "reason", F.to_json(
            F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")) for name, df in tables.items()])
    return Repair(store.with_tables(**left), changes, quarantine)


STORE_REPAIR_SQL = """
WITH twin AS (
  SELECT id, kept FROM (SELECT id, min(id) OVER (PARTITION BY rtrim(lower(name), ' ')) AS kept FROM category) WHERE id <> kept),
lost AS (
  SELECT 'product_category' AS table_name, id FROM product_category
  WHERE product_id NOT IN (SELECT id FROM product) OR category_id NOT IN (SELECT id FROM category)
  UNION ALL SELECT 'order_line', id FROM order_line
  WHERE order_id NOT IN (SELECT id FROM shop_order) OR product_id NOT IN (SELECT id FROM product)
  UNION ALL SELECT 'account_role', id FROM account_role WHERE account_id NOT IN (SELECT id FROM account) OR role_id NOT BETWEEN 1 AND 3
  UNION ALL SELECT 'escrow', order_id FROM escrow WHERE order_id NOT IN (SELECT id FROM shop_order)
  UNION ALL SELECT 'category', id FROM twin)
SELECT table_name, id, 'removed' AS change, NULL::VARCHAR AS new_value FROM lost
UNION ALL
SELECT 'product_category', l.id, 'changed', twin.kept::VARCHAR FROM product_category l JOIN twin ON twin.id = l.category_id
WHERE l.id NOT IN (SELECT id FROM lost WHERE table_name = 'product_category')
UNION ALL
SELECT 'shop_order', o.id, 'changed', 'PENDING' FROM shop_order o JOIN escrow e ON e.order_id = o.id
WHERE o.status = 'CREATED' AND e.paid AND e.courier_set
"""
