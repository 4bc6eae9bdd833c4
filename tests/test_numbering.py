"""Numbering, requests that hold too large numbers, and streams over tables stored as folders."""

import json

import pytest
from pyspark.sql import functions as F

from shopflow.functions.expressions import is_wallet
from shopflow.operators import baskets, quality
from shopflow.operators.ids import number_rows
from shopflow.plans import reports
from shopflow.sources.store import read_store


@pytest.mark.parametrize("rows", [30_000, 300_000])
@pytest.mark.parametrize("partitions", ["8", "200"])
def test_every_row_gets_its_number(spark, rows, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        wide = spark.range(rows).select((-F.col("id")).alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("text"))
        numbered = number_rows(wide, [F.col("k")], "n")
        found = numbered.agg(F.count("n"), F.min("n"), F.max("n"), F.count_distinct("n"),
                             F.sum((F.col("n") != F.col("k") + rows).cast("int"))).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(found) == (rows, 1, rows, rows, 0)


def test_a_wallet_has_no_line_break(spark):
    texts = spark.createDataFrame([("ab" * 20,), ("ab" * 20 + "\n",)], "t string")
    assert [r[0] for r in texts.select(is_wallet(F.col("t"))).collect()] == [True, False]


def test_names_with_a_line_break_are_no_twins(spark):
    names = spark.createDataFrame([(1, "Tea"), (2, "tea  "), (3, "tea  \n"), (4, "tea\n")], "id long, name string")
    assert [r["ids"] for r in quality.category_name_twins(names).collect()] == [[1, 2]]


def test_rows_that_share_an_id_give_one_finding(spark, small):
    store = read_store(spark, small)
    row = store.order_line.limit(1).withColumn("product_id", F.lit(-5).cast("long"))
    found = quality.store_constraint_check(store.with_tables(order_line=store.order_line.unionByName(row).unionByName(row)))
    assert found.count() == found.distinct().count()


def test_equal_large_baskets_finish(spark):
    lines = spark.range(120).select((F.col("id") % 3).alias("order_id"), F.floor(F.col("id") / 3).alias("product_id"))
    sizes = {r["size"]: r["count"] for r in baskets.frequent_product_sets(lines).groupBy("size").count().collect()}
    assert sizes == {1: 40, 2: 780, 3: 9880}


def test_searches_with_terms(spark, small):
    products = reports.product_search_terms(spark, small).toPandas()
    categories = reports.category_search_terms(spark, small).toPandas()
    assert not products.duplicated(["search", "id"]).any() and not categories.duplicated(["search", "id"]).any()
    assert all(any("tea" in c.lower() for c in r) for r in products[products.search == 1].categories)
    assert all("café" in name.lower() for name in products[products.search == 2].name)
    assert all(name.lower().endswith("tea") for name in categories[categories.search == 1].name)
