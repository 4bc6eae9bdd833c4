"""Jobs for the sales statistics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import statistics as st
from shopflow.plans.common import report_as_jsonl
from shopflow.sources.store import read_store


def product_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and waiting per ordered product, written as JSON lines."""
    return report_as_jsonl(spark, st.product_statistics(read_store(spark, folder)), "product_statistics")


def category_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Every category name ranked by delivered units, written as JSON lines in rank order."""
    return report_as_jsonl(spark, st.category_statistics(read_store(spark, folder)),
                           "category_statistics", [F.col("rank")])


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return st.sales_lines(read_store(spark, folder))


def category_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return st.category_sales_lines(read_store(spark, folder))


def category_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return st.category_delivered(read_store(spark, folder))


def unsold_categories(spark: SparkSession, folder: str) -> DataFrame:
    return st.unsold_categories(read_store(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return st.top_products_per_category(read_store(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return st.product_revenue(read_store(spark, folder))
