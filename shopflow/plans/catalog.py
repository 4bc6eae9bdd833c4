"""Jobs for catalog uploads: line checks, loading accepted files and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import catalog
from shopflow.plans.common import persist_table
from shopflow.session import new_work_dir
from shopflow.sources.files import read_feed, write_feed
from shopflow.sources.sinks import write_snapshot, write_table
from shopflow.sources.store import read_store, read_table


def catalog_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_line_errors(read_table(spark, folder, "catalog_upload"),
                                       read_table(spark, folder, "product"))


def catalog_feed_check(spark: SparkSession, folder: str) -> DataFrame:
    """Join all uploaded files to one feed, write it as a single file, and check it line by line."""
    feed = new_work_dir(spark, "catalog_feed")
    write_feed(read_table(spark, folder, "catalog_upload"), "upload_id", feed)
    return catalog.check_feed(read_feed(spark, feed), read_table(spark, folder, "product"))


def repeated_catalog_names(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.repeated_catalog_names(read_table(spark, folder, "catalog_upload"),
                                          read_table(spark, folder, "product"))


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every fully valid upload; write the new catalog tables and the rejected uploads."""
    store = read_store(spark, folder)
    new_store, decisions, _ = catalog.load_catalog(store, read_table(spark, folder, "catalog_upload"))
    out = new_work_dir(spark, "catalog_load")
    write_snapshot({"product": new_store.product, "category": new_store.category,
                    "product_category": new_store.product_category}, f"{out}/store")
    decisions = persist_table(spark, decisions, "catalog_load_decisions")
    write_table(decisions.where("error IS NOT NULL"), f"{out}/rejected_uploads")
    return decisions


def catalog_load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Products, categories and links as loading all uploads leaves them."""
    store, _, _ = catalog.load_catalog(read_store(spark, folder), read_table(spark, folder, "catalog_upload"))
    return catalog.catalog_rows(store)


def new_categories(spark: SparkSession, folder: str) -> DataFrame:
    store = read_store(spark, folder)
    outcome = catalog.judge_uploads(store, read_table(spark, folder, "catalog_upload"))
    return catalog.new_categories_from(store, outcome.accepted_lines).select("id", "name")


def catalog_upload_summary(spark: SparkSession, folder: str) -> DataFrame:
    store = read_store(spark, folder)
    uploads = read_table(spark, folder, "catalog_upload")
    outcome = catalog.judge_uploads(store, uploads)
    return catalog.catalog_upload_summary(uploads, outcome.reasons)
