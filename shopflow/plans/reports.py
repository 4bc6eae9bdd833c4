"""Jobs for history, search, reports, settlement, data quality and estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import approx, history, money, people, quality, repair, reports, search, snapshot
from shopflow.plans.common import persist_table
from shopflow.schema import LOG_TABLES
from shopflow.session import new_work_dir
from shopflow.sources.sinks import write_store, write_table
from shopflow.sources.store import read_store, read_table


def first_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return history.first_order_lines(read_store(spark, folder))


def repeated_order_products(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeated_order_products(read_store(spark, folder))


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_categories(read_store(spark, folder))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.order_history(read_store(spark, folder))


def order_history_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's history as one JSON document; the documents are written one per line."""
    docs = persist_table(spark, history.order_history_json(read_store(spark, folder)), "order_history_json")
    docs.select("doc").write.mode("overwrite").text(new_work_dir(spark, "order_history_documents"))
    return docs


def courier_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return history.courier_backlog(read_store(spark, folder))


def product_search(spark: SparkSession, folder: str, name: str | None = None,
                   category: str | None = None) -> DataFrame:
    return search.search_products(read_store(spark, folder), name, category)


def bulk_product_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search the product names for every category name; shows products that may lack a category."""
    store = read_store(spark, folder)
    return search.bulk_product_search(store, search.category_terms(store.category))


def category_search(spark: SparkSession, folder: str, name: str | None = None,
                    category: str | None = None) -> DataFrame:
    return search.search_categories(read_store(spark, folder), name, category)


# One search per branch of the search rules: (number, name term, category term).
TERM_SEARCHES = ((1, None, "tea"), (2, "CAFÉ", None), (3, "gr_en%tea", "coffee"))


def product_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The product search run with each of the fixed terms."""
    store = read_store(spark, folder)
    return reduce(DataFrame.unionByName, [
        search.search_products(store, name, category).select(F.lit(n).alias("search"), "*") for n, name, category in TERM_SEARCHES])


def category_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The category search run with each of the fixed terms."""
    store = read_store(spark, folder)
    return reduce(DataFrame.unionByName, [
        search.search_categories(store, name, category).select(F.lit(n).alias("search"), "*") for n, name, category in TERM_SEARCHES])


def daily_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_order_summary(read_store(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(read_store(spark, folder))


def monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_cohorts(read_store(spark, folder))


def backlog_age(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backlog_age(read_store(spark, folder))


def inactive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inactive_accounts(read_store(spark, folder))


def orders_without_account(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_without_account(read_store(spark, folder))


def account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_profiles(read_store(spark, folder))


def payout_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return money.payout_settlement(read_store(spark, folder))


def wallet_movements(spark: SparkSession, folder: str) -> DataFrame:
    return money.wallet_movements(read_store(spark, folder))


def courier_activity(spark: SparkSession, folder: str) -> DataFrame:
    return money.courier_activity(read_store(spark, folder))


def store_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_constraint_check(read_store(spark, folder))


def escrow_status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.escrow_status_mismatch(read_store(spark, folder))


def order_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_amount_check(read_store(spark, folder))


def redelivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_rows(read_table(spark, folder, "order_request"),
                                    read_table(spark, folder, "order_event"))


def category_name_twins(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_name_twins(read_table(spark, folder, "category"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_event_report(read_table(spark, folder, "order_event"))


def approx_customers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customers_per_product(read_store(spark, folder))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_amount_quantiles(read_store(spark, folder))


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_customers(read_table(spark, folder, "order_request"),
                                                read_table(spark, folder, "order_event"))


def store_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the eight store tables, schema-checked, into a new snapshot folder; rows per table."""
    counts = snapshot.snapshot_store(read_store(spark, folder), new_work_dir(spark, "store_snapshot") + "/store")
    return persist_table(spark, counts, "store_snapshot_counts")


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_report(read_store(spark, folder))


def customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Everything each person did, over all request logs, grouped into visits."""
    return people.customer_visits({name: read_table(spark, folder, name) for name in LOG_TABLES})


def store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the store; write the new version and, in full, the rows it no longer holds."""
    repaired = repair.repair_store(read_store(spark, folder))
    out = new_work_dir(spark, "store_repair")
    write_store(repaired.store, f"{out}/store")
    write_table(repaired.quarantine, f"{out}/quarantine")
    return repaired.changes
