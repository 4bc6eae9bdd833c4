"""The nightly job: all raw logs applied to the store in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import accounts, catalog, lifecycle, orders
from shopflow.operators.snapshot import appended_rows, row_changes
from shopflow.session import new_work_dir
from shopflow.sources.sinks import commit_snapshot, write_table, write_tables
from shopflow.sources.store import read_store, read_table


def nightly_store_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the logs of accounts, catalog, orders and events in turn, each to the store that the one before left.

    Every table is written once, as soon as no later log changes it; the new
    version is valid when all eight are there.  Rejected rows are written with
    their error.  Returns one row (table_name, id, change) for each stored row
    that differs between the two versions.
    """
    before = read_store(spark, folder)
    out = new_work_dir(spark, "nightly_store_update")
    version = f"{out}/store"

    def settled(store, *names: str):
        write_tables({name: getattr(store, name) for name in names}, version)
        return store.with_tables(**{name: read_table(spark, version, name) for name in names})

    auth = accounts.replay_auth_log(before, read_table(spark, folder, "auth_request"))
    write_table(auth.decisions.where("error IS NOT NULL"), f"{out}/rejected/auth_request")
    store = settled(auth.store, "account", "account_role")

    store, uploads, _ = catalog.load_catalog(store, read_table(spark, folder, "catalog_upload"))
    write_table(uploads.where("error IS NOT NULL"), f"{out}/rejected/catalog_upload")
    store = settled(store, "product", "category", "product_category")

    intake = orders.place_orders(store, read_table(spark, folder, "order_request"))
    write_table(intake.decisions.where("error IS NOT NULL"), f"{out}/rejected/order_request")
    store = settled(intake.store, "order_line")

    events = lifecycle.replay(store, read_table(spark, folder, "order_event"))
    write_table(events.verdicts.where(events.verdicts["verdict"] != lifecycle.OK), f"{out}/rejected/order_event")
    after = settled(events.store, "shop_order", "escrow")
    commit_snapshot(spark, version, len(after.tables()))

    compare = {name: row_changes for name in ("account", "account_role", "shop_order", "escrow")}
    return reduce(DataFrame.unionByName, [
        compare.get(name, appended_rows)(name, table, getattr(after, name)) for name, table in before.tables().items()])
