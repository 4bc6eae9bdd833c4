"""Jobs for accounts: registration, deletion, sign-in audit, the full log replay and roles."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import access, accounts, people
from shopflow.plans.common import persist_table
from shopflow.schema import LOG_TABLES
from shopflow.session import new_work_dir
from shopflow.sources.sinks import commit_snapshot, write_snapshot, write_table, write_tables
from shopflow.sources.store import read_store, read_table


def _write(spark: SparkSession, label: str, outcome: accounts.AuthOutcome, rejected: bool = True) -> DataFrame:
    out = new_work_dir(spark, label)
    write_snapshot({"account": outcome.store.account, "account_role": outcome.store.account_role}, f"{out}/store")
    decisions = persist_table(spark, outcome.decisions.select("request_id", "kind", "error", "account_id"),
                              f"{label}_decisions")
    if rejected:
        write_table(decisions.where("error IS NOT NULL"), f"{out}/rejected_requests")
    return decisions


def account_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Add the accepted registrations as accounts with their role; write the rejected requests."""
    outcome = accounts.register_accounts(read_store(spark, folder), read_table(spark, folder, "auth_request"))
    return _write(spark, "account_registration", outcome).select("request_id", "error", "account_id")


def registration_errors(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.registration_errors(read_store(spark, folder), read_table(spark, folder, "auth_request"))


def account_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Delete accounts and their role links named by delete requests; orders are kept."""
    outcome = accounts.delete_accounts(read_store(spark, folder), read_table(spark, folder, "auth_request"))
    return _write(spark, "account_deletion", outcome, rejected=False).select("request_id", "error", "account_id")


def login_audit(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.login_audit(read_store(spark, folder), read_table(spark, folder, "auth_request"))


def auth_log_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole authentication log in order and write the final account tables."""
    outcome = accounts.replay_auth_log(read_store(spark, folder), read_table(spark, folder, "auth_request"))
    return _write(spark, "auth_log_replay", outcome, rejected=False)


def requests_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return access.requests_by_role(read_store(spark, folder), read_table(spark, folder, "order_request"),
                                   read_table(spark, folder, "catalog_upload"),
                                   read_table(spark, folder, "order_event"))


def personal_data_erasure(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Replace the e-mails of people without an account by pseudonyms, in the orders and in every log.

    The same ``secret`` gives the same pseudonyms again.  Without one a random
    secret is used and forgotten, so that nobody can link the pseudonyms to
    e-mails later.  Writes the five tables and the account tables that the
    authentication log leaves.
    """
    outcome = accounts.replay_auth_log(read_store(spark, folder), read_table(spark, folder, "auth_request"))
    out = new_work_dir(spark, "personal_data_erasure")
    write_tables({"account": outcome.store.account, "account_role": outcome.store.account_role}, f"{out}/store")
    tables = {name: read_table(spark, folder, name) for name in ("shop_order", *LOG_TABLES)}
    erased = people.erased_emails(tables, read_table(spark, f"{out}/store", "account"), secret or secrets.token_hex(32))
    for name in ("forename", "surname", "password", "credential"):
        erased["auth_request"] = erased["auth_request"].withColumn(name, F.when(~F.col("_erased"), F.col(name)))
    write_tables({name: df.drop("_erased") for name, df in erased.items()}, f"{out}/store")
    commit_snapshot(spark, f"{out}/store", len(erased) + 2)
    return reduce(DataFrame.unionByName, [
        df.where("_erased").select(F.lit(name).alias("source"), F.col(df.columns[0]).alias("row_id"), F.col("email").alias("pseudonym")).distinct()
        for name, df in erased.items()])
