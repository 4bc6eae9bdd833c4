"""Role checks: does the sender of a logged request hold the role its action needs?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key
from shopflow.schema import COURIER, CUSTOMER, OWNER
from shopflow.sources.store import Store

MISSING_AUTHORIZATION = "Missing Authorization Header"


def holders(store: Store, role_id: int) -> DataFrame:
    """Lower-cased e-mails of accounts holding a role (distinct)."""
    ids = store.account_role.where(F.col("role_id") == role_id).select(F.col("account_id").alias("id"))
    return store.account.join(ids, "id", "left_semi").select(email_key(F.col("email")).alias("_sender")).distinct()


def with_role_flag(df: DataFrame, store: Store, role_id: int, email_col: str = "email",
                   out: str = "allowed") -> DataFrame:
    """Add a boolean ``out``: the row's sender holds ``role_id``."""
    who = holders(store, role_id).withColumn(out, F.lit(True))
    return (df.withColumn("_sender", email_key(F.col(email_col)))
            .join(who, "_sender", "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))).drop("_sender"))


def keep_senders_with_role(df: DataFrame, store: Store, role_id: int, email_col: str = "email") -> DataFrame:
    """Only the rows whose sender holds ``role_id``."""
    who = holders(store, role_id)
    return df.join(who, email_key(F.col(email_col)) == who["_sender"], "left_semi")


def role_for_event(kind: Column) -> Column:
    """Pay and deliver need a customer; pickup needs a courier."""
    return F.when(kind == "pickup", F.lit(COURIER)).otherwise(F.lit(CUSTOMER))


def requests_by_role(store: Store, order_request: DataFrame, catalog_upload: DataFrame,
                     order_event: DataFrame) -> DataFrame:
    """For every logged request: whether its sender holds the role the action requires."""
    rows = (order_request.select(F.lit("order_request").alias("source"), F.col("request_id").alias("row_id"),
                                 "email", F.lit(CUSTOMER).alias("role_id"))
            .unionByName(order_event.select(F.lit("order_event").alias("source"), F.col("seq").alias("row_id"),
                                            "email", role_for_event(F.col("kind")).alias("role_id")))
            .unionByName(catalog_upload.select(F.lit("catalog_upload").alias("source"),
                                               F.col("upload_id").alias("row_id"), "email",
                                               F.lit(OWNER).alias("role_id")))
            .dropDuplicates(["source", "row_id"]))
    ids = store.account_role.select(F.col("account_id").alias("id"), "role_id")
    grants = (store.account.select("id", email_key(F.col("email")).alias("_sender")).join(ids, "id")
              .select("_sender", "role_id").distinct().withColumn("_grant", F.lit(True)))
    return (rows.withColumn("_sender", email_key(F.col("email")))
            .join(grants, ["_sender", "role_id"], "left")
            .select("source", "row_id", F.coalesce("_grant", F.lit(False)).alias("allowed"))
            .withColumn("message", F.when(~F.col("allowed"), F.lit(MISSING_AUTHORIZATION))))


REQUESTS_BY_ROLE_SQL = """
WITH rows AS (
  SELECT DISTINCT 'order_request' AS source, request_id AS row_id, email, 1 AS role_id FROM order_request
  UNION ALL SELECT DISTINCT 'order_event', seq, email, CASE WHEN kind = 'pickup' THEN 2 ELSE 1 END FROM order_event
  UNION ALL SELECT 'catalog_upload', upload_id, email, 3 FROM catalog_upload),
grants AS (SELECT DISTINCT lower(a.email) AS k, r.role_id FROM account a JOIN account_role r ON r.account_id = a.id)
SELECT source, row_id, g.k IS NOT NULL AS allowed,
       CASE WHEN g.k IS NULL THEN 'Missing Authorization Header' END AS message
FROM rows LEFT JOIN grants g ON g.k = lower(rows.email) AND g.role_id = rows.role_id
"""
