"""Business reports over the store: daily sales, customers, cohorts, backlog and accounts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key
from shopflow.operators.skew import deal, spread_join
from shopflow.schema import COMPLETE, CREATED, CUSTOMER, ROLE_NAMES
from shopflow.sources.store import Store


def daily_order_summary(store: Store) -> DataFrame:
    """Orders, money, units and lines per (date_created, status).

    Lines are summed per order before the join, so the join pairs one row per
    order on each side.
    """
    per_order = store.order_line.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    orders = store.shop_order.select(F.col("id").alias("order_id"), "date_created", "status", "amount")
    return (orders.join(per_order, "order_id", "left")
            .groupBy("date_created", "status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_total"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines")))


DAILY_ORDER_SUMMARY_SQL = """
WITH per AS (SELECT order_id, SUM(quantity) AS units, COUNT(*) AS lines FROM order_line GROUP BY order_id)
SELECT o.date_created, o.status, CAST(COUNT(*) AS BIGINT) AS orders, SUM(o.amount) AS amount_total,
       CAST(COALESCE(SUM(per.units), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(per.lines), 0) AS BIGINT) AS lines
FROM shop_order o LEFT JOIN per ON per.order_id = o.id
GROUP BY o.date_created, o.status
"""


def customer_order_summary(store: Store) -> DataFrame:
    """Per customer (e-mail ignoring case): orders, completed orders, spend, first and last date."""
    return (store.shop_order.groupBy(email_key(F.col("email")).alias("email_key"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("status") == COMPLETE, 1)).alias("complete_orders"),
                 F.sum("amount").alias("total_amount"),
                 F.min("date_created").alias("first_date"), F.max("date_created").alias("last_date")))


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT lower(email) AS email_key, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE status = 'COMPLETE') AS BIGINT) AS complete_orders,
       SUM(amount) AS total_amount, MIN(date_created) AS first_date, MAX(date_created) AS last_date
FROM shop_order GROUP BY lower(email)
"""


def monthly_cohorts(store: Store) -> DataFrame:
    """Customers by month of first order, and how many order in each later month."""
    months = store.shop_order.select(email_key(F.col("email")).alias("customer"),
                                     F.trunc("date_created", "month").alias("month")).distinct()
    cohorts = months.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month")).cast("int")
    return (months.join(cohorts, "customer")
            .groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


MONTHLY_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT lower(email) AS customer, date_trunc('month', date_created)::DATE AS month FROM shop_order),
c AS (SELECT customer, MIN(month) AS cohort_month FROM m GROUP BY customer)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS month_offset,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM m JOIN c USING (customer) GROUP BY 1, 2
"""


def backlog_age(store: Store, as_of: datetime.date = datetime.date(2026, 1, 1)) -> DataFrame:
    """Age in days of every CREATED order, and whether its escrow is paid (pickable)."""
    escrow = store.escrow.select(F.col("order_id"), "paid")
    return (store.shop_order.where(F.col("status") == CREATED)
            .select(F.col("id").alias("order_id"), "email", "date_created")
            .join(escrow, "order_id", "left")
            .select("order_id", "email", "date_created",
                    F.datediff(F.lit(as_of), F.col("date_created")).cast("int").alias("age_days"),
                    F.coalesce(F.col("paid"), F.lit(False)).alias("pickable")))


BACKLOG_AGE_SQL = """
SELECT o.id AS order_id, o.email, o.date_created,
       CAST(DATE '2026-01-01' - o.date_created AS INTEGER) AS age_days,
       COALESCE(e.paid, false) AS pickable
FROM shop_order o LEFT JOIN escrow e ON e.order_id = o.id WHERE o.status = 'CREATED'
"""


def inactive_accounts(store: Store) -> DataFrame:
    """Customer accounts whose e-mail (ignoring case) is on no order."""
    customers = store.account_role.where(F.col("role_id") == CUSTOMER).select(F.col("account_id").alias("id"))
    ordered = store.shop_order.select(email_key(F.col("email")).alias("key"))
    return (store.account.join(customers, "id", "left_semi")
            .withColumn("key", email_key(F.col("email")))
            .join(ordered, "key", "left_anti").select("id", "email"))


INACTIVE_ACCOUNTS_SQL = """
SELECT a.id, a.email FROM account a
WHERE a.id IN (SELECT account_id FROM account_role WHERE role_id = 1)
  AND lower(a.email) NOT IN (SELECT lower(email) FROM shop_order)
"""


def orders_without_account(store: Store) -> DataFrame:
    """Order e-mails (ignoring case) that match no account, with what they ordered."""
    accounts = store.account.select(email_key(F.col("email")).alias("email_key"))
    return (store.shop_order.withColumn("email_key", email_key(F.col("email")))
            .join(accounts, "email_key", "left_anti")
            .groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"),
                 F.count(F.when(F.col("status") != COMPLETE, 1)).alias("open_orders"),
                 F.max("date_created").alias("last_date")))


ORDERS_WITHOUT_ACCOUNT_SQL = """
SELECT lower(email) AS email_key, CAST(COUNT(*) AS BIGINT) AS orders, SUM(amount) AS total_amount,
       CAST(COUNT(*) FILTER (WHERE status <> 'COMPLETE') AS BIGINT) AS open_orders, MAX(date_created) AS last_date
FROM shop_order WHERE lower(email) NOT IN (SELECT lower(email) FROM account)
GROUP BY lower(email)
"""


def role_name(role_id) -> "F.Column":
    """Name of a seeded role id; NULL for any other id."""
    pairs = []
    for rid, name in sorted(ROLE_NAMES.items()):
        pairs += [F.lit(rid), F.lit(name)]
    return F.element_at(F.create_map(*pairs), role_id)


def account_roles(store: Store) -> DataFrame:
    """(account_id, roles): distinct seeded role names per account, sorted."""
    return (store.account_role.select("account_id", role_name(F.col("role_id")).alias("role"))
            .where(F.col("role").isNotNull())
            .groupBy("account_id").agg(F.array_sort(F.collect_set("role")).alias("roles")))


def account_profiles(store: Store) -> DataFrame:
    """Every account with its profile and sorted role names (empty when it has none)."""
    return (store.account.join(account_roles(store).withColumnRenamed("account_id", "id"), "id", "left")
            .select("id", "forename", "surname", "email",
                    F.coalesce("roles", F.array().cast("array<string>")).alias("roles")))


ACCOUNT_PROFILES_SQL = """
SELECT a.id, a.forename, a.surname, a.email,
       COALESCE((SELECT list_sort(list(DISTINCT CASE r.role_id WHEN 1 THEN 'customer' WHEN 2 THEN 'courier'
                                                 WHEN 3 THEN 'owner' END))
                 FROM account_role r WHERE r.account_id = a.id AND r.role_id IN (1, 2, 3)), []) AS roles
FROM account a
"""



def monthly_sales_report(store: Store) -> DataFrame:
    """Delivered orders, customers and units per month and category name, per month, per name and over everything.

    A line counts once for each category name of its product and once in the
    rows over all lines.  Lines are summed per order before anything is
    counted, so the distinct counts work on orders, not on lines.
    """
    done = (store.shop_order.where(F.col("status") == COMPLETE)
            .select(F.col("id").alias("order_id"), F.date_format("date_created", "yyyy-MM").alias("month"), F.lower("email").alias("customer")))
    names = (store.product_category.join(store.category.select(F.col("id").alias("category_id"), F.col("name").alias("category")), "category_id")
             .select("product_id", "category").distinct())
    sold = store.order_line.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))

    def counted(lines: DataFrame, *more: str) -> DataFrame:
        per_order = deal(lines, "order_id").groupBy("order_id", *more).agg(F.sum("units").alias("units")).join(done, "order_id")
        either = per_order.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        return either.groupBy("month", *more).agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("customer").alias("customers"),
                                                  F.coalesce(F.sum("units"), F.lit(0)).alias("units"))

    by_name = counted(spread_join(sold, names.groupBy("product_id").agg(F.collect_set("category").alias("names")), "product_id", like=store.order_line)
                      .withColumn("category", F.explode("names")), "category").withColumn("all_categories", F.lit(False))
    overall = counted(sold).withColumn("category", F.lit("")).withColumn("all_categories", F.lit(True))
    return by_name.unionByName(overall).select("month", "category", "all_categories", "orders", "customers", "units")


MONTHLY_SALES_REPORT_SQL = """
WITH line AS (
  SELECT l.id, l.product_id, l.quantity, o.id AS order_id, lower(o.email) AS customer, unnest([strftime(o.date_created, '%Y-%m'), 'all']) AS month
  FROM order_line l JOIN shop_order o ON o.id = l.order_id WHERE o.status = 'COMPLETE'),
name AS (SELECT DISTINCT l.product_id, c.name FROM product_category l JOIN category c ON c.id = l.category_id)
SELECT month, name AS category, false AS all_categories, count(DISTINCT order_id) AS orders, count(DISTINCT customer) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM line JOIN name USING (product_id) GROUP BY month, name
UNION ALL
SELECT month, '', true, count(DISTINCT order_id), count(DISTINCT customer), coalesce(sum(quantity), 0)::BIGINT FROM line GROUP BY month
"""
