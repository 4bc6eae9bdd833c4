import pytest

from shopflow.operators import history, money, quality, reports, search
from shopflow.plans import reports as jobs
from tests.helpers import assert_same_rows, duckdb_frame

CASES = [
    (jobs.first_order_lines, history.FIRST_ORDER_LINES_SQL, ["order_id", "product_id"]),
    (jobs.repeated_order_products, history.REPEATED_ORDER_PRODUCTS_SQL, ["order_id", "product_id"]),
    (jobs.product_categories, history.PRODUCT_CATEGORIES_SQL, ["product_id"]),
    (jobs.courier_backlog, history.COURIER_BACKLOG_SQL, ["id"]),
    (jobs.product_search, search.PRODUCT_SEARCH_ALL_SQL, ["id"]),
    (jobs.category_search, search.CATEGORY_SEARCH_ALL_SQL, ["id"]),
    (jobs.daily_order_summary, reports.DAILY_ORDER_SUMMARY_SQL, ["date_created", "status"]),
    (jobs.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL, ["email_key"]),
    (jobs.monthly_cohorts, reports.MONTHLY_COHORTS_SQL, ["cohort_month", "month_offset"]),
    (jobs.backlog_age, reports.BACKLOG_AGE_SQL, ["order_id"]),
    (jobs.inactive_accounts, reports.INACTIVE_ACCOUNTS_SQL, ["id"]),
    (jobs.orders_without_account, reports.ORDERS_WITHOUT_ACCOUNT_SQL, ["email_key"]),
    (jobs.account_profiles, reports.ACCOUNT_PROFILES_SQL, ["id"]),
    (jobs.payout_settlement, money.PAYOUT_SETTLEMENT_SQL, ["order_id"]),
    (jobs.wallet_movements, money.WALLET_MOVEMENTS_SQL, ["wallet"]),
    (jobs.courier_activity, money.COURIER_ACTIVITY_SQL, ["courier"]),
    (jobs.escrow_status_mismatch, quality.ESCROW_STATUS_MISMATCH_SQL, ["order_id", "problem"]),
    (jobs.order_amount_check, quality.ORDER_AMOUNT_CHECK_SQL, ["order_id"]),
    (jobs.redelivered_rows, quality.REDELIVERED_ROWS_SQL, ["source", "row_id"]),
    (jobs.category_name_twins, quality.CATEGORY_NAME_TWINS_SQL, ["name_key"]),
    (jobs.late_event_report, quality.LATE_EVENT_REPORT_SQL, ["seq"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, job, sql, key, scale, small, odd):
    folder = small if scale == "sf0.001" else odd
    got = job(spark, folder).toPandas()
    want = duckdb_frame(folder, sql)
    assert_same_rows(got, want, key)


def test_monthly_report_counts_orders_in_as_many_tasks_as_set(spark, small):
    plan = jobs.monthly_sales_report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    assert sum("RepartitionByExpression [order_id" in x and x.endswith(f"], {tasks}") for x in plan.splitlines()) == 2
