from shopflow.plans import reports as jobs
from tests.helpers import duckdb_frame


def test_distinct_estimates_within_bounds(spark, medium):
    exact = duckdb_frame(medium, """
        SELECT l.product_id, COUNT(DISTINCT lower(o.email)) AS n
        FROM order_line l JOIN shop_order o ON o.id = l.order_id GROUP BY 1""")
    want = dict(zip(exact.product_id, exact.n))
    got = {r.product_id: r.customers for r in jobs.approx_customers_per_product(spark, medium).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= max(0.05 * v, 2) for k, v in want.items())
    exact = duckdb_frame(medium, """
        SELECT CAST(ts AS DATE) AS day, COUNT(DISTINCT lower(email)) AS n FROM (
          SELECT ts, email FROM order_request UNION ALL SELECT ts, email FROM order_event) GROUP BY 1""")
    want = {str(d.date()) if hasattr(d, "date") else str(d): n for d, n in zip(exact.day, exact.n)}
    got = {str(r.day): r.active for r in jobs.approx_daily_active_customers(spark, medium).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= max(0.05 * v, 2) for k, v in want.items())


def test_quantile_estimates_within_rank_bounds(spark, medium):
    amounts = duckdb_frame(medium, "SELECT status, amount FROM shop_order")
    for r in jobs.approx_order_amount_quantiles(spark, medium).collect():
        values = sorted(amounts[amounts.status == r.status].amount)
        n = len(values)
        assert r.orders == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
