from shopflow.operators import statistics as st
from shopflow.plans import statistics as plans
from shopflow.sources.store import read_store
from tests.helpers import assert_same_rows, duckdb_frame


def test_product_statistics_matches_sql(spark, medium):
    got = plans.product_statistics(spark, medium).toPandas()
    want = duckdb_frame(medium, st.PRODUCT_STATISTICS_SQL)
    assert_same_rows(got, want, "name")


def test_category_statistics_matches_sql(spark, medium):
    got = plans.category_statistics(spark, medium).toPandas()
    want = duckdb_frame(medium, st.CATEGORY_STATISTICS_SQL)
    assert sorted(got["rank"]) == list(range(1, len(want) + 1))
    assert_same_rows(got, want, "rank")


def test_category_statistics_on_odd_rows(spark, odd):
    got = plans.category_statistics(spark, odd).toPandas()
    want = duckdb_frame(odd, st.CATEGORY_STATISTICS_SQL)
    # names equal in name and delivered may swap ranks, so compare as multisets
    assert sorted(zip(got["name"], got["delivered"])) == sorted(zip(want["name"], want["delivered"]))
    assert list(got.sort_values("rank")["delivered"]) == sorted(want["delivered"], reverse=True)


def test_sales_operators_match_sql(spark, medium):
    store = read_store(spark, medium)
    cases = [
        (st.category_sales_lines(store), st.CATEGORY_SALES_LINES_SQL, ["line_id", "link_id"]),
        (st.category_delivered(store), st.CATEGORY_DELIVERED_SQL, ["name"]),
        (st.unsold_categories(store), st.UNSOLD_CATEGORIES_SQL, ["id"]),
        (st.top_products_per_category(store), st.TOP_PRODUCTS_PER_CATEGORY_SQL, ["category", "rank"]),
        (st.product_revenue(store), st.PRODUCT_REVENUE_SQL, ["product_id"]),
    ]
    for df, sql, key in cases:
        assert_same_rows(df.toPandas(), duckdb_frame(medium, sql), key)


def test_sales_lines_match_sql(spark, small):
    assert_same_rows(plans.sales_lines(spark, small).toPandas(), duckdb_frame(small, st.SALES_LINES_SQL), "line_id")


def test_small_store_statistics(spark):
    from tests.fixtures import small_store
    store = small_store(spark)
    got = {r.name: (r.sold, r.waiting) for r in st.product_statistics(store).collect()}
    assert got == {"Green Tea": (5, 1), "Black Tea": (0, 4), "Espresso": (6, 2), "Teapot": (0, 1)}
    ranked = [(r.rank, r.name, r.delivered) for r in st.category_statistics(store).orderBy("rank").collect()]
    assert ranked == [(1, "Coffee", 12), (2, "Drinks", 11), (3, "Tea", 5), (4, "Gifts", 0),
                      (5, "Seasonal", 0), (6, "Teaware", 0)]


def test_helpers_append_and_flag(spark):
    from pyspark.sql import functions as F
    from shopflow.operators.ids import append_rows, flag_repeats
    table = spark.createDataFrame([(5, "a"), (9, "b")], "id BIGINT, name STRING")
    rows = spark.createDataFrame([("z",), ("c",)], "name STRING")
    out = append_rows(table, rows, [F.col("name")])
    assert sorted(map(tuple, out.collect())) == [(5, "a"), (9, "b"), (10, "c"), (11, "z")]
    log = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x"), (4, "x")], "seq BIGINT, k STRING")
    flags = {r.seq: r.is_repeat for r in flag_repeats(log, ["k"], "seq").collect()}
    assert flags == {1: False, 2: False, 3: True, 4: True}
