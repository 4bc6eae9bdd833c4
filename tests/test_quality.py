import datetime
import tempfile

import pyarrow.parquet as pq

from shopflow import schema as S
from shopflow.operators import quality
from shopflow.sources.store import read_store
from tests.helpers import assert_same_rows, duckdb_frame


def test_constraint_check_finds_every_broken_row(spark):
    # a made-up store with one break of each kind
    d = datetime.date(2024, 1, 1)
    long_name = "x" * 300
    rows = {
        "product": [(1, "Tea", 1.0), (2, "TEA", 2.0), (2, "Mug", 3.0), (4, long_name, 1.0)],
        "category": [(1, "Tea"), (2, None)],
        "product_category": [(1, 1, 1), (2, 9, 1), (3, 1, 7)],
        "shop_order": [(1, 5.0, "CREATED", d, "a@b.example", None), (2, 1.0, None, d, "b@b.example", None)],
        "order_line": [(1, 1, 1, None), (2, 3, 1, 1), (3, 1, 8, 2)],
        "escrow": [(1, 5, "0x" + "a" * 40, "0x" + "b" * 40, None, False, False), (5, 1, "w", "o", None, True, True)],
        "account": [(1, "A", "B", "a@b.example", "c"), (2, "C", "D", "A@B.EXAMPLE", "d")],
        "account_role": [(1, 1, 1), (2, 9, 4)],
    }
    relaxed = {n: S._struct(*[(f.name, f.dataType, True) for f in s.fields]) for n, s in S.STORE_TABLES.items()}
    folder = tempfile.mkdtemp(prefix="broken-")
    for name, data in rows.items():
        pq.write_table(spark.createDataFrame(data, relaxed[name]).toArrow(), f"{folder}/{name}.parquet")
    got = quality.store_constraint_check(read_store(spark, folder)).toPandas()
    want = duckdb_frame(folder, quality.STORE_CONSTRAINT_CHECK_SQL)
    assert len(want) >= 10
    assert_same_rows(got, want, ["table_name", "rule", "column_name", "id"])
    found = set(zip(got.table_name, got.rule, got.column_name))
    assert {("product", "duplicate_key", "id"), ("product", "unique", "name"), ("product", "too_long", "name"),
            ("category", "not_null", "name"), ("product_category", "foreign_key", "product_id"),
            ("shop_order", "not_null", "status"), ("order_line", "foreign_key", "order_id"),
            ("escrow", "foreign_key", "order_id"), ("account", "unique", "email"),
            ("account_role", "foreign_key", "role_id")} <= found


def test_keys_are_checked_in_as_many_tasks_as_set(spark):
    # made-up lines: few bytes, which would otherwise be merged into one task
    lines = spark.range(20000).selectExpr("id", "id AS order_id", "id % 7 AS product_id", "1 AS quantity")
    twice = quality._duplicate_keys("order_line", lines.union(lines))
    assert twice.count() == 20000
    assert twice.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
