import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shopflow import schema as S
from shopflow.operators import snapshot
from shopflow.sources import jdbc
from shopflow.sources.sinks import is_committed, read_jsonl, write_jsonl
from shopflow.sources.store import conform, read_store


def test_snapshot_keeps_every_row(spark, odd):
    store = read_store(spark, odd)
    folder = tempfile.mkdtemp(prefix="snap-") + "/store"
    counts = {r.table_name: r.rows for r in snapshot.snapshot_store(store, folder).collect()}
    assert is_committed(spark, folder)
    for name in S.STORE_TABLES:
        assert counts[name] == pq.ParquetFile(os.path.join(odd, f"{name}.parquet")).metadata.num_rows
        src = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        copy = spark.read.parquet(f"{folder}/{name}.parquet")
        assert copy.exceptAll(src).isEmpty() and src.exceptAll(copy).isEmpty()
    assert spark.sql("SELECT COUNT(*) FROM shop_order").first()[0] == counts["shop_order"]


def test_conform_rejects_type_mismatch(spark):
    df = spark.createDataFrame([("1", "x", 1.0)], "id STRING, name STRING, price DOUBLE")
    with pytest.raises(ValueError):
        conform(df, S.PRODUCT, "product")


def test_jsonl_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", None, 2.5)], "name STRING, sold BIGINT, x DOUBLE")
    path = tempfile.mkdtemp(prefix="jsonl-") + "/out"
    write_jsonl(df, path)
    back = read_jsonl(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_jdbc_reads_in_parallel_slices(spark, small):
    url = "jdbc:derby:memory:shopflow_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src = read_store(spark, small).shop_order
    jdbc.write_jdbc_table(src, url, "shop_order", props, mode="overwrite")
    got = jdbc.read_jdbc_table(spark, url, "shop_order", props, partitions=4)
    assert got.rdd.getNumPartitions() == 4
    assert got.exceptAll(src).isEmpty() and src.exceptAll(got).isEmpty()


def test_catalog_files_keep_lines_exact(spark):
    from shopflow.sources.files import read_catalog_files
    folder = tempfile.mkdtemp(prefix="feeds-")
    texts = {"a.txt": "Tea,Mint,2.5\n", "b.txt": "Tea|Herbal,Sage,3\r\nGifts,Card,1", "c.txt": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    got = read_catalog_files(spark, folder, "owner@shop.example").orderBy("upload_id").collect()
    assert [r.content for r in got] == [texts[k] for k in sorted(texts)]
    assert [r.upload_id for r in got] == [1, 2, 3]


def test_write_store_round_trip(spark, small):
    from shopflow.sources.sinks import write_store
    store = read_store(spark, small)
    folder = tempfile.mkdtemp(prefix="store-") + "/snap"
    write_store(store, folder)
    assert is_committed(spark, folder)
    again = read_store(spark, folder)
    for name in S.STORE_TABLES:
        a, b = getattr(store, name), getattr(again, name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_order_requests_from_files(spark):
    """Bodies stay as they were sent, broken ones too.  The requests are made up for the test."""
    from shopflow.sources.files import read_order_request_files
    folder = tempfile.mkdtemp(prefix="requests-")
    bodies = ['{"requests":[{"id":1,"quantity":2}],"address":""}', "{broken", None]
    with open(os.path.join(folder, "a.jsonl"), "w") as f:
        for i, body in enumerate(bodies):
            f.write(json.dumps({"request_id": i, "ts": "2025-01-02T03:04:05Z", "email": "a@x.org", "body": body}) + "\n")
    got = read_order_request_files(spark, folder).orderBy("request_id").collect()
    assert [(r.request_id, r.email, r.body) for r in got] == [(i, "a@x.org", b) for i, b in enumerate(bodies)]


def test_only_rows_of_senders_with_a_role_stay(spark, small):
    from shopflow.operators.access import keep_senders_with_role
    store = read_store(spark, small)
    roles = {r.account_id: r.role_id for r in store.account_role.collect()}
    emails = [(a.email.upper(), roles[a.id]) for a in store.account.collect()] + [("nobody@x.org", 0)]
    log = spark.createDataFrame(emails, "email string, role int")
    for role in (1, 2, 3):
        kept = keep_senders_with_role(log, store, role).collect()
        assert sorted(map(tuple, kept)) == sorted(e for e in emails if e[1] == role)
