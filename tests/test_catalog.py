import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopflow.operators import catalog
from shopflow.plans import catalog as jobs
from shopflow.sources import files
from shopflow.sources.store import read_store, read_table
from tests.catalog_model import line_error, price_ok, run_uploads
from tests.helpers import assert_same_rows, duckdb_frame


def _tables(folder, *names):
    return [pq.read_table(f"{folder}/{n}.parquet").to_pandas() for n in names]


def _model(folder):
    uploads, product, category, account, role = _tables(
        folder, "catalog_upload", "product", "category", "account", "account_role")
    owner_ids = set(role[role.role_id == 3].account_id)
    owners = {e.lower() for i, e in zip(account.id, account.email) if i in owner_ids}
    rows = [(int(u), e, c) for u, e, c in zip(uploads.upload_id, uploads.email, uploads.content)]
    return run_uploads(rows, list(product.name), list(zip(category.id, category.name)), owners), product, category


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_load_matches_sequential_model(spark, scale, medium, odd):
    folder = medium if scale == "sf0.01" else odd
    (decisions, new_products, new_cats, links), product, category = _model(folder)
    store = read_store(spark, folder)
    new_store, got, fresh = catalog.load_catalog(store, read_table(spark, folder, "catalog_upload"))
    got = {r.upload_id: (r.error, r.products_added) for r in got.collect()}
    assert got == decisions
    added = new_store.product.where(f"id > {int(product.id.max())}").orderBy("id").collect()
    assert [(r.name, r.price) for r in added] == new_products
    assert [(r.id, r.name) for r in fresh.orderBy("id").collect()] == new_cats
    base = int(product.id.max())
    got_links = new_store.product_category.join(
        new_store.product.where(f"id > {base}").select("id").withColumnRenamed("id", "product_id"),
        "product_id", "left_semi").orderBy("id").collect()
    assert [(r.product_id - base, r.category_id) for r in got_links] == links
    rows = catalog.catalog_rows(new_store).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in rows} == {
        t: getattr(new_store, t).count() for t in ("product", "category", "product_category")}


def test_line_errors_match_model(spark, medium):
    uploads, product = _tables(medium, "catalog_upload", "product")
    stored = {n.lower() for n in product.name}
    want = {}
    for u, content in zip(uploads.upload_id, uploads.content):
        if content is None:
            continue
        clean = set()
        for i, line in enumerate(content.split("\n")):
            fields = line.split(",")
            err = line_error(i, fields, stored | clean)
            if err is None:
                clean.add(fields[1].lower())
            want[(int(u), i)] = err
    got = {(r.upload_id, r.line_no): r.error for r in jobs.catalog_line_errors(spark, medium).collect()}
    assert got == want


def test_small_feed_rules(spark):
    # made-up catalog files covering the file-level rules
    from tests.fixtures import small_store
    store = small_store(spark)
    files = [
        (1, "Tea|Herbal,Mint,2.5\nGifts,Card,1", None, 2),
        (2, "Tea,Mint2,2.5\n", "Incorrect number of values on line 1.", 0),
        (3, 'Tea,"Mint, dried",2.5', "Incorrect number of values on line 0.", 0),
        (4, "Tea,Sage,2.5\nTea,Sage2,0", "Incorrect price on line 1.", 0),
        (5, "Tea,Mug,free", "Incorrect price on line 0.", 0),
        (6, "Tea,Mug,3", "Product Mug already exists.", 0),
        (7, "Tea,Rose,2\nTea,ROSE,3", "Product ROSE already exists.", 0),
        (8, "Tea,Lily,nan", "Incorrect price on line 0.", 0),
        (9, "Tea,mint,4", "Product mint already exists.", 0),
        (10, None, "Field file is missing.", 0),
    ]
    uploads = spark.createDataFrame(
        [(u, "owner@shop.example", c) for u, c, _, _ in files], "upload_id BIGINT, email STRING, content STRING")
    new_store, decisions, fresh = catalog.load_catalog(store, uploads)
    got = {r.upload_id: (r.error, r.products_added) for r in decisions.collect()}
    assert got == {u: (e, n) for u, _, e, n in files}
    assert [r.name for r in fresh.orderBy("id").collect()] == ["Herbal"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_checks_match_sql(spark, scale, medium, odd):
    from tests.helpers import assert_same_rows, duckdb_frame
    folder = medium if scale == "sf0.01" else odd
    for job, sql in [(jobs.catalog_line_errors, catalog.CATALOG_LINE_ERRORS_SQL),
                     (jobs.repeated_catalog_names, catalog.REPEATED_CATALOG_NAMES_SQL)]:
        assert_same_rows(job(spark, folder).toPandas(), duckdb_frame(folder, sql), ["upload_id", "line_no"])


def test_upload_summary_matches_model(spark, medium):
    import re
    from collections import Counter
    (decisions, _, _, _), _, _ = _model(medium)
    uploads = pq.read_table(f"{medium}/catalog_upload.parquet").to_pandas()
    day = {int(u): str(ts.tz_convert("UTC").date()) for u, ts in zip(uploads.upload_id, uploads.ts)}
    want_n, want_p = Counter(), Counter()
    for u, (err, added) in decisions.items():
        outcome = "loaded" if err is None else re.sub(r"Product .* already exists\.", "Product already exists.",
                                                      re.sub(r" on line \d+\.", " on line.", err))
        want_n[(day[u], outcome)] += 1
        want_p[(day[u], outcome)] += added
    got = {(str(r.day), r.outcome): (r.uploads, r.products_added) for r in jobs.catalog_upload_summary(spark, medium).collect()}
    assert got == {k: (want_n[k], want_p[k]) for k in want_n}


def test_chained_name_conflicts_resolve_in_upload_order(spark):
    # made-up files: 1 and 2 share "b", 2 and 3 share "c", 3 and 4 share "d"
    from tests.fixtures import small_store
    store = small_store(spark)
    files = [(1, "T,a,1\nT,b,1"), (2, "T,b,1\nT,c,1"), (3, "T,c,1\nT,d,1"), (4, "T,d,1\nT,e,1"), (5, "T,f,1")]
    uploads = spark.createDataFrame([(u, "owner@shop.example", c) for u, c in files],
                                    "upload_id BIGINT, email STRING, content STRING")
    _, decisions, _ = catalog.load_catalog(store, uploads)
    got = {r.upload_id: r.error for r in decisions.collect()}
    # 1 loads, so 2 is rejected, so 3 loads, so 4 is rejected; 5 shares nothing
    assert got == {1: None, 2: "Product b already exists.", 3: None, 4: "Product d already exists.", 5: None}


@pytest.mark.parametrize("slice_bytes", [97, 4096, 1 << 27])
def test_feed_check_does_not_depend_on_the_slices(spark, slice_bytes):
    """Texts made up for the test: line ends of other systems, empty lines and files, and repeated names."""
    texts = [(3, "Tea|Tea|,Mint,2.5\r\n\n"), (1, "A|B,Sage, 3 \nGifts,sAGE,1"), (2, ""), (4, None), (5, ",,1\n,,2\nÉ ,É,1e400\nx,é,2"),
             (6, "".join(f"c{i % 3},n{i % 170},{i % 7}\n" for i in range(400))), (7, "Tea,Stored,9")]
    uploads = spark.createDataFrame(texts, "upload_id long, content string")
    product = spark.createDataFrame([(1, "stoRed", 1.0), (2, "n5", 1.0)], "id long, name string, price double")
    lines = "".join(t + "\n" for _, t in sorted(texts) if t is not None)[:-1].split("\n")
    taken, want = {"stored", "n5"}, []
    for i, line in enumerate(lines):
        fields = line.split(",")
        error = line_error(i, fields, taken)
        if len(fields) != 3:
            want.append((i, None, None, None, error))
            continue
        priced = price_ok(fields[2])
        want.append((i, fields[0].split("|"), fields[1], float(fields[2]) if priced else None, error))
        if not error:
            taken.add(fields[1].lower())
    folder = tempfile.mkdtemp(prefix="feed-") + "/feed"
    files.write_feed(uploads, "upload_id", folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", slice_bytes)
    try:
        got = catalog.check_feed(files.read_feed(spark, folder), product).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_check_matches_sql(spark, scale, medium, odd):
    folder = medium if scale == "sf0.01" else odd
    assert_same_rows(jobs.catalog_feed_check(spark, folder).toPandas(), duckdb_frame(folder, catalog.CATALOG_FEED_CHECK_SQL), "line_no")


def test_a_long_chain_of_conflicting_files(spark, medium):
    """Made-up files, each sharing a name with the next; some share more."""
    owner = "owner@shop.example"
    texts = [(i, owner, f"Tea,chain {i},1\nTea,chain {i + 1},1" + (f"\nTea,far {i % 7},1" if i % 10 == 0 else "")) for i in range(1, 41)]
    uploads = spark.createDataFrame(texts, "upload_id long, email string, content string").withColumn("ts", F.current_timestamp())
    want, _, _, _ = run_uploads(texts, [], [], {owner})
    store = read_store(spark, medium)
    store = store.with_tables(product=store.product.limit(0))
    got = {r.upload_id: (r.error, r.products_added) for r in catalog.judge_uploads(store, uploads).decisions.collect()}
    assert got == want
