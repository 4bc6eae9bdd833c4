import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
from shopflow.plans import reports as jobs


def _model(folder):
    t = {n: pq.read_table(f"{folder}/{n}.parquet").to_pandas()
         for n in ["shop_order", "order_line", "product", "product_category", "category"]}
    cat_name = dict(zip(t["category"].id, t["category"].name))
    cats = defaultdict(set)
    for p, c in zip(t["product_category"].product_id, t["product_category"].category_id):
        if c in cat_name:
            cats[int(p)].add(cat_name[c])
    prod = {int(r.id): (r.name, r.price) for r in t["product"].itertuples()}
    first = {}
    for r in t["order_line"].sort_values("id").itertuples():
        key = (int(r.order_id), int(r.product_id))
        if key not in first:
            q = r.quantity
            first[key] = None if q != q else int(q)
    items = defaultdict(list)
    for (o, p), q in sorted(first.items()):
        if p in prod:
            items[o].append((sorted(cats[p], key=lambda s: s.encode()), prod[p][0], prod[p][1], q))
    return {int(r.id): (r.email, items[int(r.id)], r.amount, r.status, f"{r.date_created}T00:00:00Z")
            for r in t["shop_order"].itertuples()}


def test_order_history_matches_model(spark, small):
    want = _model(small)
    got = {}
    for r in jobs.order_history(spark, small).collect():
        products = [(list(p.categories), p.name, p.price, p.quantity) for p in r.products]
        got[r.order_id] = (r.email, products, r.price, r.status, r.timestamp)
    assert got == {k: (e, [(list(a), b, c, d) for a, b, c, d in items], p, s, ts)
                   for k, (e, items, p, s, ts) in want.items()}


def test_order_history_json_documents(spark, small):
    want = defaultdict(list)
    for oid, (email, items, price, status, ts) in sorted(_model(small).items()):
        products = []
        for cats, name, pprice, q in items:
            doc = {"categories": cats, "name": name, "price": pprice}
            if q is not None:
                doc["quantity"] = q
            products.append(doc)
        want[email.lower()].append({"products": products, "price": price, "status": status, "timestamp": ts})
    got = {r.email_key: json.loads(r.doc) for r in jobs.order_history_json(spark, small).collect()}
    assert got == {k: {"orders": v} for k, v in want.items()}


def test_history_for_one_customer(spark, small):
    from shopflow.operators import history
    from shopflow.sources.store import read_store
    store = read_store(spark, small)
    everyone = history.order_history(store)
    email = everyone.first().email
    mine = history.order_history(store, email.upper())
    want = everyone.where(everyone.email == email)
    assert sorted(map(str, mine.collect())) == sorted(map(str, want.collect()))


def test_history_documents_are_json_lines(spark, small):
    import glob

    from shopflow.session import checkpoint_root
    jobs.order_history_json(spark, small).count()
    root = checkpoint_root(spark).replace("file:", "")
    folders = sorted(glob.glob(f"{root}/runs/order_history_documents-*"), key=os.path.getmtime)
    lines = [ln for f in glob.glob(f"{folders[-1]}/part-*") for ln in open(f, encoding="utf-8")]
    assert lines and all("orders" in json.loads(ln) for ln in lines)
