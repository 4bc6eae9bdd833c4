import pyarrow.parquet as pq
import pytest

from shopflow.operators.snapshot import row_changes
from shopflow.plans.nightly import nightly_store_update
from tests import auth_model, catalog_model, lifecycle_model, order_model


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def first_copies(log, key):
    found = {}
    for row in sorted(log, key=lambda r: r[key]):
        found.setdefault(row[key], row)
    return list(found.values())


def expected_changes(folder):
    """The four sequential models, one after another."""
    changes = set()
    accounts = {a["id"]: (a["email"].lower(), {r["role_id"] for r in rows(folder, "account_role") if r["account_id"] == a["id"]})
                for a in rows(folder, "account")}
    links = {r["id"]: r["account_id"] for r in rows(folder, "account_role")}
    requests = sorted(rows(folder, "auth_request"), key=lambda r: r["request_id"])
    decided = auth_model.replay(requests, [(a["id"], a["email"], a["credential"]) for a in rows(folder, "account")])
    stored_accounts, stored_links = set(accounts), set(links)
    for r in requests:
        error, account = decided[r["request_id"]]
        if r["kind"].startswith("register") and not error:
            accounts[account] = (r["email"].lower(), {2 if r["kind"] == "register_courier" else 1})
            links[max([*links, *stored_links]) + 1] = account
    for r in requests:
        if r["kind"] == "delete" and not decided[r["request_id"]][0]:
            del accounts[decided[r["request_id"]][1]]
    links = {i: a for i, a in links.items() if a in accounts}
    for name, old, new in (("account", stored_accounts, set(accounts)), ("account_role", stored_links, set(links))):
        changes |= {(name, i, "added") for i in new - old} | {(name, i, "removed") for i in old - new}

    def with_role(role):
        return {email for email, roles in accounts.values() if role in roles}

    products = rows(folder, "product")
    _, new_products, new_categories, new_links = catalog_model.run_uploads(
        [(u["upload_id"], u["email"], u["content"]) for u in rows(folder, "catalog_upload")], [p["name"] for p in products],
        [(c["id"], c["name"]) for c in rows(folder, "category")], with_role(3))
    prices = {p["id"]: p["price"] for p in products}
    prices |= {max(prices) + i: price for i, (_, price) in enumerate(new_products, 1)}
    for name, new in (("product", new_products), ("category", new_categories), ("product_category", new_links)):
        changes |= {(name, max(r["id"] for r in rows(folder, name)) + i, "added") for i in range(1, len(new) + 1)}

    orders = {o["id"]: {"status": o["status"], "amount": o["amount"]} for o in rows(folder, "shop_order")}
    escrows = {e["order_id"]: dict(e) for e in rows(folder, "escrow")}
    before = {"shop_order": {i: dict(o) for i, o in orders.items()}, "escrow": {i: dict(e) for i, e in escrows.items()}}
    customers, next_order, n_lines = with_role(1), max(orders) + 1, 0
    for r in first_copies(rows(folder, "order_request"), "request_id"):
        if r["email"].lower() in customers:
            error, amount, items = order_model.judge(r["body"], prices)
            if not error:
                wallet = lifecycle_model.norm_wallet(order_model.json.loads(r["body"])["address"])
                orders[next_order] = {"status": "CREATED", "amount": amount}
                escrows[next_order] = {"customer": wallet, "paid": False, "courier_set": False, "courier": None}
                next_order, n_lines = next_order + 1, n_lines + items
    last_line = max(r["id"] for r in rows(folder, "order_line"))
    changes |= {("order_line", last_line + i, "added") for i in range(1, n_lines + 1)}
    events = first_copies(rows(folder, "order_event"), "seq")
    _, orders, escrows = lifecycle_model.replay(events, orders, escrows, customers, with_role(2))
    for name, new in (("shop_order", orders), ("escrow", escrows)):
        old = before[name]
        changes |= {(name, i, "added" if i not in old else "changed") for i, row in new.items() if old.get(i) != row}
    return changes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_update_matches_the_models_in_a_row(spark, scale, medium, odd):
    folder = medium if scale == "sf0.01" else odd
    got = [tuple(r) for r in nightly_store_update(spark, folder).collect()]
    want = expected_changes(folder)
    assert len(got) == len(set(got)) and set(got) == want, sorted(set(got) ^ want)[:10]
    assert {c for _, _, c in got} == {"added", "removed", "changed"}


def test_row_changes(spark):
    before, after = (spark.createDataFrame(r, "id long, a string, b int") for r in (
        [(1, "x", None), (2, "x", 1), (3, None, 2), (4, "x", 4)], [(1, "x", None), (2, "X", 1), (3, None, None), (5, "x", 4)]))
    assert {tuple(r) for r in row_changes("t", before, after).collect()} == {
        ("t", 2, "changed"), ("t", 3, "changed"), ("t", 4, "removed"), ("t", 5, "added")}
