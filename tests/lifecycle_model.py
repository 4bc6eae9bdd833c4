"""A plain sequential model of the order lifecycle, used as the test oracle."""

from __future__ import annotations

import json
import re

from tests.order_model import positive_int

WALLET = re.compile(r"^(0x)?[0-9a-fA-F]{40}\Z")


def norm_wallet(w):
    if not isinstance(w, str) or not WALLET.match(w):
        return None
    w = w.lower()
    return w if w.startswith("0x") else "0x" + w


def replay(events, orders, escrows, customers=None, couriers=None, kinds=("pay", "pickup", "deliver")):
    """events: dicts sorted by seq; orders: id -> {status, amount}; escrows: id -> {customer, paid, ...}."""
    orders = {k: dict(v) for k, v in orders.items()}
    escrows = {k: dict(v) for k, v in escrows.items()}
    verdicts, seen = {}, set()
    for e in events:
        if e["seq"] in seen or e["kind"] not in kinds:
            continue
        seen.add(e["seq"])
        try:
            doc = json.loads(e["body"]) if e["body"] is not None else None
        except ValueError:
            doc = None
        kind = e["kind"]
        raw = doc.get("id") if isinstance(doc, dict) else None
        missing = not isinstance(doc, dict) or "id" not in doc or doc["id"] == ""
        oid = positive_int(raw) if isinstance(doc, dict) and "id" in doc else None
        verdicts[e["seq"]] = (oid, _judge(e, kind, missing, oid, doc, orders, escrows, customers, couriers))
    return verdicts, orders, escrows


def _judge(e, kind, missing, oid, doc, orders, escrows, customers, couriers):
    if customers is not None:
        who = customers if kind in ("pay", "deliver") else couriers
        if e["email"].lower() not in who:
            return "Missing Authorization Header"
    if missing:
        return "Missing order id."
    if oid is None or oid not in orders or oid not in escrows:
        return "Invalid order id."
    o, x = orders[oid], escrows[oid]
    wallet = e["wallet"].lower() if e["wallet"] is not None else None
    if kind == "pay":
        if e["auth_error"] is not None:
            return e["auth_error"]
        if e["balance"] is None or e["balance"] < o["amount"]:
            return "Insufficient funds."
        if x["paid"] or wallet != x["customer"].lower():
            return "Transfer already complete."
        x["paid"] = True
        return "ok"
    if kind == "pickup":
        if o["status"] != "CREATED":
            return "Invalid order id."
        addr = doc.get("address")
        if "address" not in doc or addr == "":
            return "Missing address."
        if norm_wallet(addr) is None:
            return "Invalid address."
        if not x["paid"]:
            return "Transfer not complete."
        x["courier"], x["courier_set"], o["status"] = norm_wallet(addr), True, "PENDING"
        return "ok"
    if o["status"] != "PENDING":
        return "Invalid order id."
    if e["auth_error"] is not None:
        return e["auth_error"]
    if wallet != x["customer"].lower():
        return "Invalid customer account."
    if not x["paid"]:
        return "Transfer not complete."
    if not x["courier_set"]:
        return "Delivery not complete."
    o["status"] = "COMPLETE"
    return "ok"
