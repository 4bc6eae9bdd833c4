"""A plain Python model of the order form's validation and pricing, used as the test oracle."""

from __future__ import annotations

import json
import math
import re

WALLET = re.compile(r"^(0x)?[0-9a-fA-F]{40}\Z")
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def positive_int(v):
    if isinstance(v, bool):
        return 1 if v else None
    if isinstance(v, int):
        return v if v > 0 else None
    if isinstance(v, float):
        if not math.isfinite(v):
            return None
        t = int(v)
        return t if t > 0 else None
    if isinstance(v, str):
        t = v.strip()
        if INT_TEXT.match(t) and int(t) > 0:
            return int(t)
    return None


def missing(item, key):
    return not isinstance(item, dict) or key not in item or item[key] == ""


def judge(body, prices):
    """Returns (error, amount, items) for one request body; error None when valid."""
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "not json", None, None
    items = doc.get("requests")
    if not isinstance(items, list) or len(items) == 0:
        return "Field requests is missing.", None, None
    amount = 0.0
    for i, item in enumerate(items):
        if missing(item, "id"):
            return f"Product id is missing for request number {i}.", None, None
        if missing(item, "quantity"):
            return f"Product quantity is missing for request number {i}.", None, None
        pid = positive_int(item["id"])
        if pid is None:
            return f"Invalid product id for request number {i}.", None, None
        qty = positive_int(item["quantity"])
        if qty is None:
            return f"Invalid product quantity for request number {i}.", None, None
        if pid not in prices:
            return f"Invalid product for request number {i}.", None, None
        amount += prices[pid] * qty
    address = doc.get("address", "")
    if address == "" or address is None and "address" not in doc:
        return "Field address is missing.", None, None
    if not isinstance(address, str) or not WALLET.match(address):
        return "Invalid address.", None, None
    return None, amount, len(items)
