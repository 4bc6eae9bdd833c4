"""A plain sequential model of catalog uploads, used as the test oracle."""

from __future__ import annotations

import math
import re

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def price_ok(text: str) -> bool:
    t = text.strip()
    if not DECIMAL.match(t):
        return False
    v = float(t)
    return math.isfinite(v) and v > 0


def line_error(i, fields, taken):
    if len(fields) != 3:
        return f"Incorrect number of values on line {i}."
    if not price_ok(fields[2]):
        return f"Incorrect price on line {i}."
    if fields[1].lower() in taken:
        return f"Product {fields[1]} already exists."
    return None


def run_uploads(uploads, product_names, category_rows, owners):
    """uploads: rows (upload_id, email, content) in any order.  Returns decisions and new tables."""
    taken = {n.lower() for n in product_names}
    cats = {}
    for cid, name in sorted(category_rows):
        cats.setdefault(name.lower(), cid)
    next_cat = max([c for c, _ in category_rows], default=0) + 1
    decisions, new_products, new_cats, links = {}, [], [], []
    for upload_id, email, content in sorted(uploads):
        if email.lower() not in owners:
            decisions[upload_id] = ("Missing Authorization Header", 0)
            continue
        if content is None:
            decisions[upload_id] = ("Field file is missing.", 0)
            continue
        lines = content.split("\n")
        seen, error = set(), None
        for i, line in enumerate(lines):
            fields = line.split(",")
            error = line_error(i, fields, taken | seen)
            if error:
                break
            seen.add(fields[1].lower())
        if error:
            decisions[upload_id] = (error, 0)
            continue
        decisions[upload_id] = (None, len(lines))
        for line in lines:
            fields = line.split(",")
            taken.add(fields[1].lower())
            new_products.append((fields[1], float(fields[2].strip())))
            for c in fields[0].split("|"):
                if c.lower() not in cats:
                    cats[c.lower()] = next_cat
                    new_cats.append((next_cat, c))
                    next_cat += 1
                links.append((len(new_products), cats[c.lower()]))
    return decisions, new_products, new_cats, links
