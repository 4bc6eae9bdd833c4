"""A plain sequential model of the authentication service, used as the test oracle."""

from __future__ import annotations

import regex

EMAIL = regex.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b")


def blank(v):
    return v is None or v == ""


def reg_form(r):
    for f in ("forename", "surname", "email", "password"):
        if blank(r[f]):
            return f"Field {f} is missing."
    if not EMAIL.match(r["email"]):
        return "Invalid email."
    if len(r["password"]) < 8:
        return "Invalid password."
    return None


def login_form(r):
    if blank(r["email"]):
        return "Field email is missing."
    if blank(r["password"]):
        return "Field password is missing."
    if not EMAIL.match(r["email"]):
        return "Invalid email."
    return None


def replay(requests, accounts, kinds=None, see_registrations=True):
    """requests: dicts sorted by request_id; accounts: list of (id, email, credential)."""
    live = {}
    for i, e, c in sorted(accounts):
        live.setdefault(e.lower(), []).append((i, c))
    next_id = max([a[0] for a in accounts], default=0) + 1
    out = {}
    for r in requests:
        k = r["kind"]
        if kinds and k not in kinds:
            continue
        key = r["email"].lower() if r["email"] is not None else None
        if k.startswith("register"):
            err = reg_form(r) or ("Email already exists." if live.get(key) else None)
            if err:
                out[r["request_id"]] = (err, None)
            else:
                live[key] = [(next_id, r["credential"])]
                out[r["request_id"]] = (None, next_id)
                next_id += 1
        elif k == "login":
            err = login_form(r)
            mine = [i for i, c in live.get(key, []) if c == r["credential"]] if err is None else []
            out[r["request_id"]] = (err or (None if mine else "Invalid credentials."), mine[0] if mine else None)
        elif k == "delete":
            if not live.get(key):
                out[r["request_id"]] = ("Unknown user.", None)
            else:
                out[r["request_id"]] = (None, live[key].pop(0)[0])
    return out
