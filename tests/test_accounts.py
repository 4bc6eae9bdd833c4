import random

import pyarrow.parquet as pq
import pytest

from shopflow.operators import accounts
from shopflow.sources.store import read_store, read_table
from tests import auth_model


def _load(folder):
    req = pq.read_table(f"{folder}/auth_request.parquet").to_pandas()
    req = req.astype(object).where(req.notna(), None).sort_values("request_id").to_dict("records")
    acc = pq.read_table(f"{folder}/account.parquet").to_pandas()
    return req, [(int(i), e, c) for i, e, c in zip(acc.id, acc.email, acc.credential)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_auth_log_replay_matches_model(spark, scale, medium, odd):
    folder = medium if scale == "sf0.01" else odd
    req, acc = _load(folder)
    want = auth_model.replay(req, acc)
    outcome = accounts.replay_auth_log(read_store(spark, folder), read_table(spark, folder, "auth_request"))
    got = {r.request_id: (r.error, r.account_id) for r in outcome.decisions.collect()}
    bad = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not bad and len(got) == len(want), bad[:10]
    # the final table holds exactly the accounts left live by the model
    live_ids = {r.id for r in outcome.store.account.collect()}
    made = {v[1] for k, v in want.items() if v[1] is not None}
    assert len(live_ids) == len({a[0] for a in acc} | made) - sum(
        1 for r in req if r["kind"] == "delete" and want[r["request_id"]][0] is None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registration_and_deletion_match_model(spark, scale, medium, odd):
    folder = medium if scale == "sf0.01" else odd
    req, acc = _load(folder)
    store = read_store(spark, folder)
    log = read_table(spark, folder, "auth_request")
    want = auth_model.replay(req, acc, kinds=("register_customer", "register_courier"))
    got = {r.request_id: (r.error, r.account_id) for r in accounts.register_accounts(store, log).decisions.collect()}
    assert got == want
    want = auth_model.replay(req, acc, kinds=("delete",))
    got = {r.request_id: (r.error, r.account_id) for r in accounts.delete_accounts(store, log).decisions.collect()}
    assert got == want
    want = auth_model.replay(req, acc, kinds=("login",))
    got = {r.request_id: (r.error, None) for r in accounts.login_audit(store, log).collect()}
    assert got == {k: (v[0], None) for k, v in want.items()}


def test_account_deletion_matches_sql(spark, medium):
    from shopflow.plans import accounts as jobs
    from tests.helpers import assert_same_rows, duckdb_frame
    assert_same_rows(jobs.account_deletion(spark, medium).toPandas(), duckdb_frame(medium, accounts.ACCOUNT_DELETION_SQL),
                     ["request_id"])


def test_registration_errors_match_model(spark, medium):
    req, acc = _load(medium)
    stored = {e.lower() for _, e, _ in acc}
    want, first_ok = {}, {}
    for r in req:
        if not r["kind"].startswith("register"):
            continue
        err = auth_model.reg_form(r) or ("Email already exists." if r["email"].lower() in stored else None)
        repeat = False
        if err is None:
            k = r["email"].lower()
            repeat = k in first_ok
            first_ok.setdefault(k, r["request_id"])
        want[r["request_id"]] = (err, repeat)
    got = {r.request_id: (r.error, r.is_repeat) for r in
           accounts.registration_errors(read_store(spark, medium), read_table(spark, medium, "auth_request")).collect()}
    assert got == want


def test_login_profiles(spark, medium):
    req, acc = _load(medium)
    got = {r.request_id: r for r in accounts.login_audit(read_store(spark, medium),
                                                         read_table(spark, medium, "auth_request")).collect()}
    by_key = {e.lower(): (i, e, c) for i, e, c in acc}
    ok = [g for g in got.values() if g.error is None]
    assert ok
    for g in ok:
        assert g.email == by_key[g.email.lower()][1] and g.roles and g.forename is not None
    assert all(g.roles is None and g.email is None for g in got.values() if g.error is not None)


def test_accounts_that_share_an_email(spark, medium):
    """Each of them can sign in, and one request deletes one of them.  All requests are made up for the test."""
    store = read_store(spark, medium)
    stored = [(i, "A", "B", e, f"c{i % 4}") for i, e in enumerate(["a@x.org", "A@x.org", "b@x.org", "a@X.org", "b@x.org", "c@x.org"], 1)]
    pick = random.Random(4)
    log = [(i, pick.choice(["delete", "delete", "login", "login", "login", "register_courier"]), "F", "S",
            pick.choice(["a@x.org", "A@X.ORG", "b@x.org", "c@x.org", None]), "password1", pick.choice(["c0", "c1", "c2", "c3"])) for i in range(1, 400)]
    columns = "request_id long, kind string, forename string, surname string, email string, password string, credential string"
    requests = spark.createDataFrame(log, columns)
    store = store.with_tables(account=spark.createDataFrame(stored, store.account.schema),
                              account_role=spark.createDataFrame([(i, i, 1) for i in range(1, 7)], store.account_role.schema))
    names = [c.split()[0] for c in columns.split(", ")]
    rows, accounts_before = [dict(zip(names, r)) for r in log], [(a[0], a[3], a[4]) for a in stored]
    for job, kinds in ((accounts.replay_auth_log, None), (accounts.delete_accounts, ("delete",))):
        want = auth_model.replay(rows, accounts_before, kinds)
        outcome = job(store, requests)
        assert {r.request_id: (r.error, r.account_id) for r in outcome.decisions.collect()} == want
        left = {r.id for r in outcome.store.account.collect()}
        gone = {want[r["request_id"]][1] for r in rows if r["kind"] == "delete"}
        assert left == {*range(1, 7), *(v[1] for k, v in want.items() if v[1])} - gone
        assert {r.account_id for r in outcome.store.account_role.collect()} == left
