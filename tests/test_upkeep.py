import pyarrow.parquet as pq
import pytest

from shopflow.operators import repair, reports
from shopflow.plans import accounts as account_jobs
from shopflow.plans import reports as jobs
from shopflow.sources.store import read_store
from tests import auth_model
from tests.helpers import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (jobs.store_repair, repair.STORE_REPAIR_SQL, ["table_name", "id"]),
    (jobs.monthly_sales_report, reports.MONTHLY_SALES_REPORT_SQL, ["month", "category", "all_categories"]),
    ])
def test_matches_sql(spark, job, sql, key, scale, medium, odd):
    folder = medium if scale == "sf0.01" else odd
    assert_same_rows(job(spark, folder).toPandas(), duckdb_frame(folder, sql), key)


def test_a_repaired_store_needs_no_repair(spark, odd):
    first = repair.repair_store(read_store(spark, odd))
    assert first.changes.count() > 10 and repair.repair_store(first.store).changes.isEmpty()
    removed = first.changes.where("change = 'removed'").select("table_name", "id").distinct()
    assert first.quarantine.select("table_name", "id").distinct().exceptAll(removed).isEmpty() and first.quarantine.count() >= removed.count()


def test_erasure_keeps_to_its_laws(spark, medium):
    """Only people without an account become pseudonyms, and only the secret links these to e-mails."""
    tables = {n: pq.read_table(f"{medium}/{n}.parquet").to_pylist() for n in (
        "account", "shop_order", "auth_request", "order_request", "order_event", "catalog_upload")}
    requests = sorted(tables["auth_request"], key=lambda r: r["request_id"])
    decided = auth_model.replay(requests, [(a["id"], a["email"], a["credential"]) for a in tables["account"]])
    live = {a["id"]: a["email"].lower() for a in tables.pop("account")}
    for r in requests:
        error, account = decided[r["request_id"]]
        if not error and r["kind"] != "login":
            live.pop(account) if r["kind"] == "delete" else live.update({account: r["email"].lower()})
    want = {(n, r[next(iter(r))]): r["email"].lower() for n, rows in tables.items() for r in rows
            if r["email"] and r["email"].lower() not in set(live.values())}
    got, again, other = ({(r.source, r.row_id): r.pseudonym for r in account_jobs.personal_data_erasure(spark, medium, secret).collect()}
                         for secret in ("one", "one", "two"))
    assert got == again and set(got) == set(want) and not set(got.values()) & set(other.values())
    pairs = {(want[k], got[k]) for k in got}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
