"""Accounts: registrations, sign-ins and deletions from the authentication log.

E-mails compare ignoring case.  Registrations and deletions interact only
through whether an e-mail currently has an account, and that state toggles:
a well-formed registration leaves the e-mail registered (created now, or
already there), a deletion leaves it free.  So "is it registered before row
t?" is simply "was the last registration or deletion before t a
registration?" (or the stored state when there was none), which a per-key
prefix scan answers for every row at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key, is_blank, is_email
from shopflow.operators.ids import max_id, number_rows
from shopflow.operators.lineage import cut
from shopflow.operators.reports import account_roles
from shopflow.operators.sequence import last_before, running_sum
from shopflow.schema import COURIER, CUSTOMER
from shopflow.sources.store import Store

REGISTER_KINDS = ("register_customer", "register_courier")
LOGIN, DELETE = "login", "delete"
EMAIL_TAKEN = "Email already exists."
INVALID_EMAIL = "Invalid email."
INVALID_PASSWORD = "Invalid password."
INVALID_CREDENTIALS = "Invalid credentials."
UNKNOWN_USER = "Unknown user."
MIN_PASSWORD = 8


def registration_form_error(prefix_fields=("forename", "surname", "email", "password")) -> Column:
    """The first state-free fault of a registration, else NULL."""
    chain = None
    for f in prefix_fields:
        step = F.lit(f"Field {f} is missing.")
        chain = F.when(is_blank(F.col(f)), step) if chain is None else chain.when(is_blank(F.col(f)), step)
    return (chain.when(~is_email(F.col("email")), F.lit(INVALID_EMAIL))
            .when(F.length("password") < MIN_PASSWORD, F.lit(INVALID_PASSWORD)))


def login_form_error() -> Column:
    return (F.when(is_blank(F.col("email")), F.lit("Field email is missing."))
            .when(is_blank(F.col("password")), F.lit("Field password is missing."))
            .when(~is_email(F.col("email")), F.lit(INVALID_EMAIL)))


def _role_of(kind: Column) -> Column:
    return F.when(kind == "register_courier", F.lit(COURIER)).otherwise(F.lit(CUSTOMER))


def _stored_keys(store: Store) -> DataFrame:
    return store.account.groupBy(email_key(F.col("email")).alias("key")).agg(F.min("id").alias("stored_id"))


def registration_errors(store: Store, auth_request: DataFrame) -> DataFrame:
    """Registration errors against the stored accounts only, and repeats of accepted e-mails."""
    regs = auth_request.where(F.col("kind").isin(*REGISTER_KINDS)).withColumn("key", email_key(F.col("email")))
    judged = (regs.join(_stored_keys(store), "key", "left")
              .withColumn("error", F.coalesce(registration_form_error(),
                                              F.when(F.col("stored_id").isNotNull(), F.lit(EMAIL_TAKEN)))))
    first_ok = judged.where(F.col("error").isNull()).groupBy("key").agg(F.min("request_id").alias("_first"))
    return (judged.join(first_ok, "key", "left")
            .select("request_id", "error",
                    (F.col("error").isNull() & (F.col("_first") < F.col("request_id"))).alias("is_repeat")))


@dataclass(frozen=True)
class AuthOutcome:
    decisions: DataFrame   # request_id, kind, error, account_id
    store: Store
    added: dict | None = None  # rows appended per table, when the job only appends


def _new_accounts(store: Store, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts and role links for accepted registrations (with account_id assigned)."""
    accounts = accepted.select(F.col("account_id").alias("id"), "forename", "surname", "email", "credential")
    links = number_rows(accepted.select("account_id", _role_of(F.col("kind")).alias("role_id")),
                        [F.col("account_id")], "id", max_id(store.account_role) + 1) \
        .select("id", "account_id", "role_id")
    return accounts, links


def register_accounts(store: Store, auth_request: DataFrame) -> AuthOutcome:
    """Accept each valid registration whose e-mail is neither stored nor accepted earlier."""
    regs = auth_request.where(F.col("kind").isin(*REGISTER_KINDS)).withColumn("key", email_key(F.col("email")))
    judged = regs.join(_stored_keys(store), "key", "left").withColumn("_form", registration_form_error())
    first_ok = (judged.where(F.col("_form").isNull()).groupBy("key").agg(F.min("request_id").alias("_first")))
    judged = judged.join(first_ok, "key", "left").withColumn(
        "error", F.coalesce(F.col("_form"), F.when(F.col("stored_id").isNotNull()
                                                   | (F.col("_first") < F.col("request_id")), F.lit(EMAIL_TAKEN))))
    judged = cut(judged)
    accepted = cut(number_rows(judged.where(F.col("error").isNull()), [F.col("request_id")], "account_id",
                               max_id(store.account) + 1))
    accounts, links = _new_accounts(store, accepted)
    decisions = judged.join(accepted.select("request_id", "account_id"), "request_id", "left") \
        .select("request_id", "kind", "error", "account_id")
    return AuthOutcome(decisions, store.with_tables(account=store.account.unionByName(accounts),
                                                    account_role=store.account_role.unionByName(links)),
                       {"account": accounts, "account_role": links})


def _numbered(df: DataFrame, order: str) -> DataFrame:
    """Add ``nth``: 1, 2, ... for the rows of each e-mail key by ``order``."""
    return running_sum(df.withColumn("_one", F.lit(1)), order, "_one", "nth", ["key"]).drop("_one")


def delete_accounts(store: Store, auth_request: DataFrame) -> AuthOutcome:
    """Delete an account for each delete request that names its e-mail, while there is one left.

    Where several accounts share an e-mail, the one with the lowest id goes first.
    """
    dels = auth_request.where(F.col("kind") == DELETE).withColumn("key", email_key(F.col("email")))
    stored = _numbered(store.account.select(email_key(F.col("email")).alias("key"), F.col("id").alias("account_id")), "account_id")
    named = _numbered(dels.where(F.col("key").isNotNull()).select("key", "request_id"), "request_id")
    gone = cut(named.join(stored, ["key", "nth"]).select("request_id", "account_id"))
    decisions = dels.join(gone, "request_id", "left").select(
        "request_id", "kind", F.when(F.col("account_id").isNull(), F.lit(UNKNOWN_USER)).alias("error"), "account_id")
    return AuthOutcome(decisions, store.with_tables(
        account=store.account.join(gone.select(F.col("account_id").alias("id")), "id", "left_anti"),
        account_role=store.account_role.join(gone, "account_id", "left_anti").select(*store.account_role.columns)))


ACCOUNT_DELETION_SQL = """
WITH d AS (SELECT request_id, lower(email) AS k, row_number() OVER (PARTITION BY lower(email) ORDER BY request_id) AS n
           FROM auth_request WHERE kind = 'delete'),
s AS (SELECT lower(email) AS k, id AS account_id, row_number() OVER (PARTITION BY lower(email) ORDER BY id) AS n FROM account)
SELECT d.request_id, CASE WHEN s.account_id IS NULL THEN 'Unknown user.' END AS error, s.account_id
FROM d LEFT JOIN s ON d.k = s.k AND d.n = s.n
"""


def login_audit(store: Store, auth_request: DataFrame) -> DataFrame:
    """Classify sign-in attempts against the stored accounts and attach the profile and roles."""
    logins = auth_request.where(F.col("kind") == LOGIN).withColumn("key", email_key(F.col("email")))
    profiles = (store.account.join(account_roles(store).withColumnRenamed("account_id", "id"), "id", "left")
                .select(email_key(F.col("email")).alias("key"), F.col("credential").alias("_cred"),
                        F.col("forename").alias("_forename"), F.col("surname").alias("_surname"),
                        F.col("email").alias("_email"),
                        F.coalesce("roles", F.array().cast("array<string>")).alias("_roles"), F.col("id").alias("_id")))
    matched = logins.join(profiles, (logins["key"] == profiles["key"]) & (logins["credential"] == profiles["_cred"]),
                          "left").drop(profiles["key"])
    # several stored accounts could share the e-mail and credential; the lowest id signs in
    matched = matched.groupBy("request_id").agg(
        F.first("email").alias("email"), F.first("password").alias("password"),
        F.min(F.when(F.col("_id").isNotNull(),
                     F.struct("_id", "_forename", "_surname", "_email", "_roles"))).alias("_match"))
    error = F.coalesce(login_form_error(), F.when(F.col("_match").isNull(), F.lit(INVALID_CREDENTIALS)))
    ok = error.isNull()
    return matched.select("request_id", error.alias("error"),
                          F.when(ok, F.col("_match._forename")).alias("forename"),
                          F.when(ok, F.col("_match._surname")).alias("surname"),
                          F.when(ok, F.col("_match._email")).alias("email"),
                          F.when(ok, F.col("_match._roles")).alias("roles"))


def _spare_accounts(store: Store, stored: DataFrame, rows: DataFrame) -> DataFrame | None:
    """(request_id, _spare_id) of the deletions and sign-ins that meet a spare account; None if there are none.

    Of accounts that share an e-mail, all but the last are spare.  While one is
    left the e-mail is taken, and each deletion removes the spare account with
    the lowest id; after that the e-mail behaves like any other.
    """
    shared = stored.where(F.col("_accounts") > 1).select("key", F.col("_stored.id").alias("_last"))
    if shared.isEmpty():
        return None
    spare = _numbered(store.account.select(email_key(F.col("email")).alias("key"), "id", F.col("credential").alias("_credential"))
                      .join(shared, "key").where(F.col("id") < F.col("_last")), "id")
    dels = _numbered(rows.where(F.col("kind") == DELETE).join(shared, "key", "left_semi").select("key", "request_id"), "request_id")
    lives = cut(spare.join(dels, ["key", "nth"], "left").select("key", "id", "_credential", F.col("request_id").alias("_until")))
    logins = rows.where((F.col("kind") == LOGIN) & F.col("_form").isNull()).select("key", "request_id", "credential")
    signed_in = (logins.join(lives, "key").where((F.col("credential") == F.col("_credential"))
                                                 & (F.col("_until").isNull() | (F.col("request_id") < F.col("_until"))))
                 .groupBy("request_id").agg(F.min("id").alias("_spare_id")))
    deleted = lives.where(F.col("_until").isNotNull()).select(F.col("_until").alias("request_id"), F.col("id").alias("_spare_id"))
    return deleted.unionByName(signed_in)


def replay_auth_log(store: Store, auth_request: DataFrame) -> AuthOutcome:
    """Run registrations, sign-ins and deletions in request order, each seeing the others."""
    rows = auth_request.withColumn("key", email_key(F.col("email")))
    is_reg = F.col("kind").isin(*REGISTER_KINDS)
    form = (F.when(is_reg, registration_form_error())
            .when(F.col("kind") == LOGIN, login_form_error()))
    rows = rows.withColumn("_form", form)
    stored = store.account.groupBy(email_key(F.col("email")).alias("key")).agg(
        F.max(F.struct("id", "credential")).alias("_stored"), F.count(F.lit(1)).alias("_accounts"))
    spare = _spare_accounts(store, stored, rows)
    rows = rows.withColumn("_spare_id", F.lit(None).cast("bigint")) if spare is None else rows.join(spare, "request_id", "left")
    rows = rows.withColumn(
        "_toggle", F.when(is_reg & F.col("_form").isNull(), F.lit("R"))
        .when((F.col("kind") == DELETE) & F.col("key").isNotNull() & F.col("_spare_id").isNull(), F.lit("D")))
    keyed = rows.where(F.col("key").isNotNull())
    keyed = last_before(keyed, "request_id", "_toggle", "_prev_toggle", ["key"])
    keyed = cut(keyed.join(stored, "key", "left").withColumn(
        "_exists", F.coalesce(F.col("_prev_toggle") == "R", F.col("_stored").isNotNull())))
    created = (F.col("_toggle") == "R") & ~F.col("_exists")
    new = cut(number_rows(keyed.where(created), [F.col("request_id")], "_new_id", max_id(store.account) + 1)
              .select("request_id", "_new_id"))
    keyed = keyed.join(new, "request_id", "left").withColumn(
        "_made", F.when(F.col("_new_id").isNotNull(), F.struct(F.col("_new_id").alias("id"), "credential")))
    keyed = cut(last_before(keyed, "request_id", "_made", "_last_made", ["key"]))
    current = F.when(F.col("_exists"), F.coalesce(F.col("_last_made"), F.col("_stored")))
    kind = F.col("kind")
    error = (F.when(F.col("_form").isNotNull(), F.col("_form"))
             .when(F.col("_spare_id").isNotNull(), F.lit(None))
             .when(is_reg & F.col("_exists"), F.lit(EMAIL_TAKEN))
             .when((kind == LOGIN) & ~F.coalesce(current["credential"] == F.col("credential"), F.lit(False)),
                   F.lit(INVALID_CREDENTIALS))
             .when((kind == DELETE) & ~F.col("_exists"), F.lit(UNKNOWN_USER)))
    account_id = F.when(is_reg, F.col("_new_id")).otherwise(F.coalesce("_spare_id", current["id"]))
    keyed_out = keyed.select("request_id", "kind", error.alias("error"),
                             F.when(error.isNull(), account_id).alias("account_id"),
                             "forename", "surname", "email", "credential")
    unkeyed = rows.where(F.col("key").isNull()).select(
        "request_id", "kind",
        F.coalesce(F.col("_form"), F.lit(UNKNOWN_USER)).alias("error"),
        F.lit(None).cast("bigint").alias("account_id"), "forename", "surname", "email", "credential")
    decided = cut(keyed_out.unionByName(unkeyed))
    made = decided.where(F.col("kind").isin(*REGISTER_KINDS) & F.col("error").isNull()) \
        .select("request_id", "kind", "account_id", "forename", "surname", "email", "credential")
    deleted = decided.where((F.col("kind") == DELETE) & F.col("error").isNull()).select(F.col("account_id").alias("id"))
    accounts, links = _new_accounts(store, made)
    accounts = store.account.unionByName(accounts).join(deleted, "id", "left_anti")
    links = store.account_role.unionByName(links).join(deleted.withColumnRenamed("id", "account_id"),
                                                         "account_id", "left_anti")
    return AuthOutcome(decided.select("request_id", "kind", "error", "account_id"),
                       store.with_tables(account=accounts, account_role=links))


