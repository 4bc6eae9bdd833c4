"""Data-quality checks: schema rules, escrow consistency, stale amounts and log redelivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow import schema as S
from shopflow.operators.sequence import max_before
from shopflow.operators.skew import deal, spread_join
from shopflow.schema import COMPLETE, CREATED, PENDING
from shopflow.sources.store import Store

VIOLATION = "table_name STRING, rule STRING, column_name STRING, id BIGINT"

# Foreign keys of the store: (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("product_category", "product_id", "product", "id"),
    ("product_category", "category_id", "category", "id"),
    ("order_line", "order_id", "shop_order", "id"),
    ("order_line", "product_id", "product", "id"),
    ("account_role", "account_id", "account", "id"),
    ("escrow", "order_id", "shop_order", "id"),
]

# References of which a few values can stand on a large share of all rows.
UNEVEN = {"product_id", "category_id"}

# Columns whose values must be unique ignoring case.
UNIQUE_IGNORING_CASE = [("product", "name"), ("account", "email")]


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    """NOT NULL, length and role-range rules, checked in one pass over the table."""
    declared: T.StructType = S.STORE_TABLES[name]
    key = declared.fields[0].name
    found = []
    for f in declared.fields:
        if not f.nullable:
            found.append(F.when(F.col(f.name).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                                 F.lit(f.name).alias("column_name"))))
        if isinstance(f.dataType, T.StringType):
            found.append(F.when(F.length(f.name) > S.MAX_STRING_LENGTH,
                                F.struct(F.lit("too_long").alias("rule"), F.lit(f.name).alias("column_name"))))
    if name == "account_role":
        found.append(F.when(~F.col("role_id").between(1, 3),
                            F.struct(F.lit("foreign_key").alias("rule"), F.lit("role_id").alias("column_name"))))
    return (df.select(F.col(key).cast("bigint").alias("id"),
                      F.explode(F.filter(F.array(*found), lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(name).alias("table_name"), "v.rule", "v.column_name", "id"))


def _duplicate_keys(name: str, df: DataFrame) -> DataFrame:
    key = S.STORE_TABLES[name].fields[0].name
    return (deal(df.where(F.col(key).isNotNull()).select(key), key).groupBy(key).count().where(F.col("count") > 1)
            .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.lit(key).alias("column_name"), F.col(key).cast("bigint").alias("id")))


def _unique_ignoring_case(name: str, column: str, df: DataFrame) -> DataFrame:
    key = S.STORE_TABLES[name].fields[0].name
    keyed = deal(df.select(F.col(key).alias("id"), F.lower(column).alias("_k")).where(F.col("_k").isNotNull()), "_k")
    repeated = keyed.groupBy("_k").count().where(F.col("count") > 1).select("_k")
    return (keyed.join(repeated, "_k", "left_semi")
            .select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                    F.lit(column).alias("column_name"), F.col("id").cast("bigint")))


def _dangling(tables: dict[str, DataFrame], table: str, column: str, ref: str, ref_col: str) -> DataFrame:
    key = S.STORE_TABLES[table].fields[0].name
    rows = tables[table].where(F.col(column).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(column).alias("_ref"))
    target = tables[ref].select(F.col(ref_col).alias("_ref"))
    missing = spread_join(rows, target, "_ref", how="left_anti") if column in UNEVEN else deal(rows, "_ref").join(target, "_ref", "left_anti")
    return missing.select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(column).alias("column_name"), "id")


def missing_references(store: Store) -> DataFrame:
    """Every stored row that refers to a row or role that does not exist."""
    tables = store.tables()
    roles = _row_rules("account_role", tables["account_role"]).where(F.col("rule") == "foreign_key")
    return reduce(DataFrame.unionByName, [_dangling(tables, *fk) for fk in FOREIGN_KEYS], roles)


def store_constraint_check(store: Store) -> DataFrame:
    """Every stored row that breaks a key, uniqueness, reference, NOT NULL or length rule."""
    tables = store.tables()
    parts = [_row_rules(n, df) for n, df in tables.items()]
    parts += [_duplicate_keys(n, df) for n, df in tables.items()]
    parts += [_unique_ignoring_case(n, c, tables[n]) for n, c in UNIQUE_IGNORING_CASE]
    parts += [_dangling(tables, *fk) for fk in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts).distinct()


def escrow_status_mismatch(store: Store) -> DataFrame:
    """Orders whose escrow is missing, orphaned, flagged wrongly or holds the wrong amount."""
    orders = store.shop_order.select(F.col("id").alias("order_id"), "status",
                                     F.col("amount").alias("order_amount"), F.lit(True).alias("_has_order"))
    escrow = store.escrow.withColumn("_has_escrow", F.lit(True))
    both = orders.join(escrow, "order_id", "full_outer")
    status = F.col("status")
    bad_flags = (((status == CREATED) & F.col("courier_set"))
                 | (status.isin(PENDING, COMPLETE) & ~(F.col("paid") & F.col("courier_set")))
                 | (F.col("courier_set") != F.col("courier").isNotNull()))
    problems = F.array(
        F.when(F.col("_has_escrow").isNull(), F.lit("no_escrow")),
        F.when(F.col("_has_order").isNull(), F.lit("orphan_escrow")),
        F.when(F.col("_has_order") & F.col("_has_escrow") & bad_flags, F.lit("flags")),
        F.when(F.col("_has_order") & F.col("_has_escrow")
               & (F.col("amount") != F.col("order_amount").cast("bigint")), F.lit("amount")))
    return both.select("order_id", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem"),
                       "status")


ESCROW_STATUS_MISMATCH_SQL = """
WITH b AS (SELECT COALESCE(o.id, e.order_id) AS order_id, o.status, o.amount AS order_amount,
                  o.id IS NOT NULL AS has_order, e.order_id IS NOT NULL AS has_escrow,
                  e.amount, e.paid, e.courier_set, e.courier
           FROM shop_order o FULL OUTER JOIN escrow e ON e.order_id = o.id)
SELECT order_id, 'no_escrow' AS problem, status FROM b WHERE NOT has_escrow
UNION ALL SELECT order_id, 'orphan_escrow', status FROM b WHERE NOT has_order
UNION ALL SELECT order_id, 'flags', status FROM b WHERE has_order AND has_escrow AND (
    (status = 'CREATED' AND courier_set) OR (status IN ('PENDING', 'COMPLETE') AND NOT (paid AND courier_set))
    OR courier_set <> (courier IS NOT NULL))
UNION ALL SELECT order_id, 'amount', status FROM b WHERE has_order AND has_escrow
    AND amount <> CAST(trunc(order_amount) AS BIGINT)
"""


def ordered_sum(values: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Per group, add ``value`` from 0.0 in ``order`` order, rounding each step to double.

    Double addition is not associative, so the items are sorted before the fold.
    """
    return (values.groupBy(group)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
                 .alias("_items"))
            .select(group, F.aggregate("_items", F.lit(0.0).cast("double"),
                                       lambda acc, x: acc + x["v"]).alias(out)))


def order_amount_check(store: Store) -> DataFrame:
    """Orders whose stored amount differs from their lines at current prices, or without lines."""
    priced = (store.order_line.where(F.col("quantity").isNotNull())
              .join(store.product.select(F.col("id").alias("product_id"), "price"), "product_id")
              .select("order_id", "id", (F.col("price") * F.col("quantity")).alias("value")))
    recomputed = ordered_sum(priced, "order_id", "id", "value", "recomputed")
    counts = store.order_line.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("line_count"))
    orders = store.shop_order.select(F.col("id").alias("order_id"), "amount")
    escrow = store.escrow.select("order_id", F.col("amount").alias("escrow_amount"))
    amount, rec = F.col("amount"), F.col("recomputed")
    return (orders.join(counts, "order_id", "left").join(recomputed, "order_id", "left")
            .join(escrow, "order_id", "left")
            .select("order_id", "amount", F.coalesce(rec, F.lit(0.0)).alias("recomputed"),
                    F.coalesce("line_count", F.lit(0)).alias("line_count"), "escrow_amount")
            .where((F.col("line_count") == 0)
                   | (F.abs(amount - rec) > F.lit(1e-9) * F.greatest(F.abs(amount), F.abs(rec)))))


ORDER_AMOUNT_CHECK_SQL = """
WITH priced AS (
  SELECT l.order_id, list_reduce(list_prepend(0.0::DOUBLE, list(p.price * l.quantity ORDER BY l.id)),
                                 lambda a, b: a + b) AS recomputed
  FROM order_line l JOIN product p ON p.id = l.product_id WHERE l.quantity IS NOT NULL GROUP BY l.order_id),
cnt AS (SELECT order_id, COUNT(*) AS line_count FROM order_line GROUP BY order_id),
x AS (SELECT o.id AS order_id, o.amount, COALESCE(priced.recomputed, 0.0) AS recomputed,
             CAST(COALESCE(cnt.line_count, 0) AS INTEGER) AS line_count, e.amount AS escrow_amount
      FROM shop_order o LEFT JOIN cnt ON cnt.order_id = o.id LEFT JOIN priced ON priced.order_id = o.id
      LEFT JOIN escrow e ON e.order_id = o.id)
SELECT * FROM x WHERE line_count = 0 OR abs(amount - recomputed) > 1e-9 * greatest(abs(amount), abs(recomputed))
"""


def _copies(df: DataFrame, source: str, key: str) -> DataFrame:
    """Ids on more than one row; identical when all their rows agree in every column."""
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy(key)
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), F.col(key).alias("row_id"),
                    F.col("copies").cast("int"), (F.col("_variants") == 1).alias("identical")))


def redelivered_rows(order_request: DataFrame, order_event: DataFrame) -> DataFrame:
    """Log rows delivered more than once, and whether the copies are identical."""
    return _copies(order_request, "order_request", "request_id") \
        .unionByName(_copies(order_event, "order_event", "seq"))


REDELIVERED_ROWS_SQL = """
WITH r AS (SELECT request_id AS row_id, COUNT(*) AS copies, COUNT(DISTINCT (request_id, ts, email, body)) AS v
           FROM order_request GROUP BY request_id HAVING COUNT(*) > 1),
e AS (SELECT seq AS row_id, COUNT(*) AS copies,
             COUNT(DISTINCT (seq, ts, kind, email, body, wallet, balance, auth_error)) AS v
      FROM order_event GROUP BY seq HAVING COUNT(*) > 1)
SELECT 'order_request' AS source, row_id, CAST(copies AS INTEGER) AS copies, v = 1 AS identical FROM r
UNION ALL SELECT 'order_event', row_id, CAST(copies AS INTEGER), v = 1 FROM e
"""


def category_name_twins(category: DataFrame) -> DataFrame:
    """Category rows whose names match ignoring case and trailing spaces."""
    keyed = category.withColumn("name_key", F.rtrim(F.lower("name")))
    return (keyed.groupBy("name_key")
            .agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias("_rows"))
            .where(F.size("_rows") >= 2)
            .select("name_key", F.transform("_rows", lambda r: r["id"]).alias("ids"),
                    F.transform("_rows", lambda r: r["name"]).alias("names"),
                    F.col("_rows")[0]["id"].alias("keep_id")))


CATEGORY_NAME_TWINS_SQL = """
SELECT rtrim(lower(name), ' ') AS name_key, list(id ORDER BY id) AS ids,
       list(name ORDER BY id) AS names, MIN(id) AS keep_id
FROM category GROUP BY 1 HAVING COUNT(*) >= 2
"""


def late_event_report(order_event: DataFrame) -> DataFrame:
    """Events whose clock is behind the latest clock among events that arrived earlier."""
    events = order_event.dropDuplicates(["seq"]).select("seq", "kind", "ts")
    led = max_before(events, "seq", "ts", "lead_ts")
    return (led.where(F.col("ts") < F.col("lead_ts"))
            .select("seq", "kind", "ts", "lead_ts",
                    F.floor((F.unix_micros("lead_ts") - F.unix_micros("ts")) / F.lit(1_000_000))
                    .cast("bigint").alias("lag_seconds")))


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, kind, ts FROM order_event ORDER BY seq),
l AS (SELECT seq, kind, ts, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_ts FROM e)
SELECT seq, kind, ts, lead_ts, CAST(floor((epoch_us(lead_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM l WHERE ts < lead_ts
"""


def _constraint_check_sql() -> str:
    """Reference SQL for the constraint check, spelled out from the declared schema."""
    parts = []
    for name, declared in S.STORE_TABLES.items():
        key = declared.fields[0].name
        for f in declared.fields:
            if not f.nullable:
                parts.append(f"SELECT '{name}', 'not_null', '{f.name}', {key} FROM {name} WHERE {f.name} IS NULL")
            if isinstance(f.dataType, T.StringType):
                parts.append(f"SELECT '{name}', 'too_long', '{f.name}', {key} FROM {name} "
                             f"WHERE length({f.name}) > {S.MAX_STRING_LENGTH}")
        parts.append(f"SELECT '{name}', 'duplicate_key', '{key}', {key} FROM {name} WHERE {key} IS NOT NULL "
                     f"GROUP BY {key} HAVING COUNT(*) > 1")
    for name, column in UNIQUE_IGNORING_CASE:
        key = S.STORE_TABLES[name].fields[0].name
        parts.append(f"SELECT '{name}', 'unique', '{column}', {key} FROM {name} WHERE lower({column}) IN "
                     f"(SELECT lower({column}) FROM {name} GROUP BY 1 HAVING COUNT(*) > 1)")
    for table, column, ref, ref_col in FOREIGN_KEYS:
        key = S.STORE_TABLES[table].fields[0].name
        parts.append(f"SELECT '{table}', 'foreign_key', '{column}', {key} FROM {table} WHERE {column} IS NOT NULL "
                     f"AND {column} NOT IN (SELECT {ref_col} FROM {ref} WHERE {ref_col} IS NOT NULL)")
    parts.append("SELECT 'account_role', 'foreign_key', 'role_id', id FROM account_role WHERE role_id NOT BETWEEN 1 AND 3")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, CAST(col3 AS BIGINT) AS id FROM (\n"
            + body + "\n) AS v(col0, col1, col2, col3)")


STORE_CONSTRAINT_CHECK_SQL = _constraint_check_sql()
