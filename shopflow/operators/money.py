"""Escrow settlement: the 80/20 payout, wallet movements and courier earnings.

Amounts are whole units; shares round down in exact 64-bit arithmetic, so a
remainder of 1 stays in the escrow unless the amount is a multiple of 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import share
from shopflow.operators.lifecycle import DELIVER, OK, PAY, Replay
from shopflow.operators.sequence import running_sum
from shopflow.schema import COMPLETE, PENDING
from shopflow.sources.store import Store

OWNER_PERCENT, COURIER_PERCENT = 80, 20


def _with_status(store: Store) -> DataFrame:
    orders = store.shop_order.select(F.col("id").alias("order_id"), "status")
    return store.escrow.join(orders, "order_id", "left")


def payout_settlement(store: Store) -> DataFrame:
    """Owner and courier shares of every completed order's escrow."""
    orders = store.shop_order.where(F.col("status") == COMPLETE).select(F.col("id").alias("order_id"))
    owner_share = share(F.col("amount"), OWNER_PERCENT)
    courier_share = share(F.col("amount"), COURIER_PERCENT)
    return (store.escrow.join(orders, "order_id", "left_semi")
            .select("order_id", "amount", "owner", "courier",
                    owner_share.alias("owner_share"), courier_share.alias("courier_share"),
                    (F.col("amount") - owner_share - courier_share).alias("remainder")))


PAYOUT_SETTLEMENT_SQL = """
SELECT e.order_id, e.amount, e.owner, e.courier,
       CAST(e.amount * 80 // 100 AS BIGINT) AS owner_share, CAST(e.amount * 20 // 100 AS BIGINT) AS courier_share,
       CAST(e.amount - e.amount * 80 // 100 - e.amount * 20 // 100 AS BIGINT) AS remainder
FROM escrow e JOIN shop_order o ON o.id = e.order_id WHERE o.status = 'COMPLETE'
"""


def wallet_movements(store: Store) -> DataFrame:
    """Net money per wallet: payments out of customer wallets, payouts into owner and courier.

    Every movement is a signed leg; legs are summed per wallet with a partial
    aggregation, so the single shop wallet does not concentrate in one task.
    """
    e = _with_status(store)
    paid = F.col("paid")
    settled = paid & (F.col("status") == COMPLETE)
    legs = F.array(
        F.when(paid, F.struct(F.lower("customer").alias("wallet"), F.col("amount").alias("out"),
                              F.lit(0).cast("bigint").alias("in"))),
        F.when(settled, F.struct(F.lower("owner").alias("wallet"), F.lit(0).cast("bigint").alias("out"),
                                 share(F.col("amount"), OWNER_PERCENT).alias("in"))),
        F.when(settled & F.col("courier").isNotNull(),
               F.struct(F.lower("courier").alias("wallet"), F.lit(0).cast("bigint").alias("out"),
                        share(F.col("amount"), COURIER_PERCENT).alias("in"))))
    return (e.select(F.explode(F.filter(legs, lambda x: x.isNotNull())).alias("leg"))
            .groupBy(F.col("leg.wallet").alias("wallet"))
            .agg(F.sum("leg.out").alias("paid_out"), F.sum("leg.in").alias("received"))
            .withColumn("net", F.col("received") - F.col("paid_out")))


WALLET_MOVEMENTS_SQL = """
WITH e AS (SELECT e.*, o.status FROM escrow e LEFT JOIN shop_order o ON o.id = e.order_id),
legs AS (
  SELECT lower(customer) AS wallet, amount AS out_, 0 AS in_ FROM e WHERE paid
  UNION ALL SELECT lower(owner), 0, amount * 80 // 100 FROM e WHERE paid AND status = 'COMPLETE'
  UNION ALL SELECT lower(courier), 0, amount * 20 // 100 FROM e
            WHERE paid AND status = 'COMPLETE' AND courier IS NOT NULL)
SELECT wallet, CAST(SUM(out_) AS BIGINT) AS paid_out, CAST(SUM(in_) AS BIGINT) AS received,
       CAST(SUM(in_) - SUM(out_) AS BIGINT) AS net
FROM legs GROUP BY wallet
"""


def courier_activity(store: Store) -> DataFrame:
    """Escrows assigned to each courier wallet, how many are delivered or in transit, and earnings."""
    e = _with_status(store).where(F.col("courier").isNotNull())
    delivered = F.col("status") == COMPLETE
    return (e.groupBy(F.lower("courier").alias("courier"))
            .agg(F.count(F.lit(1)).alias("assigned"),
                 F.count(F.when(delivered, 1)).alias("delivered"),
                 F.count(F.when(F.col("status") == PENDING, 1)).alias("in_transit"),
                 F.coalesce(F.sum(F.when(delivered, share(F.col("amount"), COURIER_PERCENT))), F.lit(0))
                 .cast("bigint").alias("earned")))


COURIER_ACTIVITY_SQL = """
SELECT lower(e.courier) AS courier, CAST(COUNT(*) AS BIGINT) AS assigned,
       CAST(COUNT(*) FILTER (WHERE o.status = 'COMPLETE') AS BIGINT) AS delivered,
       CAST(COUNT(*) FILTER (WHERE o.status = 'PENDING') AS BIGINT) AS in_transit,
       CAST(COALESCE(SUM(e.amount * 20 // 100) FILTER (WHERE o.status = 'COMPLETE'), 0) AS BIGINT) AS earned
FROM escrow e LEFT JOIN shop_order o ON o.id = e.order_id WHERE e.courier IS NOT NULL
GROUP BY lower(e.courier)
"""


def wallet_ledger(result: Replay) -> DataFrame:
    """Each payment and payout of a replayed event log with its wallet's balance after it.

    Every wallet starts from 0.  The shop's own wallet takes part in every
    delivery, so balances are added up in slices of the log.
    """
    orders = result.store.shop_order.select(F.col("id").alias("order_id"), F.col("amount").cast("bigint").alias("price"))
    moves = (result.verdicts.where((F.col("verdict") == OK) & F.col("kind").isin(PAY, DELIVER))
             .join(orders, "order_id").join(result.store.escrow, "order_id"))

    def entry(name: str, wallet: str, amount: Column) -> Column:
        return F.struct(F.lit(name).alias("entry"), F.lower(wallet).alias("wallet"), amount.alias("amount"))

    paid = F.array(entry("payment", "customer", -F.col("price")))
    shares = F.array(entry("owner_share", "owner", share(F.col("amount"), OWNER_PERCENT)),
                     entry("courier_share", "courier", share(F.col("amount"), COURIER_PERCENT)))
    entries = (moves.select("seq", "order_id", "ts", F.explode(F.when(F.col("kind") == PAY, paid).otherwise(shares)).alias("e"))
               .select("seq", "order_id", "ts", "e.*").where(F.col("wallet").isNotNull())
               .withColumn("_place", F.col("seq") * 2 + (F.col("entry") == "courier_share").cast("bigint")))
    return (running_sum(entries, "_place", "amount", "balance", ["wallet"])
            .select("seq", "entry", "wallet", "order_id", "ts", "amount", "balance"))
