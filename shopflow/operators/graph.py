"""Graph jobs: identity clusters of e-mails and wallets, and co-purchase centrality.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. (2014): every round is a grouped ``min`` (partial aggregation,
so a very high-degree node is spread over tasks) and a join, and the number
of rounds grows with the logarithm of the component size.  The loop runs
until the edge set stops changing, so the result is exact.

PageRank on the co-purchase graph never builds the product-pair edges.  With
w(a, b) the number of orders holding both products, a product of the weights
with a vector is the sum, over the orders of each product, of the values of
the other products on the order.  Work per round is linear in the order lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key, normalize_wallet
from shopflow.operators.lineage import cut
from shopflow.operators.lifecycle import parse_events
from shopflow.sources.store import Store


def _star_round(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over undirected edges (a, b), a != b."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if large:
        mins = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = both.where(F.col("b") > F.col("a")).join(mins, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    else:
        smaller = both.where(F.col("b") < F.col("a"))
        mins = smaller.groupBy("a").agg(F.min("b").alias("m"))
        out = (smaller.join(mins, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
               .unionByName(mins.select(F.col("a").alias("x"), F.col("m").alias("y"))))
    return (out.where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, cluster): the smallest node of each component, for every node on an edge."""
    current = cut(edges.where(F.col("a") != F.col("b"))
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        nxt = cut(_star_round(_star_round(current, large=True), large=False))
        diff = (nxt.withColumn("_new", F.lit(True))
                .join(current.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer")
                .where(F.col("_new").isNull() | F.col("_old").isNull()))
        unchanged = diff.isEmpty()
        current = nxt
        if unchanged:
            break
    # at convergence every edge joins a node to its component's smallest node
    roots = current.groupBy("b").agg(F.min("a").alias("cluster")).withColumnRenamed("b", "node")
    tops = current.select(F.col("a").alias("node"), F.col("a").alias("cluster")).distinct()
    return roots.unionByName(tops.join(roots.select("node"), "node", "left_anti"))


def identity_edges(store: Store, order_event: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (node, node_type) and edges (a, b) between customer e-mails and their wallets."""
    orders = store.shop_order.select(F.col("id").alias("order_id"), email_key(F.col("email")).alias("email"))
    escrow = store.escrow.select("order_id", normalize_wallet(F.col("customer")).alias("wallet"))
    from_orders = orders.join(escrow, "order_id", "left").select("email", "wallet")
    from_events = parse_events(order_event).select(email_key(F.col("email")).alias("email"),
                                                   F.col("acting_wallet").alias("wallet"))
    pairs = cut(from_orders.unionByName(from_events).distinct())
    nodes = (pairs.where(F.col("email").isNotNull()).select(F.col("email").alias("node"), F.lit("email").alias("node_type"))
             .unionByName(pairs.where(F.col("wallet").isNotNull())
                          .select(F.col("wallet").alias("node"), F.lit("wallet").alias("node_type")))
             .distinct())
    edges = pairs.where(F.col("email").isNotNull() & F.col("wallet").isNotNull()) \
        .select(F.col("email").alias("a"), F.col("wallet").alias("b")).distinct()
    return nodes, edges


def wallet_identity_clusters(store: Store, order_event: DataFrame) -> DataFrame:
    """Every e-mail and wallet node with its component's smallest node and the component size."""
    nodes, edges = identity_edges(store, order_event)
    labels = connected_components(edges)
    labelled = (nodes.join(labels, "node", "left")
                .withColumn("cluster", F.coalesce("cluster", "node")))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster").select("node", "node_type", "cluster", "size")


def _inflow(lines: pa.Table, sent: pa.Table) -> pa.Table:
    """Per product, the values of the other products on its orders, summed over the orders of one block.

    ``lines`` are the (order_id, product_id) of the block, ordered by order; ``sent`` has the value of each product on them.
    """
    sent = sent.sort_by("product_id")
    ids, values = sent["product_id"].to_numpy(), sent["value"].to_numpy()
    order, at = lines["order_id"].to_numpy(), np.searchsorted(ids, lines["product_id"].to_numpy())
    first = np.flatnonzero(np.r_[True, order[1:] != order[:-1]])
    others = np.repeat(np.add.reduceat(values[at], first), np.diff(np.r_[first, len(order)])) - values[at]
    return pa.table({"product_id": ids, "inflow": np.bincount(at, others, len(ids))})


def copurchase_rank(order_line: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
                    max_rounds: int = 300) -> DataFrame:
    """PageRank of products in the co-purchase graph, solved to a relative error of ``tolerance`` in each score.

    With uniform teleport and dangling products jumping uniformly, the rank is
    proportional to x = w * z, where (D - d * W) z = 1, W holds the edge weights
    and D their sums w.  The matrix is symmetric and positive definite, so
    conjugate gradients with D as preconditioner need about 25 rounds at most,
    however large the graph.  The error of each x is at most the largest residual times x.

    The orders stay in blocks that are dealt out once.  A round sends each
    product's value once to every block that holds the product, and one sum back.
    """
    spark = order_line.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    basket = order_line.select("order_id", "product_id").distinct()
    sizes = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    sized = cut(basket.join(sizes, "order_id"))
    lines = (sized.where("k > 1").select(F.pmod(F.xxhash64("order_id"), F.lit(blocks)).cast("int").alias("block"), "order_id", "product_id")
             .repartition(blocks, "block").sortWithinPartitions("block", "order_id").persist())
    holders = lines.select("product_id", "block").distinct().repartition(blocks, "product_id").sortWithinPartitions("product_id").persist()
    # a product without co-purchases has x = 1, and so does any weight in place of its 0
    state = cut(sized.groupBy("product_id").agg(F.greatest(F.sum(F.col("k") - 1), F.lit(1)).cast("double").alias("w"))
                .select("product_id", "w", F.lit(0.0).alias("z"), F.lit(1.0).alias("r"), (1 / F.col("w")).alias("p")))
    for _ in range(max_rounds):
        sent = (holders.join(state.select("product_id", F.col("p").alias("value")), "product_id")
                .select(F.col("block").alias("block"), F.col("product_id").alias("product_id"), "value"))
        inflow = (lines.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(_inflow, "product_id BIGINT, inflow DOUBLE")
                  .groupBy("product_id").agg(F.sum("inflow").alias("inflow")))
        state = cut(state.join(inflow, "product_id", "left").select(
            "product_id", "w", "z", "r", "p", (F.col("w") * F.col("p") - damping * F.coalesce("inflow", F.lit(0.0))).alias("q")))
        rr, rq, qq, pq = state.agg(F.sum(F.expr("r * r / w")), F.sum(F.expr("r * q / w")), F.sum(F.expr("q * q / w")), F.sum(F.expr("p * q"))).first()
        if rr is None:
            break
        step = rr / pq
        turn = max(0.0, rr - 2 * step * rq + step * step * qq) / rr
        rest = F.col("r") - step * F.col("q")
        state = state.select("product_id", "w", (F.col("z") + step * F.col("p")).alias("z"), rest.alias("r"), (rest / F.col("w") + turn * F.col("p")).alias("p"))
        if state.agg(F.max(F.abs("r"))).first()[0] < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    lines.unpersist()
    holders.unpersist()
    score = F.col("w") * F.col("z")
    total = state.agg(F.sum(score)).first()[0]
    return state.select("product_id", (score / F.lit(total)).alias("score"))
