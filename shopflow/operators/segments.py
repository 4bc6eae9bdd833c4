"""Customers in groups with similar buying habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key
from shopflow.operators.ids import number_rows
from shopflow.operators.lineage import cut
from shopflow.sources.store import Store

MEASURES = ("orders", "total_amount", "last_date")


def _smaller_share(customers: DataFrame, measure: str, total: int) -> DataFrame:
    """(measure, at): for each value the share of all customers whose value is smaller."""
    values = number_rows(customers.groupBy(measure).agg(F.count(F.lit(1)).alias("n")), [F.col(measure)], "place", 0)
    # counts before each value: within ranges of places, and of whole ranges (one row each)
    ranged = values.withColumn("range", F.floor(F.col("place") / 65_536))
    whole = ranged.groupBy("range").agg(F.sum("n").alias("all"))
    before = F.sum("all").over(Window.orderBy("range")) - F.col("all")
    here = F.sum("n").over(Window.partitionBy("range").orderBy("place")) - F.col("n")
    return ranged.withColumn("here", here).join(whole.select("range", before.alias("before")), "range") \
        .select(measure, ((F.col("before") + F.col("here")) / total).alias(f"{measure}_at"))


def customer_segments(store: Store, segments: int = 5, off: float = 0.005, most_rounds: int = 200) -> DataFrame:
    """Divide customers by how often, for how much and how recently they ordered.

    A customer's coordinates are shares of customers below them, so no single
    large order pulls a segment.  k-means rounds go on until hardly a centre
    moves.  Segments are numbered by total_amount, highest first.  With fewer
    different customers than ``segments`` each kind is a segment.
    """
    customers = cut(store.shop_order.groupBy(email_key(F.col("email")).alias("email_key")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"), F.max("date_created").alias("last_date")))
    total = customers.count()
    placed = customers
    for measure in MEASURES:
        placed = placed.join(_smaller_share(customers, measure, total), measure)
    at = [f"{m}_at" for m in MEASURES]
    placed = cut(placed)
    kinds = placed.select(*at).distinct().limit(segments + 1).count()
    if kinds <= segments:
        labelled = placed.withColumn("group", F.xxhash64(*at))
    else:
        points = VectorAssembler(inputCols=at, outputCol="features").transform(placed)
        model = KMeans(k=segments, seed=1, maxIter=most_rounds, tol=off / 10, initSteps=5).fit(points)
        labelled = model.transform(points).withColumn("group", F.col("prediction").cast("bigint"))
    # a few rows, one for each segment
    order = Window.orderBy(F.desc("mean"), "group")
    numbered = labelled.groupBy("group").agg(F.avg("total_amount_at").alias("mean")).select("group", F.row_number().over(order).alias("segment"))
    return labelled.join(F.broadcast(numbered), "group").select("email_key", *MEASURES, "segment")
