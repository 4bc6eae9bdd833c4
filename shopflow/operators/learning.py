"""Learned models over the order history: product recommendations and demand forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import email_key
from shopflow.operators.ids import number_rows
from shopflow.operators.lineage import cut
from shopflow.operators.matches import best_matches
from shopflow.session import ensure_checkpoint_dir
from shopflow.sources.store import Store


def in_catalog(rows: DataFrame, store: Store) -> DataFrame:
    """The rows whose product_id is still in the catalog."""
    return rows.join(store.product.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def purchases(store: Store) -> DataFrame:
    """(customer, product_id, units): units each customer (e-mail ignoring case) ordered of products in the catalog."""
    orders = store.shop_order.select(F.col("id").alias("order_id"), email_key(F.col("email")).alias("customer"))
    return (in_catalog(store.order_line, store).join(orders, "order_id")
            .groupBy("customer", "product_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")))


def fit_recommender(bought: DataFrame, rank: int = 16, iterations: int = 10, reg: float = 0.05,
                    alpha: float = 2.0, seed: int = 7):
    """Implicit-feedback ALS on (customer, product) units.  Returns (model, customer numbers, product numbers).

    The model takes 32-bit numbers, so customers and products, whose ids may be larger, are numbered.
    """
    from pyspark.ml.recommendation import ALS

    ensure_checkpoint_dir(bought.sparkSession)
    customers = cut(number_rows(bought.select("customer").distinct(), [F.col("customer")], "user", 0))
    products = cut(number_rows(bought.select("product_id").distinct(), [F.col("product_id")], "item", 0))
    data = bought.join(customers, "customer").join(products, "product_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.log1p("units").alias("rating"))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
              checkpointInterval=5)
    return als.fit(data), customers, products


def product_recommendations(store: Store, top: int = 10) -> DataFrame:
    """The ``top`` products each customer is most likely to want, by learned latent factors."""
    model, customers, products = fit_recommender(purchases(store))
    best = best_matches(model.userFactors, model.itemFactors, top)
    return (best.join(customers, best["id"] == customers["user"]).join(products, best["other_id"] == products["item"])
            .select(F.col("customer").alias("email_key"), "rank", "product_id", F.col("score").cast("double").alias("score")))


def monday(date) -> "F.Column":
    """The Monday starting a date's ISO week (pure date arithmetic, no time zone involved)."""
    return F.date_sub(date, F.pmod(F.dayofweek(date) + 5, F.lit(7)))


def weekly_units(store: Store) -> DataFrame:
    """(product_id, week_start, units): ordered units per product and ISO week (Monday start)."""
    orders = store.shop_order.select(F.col("id").alias("order_id"),
                                     monday(F.col("date_created")).alias("week_start"))
    return (store.order_line.join(orders, "order_id")
            .groupBy("product_id", "week_start")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")))


def demand_forecast(store: Store, horizon: int = 4) -> DataFrame:
    """Forecast ordered units per product in the catalog for the ``horizon`` weeks after the last week on record.

    Each product's history runs from its first ordered week to the last week
    of the whole store, with missing weeks counted as 0.  A least-squares line
    through that history is extended forward and floored at 0.  The zero weeks
    never need to be materialised: the sums over the week index are closed
    forms, and only weeks with sales add to the sums over units.
    """
    weekly = cut(weekly_units(store))
    last = weekly.agg(F.max("week_start")).first()[0]
    if last is None:
        return weekly.sparkSession.createDataFrame(
            [], "product_id BIGINT, week_start DATE, horizon INT, forecast_units DOUBLE, weeks INT")
    last_col = F.lit(last).cast("date")
    per = in_catalog(weekly, store).groupBy("product_id").agg(
        F.min("week_start").alias("first"), F.sum("units").alias("sy"),
        F.collect_list(F.struct("week_start", "units")).alias("_obs"))
    n = (F.datediff(last_col, F.col("first")) / 7 + 1).cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    sty = F.aggregate("_obs", F.lit(0.0), lambda acc, o: acc + (F.datediff(o["week_start"], F.col("first")) / 7)
                      * o["units"])
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * sty - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = per.select("product_id", n.alias("n"), st.alias("st"), F.col("sy"), slope.alias("b"))
    fitted = fitted.withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    steps = fitted.select("product_id", "n", "a", "b",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select(
        "product_id", F.date_add(last_col, F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int"),
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("horizon"))).alias("forecast_units"),
        F.col("n").cast("int").alias("weeks"))
