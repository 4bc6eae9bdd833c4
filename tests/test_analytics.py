import itertools
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopflow.operators import baskets, graph, learning
from shopflow.sources.store import read_store, read_table
from tests.lifecycle_model import norm_wallet


def _baskets(folder):
    lines = pq.read_table(f"{folder}/order_line.parquet").to_pandas()
    b = defaultdict(set)
    for o, p in zip(lines.order_id, lines.product_id):
        b[int(o)].add(int(p))
    return b


def test_pairs_split_large_baskets(spark):
    # one made-up order with 200 products (four blocks) and a small one
    rows = [(i, 1, p) for i, p in enumerate(range(1, 201))] + [(1000, 2, 1), (1001, 2, 2)]
    lines = spark.createDataFrame(rows, "id BIGINT, order_id BIGINT, product_id BIGINT")
    got = baskets.basket_pairs(baskets.baskets(lines)).collect()
    pairs = Counter((r.product_a, r.product_b) for r in got)
    assert len(got) == 200 * 199 // 2 + 1
    assert pairs[(1, 2)] == 2 and max(pairs.values()) == 2


def test_copurchase_rank_matches_power_iteration(spark, small):
    b = _baskets(small)
    nodes = sorted({p for s in b.values() for p in s})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s in b.values():
        for x, y in itertools.permutations(s, 2):
            w[idx[x], idx[y]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) @ w
        r2 = 0.15 / n + 0.85 * (spread + r[out == 0].sum() / n)
        if np.abs(r2 - r).max() < 1e-15:
            r = r2
            break
        r = r2
    got = {row.product_id: row.score for row in graph.copurchase_rank(read_table(spark, small, "order_line")).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[p] - r[idx[p]]) / r[idx[p]] for p in nodes) < 1e-4


def test_copurchase_rank_settles_a_long_chain_in_few_rounds(spark):
    # made-up orders of two products each, which link 300 products in a row
    lines = spark.createDataFrame([(o, p) for o in range(299) for p in (o, o + 1)], "order_id BIGINT, product_id BIGINT")
    score = {r.product_id: r.score for r in graph.copurchase_rank(lines, max_rounds=30).collect()}
    links = {p: [q for q in (p - 1, p + 1) if 0 <= q < 300] for p in range(300)}
    for p, near in links.items():
        assert math.isclose(score[p], 0.15 / 300 + 0.85 * sum(score[q] / len(links[q]) for q in near), rel_tol=1e-5)


def test_demand_forecast_matches_least_squares(spark, small):
    weekly = learning.weekly_units(read_store(spark, small)).toPandas()
    last = weekly.week_start.max()
    got = learning.demand_forecast(read_store(spark, small)).toPandas()
    for pid, g in list(weekly.groupby("product_id"))[:40]:
        first = g.week_start.min()
        n = (last - first).days // 7 + 1
        y = np.zeros(n)
        for ws, u in zip(g.week_start, g.units):
            y[(ws - first).days // 7] += u
        t = np.arange(n)
        b, a = np.polyfit(t, y, 1) if n > 1 else (0.0, y.mean())
        mine = got[got.product_id == pid].sort_values("horizon")
        want = [max(0.0, a + b * (n - 1 + h)) for h in (1, 2, 3, 4)]
        assert np.allclose(mine.forecast_units.values, want, rtol=1e-6, atol=1e-6)


def test_recommendations_beat_random_on_held_out_orders(spark, medium):
    store = read_store(spark, medium)
    bought = learning.purchases(store)
    held = bought.sample(fraction=0.2, seed=3)
    train = bought.subtract(held)
    model, customers, products = learning.fit_recommender(train)
    recs = model.recommendForAllUsers(10).join(customers, "user").selectExpr("customer", "explode(recommendations.item) AS item").join(products, "item")
    hits = recs.join(held, ["customer", "product_id"]).count()
    n_items = bought.select("product_id").distinct().count()
    expected_random = held.count() * 10 / n_items
    assert hits > 3 * expected_random


def test_products_outside_the_catalog_are_left_out(spark, small):
    store = read_store(spark, small)
    smaller = store.with_tables(product=store.product.where("id % 2 = 0"))
    every, kept = learning.demand_forecast(store), learning.demand_forecast(smaller)
    assert sorted(kept.collect()) == sorted(every.where("product_id % 2 = 0").collect())
    products = {r[0] for r in learning.product_recommendations(smaller).select("product_id").distinct().collect()}
    assert products and all(p % 2 == 0 for p in products)


def test_recommendations_of_products_with_large_ids(spark, small):
    store, far = read_store(spark, small), 2**40
    moved = store.with_tables(product=store.product.withColumn("id", F.col("id") + far),
                              order_line=store.order_line.withColumn("product_id", F.col("product_id") + far))
    ids = learning.product_recommendations(moved).agg(F.min("product_id"), F.max("product_id")).first()
    assert ids[0] > far and ids[1] <= far + store.product.agg(F.max("id")).first()[0]
