"""Products to recommend, from what customers with the same products buy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.customers import user_table
from cartwheel.operators.segments import top_products_per_segment


#: Order lines whose customers are scored together, and pairs of products held for it.
LINES_PER_PART, PAIRS_PER_BLOCK = 1 << 18, 1 << 21
#: Scores are added up as whole numbers of this size, so that their order doesn't matter.
UNITS = 10**13


def _best_new(bought: pd.DataFrame, alike: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` highest-scored products that each customer doesn't have, from pairs (a, b) of similar products."""
    products, target = np.unique(alike["b"], return_inverse=True)
    order = np.argsort(alike["a"].to_numpy(), kind="stable")
    a, target, similarity = alike["a"].to_numpy()[order], target[order], alike["similarity"].to_numpy()[order]
    bought = bought.sort_values("user_id")
    users, user = np.unique(bought["user_id"], return_inverse=True)
    has = bought["product_id"].to_numpy()
    found = []
    step = max(1, (1 << 22) // max(1, len(products)))  # customers whose scores are held at once
    for low in range(0, len(users) if len(products) else 0, step):
        n = min(step, len(users) - low)
        start, end = np.searchsorted(user, [low, low + n])
        scores = np.zeros((n, len(products)), "int64")
        for product in np.unique(has[start:end]):
            rows = user[start:end][has[start:end] == product] - low
            first, last = np.searchsorted(a, [product, product + 1])
            scores[rows[:, None], target[first:last]] += similarity[first:last]
        place = np.minimum(np.searchsorted(products, has[start:end]), len(products) - 1)
        owned = products[place] == has[start:end]
        scores = (scores + UNITS // 2 // 10**6) // (UNITS // 10**6)  # millionths
        scores[user[start:end][owned] - low, place[owned]] = 0
        for _ in range(min(top, len(products))):
            best = scores.argmax(axis=1)  # the lowest product of equals
            score = scores[np.arange(n), best]
            some = score > 0
            found.append(pd.DataFrame({"user_id": users[low : low + n][some], "product_id": products[best[some]], "score": score[some] / 1e6}))
            scores[np.arange(n), best] = 0
    return pd.concat(found) if found else pd.DataFrame({"user_id": [], "product_id": [], "score": []})


def recommend_products(lines: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products per customer that score highest among those not bought.

    Two products are as similar as the share of customers they have in common
    (cosine of their sets of buyers); a product's score is the sum of its
    similarities to all that the customer has bought. User 0 and product 0 stand
    for many and are left out.

    Scores of all products for all customers would be far more rows than the lines.
    So customers are scored in parts, each next to a copy of the similar pairs, and
    only the best leave a task. Pairs of a large catalogue come in several blocks,
    with the best of each block compared at the end."""
    lines = lines.filter("user_id <> 0 AND product_id <> 0").select("store", "user_id", "product_id")
    sizes = lines.groupBy("store").agg(
        F.ceil(F.count("*") / LINES_PER_PART).cast("int").alias("parts"),
        F.ceil(F.pow(F.approx_count_distinct("product_id"), 2) / PAIRS_PER_BLOCK).cast("int").alias("blocks"),
    )
    sizes = F.broadcast(sizes)  # one row a store
    bought = lines.distinct().join(sizes, "store").withColumn("part", F.expr("pmod(hash(user_id), parts)"))
    baskets = bought.groupBy("store", "user_id").agg(F.collect_list("product_id").alias("products"))
    pairs = baskets.select("store", "products", F.explode("products").alias("a")).select("store", "a", F.explode("products").alias("b"))
    common = pairs.groupBy("store", "a", "b").agg(F.count("*").alias("n"))
    # A product paired with itself counts its buyers.
    buyers = common.filter("a = b").select("store", "a", F.col("n").alias("buyers"))
    both = common.filter("a <> b").join(buyers, ["store", "a"]).join(
        buyers.select("store", F.col("a").alias("b"), F.col("buyers").alias("buyers_b")), ["store", "b"]
    )
    similarity = F.round(F.col("n") / F.sqrt(F.col("buyers").cast("double") * F.col("buyers_b")) * UNITS).cast("long")
    alike = both.join(sizes, "store").select(
        "store", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.expr("pmod(hash(b), blocks)").alias("block"),
        "a", "b", similarity.alias("similarity"),
    )
    # Both sides come from the same lines: new columns keep them apart.
    same = [F.col(c).alias(c) for c in ("store", "part", "user_id", "product_id")]
    wanted = bought.select(*same, F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))

    def score(key: tuple, bought: pd.DataFrame, alike: pd.DataFrame) -> pd.DataFrame:
        return _best_new(bought, alike, top).assign(store=key[0])

    keys = ["store", "part", "block"]
    scores = wanted.groupBy(*keys).cogroup(alike.groupBy(*keys)).applyInPandas(score, "store string, user_id long, product_id long, score double")
    best = Window.partitionBy("store", "user_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= top).select("store", "user_id", "rank", "product_id", "score")


def backtest(lines: DataFrame, history: DataFrame, days: int = 30, top: int = 5) -> DataFrame:
    """How many customers later bought a product that each way of recommending had named.

    Recommendations rest on the lines up to ``days`` before the store's latest. Judged are
    customers who had bought by then and afterwards buy something new to them; a hit is one
    whose new products include a recommended one. ``history`` holds the saved segmentations,
    of which the latest from before that day counts. User 0 and product 0 are left out."""
    lines = lines.filter("user_id <> 0 AND product_id <> 0")
    cuts = lines.groupBy("store").agg((F.max("order_date") - F.expr(f"INTERVAL {days} DAYS")).alias("cut"))
    dated = lines.join(F.broadcast(cuts), "store")  # one row a store
    past = dated.filter("order_date <= cut")
    purchases = dated.groupBy("store", "user_id", "product_id").agg(F.min("order_date").alias("first"), F.first("cut").alias("cut"))
    purchases = purchases.withColumn("is_new", F.expr("first > cut"))

    # With the store's products in order of their buyers, a customer is offered the first ``top``
    # they don't have. The best-placed new product is among them if few enough before it are new, too.
    by_buyers = Window.partitionBy("store").orderBy(F.desc("buyers"), "product_id")
    places = purchases.filter("NOT is_new").groupBy("store", "product_id").agg(F.count("*").alias("buyers"))
    places = places.select("store", "product_id", F.row_number().over(by_buyers).alias("place"))
    placed = purchases.join(F.broadcast(places), ["store", "product_id"], "left")  # one row a product
    first_new = F.min(F.when(F.col("is_new"), F.col("place"))).over(Window.partitionBy("store", "user_id"))
    placed = placed.withColumn("first_new", first_new)
    judged = placed.groupBy("store", "user_id").agg(
        F.bool_or("is_new").alias("buys_new"),
        F.bool_or(~F.col("is_new")).alias("known"),
        (F.first("first_new") - F.count_if(~F.col("is_new") & (F.col("place") < F.col("first_new"))) <= top).alias("bestsellers"),
    ).filter("buys_new AND known")

    new = purchases.filter("is_new").select("store", "user_id", "product_id")
    similar = recommend_products(past, top).join(new, ["store", "user_id", "product_id"], "left_semi")
    similar = similar.select("store", "user_id").distinct().withColumn("similar_customers", F.lit(True))

    earlier = history.join(F.broadcast(cuts), "store").filter("run_date < CAST(cut AS DATE)")
    latest = earlier.groupBy("store").agg(F.max("run_date").alias("run_date"))
    segments = earlier.join(F.broadcast(latest), ["store", "run_date"]).select("store", "user_id", "cluster")
    favourites = top_products_per_segment(user_table(past), segments, top).select("store", "cluster", F.explode("products").alias("product_id"))
    liked = new.join(segments, ["store", "user_id"]).join(favourites, ["store", "cluster", "product_id"], "left_semi")
    liked = liked.select("store", "user_id").distinct().withColumn("segment_favourites", F.lit(True))

    results = judged.join(similar, ["store", "user_id"], "left").join(liked, ["store", "user_id"], "left")
    methods = ["similar_customers", "segment_favourites", "bestsellers"]
    counts = results.groupBy("store").agg(F.count("*").alias("customers"), *[F.count_if(m).alias(m) for m in methods])
    counts = counts.unpivot(["store", "customers"], methods, "method", "hits")
    return counts.select("store", "method", "customers", "hits", (F.col("hits") / F.col("customers")).alias("hit_rate"))
