"""Sets of products that customers order together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Orders that must hold a set: this many, and one in ``RARE`` of the store's orders.
LEAST_ORDERS, RARE = 10, 5000


def frequent_sets(lines: DataFrame) -> DataFrame:
    """(store, ids, orders, n_orders): every set of products, single ones included, that
    enough of a store's ``n_orders`` orders contain whole.

    Stores that ask for the same number of orders are searched together; the shop
    is part of each item's name, so no set spans two shops. Product 0 stands for
    many and is in no set; lines without an order are left out."""
    products = F.collect_set(F.when(F.col("product_id") != 0, F.concat_ws(":", "product_id", "store")))
    orders = lines.filter("order_id IS NOT NULL").groupBy("store", "order_id").agg(products.alias("items"))
    sizes = {r["store"]: r["n"] for r in orders.groupBy("store").agg(F.count("*").alias("n")).collect()}  # one row a shop
    least: dict[int, list[str]] = {}
    for store, n in sizes.items():
        least.setdefault(max(LEAST_ORDERS, math.ceil(n / RARE)), []).append(store)
    found = lines.sparkSession.createDataFrame([], "items array<string>, freq long")
    for enough, stores in least.items():
        # Half an order less, so that rounding the share never asks for one more.
        share = (enough - 0.5) / max(enough, sum(sizes[s] for s in stores))
        baskets = orders.filter(F.col("store").isin(stores)).select("items")
        found = found.union(FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets)
    counts = lines.sparkSession.createDataFrame(list(sizes.items()), "store string, n_orders long")
    ids = F.array_sort(F.transform("items", lambda i: F.substring_index(i, ":", 1).cast("bigint")))
    store = F.expr("substr(items[0], instr(items[0], ':') + 1)")
    return found.select(store.alias("store"), ids.alias("ids"), F.col("freq").alias("orders")).join(F.broadcast(counts), "store")


def product_bundles(sets: DataFrame) -> DataFrame:
    """Sets of two or more products with their lift, from ``frequent_sets``.

    Lift is how many times more orders hold the set than if its products were
    ordered independently. Each member of a frequent set is one itself."""
    single = sets.filter("size(ids) = 1").select("store", F.col("ids")[0].alias("id"), (F.col("orders") / F.col("n_orders")).alias("share"))
    members = sets.filter("size(ids) > 1").withColumn("id", F.explode("ids")).join(single, ["store", "id"])
    whole = members.groupBy("store", "ids", "orders", "n_orders").agg(F.product("share").alias("expected"))
    return whole.select(
        "store", F.array_join(F.col("ids").cast("array<string>"), ", ").alias("products"), F.size("ids").alias("n_products"), "orders",
        (F.col("orders") / F.col("n_orders") / F.col("expected")).alias("lift"),
    )
