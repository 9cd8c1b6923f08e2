"""Order-level operators: order headers and each customer's last basket.

File order matters here: the first line of an order (lowest ``line_seq``)
defines its time and owner, and a basket lists products by first appearance.
Both are expressed as arg-min / arg-max aggregates over fixed-width keys
(``min_by`` on ``line_seq``, or a packed time-then-sequence key), which Spark
computes as partial hash aggregates, so a huge order or customer never lands
whole in one task and no sort of the lines is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.ordering import time_then_seq


def order_headers(lines: DataFrame) -> DataFrame:
    """One row per (store, order_id): the order's lowest-``line_seq`` line.

    Lines with a null ``order_id`` form one extra order per store.
    ``line_count`` counts the order's lines, repeated lines included.
    """
    return lines.groupBy("store", "order_id").agg(
        F.min("line_seq").alias("line_seq"),
        F.min_by("user_id", "line_seq").alias("user_id"),
        F.min_by("order_date", "line_seq").alias("order_date"),
        F.count(F.lit(1)).alias("line_count"),
    )


def last_basket(lines: DataFrame) -> DataFrame:
    """Each customer's latest basket.

    The latest line is the user's line with the latest ``order_date``, ties to
    the lowest ``line_seq``; its order's distinct products of that user, each
    placed by its lowest ``line_seq``, form the basket. A null order gives an
    empty basket.
    """
    latest = lines.groupBy("store", "user_id").agg(
        F.max_by("order_id", time_then_seq("order_date", "line_seq", seq_descending=True)).alias("order_id")
    )
    # Lines of older orders go first, in one shuffle. The hint saves sorting all lines.
    last_lines = lines.filter(F.col("order_id").isNotNull()).join(
        latest.hint("shuffle_hash"), ["store", "user_id", "order_id"], "left_semi"
    )
    items = last_lines.groupBy("store", "user_id", "product_id").agg(F.min("line_seq").alias("first_seq"))
    baskets = items.groupBy("store", "user_id").agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "product_id"))).alias("b")
    )
    return latest.join(baskets, ["store", "user_id"], "left").select(
        "store",
        "user_id",
        "order_id",
        F.coalesce(
            F.transform("b", lambda s: s["product_id"]), F.array().cast("array<bigint>")
        ).alias("products"),
    )
