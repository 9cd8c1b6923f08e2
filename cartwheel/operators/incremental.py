"""Mergeable state for keeping the customer and product tables current.

New order lines arrive in batches. Instead of re-reading every earlier line,
each table keeps compact state that merges by associative rules (sums,
minimum or maximum of a struct), and the table is derived from the state:

- customers: per order, its header (arg-min of ``line_seq``) and line count;
  per (user, product), line count, spend and units; per store, the latest
  order time. A late line can give an order another owner, so nothing is
  summed per customer before the batches are merged;
- products: per product, latest name, latest price and popularity; per
  (product, user) line count; per (order, product) line count; and the
  co-purchase pair weights.

Pair weights are kept up to date without recomputing them: only orders that
the batch touches change, so their old contributions are subtracted and their
new ones added. An order whose lines span several batches therefore counts as
one order. Deriving a table from state gives exactly the table computed over
all lines at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.customers import assemble_users, header_aggregates, line_aggregates
from cartwheel.operators.products import best_partner, order_products, pair_weights
from cartwheel.schemas import PRODUCT_COLUMNS, USER_COLUMNS

# ---------------------------------------------------------------- customers


def _batch_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store", "order_id").agg(
        F.min("line_seq").alias("header_seq"),
        F.min_by("user_id", "line_seq").alias("header_user"),
        F.min_by("order_date", "line_seq").alias("header_date"),
        F.count(F.lit(1)).alias("line_count"),
    )


def user_batch_state(lines: DataFrame) -> dict[str, DataFrame]:
    """State contributed by one batch of order lines."""
    per_product = lines.groupBy("store", "user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("price"))).cast("decimal(28,2)").alias("spent"),
        F.sum("amount").alias("items"),
        F.count("amount").alias("n_amount"),
    )
    stores = lines.groupBy("store").agg(F.max("order_date").alias("store_latest"))
    return {"orders": _batch_orders(lines), "user_products": per_product, "stores": stores}


def merge_user_state(rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge the state rows of any number of batches into one row per key."""
    orders = rows["orders"].groupBy("store", "order_id").agg(
        F.min("header_seq").alias("header_seq"),
        F.min_by("header_user", "header_seq").alias("header_user"),
        F.min_by("header_date", "header_seq").alias("header_date"),
        F.sum("line_count").alias("line_count"),
    )
    per_product = rows["user_products"].groupBy("store", "user_id", "product_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("spent").cast("decimal(28,2)").alias("spent"),
        F.sum("items").alias("items"),
        F.sum("n_amount").alias("n_amount"),
    )
    stores = rows["stores"].groupBy("store").agg(F.max("store_latest").alias("store_latest"))
    return {"orders": orders, "user_products": per_product, "stores": stores}


def users_from_state(state: dict[str, DataFrame]) -> DataFrame:
    """The customer table derived from merged state (one row per customer)."""
    headers = state["orders"].selectExpr("store", "header_user AS user_id", "header_date AS order_date")
    users = assemble_users(header_aggregates(headers), line_aggregates(state["user_products"]), state["stores"])
    return users.select(*USER_COLUMNS)


# ---------------------------------------------------------------- products


def product_batch_state(lines: DataFrame) -> dict[str, DataFrame]:
    """State contributed by one batch of order lines (pairs are merged separately)."""
    products = lines.groupBy("store", "product_id").agg(
        F.max(F.when(F.col("taste").isNotNull(), F.struct("line_seq", "taste"))).alias("name"),
        F.max(F.when(F.col("price").isNotNull(), F.struct("order_date", "line_seq", "price"))).alias("latest"),
        F.count(F.lit(1)).alias("product_popularity"),
    )
    buyers = lines.groupBy("store", "product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return {"products": products, "product_users": buyers, "order_products": order_products(lines)}


def _signed_pairs(per_order: DataFrame, sign: int) -> DataFrame:
    return pair_weights(per_order).withColumn("weight", F.col("weight") * F.lit(sign))


def merge_product_state(old: dict[str, DataFrame] | None, batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge a batch into the saved product state, updating pair weights only
    for the orders the batch touches."""
    if old is None:
        return {**batch, "pairs": pair_weights(batch["order_products"])}
    products = (
        old["products"].unionByName(batch["products"])
        .groupBy("store", "product_id")
        .agg(
            F.max("name").alias("name"),
            F.max("latest").alias("latest"),
            F.sum("product_popularity").alias("product_popularity"),
        )
    )
    buyers = (
        old["product_users"].unionByName(batch["product_users"])
        .groupBy("store", "product_id", "user_id")
        .agg(F.sum("n").alias("n"))
    )
    per_order = (
        old["order_products"].unionByName(batch["order_products"])
        .groupBy("store", "order_id", "product_id")
        .agg(F.sum("n").alias("n"))
    )
    touched = batch["order_products"].select("store", "order_id").distinct()
    before = old["order_products"].join(touched, ["store", "order_id"], "left_semi")
    after = per_order.join(touched, ["store", "order_id"], "left_semi")
    pairs = (
        old["pairs"]
        .unionByName(_signed_pairs(before, -1))
        .unionByName(_signed_pairs(after, 1))
        .groupBy("store", "product_id", "partner_id")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
        .filter(F.col("weight") > 0)
    )
    return {"products": products, "product_users": buyers, "order_products": per_order, "pairs": pairs}


def products_from_state(state: dict[str, DataFrame]) -> DataFrame:
    """The product table derived from merged state."""
    repeat = (
        state["product_users"].filter(F.col("n") > 1)
        .groupBy("store", "product_id")
        .agg(F.count(F.lit(1)).alias("product_reorder_rate"))
    )
    partner = best_partner(state["pairs"]).select("store", "product_id", "often_bought_with")
    base = state["products"].select(
        "store",
        "product_id",
        F.col("name.taste").alias("full_name"),
        F.col("latest.price").alias("price"),
        "product_popularity",
    )
    return (
        base.join(repeat, ["store", "product_id"], "left")
        .join(partner, ["store", "product_id"], "left")
        .select(*PRODUCT_COLUMNS)
    )
