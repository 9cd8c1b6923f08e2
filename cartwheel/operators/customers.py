"""The customer table and the reports built on it.

``user_table`` computes recency, frequency, spend and habits for every
customer who owns an order header. The plan has three aggregation branches
that all end hash-partitioned on (store, user_id), so joining them needs no
further shuffle:

- headers: per (store, order_id) arg-min, then per user: order count,
  first/last header time and header counts per weekday and per hour, from
  which the most frequent weekday and hour are decoded;
- lines: per (store, user_id, product_id) partial sums, then per user: spend,
  items, mean units per line and the product on most lines. Aggregating per
  product first spreads a very active customer over many tasks;
- the store's latest order time: a tiny per-store aggregate, broadcast.

Every aggregate has a fixed-width buffer (counts, sums, min/max, arg-max over
a packed key), so all of them run as partial hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.ordering import count_then_low_id, low_id_of
from cartwheel.functions.scalars import is_churned, whole_days
from cartwheel.operators.orders import last_basket, order_headers
from cartwheel.schemas import USER_COLUMNS


def user_product_lines(lines: DataFrame, *by: str) -> DataFrame:
    """Per (store, user_id, product_id), and ``by``: line count, spend, units and latest time."""
    return lines.groupBy("store", "user_id", "product_id", *by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("price"))).alias("spent"),
        F.sum("amount").alias("items"),
        F.count("amount").alias("n_amount"),
        F.max("order_date").alias("last_line"),
    )


def store_latest(lines_or_partials: DataFrame, time_col: str = "order_date") -> DataFrame:
    """The latest order time per store (one row per store)."""
    return lines_or_partials.groupBy("store").agg(F.max(time_col).alias("store_latest"))


# English weekday names in the order of Spark's dayofweek() (Sunday = 1).
_DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Rank of each name in alphabetical order, which breaks ties between weekdays.
_ALPHA_RANK = {name: i for i, name in enumerate(sorted(_DAY_NAMES))}


HABIT_COUNTS = [f"_wd{i}" for i in range(7)] + [f"_hr{h}" for h in range(24)]


def habit_count_exprs(sign: str = "1") -> list[str]:
    """SQL sums of ``sign`` per weekday (dayofweek 1..7) and per hour of ``order_date``."""
    days = [f"sum(CASE WHEN dayofweek(order_date) = {i + 1} THEN {sign} ELSE 0 END) AS _wd{i}" for i in range(7)]
    hours = [f"sum(CASE WHEN hour(order_date) = {h} THEN {sign} ELSE 0 END) AS _hr{h}" for h in range(24)]
    return days + hours


def header_counts(headers: DataFrame) -> DataFrame:
    """Per user over their order headers: count, first/last time and header
    counts per weekday and per hour (the mergeable form of the habits)."""
    return headers.groupBy("store", "user_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.min("order_date").alias("first_header"),
        F.max("order_date").alias("last_header"),
        *[F.expr(e) for e in habit_count_exprs()],
    )


def decode_habits(counts: DataFrame, *keep: str) -> DataFrame:
    """Usual weekday (ties to the alphabetically first name) and hour (ties to
    the lowest), decoded from the largest packed (count, tie-break) key.
    Columns named in ``keep`` stay."""
    day_keys = ", ".join(f"_wd{i} * 8 + {7 - _ALPHA_RANK[name]}" for i, name in enumerate(_DAY_NAMES))
    alpha = "array(" + ", ".join(f"'{n}'" for n in sorted(_DAY_NAMES)) + ")"
    hour_keys = ", ".join(f"_hr{h} * 32 + {31 - h}" for h in range(24))
    return counts.selectExpr(
        "store",
        "user_id",
        "orders_count",
        "first_header",
        "last_header",
        f"element_at({alpha}, CAST(8 - pmod(greatest({day_keys}), 8) AS INT)) AS day_of_week",
        f"CAST(31 - pmod(greatest({hour_keys}), 32) AS INT) AS hour",
        *keep,
    )


def header_aggregates(headers: DataFrame) -> DataFrame:
    """Per user over their order headers: count, first/last time, usual weekday/hour.

    Header counts per weekday and per hour are summed in the same aggregate;
    the usual weekday and hour are decoded from them. Expressions are written
    as SQL text to keep plan building cheap.
    """
    return decode_habits(header_counts(headers))


def line_aggregates(per_product: DataFrame) -> DataFrame:
    """Per user from ``user_product_lines``: spend, items, order size, preferred product."""
    return per_product.groupBy("store", "user_id").agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("total_spent"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("total_items_purchased"),
        (F.sum("items") / F.sum("n_amount")).cast("double").alias("order_size"),
        low_id_of(F.max(count_then_low_id("n_lines", "product_id"))).alias("prefered_product"),
    )


def assemble_users(hdr: DataFrame, per_user: DataFrame, latest: DataFrame) -> DataFrame:
    """Join header and line aggregates and derive the ratio columns."""
    users = hdr.join(per_user, ["store", "user_id"], "left").join(
        F.broadcast(latest), "store"
    )
    return derive_users(users)


def derive_users(users: DataFrame, *keep: str) -> DataFrame:
    """The customer table's columns from joined aggregates; columns named in ``keep`` stay."""
    lt = whole_days("first_header", "last_header")
    total = F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(28,2)"))
    return users.select(
        "store",
        "user_id",
        whole_days("last_header", "store_latest").alias("days_since_last_purchase"),
        "day_of_week",
        F.col("hour").cast("int").alias("hour"),
        "orders_count",
        total.alias("total_spent"),
        (total.cast("double") / F.col("orders_count")).alias("average_purchase_value"),
        (F.col("orders_count") / (lt / F.lit(30.0) + F.lit(1.0))).alias("purchase_freq"),
        "prefered_product",
        F.coalesce(F.col("total_items_purchased"), F.lit(0).cast("bigint")).alias(
            "total_items_purchased"
        ),
        "order_size",
        lt.alias("lt"),
        total.alias("ltv"),
        *keep,
    )


def user_table(lines: DataFrame) -> DataFrame:
    """One row per (store, user_id) owning an order header.

    ``lines`` needs store, line_seq, order_id, order_date, user_id,
    product_id, amount and price. Repeated lines count.
    """
    lines = lines.select(
        "store", "line_seq", "order_id", "order_date", "user_id", "product_id", "amount", "price"
    )
    per_product = user_product_lines(lines)
    hdr = header_aggregates(order_headers(lines))
    latest = store_latest(lines)
    return assemble_users(hdr, line_aggregates(per_product), latest).select(*USER_COLUMNS)


def customer_spend_churn(users: DataFrame) -> DataFrame:
    """Spend, order count and recency per customer, with the churn flag."""
    return users.select(
        "store",
        "user_id",
        "orders_count",
        "total_spent",
        "days_since_last_purchase",
        is_churned("days_since_last_purchase").alias("is_churned"),
    )


def store_overview(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Headline numbers per shop."""
    by_lines = lines.groupBy("store").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(
            F.sum(F.when(F.col("order_id").isNotNull(), F.col("price"))), F.lit(0)
        ).cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("product_id").alias("products"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    by_users = users.groupBy("store").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(is_churned("days_since_last_purchase")).alias("churned_users"),
    )
    return by_lines.join(by_users, "store", "left").select(
        "store",
        "lines",
        "orders",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("churned_users", F.lit(0)).alias("churned_users"),
        "revenue",
        "products",
        "first_order",
        "last_order",
    )


def customer_360(
    users: DataFrame, lines: DataFrame, assignments: DataFrame, ledger: DataFrame
) -> DataFrame:
    """One wide row per customer: habits, churn, saved segment, basket, subscription."""
    basket = last_basket(lines).select("store", "user_id", F.col("products").alias("last_basket"))
    seg = assignments.select("store", "user_id", "cluster")
    led = ledger.select(
        "store", "user_id", "subs_plan_sent", "subs_plan_accepted", "is_subs_plan_active"
    )
    return (
        users.join(seg, ["store", "user_id"], "left")
        .join(basket, ["store", "user_id"], "left")
        .join(led, ["store", "user_id"], "left")
        .select(
            "store",
            "user_id",
            "orders_count",
            "total_spent",
            "days_since_last_purchase",
            "day_of_week",
            "hour",
            "prefered_product",
            is_churned("days_since_last_purchase").alias("is_churned"),
            "cluster",
            "last_basket",
            "subs_plan_sent",
            "subs_plan_accepted",
            "is_subs_plan_active",
        )
    )
