"""How customers order over time: repeat intervals, cohorts, segment sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.scalars import round_to_half, whole_days
from cartwheel.operators.orders import order_headers


def repeat_purchase_intervals(lines: DataFrame) -> DataFrame:
    """Whole days between a customer's consecutive orders of the same product.

    One row per (store, user_id, product_id) with at least two orders, each
    dated by its header. ``frequency`` is the deliveries per month that the
    median interval suggests, to the nearest half; null where the median is 0.
    User 0 and product 0 stand for many and are left out, as are lines without
    an order."""
    lines = lines.filter("order_id IS NOT NULL")
    bought = lines.filter("user_id <> 0 AND product_id <> 0").select("store", "order_id", "user_id", "product_id").distinct()
    times = order_headers(lines).select("store", "order_id", F.col("order_date").alias("ordered"))
    # One customer's orders of one product: ordered by a window, however they were filed.
    earlier = Window.partitionBy("store", "user_id", "product_id").orderBy("ordered", "order_id")
    gaps = bought.join(times, ["store", "order_id"]).withColumn("before", F.lag("ordered").over(earlier))
    found = gaps.groupBy("store", "user_id", "product_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("before").isNotNull(), F.struct("ordered", "order_id", whole_days("before", "ordered").alias("days"))))).alias("gaps"),
        F.max("ordered").alias("last_order"),
    )
    found = found.filter(F.size("gaps") > 0).withColumn("intervals", F.col("gaps.days"))
    ranked, n = F.sort_array("intervals"), F.size("intervals")
    middle = (ranked[F.floor((n - 1) / 2).cast("int")] + ranked[F.floor(n / 2).cast("int")]) / 2
    found = found.withColumn("median_days", middle.cast("double"))
    frequency = F.when(F.col("median_days") > 0, round_to_half(30 / F.col("median_days")))
    return found.select("store", "user_id", "product_id", "intervals", "median_days", frequency.alias("frequency"), "last_order")


def replenishment_reminders(lines: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Customers with products due in the ``days`` from ``as_of`` on, soonest first.

    A product that a customer has ordered at least twice is due its median
    interval after the last order. What was due earlier is not listed."""
    bought = repeat_purchase_intervals(lines)
    hours = (F.col("median_days") * 24).cast("int")
    due = (F.col("last_order") + F.make_dt_interval(hours=hours)).cast("date")
    first = F.lit(as_of).cast("date")
    soon = bought.select("store", "user_id", "product_id", due.alias("due")).filter(F.col("due").between(first, F.date_add(first, days - 1)))
    return soon.groupBy("store", "user_id").agg(
        F.sort_array(F.collect_list(F.struct("due", "product_id")))["product_id"].alias("products"), F.min("due").alias("first_due")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of customers who order in each calendar month after their first.

    One row per (store, cohort_month, months_since) in which anyone of the
    cohort ordered; user 0 and lines without an order are left out."""
    orders = order_headers(lines.filter("order_id IS NOT NULL")).filter("user_id <> 0")
    month = F.trunc(F.col("order_date").cast("date"), "month")
    active = orders.select("store", "user_id", month.alias("month")).distinct()
    first = active.groupBy("store", "user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.join(first, ["store", "user_id"]).groupBy("store", "cohort_month", since.alias("months_since")).agg(F.count("*").alias("active"))
    sizes = first.groupBy("store", "cohort_month").agg(F.count("*").alias("customers"))
    return counts.join(sizes, ["store", "cohort_month"]).select(
        "store", "cohort_month", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention")
    )


def segment_size_history(history: DataFrame) -> DataFrame:
    """Size of each segment in each saved run, and how it changed.

    ``history`` has (store, user_id, run_date, cluster, is_churned). A cluster
    that a store has in any run gets a row for every run, with 0 users where it
    is empty. ``moved_in`` counts customers who were in another cluster in the
    store's previous run; it and ``users_change`` are null for the first."""
    runs = history.groupBy("store", "run_date").agg(
        F.count("*").alias("all_users"), F.avg(F.col("is_churned").cast("double")).alias("store_churn_share")
    )
    # Runs and clusters of a store: a few rows, whatever the number of customers.
    runs = runs.withColumn("previous", F.lag("run_date").over(Window.partitionBy("store").orderBy("run_date")))
    before = history.select("store", "user_id", F.col("run_date").alias("previous"), F.col("cluster").alias("old"))
    dated = history.join(F.broadcast(runs.select("store", "run_date", "previous")), ["store", "run_date"])
    sizes = dated.join(before, ["store", "user_id", "previous"], "left").groupBy("store", "run_date", "cluster").agg(
        F.count("*").alias("users"), F.count_if(F.col("old") != F.col("cluster")).alias("moved_in")
    )
    grid = runs.join(history.select("store", "cluster").distinct(), "store")
    full = grid.join(sizes, ["store", "run_date", "cluster"], "left").fillna(0, ["users", "moved_in"])
    change = F.col("users") - F.lag("users").over(Window.partitionBy("store", "cluster").orderBy("run_date"))
    return full.select(
        "store",
        "run_date",
        "cluster",
        "users",
        (F.col("users") / F.col("all_users")).alias("user_share"),
        change.alias("users_change"),
        F.when(F.col("previous").isNotNull(), F.col("moved_in")).alias("moved_in"),
        "store_churn_share",
    )
