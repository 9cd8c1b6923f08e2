"""How each customer stood at the end of every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.ordering import count_then_low_id, low_id_of
from cartwheel.functions.scalars import is_churned
from cartwheel.operators.customers import HABIT_COUNTS, decode_habits, derive_users, habit_count_exprs, user_product_lines
from cartwheel.schemas import USER_COLUMNS


def _order_changes(lines: DataFrame) -> DataFrame:
    """Per customer and month: how their number of orders, also by weekday and hour,
    changed, and the first and last time of orders.

    An order belongs to its lowest ``line_seq``. A line dated later can stand before it
    in the file and take the order over, so an order can count for a few months only:
    it then has a row in each of them, and one that takes it back."""
    starts = lines.groupBy("store", "order_id", "month").agg(
        F.min("line_seq").alias("line_seq"),
        F.min_by("user_id", "line_seq").alias("user_id"),
        F.min_by("order_date", "line_seq").alias("order_date"),
    )
    order = Window.partitionBy("store", "order_id").orderBy("month")
    starts = starts.withColumn("lowest", F.min("line_seq").over(order)).filter("line_seq = lowest")
    starts = starts.withColumn("until", F.lead("month").over(order))
    at = F.expr("explode(IF(until IS NULL, array(month), sequence(month, until, INTERVAL 1 MONTH)))")
    change = F.expr("CASE at WHEN month THEN 1 WHEN until THEN -1 ELSE 0 END")
    rows = starts.select("*", at.alias("at")).withColumn("change", change)
    lasting, passing = F.when(F.col("until").isNull(), F.col("order_date")), F.when(F.col("at") < F.col("until"), F.col("order_date"))
    return rows.groupBy("store", "user_id", F.col("at").alias("month")).agg(
        F.sum("change").alias("orders_count"),
        *[F.expr(e) for e in habit_count_exprs("change")],
        F.min(lasting).alias("first_lasting"),
        F.max(lasting).alias("last_lasting"),
        F.min(passing).alias("first_passing"),
        F.max(passing).alias("last_passing"),
    )


def _line_changes(lines: DataFrame) -> DataFrame:
    """Per customer and month: spend and units of the month, and the product on most lines so far
    among those of the month."""
    product = Window.partitionBy("store", "user_id", "product_id").orderBy("month")
    so_far = user_product_lines(lines, "month").withColumn("n_lines", F.sum("n_lines").over(product))
    return so_far.groupBy("store", "user_id", "month").agg(
        F.sum("spent").alias("spent"),
        F.sum("items").alias("items"),
        F.sum("n_amount").alias("n_amount"),
        F.max(count_then_low_id("n_lines", "product_id")).alias("preferred"),
    )


def user_table_history(lines: DataFrame) -> DataFrame:
    """The customer table as of the end of each month in which the store has a line.

    One row per store, month and customer: what ``user_table`` gives for the lines dated
    before the month's end, and whether the customer had churned. Lines are reduced to
    what changed per customer and month and added up over time, so they are read once,
    not once a month."""
    lines = lines.withColumn("month", F.trunc("order_date", "month"))
    changes = _order_changes(lines).join(_line_changes(lines), ["store", "user_id", "month"], "full")
    # Line counts only grow, so the product on most lines is the largest key so far.
    time = Window.partitionBy("store", "user_id").orderBy("month")
    so_far = time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ["orders_count", *HABIT_COUNTS, "spent", "items", "n_amount"]
    states = changes.select(
        "store",
        "user_id",
        F.col("month").alias("since"),
        F.lead("month").over(time).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in sums],
        F.least(F.min("first_lasting").over(so_far), "first_passing").alias("first_header"),
        F.greatest(F.max("last_lasting").over(so_far), "last_passing").alias("last_header"),
        low_id_of(F.max("preferred").over(so_far)).alias("prefered_product"),
    ).filter("orders_count > 0")
    states = states.withColumns(
        {
            "total_spent": F.col("spent").cast("decimal(28,2)"),
            "total_items_purchased": F.col("items").cast("bigint"),
            "order_size": (F.col("items") / F.col("n_amount")).cast("double"),
        }
    )
    kept = ["since", "until", "total_spent", "total_items_purchased", "order_size", "prefered_product"]
    # One row a store, with an entry per calendar month.
    months = lines.groupBy("store", "month").agg(F.max("order_date").alias("store_latest"))
    months = months.groupBy("store").agg(F.collect_list(F.struct("month", "store_latest")).alias("months"))
    shown = F.expr("inline(filter(months, m -> m.month >= since AND (until IS NULL OR m.month < until)))")
    users = decode_habits(states, *kept).join(F.broadcast(months), "store").select("*", shown)
    columns = [c for c in USER_COLUMNS if c not in ("store", "ltv")]
    return derive_users(users, "month").select("store", "month", *columns, is_churned("days_since_last_purchase").alias("is_churned"))
