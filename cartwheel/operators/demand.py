"""Forecasting how many units of each product a shop sells in the coming weeks.

Weeks count back from a cut-off. A forecast is the mean or median of a product's
latest weeks; which of them, and over how many weeks, is chosen for each shop by
how well it would have done on earlier cut-offs. A product is one row with its
weekly units as an array of bounded length, so trying all rules takes one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.scalars import whole_days
from cartwheel.operators.customers import store_latest

#: Weeks to forecast.
HORIZON = 4
#: Cut-offs to learn from, in weeks before the one to forecast at.
TRIALS = [4, 8, 12]
#: Latest weeks to look at.
WINDOWS = [4, 13, 26, 52]

_MEAN = "aggregate({x}, 0D, (total, v) -> total + v) / size({x})"
_MEDIAN = "(array_sort({x})[CAST((size({x}) - 1) DIV 2 AS INT)] + array_sort({x})[CAST(size({x}) DIV 2 AS INT)]) / 2D"


def _rules(skipped: str) -> str:
    """SQL for an array with each rule's forecast, ``skipped`` weeks before the cut-off."""
    recent = [f"slice(past, {skipped} + 1, {weeks})" for weeks in WINDOWS]
    return f"transform(array({', '.join(rule.format(x=x) for x in recent for rule in (_MEAN, _MEDIAN))}), f -> greatest(f, 0D))"


def weekly_units(lines: DataFrame, held_out: int = 0) -> DataFrame:
    """(store, product_id, past, future): units sold per week, for each product with a
    line up to the cut-off, which lies ``held_out`` weeks before the store's latest line.

    ``past`` has the latest week first and begins with the product's first sale at the
    earliest; ``future`` has the held-out weeks in order. Weeks without a line have 0
    units, as have lines without an amount. Product 0 stands for many and is left out."""
    latest = F.broadcast(store_latest(lines))  # one row a store
    week = F.floor(whole_days("order_date", "store_latest") / 7).cast("int") - held_out
    sold = lines.filter("product_id <> 0").join(latest, "store").groupBy("store", "product_id", week.alias("week")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("units")
    )
    longest = max(WINDOWS) + max(TRIALS)
    recent = F.when(F.col("week") < longest, F.struct("week", "units"))
    products = sold.groupBy("store", "product_id").agg(F.max("week").alias("first"), F.map_from_entries(F.collect_list(recent)).alias("units"))
    units = "transform({weeks}, w -> coalesce(try_element_at(units, w), 0L))"
    future = units.format(weeks=f"sequence(-1, -{held_out})") if held_out else "CAST(array() AS array<bigint>)"
    past = units.format(weeks=f"sequence(0, least(first, {longest - 1}))")
    return products.filter("first >= 0").selectExpr("store", "product_id", f"{past} AS past", f"{future} AS future")


def forecast_demand(products: DataFrame) -> DataFrame:
    """(store, product_id, forecast, future) from ``weekly_units``: units a week, by the
    rule with the least total error at the store's earlier cut-offs.

    A store too young for any trial takes the mean of its latest weeks."""
    trials = products.withColumn("back", F.explode(F.array(*map(F.lit, TRIALS)))).filter("size(past) > back")
    error = f"aggregate(slice(past, back - {HORIZON - 1}, {HORIZON}), 0D, (total, v) -> total + abs(v - f))"
    errors = trials.selectExpr("store", f"transform({_rules('back')}, f -> CAST({error} AS DECIMAL(28, 6))) AS errors")
    # Decimals add up to the same sum in any order, so ties always fall alike.
    totals = errors.groupBy("store").agg(F.array(*[F.sum(F.col("errors")[i]) for i in range(2 * len(WINDOWS))]).alias("totals"))
    best = totals.selectExpr("store", "CAST(array_position(totals, array_min(totals)) AS INT) AS best")
    forecast = F.element_at(F.expr(_rules("0")), F.coalesce("best", F.lit(1)))
    return products.join(F.broadcast(best), "store", "left").select("store", "product_id", forecast.alias("forecast"), "future")
