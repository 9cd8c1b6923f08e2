"""Demand forecasts and product bundles."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cartwheel.operators import bundles, demand
from cartwheel.plans.behaviour_jobs import demand_from_lines, product_bundles
from cartwheel.schemas import ORDER_LINES
from cartwheel.sources import tables

END = dt.datetime(2024, 12, 31, 12)


def _lines(spark, rows):
    """(order_id, time before END, product_id, amount) of one shop as order lines."""
    full = [{"line_seq": i, "store": "s", "order_id": o, "order_date": END - t, "user_id": 1, "product_id": p, "amount": a} for i, (o, t, p, a) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f) for f in ORDER_LINES.fieldNames()) for r in full], ORDER_LINES)


def test_forecast_beats_last_month(spark, tmp_path):
    lines = tables.order_lines(spark, data_dir("sf0.1"))
    got = demand_from_lines(lines, str(tmp_path)).toPandas()
    assert not got.duplicated(["store", "product_id", "week"]).any() and got["forecast"].min() >= 0
    cut = lines.groupBy("store").agg((F.max("order_date") - F.expr("INTERVAL 28 DAYS")).alias("cut"))
    month = lines.join(cut, "store").filter("product_id <> 0 AND order_date <= cut").groupBy("store", "product_id")
    month = month.agg((F.coalesce(F.sum(F.expr("CASE WHEN order_date > cut - INTERVAL 28 DAYS THEN amount END")), F.lit(0)) / 4).alias("plain")).toPandas()
    rows = got.merge(month, on=["store", "product_id"])
    assert len(rows) == len(got) == 4 * len(month)
    for store, part in rows.groupby("store"):
        assert part["units"].sum() >= 5000
        assert (part["forecast"] - part["units"]).abs().sum() <= 0.95 * (part["plain"] - part["units"]).abs().sum(), store
    coming = spark.read.parquet(f"{tmp_path}/next_weeks")
    assert coming.count() == 4 * lines.filter("product_id <> 0").select("store", "product_id").distinct().count()


def test_weeks_end_with_their_last_moment(spark):
    week, moment = dt.timedelta(7), dt.timedelta(microseconds=1)
    rows = [(1, 0 * week, 5, 1), (2, week - moment, 5, 2), (3, week, 5, 4), (4, 4 * week - moment, 5, 8), (5, 4 * week, 5, 16), (6, 4 * week, 5, None), (7, 6 * week, 5, 32)]
    rows += [(8, week, 6, 1), (9, 9 * week, 0, 1)]
    (row,) = demand.weekly_units(_lines(spark, rows), 4).collect()
    assert (row["product_id"], row["past"], row["future"]) == (5, [16, 0, 32], [8, 0, 4, 3])
    assert demand.forecast_demand(demand.weekly_units(_lines(spark, rows), 4)).first()["forecast"] == 16


def test_later_lines_change_no_demand_forecast(spark, tmp_path):
    lines = tables.order_lines(spark, data_dir("sf0.01"))
    latest = lines.groupBy("store").agg(F.max("order_date").alias("latest"))
    changed = lines.join(latest, "store").filter("order_date <= latest - INTERVAL 28 DAYS OR order_date = latest").drop("latest")
    runs = [demand_from_lines(x, str(tmp_path / n)) for x, n in ((lines, "all"), (changed, "few"))]
    first, second = ({(r["store"], r["product_id"], r["week"]): r["forecast"] for r in run.collect()} for run in runs)
    assert first == second


def test_bundles_match_brute_force(spark, medium):
    orders = {}
    for r in tables.order_lines(spark, medium).filter("order_id IS NOT NULL").collect():
        orders.setdefault((r["store"], r["order_id"]), set()).update({r["product_id"]} - {0})
    n = Counter(store for store, _ in orders)
    held = Counter((store, ids) for (store, _), items in orders.items() for k in range(1, len(items) + 1) for ids in combinations(sorted(items), k))
    want = {}
    for (store, ids), count in held.items():
        if len(ids) > 1 and count >= 10:
            lift = count / n[store]
            for i in ids:
                lift /= held[store, (i,)] / n[store]
            want[store, ", ".join(map(str, ids))] = (len(ids), count, pytest.approx(lift))
    got = {(r["store"], r["products"]): (r["n_products"], r["orders"], r["lift"]) for r in product_bundles(spark, medium).collect()}
    assert got and got == want


def test_large_bundles_list_their_parts(spark, monkeypatch):
    """Shops of different sizes ask for different numbers of orders."""
    monkeypatch.setattr(bundles, "RARE", 2)
    lines = _lines(spark, [(o, dt.timedelta(o), p, 1) for o in range(24) for p in ((10, 9, 100, 9, 0) if o % 2 else (7, 8) if o < 20 else (7,))])
    other = lines.filter("order_id < 20").withColumn("store", F.lit("a:b"))
    got = {(r["store"], r["products"]): r["orders"] for r in bundles.product_bundles(bundles.frequent_sets(lines.union(other))).collect()}
    sets = ["9, 10", "9, 100", "10, 100", "9, 10, 100"]
    assert got == {("s", x): 12 for x in sets} | {("a:b", x): 10 for x in [*sets, "7, 8"]}
    assert bundles.product_bundles(bundles.frequent_sets(lines.limit(0))).isEmpty()
