"""Churn forecasts: as good as ranking by few orders, and blind to what comes later."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cartwheel.operators import customers
from cartwheel.operators.forecast import churn_examples
from cartwheel.plans.behaviour_jobs import forecast_from_lines
from cartwheel.schemas import ORDER_LINES
from cartwheel.sources import tables


@pytest.fixture(scope="module")
def lines(spark):
    return tables.order_lines(spark, data_dir("sf0.1"))


@pytest.fixture(scope="module")
def forecasts(lines, tmp_path_factory):
    return forecast_from_lines(lines, str(tmp_path_factory.mktemp("forecast"))).toPandas()


def share_in_order(rows, score):
    """Share of pairs in which the churned customer has the higher score, ties counting half."""
    ranks = rows[score].rank()
    gone = rows["churned"]
    n = gone.sum()
    return (ranks[gone].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


def test_customers_are_those_active_at_the_cut_off(lines, forecasts):
    end = lines.groupBy("store").agg((F.max("order_date") - F.expr("INTERVAL 90 DAYS")).alias("end"))
    early = lines.join(end, "store").filter("order_date <= end").drop("end")
    later = lines.join(end, "store").filter("order_date > end").select("store", "user_id").distinct().withColumn("back", F.lit(True))
    users = customers.user_table(early).filter("days_since_last_purchase <= 90").join(later, ["store", "user_id"], "left")
    want = {(r["store"], r["user_id"], r["days_since_last_purchase"], not r["back"]) for r in users.collect()}
    columns = ["store", "user_id", "days_since_last_purchase", "churned"]
    assert set(forecasts[columns].itertuples(index=False, name=None)) == want
    assert len(forecasts) == len(want)


def test_forecasts_rank_as_well_as_few_orders(lines, forecasts):
    assert forecasts["churn_probability"].between(0, 1).all()
    counts = churn_examples(lines).filter("period = 0").select("store", "user_id", "orders_count").toPandas()
    rows = forecasts.merge(counts, on=["store", "user_id"])
    rows["few_orders"] = -rows["orders_count"]
    for store, part in rows.groupby("store"):
        assert min(part["churned"].sum(), (~part["churned"]).sum()) >= 200
        assert share_in_order(part, "churn_probability") >= share_in_order(part, "few_orders") - 0.01, store


def test_later_lines_change_no_forecast(spark, tmp_path):
    lines = tables.order_lines(spark, data_dir("sf0.01"))
    end = lines.groupBy("store").agg(F.max("order_date").alias("latest"))
    aged = lines.join(end, "store")
    # Of the last 90 days, only the very last line of each store stays.
    changed = aged.filter("order_date <= latest - INTERVAL 90 DAYS OR order_date = latest").drop("latest")
    columns = ["store", "user_id", "churn_probability"]
    first = forecast_from_lines(lines, str(tmp_path / "a")).select(columns).toPandas().sort_values(columns)
    second = forecast_from_lines(changed, str(tmp_path / "b")).select(columns).toPandas().sort_values(columns)
    assert first["user_id"].tolist() == second["user_id"].tolist()
    assert first["churn_probability"].tolist() == pytest.approx(second["churn_probability"].tolist(), abs=1e-9)


def test_too_few_lines_to_learn_from(spark, tmp_path):
    # Made up: one customer returns, one doesn't, and nothing is older than the cut-off's period.
    rows = [(i, "s:1", i, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), u, 1, "x", 1, None) for i, (u, d) in enumerate([(1, 0), (2, 0), (1, 90), (3, 91)])]
    table = spark.createDataFrame(rows, ORDER_LINES)
    got = {tuple(r)[:2]: r for r in forecast_from_lines(table, str(tmp_path / "few")).collect()}
    assert {k: r["churned"] for k, r in got.items()} == {("s:1", 1): False, ("s:1", 2): True}
    assert all(0 <= r["churn_probability"] <= 1 for r in got.values())
    assert forecast_from_lines(table.limit(0), str(tmp_path / "none")).count() == 0
