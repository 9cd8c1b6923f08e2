"""Customers month by month, recommendations judged afterwards, cleaned lines, and the table to publish."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import customers, history, publish
from cartwheel.plans import behaviour_jobs, customer_jobs
from cartwheel.schemas import ORDER_LINES
from compare import assert_matches_sql, rows_of_spark


def _lines(spark, rows):
    """(line_seq, order_id, order_date, user_id, product_id) as order lines."""
    full = [dict(zip(("line_seq", "order_id", "order_date", "user_id", "product_id"), r), store="shop", taste="food", amount=2, price=Decimal(3)) for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in ORDER_LINES.fieldNames()) for r in full], ORDER_LINES)


def test_history_matches_reference_sql(spark, medium):
    assert_matches_sql(behaviour_jobs.user_table_history(spark, medium), medium, behaviour_jobs.USER_TABLE_HISTORY_SQL)


def test_each_month_equals_the_customer_table_of_its_lines(spark):
    """Orders go from customer to customer as lines that stand earlier in the file turn up later."""
    draw = np.random.default_rng(5)
    start = dt.datetime(2023, 11, 3, 7)
    rows = [
        (i, int(draw.integers(25)) or None, start + dt.timedelta(hours=int(draw.integers(24 * 200))), int(draw.integers(5)), int(draw.integers(4)))
        for i in range(150)
    ]
    lines = _lines(spark, rows).cache()
    got = history.user_table_history(lines).cache()
    months = [r["month"] for r in got.select("month").distinct().orderBy("month").collect()]
    assert len(months) > 5
    columns = [c for c in got.columns if c not in ("month", "is_churned")]
    for month in months:
        known = lines.filter(F.col("order_date") < F.add_months(F.lit(month), 1))
        assert rows_of_spark(got.filter(F.col("month") == month), columns) == rows_of_spark(customers.user_table(known), columns)


def test_backtest_matches_reference_sql(spark, medium):
    assert_matches_sql(behaviour_jobs.recommendation_backtest(spark, medium), medium, behaviour_jobs.RECOMMENDATION_BACKTEST_SQL)


@pytest.mark.parametrize("task_customers", [publish.TASK_CUSTOMERS, 40])
def test_published_groups_hide_everyone_and_are_as_small_as_possible(spark, small, task_customers):
    table = customer_jobs.user_table(spark, small)
    users = table.filter("user_id <> 0").toPandas()
    # A crowd of equal customers can't be divided, whatever its size.
    crowd = users.head(1).loc[[users.index[0]] * 90].assign(store="crowd")
    few = users.head(9).assign(store="few")
    table = table.union(spark.createDataFrame(pd.concat([crowd, few]), table.schema))
    groups = publish.publishable_users(table, task_customers=task_customers).toPandas()
    assert set(groups["store"]) == {*users["store"], "crowd"}
    for store, found in groups.groupby("store"):
        values = (crowd if store == "crowd" else users[users["store"] == store])[publish.TRAITS].astype(float).to_numpy()
        low, high = (found[[f"{end}_{t}" for t in publish.TRAITS]].astype(float).to_numpy() for end in ("low", "high"))
        inside = ((values[:, None] >= low) & (values[:, None] <= high)).all(axis=2)
        assert (inside.sum(axis=1) == 1).all()
        assert list(inside.sum(axis=0)) == list(found["customers"]) and found["customers"].min() >= 10
        assert sorted(found["group_no"]) == list(range(1, len(found) + 1))
        for group in inside.T:
            for column in values[group].T:
                below = np.array([(column <= v).sum() for v in column])
                assert not ((below >= 10) & (len(column) - below >= 10)).any()
