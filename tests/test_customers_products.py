"""Customer and product tables against reference SQL, plus worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import customers, orders
from cartwheel.plans import customer_jobs as jobs
from cartwheel.schemas import ORDER_LINES
from compare import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.user_table, jobs.USER_TABLE_SQL),
        (jobs.product_table, jobs.PRODUCT_TABLE_SQL),
        (jobs.co_purchase_pairs, jobs.CO_PURCHASE_PAIRS_SQL),
        (jobs.product_ranking, jobs.PRODUCT_RANKING_SQL),
        (jobs.product_affinity_report, jobs.PRODUCT_AFFINITY_REPORT_SQL),
        (jobs.order_headers, jobs.ORDER_HEADERS_SQL),
        (jobs.last_basket, jobs.LAST_BASKET_SQL),
        (jobs.customer_spend_churn, jobs.CUSTOMER_SPEND_CHURN_SQL),
        (jobs.store_overview, jobs.STORE_OVERVIEW_SQL),
        (jobs.customer_360, jobs.CUSTOMER_360_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def _ts(s):
    return dt.datetime.strptime(s, "%d/%m/%Y %H:%M:%S")


def worked_example(spark):
    # Invented order lines: three phones and one missing phone (user 0).
    rows = [
        (1, 1, "01/01/2024 23:00:00", 1, 1, "Oats", 1, "10.50"),
        (2, 1, "01/01/2024 23:00:00", 1, 2, "Beef", 2, "40"),
        (3, 1, "01/01/2024 23:00:00", 1, 2, "Beef", 1, "20"),
        (4, 2, "02/01/2024 09:00:00", 2, 1, "Oats", 1, "10.50"),
        (5, 2, "02/01/2024 09:00:00", 2, 3, "Tuna", 4, "8"),
        (6, 3, "01/03/2024 08:00:00", 1, 3, "Tuna", 3, "6"),
        (7, 3, "01/03/2024 08:00:00", 1, 2, "Beef", 1, "21"),
        (8, 4, "13/04/2024 10:00:00", 3, 2, "Beef", 5, "105"),
        (9, 5, "14/04/2024 09:00:00", 0, 4, "Duck", 1, "3.25"),
    ]
    data = [
        (seq, "shop", oid, _ts(d), uid, pid, taste, amt, Decimal(price))
        for seq, oid, d, uid, pid, taste, amt, price in rows
    ]
    return spark.createDataFrame(data, ORDER_LINES)


def test_worked_example_users(spark):
    users = {r["user_id"]: r for r in customers.user_table(worked_example(spark)).collect()}
    assert users[1]["days_since_last_purchase"] == 44
    assert users[1]["day_of_week"] == "Friday"
    assert users[1]["hour"] == 8
    assert users[1]["lt"] == 59
    assert users[1]["total_spent"] == Decimal("97.50")
    assert users[1]["order_size"] == pytest.approx(1.6)
    assert users[1]["purchase_freq"] == pytest.approx(0.674157, abs=1e-6)
    assert users[1]["prefered_product"] == 2
    assert users[2]["days_since_last_purchase"] == 103
    assert users[2]["prefered_product"] == 1
    assert users[3]["days_since_last_purchase"] == 0
    assert users[0]["day_of_week"] == "Sunday"


def test_last_basket_example(spark):
    b = {r["user_id"]: r["products"] for r in orders.last_basket(worked_example(spark)).collect()}
    assert b[1] == [3, 2]
