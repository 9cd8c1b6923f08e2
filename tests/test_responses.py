"""Answers to proposals, recommendations, reminders and duplicate customers."""

import datetime as dt

import pytest
from compare import assert_matches_sql

from cartwheel.operators import behaviour, recommend, responses
from cartwheel.plans import behaviour_jobs, campaign_jobs, segment_jobs
from cartwheel.schemas import LEDGER, ORDER_LINES, PLAN_RESPONSES, PROPOSALS

DAY = dt.date(2024, 3, 1)


@pytest.mark.parametrize(
    "job, sql",
    [
        (campaign_jobs.record_responses, campaign_jobs.RECORD_RESPONSES_SQL),
        (campaign_jobs.proposal_outcomes, campaign_jobs.PROPOSAL_OUTCOMES_SQL),
        (campaign_jobs.proposal_effect, campaign_jobs.PROPOSAL_EFFECT_SQL),
        (segment_jobs.outlying_customers, segment_jobs.OUTLYING_CUSTOMERS_SQL),
        (behaviour_jobs.recommend_products, behaviour_jobs.RECOMMEND_PRODUCTS_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, medium, job, sql):
    assert_matches_sql(job(spark, medium), medium, sql)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_latest_answer_counts_and_acceptance_wins_ties(spark):
    """The answers are made up for the test."""
    at = dt.datetime(2024, 3, 2)
    users = [{"store": "s", "user_id": u, "subs_plan_sent": False, "subs_plan_accepted": False, "is_subs_plan_active": 0, "date_last_subs_proposal": dt.date(2000, 1, 1)} for u in range(4)]
    sent = [{"store": "s", "user_id": u, "cluster": 1, "frequency": 1.5, "products": [1], "message": f"plan {u}", "proposal_date": DAY} for u in (1, 1, 2, 3)]
    answers = [
        {"store": "s", "user_id": 1, "proposal_date": DAY, "answered_at": at, "accepted": False},
        {"store": "s", "user_id": 1, "proposal_date": DAY, "answered_at": at, "accepted": True},
        {"store": "s", "user_id": 2, "proposal_date": DAY, "answered_at": at, "accepted": True, "plan_chosen": "mine"},
        {"store": "s", "user_id": 2, "proposal_date": DAY, "answered_at": at + dt.timedelta(1), "accepted": False},
        {"store": "s", "user_id": 3, "proposal_date": dt.date(2023, 1, 1), "answered_at": at, "accepted": True},
        {"store": "s", "user_id": 9, "proposal_date": DAY, "answered_at": at, "accepted": True},
    ]
    ledger, proposals, answers = _rows(spark, LEDGER, *users), _rows(spark, PROPOSALS, *sent), _rows(spark, PLAN_RESPONSES, *answers)
    once = responses.record_responses(ledger, proposals, answers)
    again = responses.record_responses(once, proposals, answers)
    for result in (once, again):
        got = {r["user_id"]: (r["subs_plan_accepted"], r["is_subs_plan_active"], r["subs_plan_chosen"]) for r in result.collect()}
        assert got == {0: (False, 0, None), 1: (True, 1, "plan 1"), 2: (False, 0, None), 3: (False, 0, None)}
    (row,) = responses.proposal_outcomes(proposals, answers).collect()
    assert tuple(row) == ("s", 1, 1, 3, 1, 1, 1, pytest.approx(1 / 3))


def _lines(spark, *rows):
    """(order_id, days after DAY, user_id, product_id) as order lines."""
    start = dt.datetime(2024, 3, 1, 13)
    return _rows(spark, ORDER_LINES, *[
        {"line_seq": i, "store": "s", "order_id": o, "order_date": start + dt.timedelta(d), "user_id": u, "product_id": p} for i, (o, d, u, p) in enumerate(rows)
    ])


def test_effect_compares_customers_active_on_the_day(spark):
    """Both ends of the 90 days before and the 30 days after a proposal."""
    bought = {1: (0, 120), 2: (0, 120), 3: (0, 121), 4: (-1, 91), 5: (90, 91), 6: (0, 200), 7: (0, 120)}
    lines = _lines(spark, *[(u * 10 + i, d, u, 1) for u, days in bought.items() for i, d in enumerate(days)])
    users = [{"store": "s", "user_id": u, "cluster": int(u == 7), "subs_plan_sent": u in (1, 6, 7), "date_last_subs_proposal": DAY + dt.timedelta(90)} for u in bought]
    (row,) = responses.proposal_effect(_rows(spark, LEDGER, *users), lines).collect()
    # Customer 4 was no longer active; 2 and 5 ordered in time, 3 a day late.
    assert tuple(row) == ("s", 0, 2, 0.5, pytest.approx(2 / 3))


def test_products_are_due_after_their_median_interval(spark):
    rows = [(1, 0, 7, 1), (2, 1, 7, 1), (3, 3, 7, 1), (1, 0, 7, 2), (3, 3, 7, 2), (4, 0, 8, 1)]
    # Product 1: half past one day after day 3 at 13:00 is day 5; product 2: day 6.
    (row,) = behaviour.replenishment_reminders(_lines(spark, *rows), "2024-03-06", 2).collect()
    assert tuple(row) == ("s", 7, [1, 2], dt.date(2024, 3, 6))
    assert behaviour.replenishment_reminders(_lines(spark, *rows), "2024-03-08").isEmpty()


def test_recommendations_leave_out_what_was_bought(spark):
    rows = [(1, 0, 1, 1), (1, 0, 1, 2), (2, 0, 2, 1), (2, 0, 2, 1), (3, 0, 0, 3), (3, 0, 0, 1), (4, 0, 3, 4)]
    (row,) = recommend.recommend_products(_lines(spark, *rows)).collect()
    assert tuple(row) == ("s", 2, 1, 2, 0.707107)
