"""Ledger, proposals and campaign days: reference SQL and worked examples."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from cartwheel.operators import ledger as led
from cartwheel.plans import campaign_jobs as jobs
from cartwheel.schemas import LEDGER
from cartwheel.session import run_folder
from cartwheel.sources import tables
from compare import assert_matches_sql, duck, rows_of_spark

SQL_CASES = [
    (jobs.init_ledger, jobs.INIT_LEDGER_SQL),
    (jobs.sync_ledger, jobs.SYNC_LEDGER_SQL),
    (jobs.record_proposals, jobs.RECORD_PROPOSALS_SQL),
    (jobs.expire_proposals, jobs.EXPIRE_PROPOSALS_SQL),
    (jobs.users_to_offer, jobs.USERS_TO_OFFER_SQL),
    (jobs.users_pending, jobs.USERS_PENDING_SQL),
    (jobs.campaign_status, jobs.CAMPAIGN_STATUS_SQL),
    (jobs.new_ledger_users, jobs.NEW_LEDGER_USERS_SQL),
    (jobs.lookup_users, jobs.LOOKUP_USERS_SQL),
    (jobs.ledger_daily_cycle, jobs.LEDGER_DAILY_CYCLE_SQL),
    (jobs.build_proposals, jobs.BUILD_PROPOSALS_SQL),
    (jobs.due_users, jobs.DUE_USERS_SQL),
    (jobs.daily_offer_batch, jobs.DAILY_OFFER_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_reference_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def test_campaign_week_matches_reference_sql(spark, small):
    assert_matches_sql(jobs.campaign_week_restart(spark, small), small, jobs.CAMPAIGN_WEEK_RESTART_SQL)


def test_campaign_week_resumes_after_stop(spark, small):
    inputs = jobs.saved_inputs(spark, small)
    base = tables.ledger(spark, small)
    slots = tables.send_slots(spark, small)
    whole = jobs.run_campaign(base, inputs, slots, run_folder(spark, "week-test"))
    root = run_folder(spark, "week-test")
    jobs.run_campaign(base, inputs, slots, root, stop_after="2025-01-03")
    resumed = jobs.run_campaign(base, inputs, slots, root)
    again = jobs.run_campaign(base, inputs, slots, root)
    cols = LEDGER.fieldNames()
    assert rows_of_spark(resumed, cols) == rows_of_spark(whole, cols) == rows_of_spark(again, cols)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER).select(*jobs.LEDGER_COLUMNS)


def _row(uid, sent, accepted, day, churned=False):
    return (uid, "s", churned, 1, sent, accepted, "p" if sent else None, None, 0, dt.date.fromisoformat(day))


def test_expiry_examples(spark):
    ledger = _ledger(
        spark,
        [
            _row(1, True, False, "2024-04-01"),
            _row(2, True, False, "2024-03-31"),
            _row(3, True, True, "2024-01-01"),
        ],
    )
    out = {r["user_id"]: r for r in led.expire_proposals(ledger, "2024-05-01").collect()}
    assert out[1]["subs_plan_sent"] is True
    assert out[2]["subs_plan_sent"] is False and out[2]["date_last_subs_proposal"] == dt.date(2000, 1, 1)
    assert out[2]["subs_plan_proposed"] is None
    assert out[3]["subs_plan_accepted"] is True


def test_sync_examples(spark):
    ledger = _ledger(spark, [_row(1, False, False, "2000-01-01"), _row(2, True, False, "2024-04-01")])
    flags = spark.createDataFrame(
        [("s", 2, 3, True), ("s", 5, 0, False)], "store string, user_id bigint, cluster int, is_churned boolean"
    )
    out = {r["user_id"]: r for r in led.sync_ledger(ledger, flags).collect()}
    assert out[1]["is_churned"] is None
    assert out[2]["is_churned"] is True and out[2]["cluster"] == 1
    assert out[5]["subs_plan_sent"] is False and out[5]["cluster"] == 0
    assert led.users_to_offer(led.sync_ledger(ledger, flags)).collect()[0]["user_id"] == 5
    twice = led.sync_ledger(led.sync_ledger(ledger, flags), flags)
    assert sorted(twice.collect()) == sorted(led.sync_ledger(ledger, flags).collect())


def test_round_to_half(spark):
    from cartwheel.functions.scalars import round_to_half

    df = spark.createDataFrame([(0.25,), (0.75,), (1.25,), (1.75,)], "x double")
    assert [r["y"] for r in df.select(round_to_half("x").alias("y")).collect()] == [0.0, 1.0, 1.0, 2.0]


def test_campaign_week_job_resumes_in_the_same_folder(spark, small):
    root = run_folder(spark, "week-job-test")
    first = jobs.campaign_week_restart(spark, small, root=root)
    again = jobs.campaign_week_restart(spark, small, root=root)
    cols = LEDGER.fieldNames()
    assert rows_of_spark(again, cols) == rows_of_spark(first, cols)


@pytest.fixture
def refitted(spark, small, tmp_path, monkeypatch):
    """The small tables, with the segmentation that the next job refits as the saved one."""
    for name in ("order_lines", "ledger", "send_slots"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    fresh = jobs.fresh_inputs

    def fit_and_keep(users, lines):
        inputs, labels = fresh(users, lines)
        labels.toPandas().to_parquet(tmp_path / "segment_assignments.parquet")
        return inputs, labels

    monkeypatch.setattr(jobs, "fresh_inputs", fit_and_keep)
    return str(tmp_path)


def test_full_day_proposes_by_its_own_segmentation(spark, small, refitted):
    sent = jobs.run_campaign_day(spark, small)
    assert not sent.isEmpty()
    assert_matches_sql(sent, refitted, jobs.DAILY_OFFER_BATCH_SQL)


def test_proposals_from_orders_cover_new_customers(spark, small, refitted):
    made = jobs.orders_to_proposals(spark, small)
    synced = duck(refitted).sql(jobs.SYNC_LEDGER_SQL).df()
    os.unlink(f"{refitted}/ledger.parquet")
    synced.to_parquet(f"{refitted}/ledger.parquet")
    assert_matches_sql(made, refitted, jobs.BUILD_PROPOSALS_SQL)


def test_a_day_looks_up_only_customers_of_its_slots(spark, monkeypatch):
    customer = "store string, user_id long, cluster int, day_of_week string, hour int, purchase_freq double, is_churned boolean"
    segmented = spark.createDataFrame(
        [("a", 1, 0, "Wednesday", 9, 1.0, False), ("a", 2, 0, "Wednesday", 10, 1.0, False), ("a", 3, 0, "Friday", 9, 1.0, False)], customer
    )
    baskets = spark.createDataFrame([("a", 1, [5])], "store string, user_id long, products array<bigint>")
    context = spark.createDataFrame([("a", 0, 1.0, [7])], "store string, cluster int, mean_order_size double, top array<bigint>")
    inputs = SimpleNamespace(segmented=segmented, flags=segmented.select("store", "user_id", "cluster", "is_churned"), baskets=baskets, context=context)
    times = [dt.datetime(2025, 1, 1, 9, 30), dt.datetime(2025, 1, 1, 9, 5), dt.datetime(2025, 1, 3, 9)]
    slots = spark.createDataFrame([("a", t) for t in times], "store string, slot_start timestamp_ntz")
    looked_up, sync = [], led.sync_ledger
    monkeypatch.setattr(led, "sync_ledger", lambda ledger, flags: looked_up.append(flags.count()) or sync(ledger, flags))
    outbox, synced = jobs.offer_day(spark.createDataFrame([], LEDGER), inputs, slots, "2025-01-01")
    assert [(r["user_id"], r["slot_start"], r["products"]) for r in outbox.collect()] == [(1, times[1], [5])]
    assert synced.count() == 3
    assert looked_up == [3, 1]
