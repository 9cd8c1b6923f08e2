"""Incremental tables equal the tables computed over all lines at once."""

from __future__ import annotations

from cartwheel.operators import customers, incremental
from cartwheel.plans import incremental_jobs as jobs
from cartwheel.schemas import USER_COLUMNS
from cartwheel.session import run_folder
from cartwheel.sources import tables
from compare import rows_of_spark


def test_user_table_incremental_equals_batch(spark, small):
    want = customers.user_table(tables.order_lines(spark, small))
    got = jobs.user_table_incremental(spark, small)
    assert rows_of_spark(got, USER_COLUMNS) == rows_of_spark(want, USER_COLUMNS)


def test_user_state_replay_and_restart(spark, small):
    lines = tables.order_lines(spark, small)
    early, late = jobs.split_at_median(lines)
    root = run_folder(spark, "state-test")
    state = jobs.user_state(root)
    state.apply(early, 0)
    state.apply(late, 1)
    state.apply(late, 1)
    again = jobs.user_state(root)
    again.apply(late, 1)
    got = incremental.users_from_state(again.current(spark))
    assert rows_of_spark(got, USER_COLUMNS) == rows_of_spark(customers.user_table(lines), USER_COLUMNS)


def test_a_small_batch_writes_little_customer_state(spark, small):
    lines = tables.order_lines(spark, small)
    root = run_folder(spark, "state-test")
    state = jobs.user_state(root)
    state.apply(lines.filter("line_seq > 1"), 0)
    before = spark.read.option("recursiveFileLookup", True).parquet(root).count()
    state.apply(lines.filter("line_seq = 1"), 1)
    written = spark.read.option("recursiveFileLookup", True).parquet(root).count() - before
    assert written < 10
    assert rows_of_spark(incremental.users_from_state(state.current(spark)), USER_COLUMNS) == rows_of_spark(
        customers.user_table(lines), USER_COLUMNS
    )
