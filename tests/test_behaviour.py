"""Small examples for reports over time, ingest edge cases and ordering keys."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import scalars
from cartwheel.operators import behaviour, numbering, orders, profiling, segments
from cartwheel.plans import customer_jobs
from cartwheel.schemas import ORDER_LINES
from cartwheel.sources import sinks, tables

DAY = dt.datetime(2024, 1, 31, 12)


def _lines(spark, rows):
    """(line_seq, order_id, days after DAY, user_id, product_id) as order lines."""
    full = [(s, "shop", o, DAY + dt.timedelta(days=d), u, p, "food", 1, None) for s, o, d, u, p in rows]
    names = ["line_seq", "store", "order_id", "order_date", "user_id", "product_id", "taste", "amount", "price"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[f] for f in ORDER_LINES.fieldNames()) for r in full], ORDER_LINES)


def test_repeat_intervals_follow_time_not_file_order(spark):
    rows = [(1, 3, 40, 7, 1), (2, 1, 0, 7, 1), (3, 1, 0, 7, 1), (4, 2, 10, 7, 1), (5, 4, 50, 7, 2), (6, 5, 1, 0, 1), (7, 6, 9, 0, 1), (8, None, 60, 7, 1)]
    (row,) = behaviour.repeat_purchase_intervals(_lines(spark, rows)).collect()
    assert (row["user_id"], row["product_id"], row["intervals"], row["median_days"], row["frequency"]) == (7, 1, [10, 30], 20.0, 1.5)
    assert row["last_order"] == DAY + dt.timedelta(days=40)


def test_cohorts_count_calendar_months(spark):
    rows = [(1, 1, 0, 7, 1), (2, 2, 1, 7, 1), (3, 3, 0, 8, 1), (4, 4, 0, 0, 1)]
    got = behaviour.cohort_retention(_lines(spark, rows)).orderBy("months_since").collect()
    assert [(r["months_since"], r["customers"], r["active"], r["retention"]) for r in got] == [(0, 2, 2, 1.0), (1, 2, 1, 0.5)]


def test_segment_sizes_keep_empty_clusters(spark):
    first, second = dt.date(2024, 1, 31), dt.date(2024, 3, 31)
    rows = [("shop", 1, first, 0, False), ("shop", 2, first, 1, True), ("shop", 1, second, 0, False), ("shop", 2, second, 0, False), ("shop", 3, second, 0, True)]
    table = spark.createDataFrame(rows, "store string, user_id long, run_date date, cluster int, is_churned boolean")
    got = behaviour.segment_size_history(table).orderBy("run_date", "cluster").collect()
    assert [(r["cluster"], r["users"], r["users_change"], r["moved_in"]) for r in got] == [(0, 1, None, None), (1, 1, None, None), (0, 3, 2, 1), (1, 0, -1, 0)]


def test_large_line_numbers_keep_the_latest_order(spark):
    basket = orders.last_basket(_lines(spark, [(9 * 10**18, 1, 0, 7, 1), (5, 2, 1, 7, 2)])).first()
    assert (basket["order_id"], basket["products"]) == (2, [2])


def test_texts_that_do_not_fit_are_invalid(spark):
    row = spark.range(1).select(
        scalars.order_time_valid(F.lit("1/2/2024 10:59:60")).alias("second_60"),
        scalars.order_time_valid(F.lit("1/2/2024 10:59:59\n")).alias("line_break"),
        scalars.amount_valid(F.lit("9" * 20)).alias("amount"),
        scalars.money_valid(F.lit("9" * 20 + ",5")).alias("price"),
        scalars.order_id_value(F.lit("9" * 20)).alias("order_id"),
        scalars.order_time_valid(F.lit("1/2/2024 10:59:9")).alias("good"),
    ).first()
    assert tuple(row) == (False, False, False, False, None, True)


def test_store_without_eligible_customers_is_an_error(spark, small):
    users = customer_jobs.user_table(spark, small)
    idle = users.filter("store = 'northpaw'").withColumn("store", F.lit("idle")).withColumn("days_since_last_purchase", F.lit(900).cast("long"))
    with pytest.raises(segments.SegmentationError, match="idle"):
        segments.segment_users(users.unionByName(idle))


def test_damaged_commit_log_is_not_an_empty_one(spark, tmp_path):
    assert sinks.latest_version(spark, str(tmp_path / "none")) is None
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        sinks.latest_version(spark, str(tmp_path))


@pytest.mark.parametrize("accuracy", [100, 10_000])
@pytest.mark.parametrize("different", [1, 7, 10**9])
def test_exact_quantiles_equal_numpy(spark, accuracy, different):
    """On both sides of 4 * accuracy values, from one value for all to hardly any tie."""
    values = np.random.default_rng(different).integers(0, different, 3001).astype(float)
    rows = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 5.0), ("b", 8.0), ("b", None), ("c", None)], "g string, v double")
    probs = {"low": 0.0, "q25": 0.25, "q50": 0.5, "q99": 0.99, "high": 1.0}
    got = {r["g"]: [r[q] for q in probs] for r in numbering.exact_quantiles(rows, ["g"], "v", probs, accuracy).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"] == pytest.approx(np.quantile(values, list(probs.values())))
    assert got["b"] == pytest.approx(np.quantile([5, 8], list(probs.values())))


def test_box_stats_of_small_columns(spark, small):
    """One far outlier in one column, no value at all in another."""
    users = customer_jobs.user_table(spark, small).limit(5).withColumn("store", F.lit("shop"))
    row = F.row_number().over(Window.orderBy("user_id"))
    users = users.withColumn("orders_count", F.when(row < 5, row).otherwise(100).cast("long")).withColumn("lt", F.lit(None).cast("long"))
    got = {r["column_name"]: tuple(r)[2:] for r in profiling.box_stats(users).collect()}
    assert got["orders_count"] == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert got["lt"] == (None, None, None, None, None, 0)


def test_stores_without_a_saved_segment_have_no_score(spark):
    scores = spark.createDataFrame([("a", 4, 2, 50.0)], "store string, n_users long, n_clusters int, score double")
    users = spark.createDataFrame([("a",), ("a",), ("b",)], "store string")
    assert sorted(map(tuple, segments.for_every_store(scores, users).collect())) == [("a", 4, 2, 50.0), ("b", 0, 0, None)]


def test_latest_snapshot_attempt_counts(spark, tmp_path):
    root = str(tmp_path)
    for version, value in [("1", 1), ("2", 2), ("2", 3)]:
        sinks.write_snapshot(spark.createDataFrame([(value,)], "v int"), root, version)
    assert (sinks.latest_version(spark, root), sinks.latest_version(spark, root, before="2")) == ("2", "1")
    assert sinks.latest_version(spark, root, before="1") is None
    assert sinks.read_latest(spark, root, spark.createDataFrame([], "v int").schema).first()["v"] == 3
    assert sinks.is_committed(spark, root, "1") and not sinks.is_committed(spark, root, "3")


def test_csv_integers_keep_every_digit(spark, tmp_path):
    (tmp_path / "t.csv").write_text(f"a,b\n{2**53 + 1},80.0\n")
    row = tables.read_csv_table(spark, str(tmp_path / "t.csv"), T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.IntegerType())])).first()
    assert tuple(row) == (2**53 + 1, 80)


def test_nearest_centres_differ_by_store(spark):
    points = spark.createDataFrame([("a", 0.9), ("a", 0.5), ("b", 0.9), ("c", 0.0)], "store string, z double")
    centres = {"a": [(0, [0.0]), (1, [1.0])], "b": [(3, [9.0])]}
    got = segments.with_nearest(points, centres, zcols=["z"]).collect()
    assert sorted((r["store"], r["z"], r["cluster"]) for r in got) == [("a", 0.5, 0), ("a", 0.9, 1), ("b", 0.9, 3), ("c", 0.0, None)]
