"""Customers placed from a stream: stops, repeated batches and late lines change nothing."""

import datetime as dt

import pytest
from compare import assert_matches_sql
from conftest import data_dir
from pyspark.sql import functions as F

from cartwheel.operators.segments import place_in_saved_run
from cartwheel.schemas import FEATURES, SEGMENT_RUNS
from cartwheel.sources import tables
from cartwheel.streaming import placement

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def saved(spark):
    folder = data_dir(FOLDER)
    return tables.segment_assignments(spark, folder), tables.segment_runs(spark, folder)


def test_late_lines_and_a_stop_in_the_middle(spark, saved, tmp_path, monkeypatch):
    lines = tables.order_lines(spark, data_dir(FOLDER))
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))

    def run():
        placement.start_placements(spark, source, *saved, out, checkpoint).awaitTermination()

    # The first lines of the files, which hold the headers of many orders, come last.
    part = F.pmod(F.hash("store", "order_id", "line_seq"), F.lit(3))
    lines.filter(part == 2).write.mode("append").parquet(source)
    run()
    early = placement.placements(spark, out).count()
    lines.filter(part == 1).write.mode("append").parquet(source)
    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(placement, "write_snapshot", lambda *_: 1 / 0)  # stops after the state is committed
        run()
    run()
    lines.filter(part == 0).write.mode("append").parquet(source)
    run()
    got = placement.placements(spark, out)
    assert 0 < early <= got.count()
    assert got.filter("cluster >= 0").count() > 0
    assert_matches_sql(got, data_dir(FOLDER), placement.NEW_CUSTOMER_SEGMENTS_SQL)


def test_nothing_arrived(spark, tmp_path):
    assert placement.placements(spark, str(tmp_path)).count() == 0


def test_placement_by_the_latest_whole_run(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    # Made up: the later run lacks a feature, and one deviation is 0.
    runs = [("a", days[0], f, 10.0, 0.0 if f == "order_size" else 2.0, 0.0, 1.0, 1.0, -1.0) for f in FEATURES]
    runs += [("a", days[1], f, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0) for f in FEATURES[1:]]
    base = dict.fromkeys(FEATURES, 10.0)
    users = [
        ("a", 1, {}),
        ("a", 2, dict.fromkeys(FEATURES, 12.0)),  # as near to 1 as to 2
        ("a", 3, {"orders_count": 16.0}),
        ("a", 4, {"order_size": None}),
        ("a", 5, {"days_since_last_purchase": 91.0}),
        ("b", 6, {}),
    ]
    rows = [(store, user, *({**base, **own}[f] for f in FEATURES)) for store, user, own in users]
    table = spark.createDataFrame(rows, "store string, user_id long, " + ", ".join(f"{f} double" for f in FEATURES))
    got = place_in_saved_run(table, spark.createDataFrame(runs, SEGMENT_RUNS)).orderBy("user_id").collect()
    assert [r["cluster"] for r in got] == [0, 1, -1, -1, -1, -1]
    assert [r["run_date"] for r in got] == [days[0]] * 5 + [None]
