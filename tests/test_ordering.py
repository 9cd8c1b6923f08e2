"""Packed ordering keys: exact decoding and zone-independent time order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.functions.ordering import count_of, count_then_low_id, epoch_micros, low_id_of, time_then_seq


def test_epoch_micros_in_any_session_zone(spark):
    times = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 500000),
        dt.datetime(1970, 1, 1, 0, 0, 0),
        dt.datetime(2024, 3, 10, 2, 30, 0),
        dt.datetime(2024, 11, 3, 1, 30, 0, 1),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    epoch = dt.datetime(1970, 1, 1)
    want = [(t - epoch) // dt.timedelta(microseconds=1) for t in times]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [int(r[0]) for r in df.select(epoch_micros("ts")).collect()]
            assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_time_then_seq_orders_by_time_then_sequence(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 10), 5),
        (dt.datetime(2024, 1, 1, 10), 2),
        (dt.datetime(2024, 1, 1, 9), 9),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, seq bigint")
    up = [r["seq"] for r in df.orderBy(time_then_seq("ts", "seq")).collect()]
    down = [r["seq"] for r in df.orderBy(time_then_seq("ts", "seq", seq_descending=True)).collect()]
    assert up == [9, 2, 5]
    assert down == [9, 5, 2]


def test_count_then_low_id_round_trip(spark):
    big = 2**63 - 1
    rows = [(3, 0), (3, 7), (2, 1), (0, big), (10**12, big)]
    df = spark.createDataFrame(rows, "n bigint, id bigint")
    keyed = df.select("n", "id", count_then_low_id("n", "id").alias("k"))
    back = keyed.select(count_of(F.col("k")).alias("n"), low_id_of(F.col("k")).alias("id")).collect()
    assert [(r["n"], r["id"]) for r in back] == rows
    best = keyed.agg(F.max("k").alias("k")).select(low_id_of(F.col("k")).alias("id")).collect()[0]["id"]
    assert best == big
    top3 = df.filter("n = 3").agg(F.max(count_then_low_id("n", "id")).alias("k"))
    assert top3.select(low_id_of(F.col("k"))).collect()[0][0] == 0
