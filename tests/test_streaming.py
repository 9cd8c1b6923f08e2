"""Streaming jobs: the final result equals the batch result, across stops and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cartwheel.operators import ledger as led
from cartwheel.plans import campaign_jobs
from cartwheel.schemas import LEDGER_COLUMNS
from cartwheel.session import run_folder
from cartwheel.sources import tables
from cartwheel.streaming import campaign as stream_campaign
from compare import rows_of_spark


def _stage(df, folder, order_col, parts=3):
    """Append ``df`` to ``folder`` as ``parts`` files in ``order_col`` order."""
    df.repartitionByRange(parts, order_col).write.mode("append").parquet(folder)


def _halves(df, col):
    mid = df.agg(F.percentile_approx(col, 0.5)).collect()[0][0]
    return df.filter(F.col(col) <= mid), df.filter(F.col(col) > mid)


def _drop_last_commit(checkpoint):
    """Forget the last committed micro-batch, as a crash before its commit would."""
    local = checkpoint[len("file:"):] if checkpoint.startswith("file:") else checkpoint
    commits = os.path.join(local, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_due_users_stream_matches_batch(spark, small):
    inputs = campaign_jobs.saved_inputs(spark, small)
    cands = campaign_jobs.candidates(tables.ledger(spark, small), inputs)
    slots = tables.send_slots(spark, small)
    root = run_folder(spark, "stream-slots-test")
    first, second = _halves(slots, "slot_start")
    _stage(first, f"{root}/src", "slot_start")
    stream_campaign.start_due_users(spark, f"{root}/src", cands, f"{root}/out", f"{root}/ck").awaitTermination()
    _stage(second, f"{root}/src", "slot_start")
    _stage(first, f"{root}/src", "slot_start")
    stream_campaign.start_due_users(spark, f"{root}/src", cands, f"{root}/out", f"{root}/ck").awaitTermination()
    got = stream_campaign.due_users_so_far(spark, f"{root}/out")
    want = campaign_jobs.due_users(spark, small)
    cols = ["store", "user_id", "slot_start"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_record_proposals_stream_matches_batch(spark, small):
    base = tables.ledger(spark, small)
    props = tables.proposals(spark, small)
    root = run_folder(spark, "stream-props-test")
    late, early = _halves(props, "user_id")
    _stage(late, f"{root}/src", "proposal_date")
    stream_campaign.start_record_proposals(spark, f"{root}/src", f"{root}/st", f"{root}/ck").awaitTermination()
    _drop_last_commit(f"{root}/ck")
    _stage(early, f"{root}/src", "proposal_date")
    _stage(late, f"{root}/src", "proposal_date")
    stream_campaign.start_record_proposals(spark, f"{root}/src", f"{root}/st", f"{root}/ck").awaitTermination()
    got = stream_campaign.recorded_ledger(spark, f"{root}/st", base)
    want = led.record_proposals(base, props)
    assert rows_of_spark(got, LEDGER_COLUMNS) == rows_of_spark(want, LEDGER_COLUMNS)


def test_batches_write_what_they_change(spark, tmp_path):
    from cartwheel.sources.sinks import read_changes, version_key, write_changes

    def fold(rows):
        return {"t": rows["t"].groupBy("k").agg(F.sum("n").alias("n"))}

    root = str(tmp_path)
    write_changes({"t": spark.range(50_000).selectExpr("id AS k", "1L AS n")}, root, version_key(0), fold, every=3)
    for batch in [1, 2, 2, 3, 3, 4, 5, 6]:  # some batches are repeated after a stop
        write_changes({"t": spark.createDataFrame([(7, 1), (100_000 + batch, 1)], "k long, n long")}, root, version_key(batch), fold, every=3)
        got = {r["k"]: r["n"] for r in read_changes(spark, root, ["t"], fold)["t"].filter("k = 7 OR k >= 50000").collect()}
        assert got == {7: 1 + batch, **{100_000 + b: 1 for b in range(1, batch + 1)}}

    def written(path):
        return sum(f.stat().st_size for f in path.rglob("*.parquet"))

    first, *later = sorted(p for p in (tmp_path / "changes").iterdir() if p.name.startswith("version="))
    assert len(later) == 6 and max(map(written, later)) < written(first) / 20
    assert len(list((tmp_path / "folded").glob("version=*"))) == 2
