"""Streaming parts of the subscription campaign: due customers and proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.scalars import weekday_name
from cartwheel.operators import ledger as led
from cartwheel.schemas import LEDGER_COLUMNS, PROPOSALS, SEND_SLOTS
from cartwheel.sources.sinks import Frames, read_changes, version_key, write_changes
from cartwheel.sources.tables import stream_table


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_due_users(
    spark: SparkSession,
    slots_source: str,
    candidates: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit (store, user_id, slot_start) as send slots arrive.

    ``candidates`` is a static table (store, user_id, day_of_week, hour);
    pass a written table, since the static side is re-read by every
    micro-batch. A slot delivered twice is dropped by streaming
    deduplication, whose state holds one key per distinct slot. Output goes to a Parquet
    file sink, whose commit log makes it exactly-once across restarts.
    """
    slots = (
        stream_table(spark, slots_source, SEND_SLOTS, max_files_per_trigger)
        .dropDuplicates(["store", "slot_start"])
        .select("store", "slot_start", weekday_name("slot_start").alias("day_of_week"), F.hour("slot_start").alias("hour"))
    )
    cands = candidates.select("store", "user_id", "day_of_week", F.col("hour").cast("int").alias("hour"))
    matched = cands.join(slots, ["store", "day_of_week", "hour"]).select("store", "user_id", "slot_start")
    writer = matched.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def due_users_so_far(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("store", "user_id", "slot_start")


def _best_proposals(rows: Frames) -> Frames:
    best = rows["best"].groupBy("store", "user_id").agg(F.max(F.struct("proposal_date", "message")).alias("p"))
    return {"best": best.select("store", "user_id", "p.proposal_date", "p.message")}


def start_record_proposals(
    spark: SparkSession,
    proposals_source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Record arriving proposals, one committed version per micro-batch.

    Each version holds the best proposal of the batch per user (latest date,
    ties to the greatest message); merging takes the maximum, so arrival
    order and replays do not matter. The ledger they imply is made when it
    is read, so a batch writes no more than it brings.
    """
    props = stream_table(spark, proposals_source, PROPOSALS, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = {"best": batch.select("store", "user_id", "proposal_date", "message")}
        write_changes(_best_proposals(fresh), state_root, version_key(batch_id), _best_proposals)

    writer = props.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def recorded_ledger(spark: SparkSession, state_root: str, base_ledger: DataFrame) -> DataFrame:
    """The ledger after all proposals recorded so far (``base_ledger`` if none)."""
    state = read_changes(spark, state_root, ["best"], _best_proposals)
    ledger = base_ledger if state is None else led.record_proposals(base_ledger, state["best"])
    return ledger.select(*LEDGER_COLUMNS)
