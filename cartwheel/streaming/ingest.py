"""Continuous ingest of the raw order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import ingest
from cartwheel.schemas import ORDER_EXPORT, TYPED_EXPORT
from cartwheel.sources.sinks import read_all_states, version_key, write_state
from cartwheel.sources.tables import stream_table

TEXTS = ["store", "reason", "raw_order_date", "raw_amount", "raw_price"]
QUARANTINE = T.StructType([T.StructField("line_no", T.LongType()), *[T.StructField(c, T.StringType()) for c in TEXTS]])


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_export_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Type the export lines arriving in ``source``; quarantine the bad ones.

    Each micro-batch writes its good lines and its rejects as one version under
    ``out`` and commits them together. A micro-batch replayed after a stop
    writes its version again, and readers take the last one only.
    """
    raw = stream_table(spark, source, ORDER_EXPORT, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_state({"lines": ingest.typed_export(batch), "quarantine": ingest.quarantine(batch)}, out, version_key(batch_id))
        finally:
            batch.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """All typed lines written so far."""
    return read_all_states(spark, out, "lines", TYPED_EXPORT)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """All rejected lines written so far."""
    return read_all_states(spark, out, "quarantine", QUARANTINE)
