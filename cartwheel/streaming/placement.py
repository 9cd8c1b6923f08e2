"""Placing new customers into the saved segments as their orders stream in.

The customer table is kept as mergeable state, so a late line changes an order's
owner or time as if it had come first. After each micro-batch, customers who were
not there at the last refit are placed with that run's scaler and centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.incremental import users_from_state
from cartwheel.operators.segments import place_in_saved_run
from cartwheel.plans.customer_jobs import USER_TABLE_SQL
from cartwheel.plans.incremental_jobs import user_state
from cartwheel.schemas import FEATURES, ORDER_LINES
from cartwheel.sources.sinks import read_latest, version_key, write_snapshot
from cartwheel.sources.tables import stream_table

PLACEMENTS = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)


def start_placements(
    spark: SparkSession,
    source: str,
    assignments: DataFrame,
    runs: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the placement of every customer without a row in ``assignments`` under ``out``.

    ``runs`` has the saved scalers and centres. Each micro-batch writes the current
    placements of all such customers, since a later latest order can turn anybody into
    a churned customer. A batch that is repeated after a stop starts from the state
    before it and gives the same result."""
    state = user_state(f"{out}/customers")
    # Product names are left out: a batch reads all columns selected here.
    lines = stream_table(spark, source, ORDER_LINES, max_files_per_trigger).drop("taste")

    def place(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)
        users = users_from_state(state.current(batch.sparkSession))
        new = users.join(assignments.select("store", "user_id"), ["store", "user_id"], "left_anti")
        write_snapshot(place_in_saved_run(new, runs), f"{out}/placements", version_key(batch_id))

    writer = lines.writeStream.foreachBatch(place).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def placements(spark: SparkSession, out: str) -> DataFrame:
    """(store, user_id, run_date, cluster): the current placement of each new customer."""
    table = read_latest(spark, f"{out}/placements", PLACEMENTS)
    return table if table is not None else spark.createDataFrame([], PLACEMENTS)


# Reference SQL (DuckDB): the stream ends equal to placing all customers at once.
_NAMES = ", ".join(f"'{c}'" for c in FEATURES)
_VALUES = ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)

NEW_CUSTOMER_SEGMENTS_SQL = f"""
WITH new_users AS (SELECT * FROM ({USER_TABLE_SQL}) ANTI JOIN segment_assignments USING (store, user_id)),
known AS (SELECT DISTINCT * FROM segment_runs WHERE feature IN ({_NAMES})),
last_run AS (
  SELECT store, max(run_date) AS run_date
  FROM (SELECT store, run_date FROM known GROUP BY ALL HAVING count(DISTINCT feature) = {len(FEATURES)}) GROUP BY store
), long AS (
  SELECT store, user_id, days_since_last_purchase AS days, unnest([{_NAMES}]) AS feature, unnest([{_VALUES}]) AS x FROM new_users
), scaled AS (
  SELECT l.*, r.run_date, k.centre_0, k.centre_1, k.centre_2, k.centre_3,
         CASE WHEN x IS NULL THEN NULL WHEN deviation = 0 THEN 0 ELSE (x - mean) / deviation END AS z
  FROM long l LEFT JOIN last_run r USING (store)
  LEFT JOIN known k ON k.store = l.store AND k.run_date = r.run_date AND k.feature = l.feature
), apart AS (
  SELECT store, user_id, any_value(run_date) AS run_date, count(z) = {len(FEATURES)} AND max(abs(z)) < 3 AND any_value(days) <= 90 AS fits,
         [sum((z - centre_0) ** 2), sum((z - centre_1) ** 2), sum((z - centre_2) ** 2), sum((z - centre_3) ** 2)] AS d
  FROM scaled GROUP BY store, user_id
)
SELECT store, user_id, run_date, CASE WHEN fits THEN list_position(d, list_min(d)) - 1 ELSE -1 END AS cluster FROM apart
"""
