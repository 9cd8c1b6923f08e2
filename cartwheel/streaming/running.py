"""Running per-product and per-customer tables over a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.scalars import whole_days
from cartwheel.schemas import CHURN_DAYS, ORDER_LINES
from cartwheel.sources.sinks import Frames, read_changes, version_key, write_changes
from cartwheel.sources.tables import stream_table

POPULARITY = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_popularity", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _newest_totals(rows: Frames) -> Frames:
    """Popularity only grows, so the highest is the newest."""
    newest = F.max_by("price", "product_popularity").alias("price")
    totals = rows["products"].groupBy("store", "product_id").agg(F.max("product_popularity").alias("product_popularity"), newest)
    return {"products": totals}


def start_product_popularity(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running popularity and latest line total per product.

    A stateful streaming aggregation keyed by (store, product_id), with no
    watermark so late lines always count. In update mode each micro-batch
    carries the new totals of the products it touched, which are all that is
    written at ``out``.
    """
    lines = stream_table(spark, source, ORDER_LINES, max_files_per_trigger)
    running = lines.groupBy("store", "product_id").agg(
        F.count(F.lit(1)).alias("product_popularity"),
        F.max(F.when(F.col("price").isNotNull(), F.struct("order_date", "line_seq", "price"))).alias("latest"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("store", "product_id", "product_popularity", F.col("latest.price").alias("price"))
        write_changes({"products": rows}, out, version_key(batch_id), _newest_totals)

    writer = running.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def product_popularity(spark: SparkSession, out: str) -> DataFrame:
    tables = read_changes(spark, out, ["products"], _newest_totals)
    return spark.createDataFrame([], POPULARITY) if tables is None else tables["products"].select(*POPULARITY.fieldNames())


# ---------------------------------------------------------------- customer activity


def _activity_batch(lines: DataFrame) -> Frames:
    users = lines.groupBy("store", "user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("price"))).cast("decimal(28,2)").alias("spent"),
        F.max("order_date").alias("last_purchase"),
    )
    orders = lines.filter(F.col("order_id").isNotNull()).select("store", "user_id", "order_id").distinct()
    return {"users": users, "orders": orders}


def _merge_activity(rows: Frames) -> Frames:
    users = rows["users"].groupBy("store", "user_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("spent").cast("decimal(28,2)").alias("spent"),
        F.max("last_purchase").alias("last_purchase"),
    )
    return {"users": users, "orders": rows["orders"].distinct()}


def start_user_activity(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running per-customer activity kept as mergeable state.

    Distinct orders per customer cannot be a streaming aggregate, so each
    micro-batch adds its partial state (line counts, spend, latest time and
    the (user, order) pairs it saw) to a log of changes.
    """
    lines = stream_table(spark, source, ORDER_LINES, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(_activity_batch(batch), state_root, version_key(batch_id), _merge_activity)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def user_activity(spark: SparkSession, state_root: str, days: int = CHURN_DAYS) -> DataFrame:
    """The activity table from all batches so far."""
    state = read_changes(spark, state_root, ["users", "orders"], _merge_activity)
    if state is None:
        raise FileNotFoundError(f"no activity state under {state_root}")
    users, orders = state["users"], state["orders"]
    counts = orders.groupBy("store", "user_id").agg(F.count(F.lit(1)).alias("orders_count"))
    latest = users.groupBy("store").agg(F.max("last_purchase").alias("store_latest"))
    j = users.join(counts, ["store", "user_id"], "left").join(F.broadcast(latest), "store")
    return j.select(
        "store",
        "user_id",
        "lines",
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("spent", F.lit(0)).cast("decimal(28,2)").alias("total_spent"),
        "last_purchase",
        (whole_days("last_purchase", "store_latest") > F.lit(days)).alias("is_churned"),
    )
