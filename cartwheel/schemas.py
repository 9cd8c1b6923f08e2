"""Declared schemas and shared column sets.

Tables are read with these schemas instead of inferring them, so a reader
never depends on file contents, and Parquet scans prune to the columns used.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export: every field is text as typed, except the line number and shop.
ORDER_EXPORT = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("adress", T.StringType()),
        T.StructField("promo", T.StringType()),
        T.StructField("taste", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

# Typed export lines, as ingest produces them.
TYPED_EXPORT = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("adress", T.StringType()),
        T.StructField("promo", T.StringType()),
        T.StructField("taste", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)

# Pseudonymised, typed order lines: the input of every analysis.
ORDER_LINES = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("taste", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)

SEGMENT_ASSIGNMENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("is_churned", T.BooleanType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("subs_plan_sent", T.BooleanType()),
        T.StructField("subs_plan_accepted", T.BooleanType()),
        T.StructField("subs_plan_proposed", T.StringType()),
        T.StructField("subs_plan_chosen", T.StringType()),
        T.StructField("is_subs_plan_active", T.IntegerType()),
        T.StructField("date_last_subs_proposal", T.DateType()),
    ]
)

PROPOSALS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("products", T.ArrayType(T.LongType())),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("message", T.StringType()),
        T.StructField("proposal_date", T.DateType()),
    ]
)

PLAN_RESPONSES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("proposal_date", T.DateType()),
        T.StructField("answered_at", T.TimestampNTZType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("plan_chosen", T.StringType()),
    ]
)

SEND_SLOTS = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("slot_start", T.TimestampNTZType()),
    ]
)

# Scaler statistics and centres of each saved segmentation run, per feature.
SEGMENT_RUNS = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("deviation", T.DoubleType()),
        *[T.StructField(f"centre_{i}", T.DoubleType()) for i in range(4)],
    ]
)

TABLE_SCHEMAS = {
    "order_export": ORDER_EXPORT,
    "order_lines": ORDER_LINES,
    "segment_assignments": SEGMENT_ASSIGNMENTS,
    "ledger": LEDGER,
    "proposals": PROPOSALS,
    "plan_responses": PLAN_RESPONSES,
    "send_slots": SEND_SLOTS,
    "segment_runs": SEGMENT_RUNS,
}

# Output column order of the customer table.
USER_COLUMNS = [
    "store",
    "user_id",
    "days_since_last_purchase",
    "day_of_week",
    "hour",
    "orders_count",
    "total_spent",
    "average_purchase_value",
    "purchase_freq",
    "prefered_product",
    "total_items_purchased",
    "order_size",
    "lt",
    "ltv",
]

PRODUCT_COLUMNS = [
    "store",
    "product_id",
    "full_name",
    "price",
    "product_popularity",
    "product_reorder_rate",
    "often_bought_with",
]

LEDGER_COLUMNS = [
    "store",
    "user_id",
    "is_churned",
    "cluster",
    "subs_plan_sent",
    "subs_plan_accepted",
    "subs_plan_proposed",
    "subs_plan_chosen",
    "is_subs_plan_active",
    "date_last_subs_proposal",
]

# The six clustering features, in the order that also numbers clusters.
FEATURES = [
    "average_purchase_value",
    "total_items_purchased",
    "orders_count",
    "days_since_last_purchase",
    "purchase_freq",
    "order_size",
]

# The eight metrics averaged per segment.
PROFILE = ["total_spent", "lt"] + FEATURES

# The eleven profiled customer columns (day_of_week becomes 1..7).
EDA = [
    "days_since_last_purchase",
    "day_of_week",
    "hour",
    "orders_count",
    "total_spent",
    "average_purchase_value",
    "purchase_freq",
    "prefered_product",
    "total_items_purchased",
    "order_size",
    "lt",
]

# Days without a purchase after which a customer counts as churned.
CHURN_DAYS = 90
# Days after which an unanswered proposal is withdrawn.
PROPOSAL_TTL_DAYS = 30
# Date written to the ledger when no proposal was ever sent.
NO_PROPOSAL_DATE = "2000-01-01"
# Number of segments and the z-score limit of the clustering population.
K_SEGMENTS = 4
Z_LIMIT = 3.0
# Products offered per segment.
TOP_N_PRODUCTS = 5
