"""Forecasting which customers stop buying.

A customer table as of an earlier day shows what was known then, and the days
after it show who came back. Several such cut-offs, each one forecast period
apart, give examples to learn from; the last one gives the customers to forecast.
All cut-offs are computed in one pass: a line is repeated for each cut-off it
precedes, and the cut-off is part of the store's name while the table is built.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.scalars import is_churned, whole_days
from cartwheel.operators.customers import store_latest, user_table
from cartwheel.schemas import CHURN_DAYS

#: Earlier cut-offs to learn from, one forecast period apart.
LESSONS = 3

# What a forecast is made from, as SQL over the customer table. Logarithms keep
# very active customers from outweighing the rest.
SIGNALS = {
    "orders": "ln(orders_count)",
    "recency": "ln(1 + days_since_last_purchase)",
    "lifetime": "ln(1 + lt)",
    "overdue": "ln(1 + days_since_last_purchase * (orders_count - 1) / (1 + lt))",
    "once": "CAST(orders_count = 1 AS DOUBLE)",
    "items": "ln(1 + greatest(0, total_items_purchased))",
    "spend": "ln(1 + greatest(0, average_purchase_value))",
}


def churn_examples(lines: DataFrame, days: int = CHURN_DAYS, lessons: int = LESSONS) -> DataFrame:
    """(period, customer table columns, churned): the active customers at each cut-off.

    Period 0 is cut off ``days`` before the store's latest line, each further one
    ``days`` earlier. A row knows only lines up to its cut-off, but for ``churned``:
    whether the customer has no line in the ``days`` that follow."""
    latest = F.broadcast(store_latest(lines))  # one row a store
    aged = lines.join(latest, "store").withColumn("age", F.floor(whole_days("order_date", "store_latest") / days)).drop("store_latest")
    periods = F.sequence(F.lit(0).cast("bigint"), F.least(F.col("age") - 1, F.lit(lessons).cast("bigint")))
    known = aged.filter("age > 0").withColumn("period", F.explode(periods))
    known = known.withColumn("store", F.concat_ws(":", "period", "store")).drop("age", "period")
    users = user_table(known).filter(~is_churned("days_since_last_purchase", days))
    users = users.withColumn("period", F.substring_index("store", ":", 1).cast("bigint"))
    users = users.withColumn("store", F.expr("substr(store, instr(store, ':') + 1)"))
    back = aged.select("store", "user_id", F.col("age").alias("period"), F.lit(False).alias("churned")).distinct()
    return users.join(back, ["store", "user_id", "period"], "left").withColumn("churned", F.coalesce("churned", F.lit(True)))


def _signals(examples: DataFrame) -> DataFrame:
    return examples.withColumns({name: F.coalesce(F.expr(sql).cast("double"), F.lit(0.0)) for name, sql in SIGNALS.items()})


def fit_churn_model(examples: DataFrame) -> PipelineModel:
    """A logistic model of all periods but the one to forecast, over all stores."""
    known = _signals(examples.filter("period > 0")).select(*SIGNALS, F.col("churned").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    # One customer of each kind, of little weight, so that a fit exists where one kind is missing.
    prior = [(*[0.0] * len(SIGNALS), label, 1e-3) for label in (0.0, 1.0)]
    training = known.union(examples.sparkSession.createDataFrame(prior, known.schema))
    logistic = LogisticRegression(weightCol="weight", regParam=1e-3)
    return Pipeline(stages=[VectorAssembler(inputCols=list(SIGNALS), outputCol="features"), logistic]).fit(training)


def forecast_churn(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """(store, user_id, days_since_last_purchase, churn_probability, churned) of the last period's customers."""
    scored = model.transform(_signals(examples.filter("period = 0")))
    return scored.select(
        "store", "user_id", "days_since_last_purchase", vector_to_array("probability")[1].alias("churn_probability"), "churned"
    )
