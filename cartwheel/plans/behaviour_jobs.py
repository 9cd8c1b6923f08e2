"""Jobs that report how customers and segments change over time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import behaviour, bundles, demand, forecast, history, recommend
from cartwheel.plans.customer_jobs import USER_TABLE_SQL
from cartwheel.plans.segment_jobs import TOP_PRODUCTS_PER_SEGMENT_SQL
from cartwheel.session import run_folder
from cartwheel.sources import tables

DEFAULT_AS_OF = "2025-01-01"


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Days between orders of the same product, per customer and product."""
    return behaviour.repeat_purchase_intervals(tables.order_lines(spark, folder))


def replenishment_reminders(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whom to remind in the week from ``as_of`` on, and of which products."""
    return behaviour.replenishment_reminders(tables.order_lines(spark, folder), as_of)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for each customer that similar customers buy."""
    return recommend.recommend_products(tables.order_lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who still order later."""
    return behaviour.cohort_retention(tables.order_lines(spark, folder))


def segment_size_history(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes and churn of every saved segmentation run."""
    return behaviour.segment_size_history(spark.read.parquet(f"{folder}/segment_history.parquet"))


def forecast_from_lines(lines: DataFrame, out: str) -> DataFrame:
    """Learn from earlier cut-offs, save the model under ``out/model``, and forecast with it."""
    spark = lines.sparkSession
    forecast.churn_examples(lines).write.parquet(f"{out}/examples")  # read for the fit and the forecast
    examples = spark.read.parquet(f"{out}/examples")
    forecast.fit_churn_model(examples).write().save(f"{out}/model")
    return forecast.forecast_churn(examples, PipelineModel.load(f"{out}/model"))


def churn_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer active 90 days before the end was to stop buying, and who did."""
    return forecast_from_lines(tables.order_lines(spark, folder), run_folder(spark, "churn_forecast"))


def demand_from_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write the forecast for the weeks after the latest line to ``out/next_weeks``, and
    return that for the weeks before it, next to what was sold."""
    coming = demand.forecast_demand(demand.weekly_units(lines))
    weeks = F.explode(F.sequence(F.lit(1), F.lit(demand.HORIZON))).alias("week")
    coming.select("store", "product_id", weeks, "forecast").write.parquet(f"{out}/next_weeks")
    tested = demand.forecast_demand(demand.weekly_units(lines, demand.HORIZON))
    sold = tested.select("store", "product_id", F.posexplode("future").alias("week", "units"), "forecast")
    return sold.withColumn("week", F.col("week") + 1)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product and week over the last four weeks: forecast and sold."""
    return demand_from_lines(tables.order_lines(spark, folder), run_folder(spark, "demand_forecast"))


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products often ordered together, to offer as one subscription."""
    out = f"{run_folder(spark, 'product_bundles')}/sets"  # read for the sets and for their members
    bundles.frequent_sets(tables.order_lines(spark, folder)).write.parquet(out)
    return bundles.product_bundles(spark.read.parquet(out))


def user_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each customer stood at the end of every month."""
    return history.user_table_history(tables.order_lines(spark, folder))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Which way of recommending would have named what customers bought in the last 30 days."""
    saved = spark.read.parquet(f"{folder}/segment_history.parquet")
    return recommend.backtest(tables.order_lines(spark, folder), saved)


# The customer table over copies of the lines, one for each month they count in.
USER_TABLE_HISTORY_SQL = f"""
WITH months AS (SELECT DISTINCT store, date_trunc('month', order_date)::DATE AS month FROM order_lines),
monthly_lines AS (
  SELECT l.* REPLACE (l.store || '|' || month AS store) FROM order_lines l
  JOIN months m ON m.store = l.store AND order_date < month + INTERVAL 1 MONTH
)
SELECT * EXCLUDE (ltv) REPLACE (split_part(store, '|', 1) AS store), split_part(store, '|', 2)::DATE AS month,
       days_since_last_purchase > 90 AS is_churned
FROM ({USER_TABLE_SQL.replace("order_lines", "monthly_lines")})
"""

RECOMMEND_PRODUCTS_SQL = """
WITH bought AS (SELECT DISTINCT store, user_id, product_id FROM order_lines WHERE user_id <> 0 AND product_id <> 0),
buyers AS (SELECT store, product_id, count(*) AS n FROM bought GROUP BY ALL),
both_bought AS (SELECT x.store, x.product_id AS a, y.product_id AS b, count(*) AS n
  FROM bought x JOIN bought y ON x.store = y.store AND x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL),
alike AS (SELECT p.store, a, b, p.n / sqrt(x.n * y.n) AS similarity FROM both_bought p
  JOIN buyers x ON x.store = p.store AND x.product_id = a JOIN buyers y ON y.store = p.store AND y.product_id = b),
scores AS (SELECT t.store, t.user_id, b AS product_id, round(sum(similarity), 6) AS score
  FROM bought t JOIN alike s ON s.store = t.store AND s.a = t.product_id GROUP BY ALL)
SELECT store, user_id, row_number() OVER best AS rank, product_id, score
FROM scores ANTI JOIN bought USING (store, user_id, product_id) WHERE score > 0
WINDOW best AS (PARTITION BY store, user_id ORDER BY score DESC, product_id) QUALIFY rank <= 5
"""

RECOMMENDATION_BACKTEST_SQL = f"""
WITH known AS (SELECT * FROM order_lines WHERE user_id <> 0 AND product_id <> 0),
cuts AS (SELECT store, max(order_date) - INTERVAL 30 DAY AS cut FROM known GROUP BY store),
past AS (SELECT known.* FROM known JOIN cuts USING (store) WHERE order_date <= cut),
owned AS (SELECT DISTINCT store, user_id, product_id FROM past),
fresh AS (SELECT DISTINCT store, user_id, product_id FROM known ANTI JOIN owned USING (store, user_id, product_id)
  SEMI JOIN owned USING (store, user_id)),
runs AS (SELECT store, max(run_date) AS run_date FROM segment_history JOIN cuts USING (store) WHERE run_date < cut::DATE GROUP BY store),
saved AS (SELECT store, user_id, cluster FROM segment_history JOIN runs USING (store, run_date)),
best AS (SELECT store, product_id, count(*) AS buyers FROM owned GROUP BY ALL),
offers AS (
  SELECT 'similar_customers' AS method, store, user_id, product_id FROM ({RECOMMEND_PRODUCTS_SQL.replace("order_lines", "past")})
  UNION ALL
  SELECT 'segment_favourites', store, user_id, unnest(products)
  FROM saved JOIN ({TOP_PRODUCTS_PER_SEGMENT_SQL.replace("order_lines", "past").replace("segment_assignments", "saved")}) USING (store, cluster)
  UNION ALL
  SELECT 'bestsellers', store, user_id, product_id FROM (SELECT DISTINCT store, user_id FROM fresh) JOIN best USING (store)
  ANTI JOIN owned USING (store, user_id, product_id)
  QUALIFY row_number() OVER (PARTITION BY store, user_id ORDER BY buyers DESC, product_id) <= 5
), judged AS (SELECT store, count(DISTINCT user_id) AS customers FROM fresh GROUP BY store),
hits AS (SELECT method, store, count(DISTINCT user_id) AS hits FROM fresh JOIN offers USING (store, user_id, product_id) GROUP BY ALL)
SELECT store, method, customers, coalesce(hits, 0) AS hits, coalesce(hits, 0) / customers AS hit_rate
FROM judged CROSS JOIN (SELECT unnest(['similar_customers', 'segment_favourites', 'bestsellers']) AS method) LEFT JOIN hits USING (store, method)
"""
