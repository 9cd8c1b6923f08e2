"""Jobs that build and report on the customer and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import customers, orders, products, publish
from cartwheel.session import new_folder, run_folder
from cartwheel.sources import tables
from cartwheel.sources.sinks import read_by_store, write_by_store


def materialized_users(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The customer table written once under ``root`` and read back.

    Jobs that use the customer table several times (fits, several outputs,
    a loop over days) read this copy instead of re-deriving it from the
    order lines each time, and their lineage starts here."""
    users = customers.user_table(tables.order_lines(spark, folder))
    path = new_folder(root, "users")
    users.write.parquet(path)
    return spark.read.schema(users.schema).parquet(path)


def _write_and_read(df: DataFrame, job: str) -> DataFrame:
    path = run_folder(df.sparkSession, job)
    write_by_store(df, path)
    return read_by_store(df.sparkSession, path, df.schema)


def user_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer table and write it partitioned by store."""
    users = customers.user_table(tables.order_lines(spark, folder))
    return _write_and_read(users, "user_table")


def product_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product table and write it partitioned by store."""
    prods = products.product_table(tables.order_lines(spark, folder))
    return _write_and_read(prods, "product_table")


def co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return products.co_purchase_pairs(tables.order_lines(spark, folder)).select(
        "store", "product_id", "partner_id", "weight"
    )


def product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_ranking(tables.order_lines(spark, folder))


def product_affinity_report(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.order_lines(spark, folder)
    return products.product_affinity_report(
        products.product_table(lines), products.co_purchase_pairs(lines)
    )


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_headers(tables.order_lines(spark, folder))


def last_basket(spark: SparkSession, folder: str) -> DataFrame:
    return orders.last_basket(tables.order_lines(spark, folder))


def customer_spend_churn(spark: SparkSession, folder: str) -> DataFrame:
    """How much each customer has spent, and whether they have churned."""
    return customers.customer_spend_churn(customers.user_table(tables.order_lines(spark, folder)))


def store_overview(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.order_lines(spark, folder)
    return customers.store_overview(lines, customers.user_table(lines))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.order_lines(spark, folder)
    return customers.customer_360(
        customers.user_table(lines),
        lines,
        tables.segment_assignments(spark, folder),
        tables.ledger(spark, folder),
    )


def publishable_user_table(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in groups of ten or more, so that the table can be published."""
    return publish.publishable_users(user_table(spark, folder))


# Reference SQL (DuckDB) for the customer and product tables, used by the
# tests to check the Spark jobs. Views carry the table names.

# Whole 24-hour periods between two zone-less times.
_DAYS = "date_diff('second', {a}, {b}) // 86400"

USER_TABLE_SQL = f"""
WITH hdr AS (
  SELECT store, order_id, arg_min(user_id, line_seq) AS user_id,
         arg_min(order_date, line_seq) AS order_date
  FROM order_lines GROUP BY store, order_id
), hu AS (
  SELECT store, user_id, count(*) AS orders_count,
         min(order_date) AS first_h, max(order_date) AS last_h
  FROM hdr GROUP BY store, user_id
), wd AS (
  SELECT store, user_id, d AS day_of_week FROM (
    SELECT store, user_id, dayname(order_date) AS d,
           row_number() OVER (PARTITION BY store, user_id
                              ORDER BY count(*) DESC, dayname(order_date)) AS rn
    FROM hdr GROUP BY store, user_id, dayname(order_date)) WHERE rn = 1
), hh AS (
  SELECT store, user_id, h AS hour FROM (
    SELECT store, user_id, hour(order_date) AS h,
           row_number() OVER (PARTITION BY store, user_id
                              ORDER BY count(*) DESC, hour(order_date)) AS rn
    FROM hdr GROUP BY store, user_id, hour(order_date)) WHERE rn = 1
), pp AS (
  SELECT store, user_id, product_id AS prefered_product FROM (
    SELECT store, user_id, product_id,
           row_number() OVER (PARTITION BY store, user_id ORDER BY count(*) DESC, product_id) AS rn
    FROM order_lines GROUP BY store, user_id, product_id) WHERE rn = 1
), la AS (
  SELECT store, user_id,
         coalesce(sum(price) FILTER (WHERE order_id IS NOT NULL), 0) AS spent,
         coalesce(sum(amount), 0) AS items,
         avg(amount) AS order_size
  FROM order_lines GROUP BY store, user_id
), sl AS (
  SELECT store, max(order_date) AS store_latest FROM order_lines GROUP BY store
)
SELECT hu.store, hu.user_id,
       {_DAYS.format(a="hu.last_h", b="sl.store_latest")} AS days_since_last_purchase,
       wd.day_of_week, CAST(hh.hour AS INTEGER) AS hour, hu.orders_count,
       CAST(coalesce(la.spent, 0) AS DECIMAL(28, 2)) AS total_spent,
       CAST(coalesce(la.spent, 0) AS DOUBLE) / hu.orders_count AS average_purchase_value,
       hu.orders_count / (({_DAYS.format(a="hu.first_h", b="hu.last_h")}) / 30.0 + 1)
         AS purchase_freq,
       pp.prefered_product,
       CAST(coalesce(la.items, 0) AS BIGINT) AS total_items_purchased,
       la.order_size,
       {_DAYS.format(a="hu.first_h", b="hu.last_h")} AS lt,
       CAST(coalesce(la.spent, 0) AS DECIMAL(28, 2)) AS ltv
FROM hu JOIN sl USING (store)
JOIN wd USING (store, user_id) JOIN hh USING (store, user_id)
LEFT JOIN la USING (store, user_id) LEFT JOIN pp USING (store, user_id)
"""

CO_PURCHASE_PAIRS_SQL = """
WITH op AS (
  SELECT store, order_id, product_id, count(*) AS n
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT a.store, a.product_id, b.product_id AS partner_id, CAST(sum(b.n) AS BIGINT) AS weight
FROM op a JOIN op b
  ON a.store = b.store AND a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
"""

PRODUCT_TABLE_SQL = f"""
WITH named AS (
  SELECT store, product_id, arg_max(taste, line_seq) AS full_name
  FROM order_lines WHERE taste IS NOT NULL GROUP BY ALL
), priced AS (
  SELECT store, product_id, price FROM (
    SELECT store, product_id, price, row_number() OVER (
      PARTITION BY store, product_id ORDER BY order_date DESC, line_seq DESC) AS rn
    FROM order_lines WHERE price IS NOT NULL) WHERE rn = 1
), pop AS (
  SELECT store, product_id, count(*) AS product_popularity FROM order_lines GROUP BY ALL
), rb AS (
  SELECT store, product_id, count(*) AS product_reorder_rate FROM (
    SELECT store, product_id, user_id FROM order_lines GROUP BY ALL HAVING count(*) > 1)
  GROUP BY ALL
), pairs AS ({CO_PURCHASE_PAIRS_SQL}
), best AS (
  SELECT store, product_id, partner_id AS often_bought_with FROM (
    SELECT *, row_number() OVER (
      PARTITION BY store, product_id ORDER BY weight DESC, partner_id) AS rn FROM pairs)
  WHERE rn = 1
)
SELECT pop.store, pop.product_id, named.full_name, priced.price, pop.product_popularity,
       rb.product_reorder_rate, best.often_bought_with
FROM pop LEFT JOIN named USING (store, product_id) LEFT JOIN priced USING (store, product_id)
LEFT JOIN rb USING (store, product_id) LEFT JOIN best USING (store, product_id)
"""

PRODUCT_RANKING_SQL = """
SELECT store, product_id, count(*) AS product_popularity,
       row_number() OVER (PARTITION BY store ORDER BY count(*) DESC, product_id) AS popularity_rank
FROM order_lines GROUP BY store, product_id
"""

PRODUCT_AFFINITY_REPORT_SQL = f"""
WITH p AS ({PRODUCT_TABLE_SQL}), pairs AS ({CO_PURCHASE_PAIRS_SQL}),
tot AS (SELECT store, product_id, sum(weight) AS total FROM pairs GROUP BY ALL)
SELECT p.store, p.product_id, p.full_name, p.product_popularity,
       p.often_bought_with AS partner_id, q.full_name AS partner_name,
       pairs.weight AS partner_weight,
       CAST(pairs.weight AS DOUBLE) / tot.total AS partner_share
FROM p
LEFT JOIN p AS q ON q.store = p.store AND q.product_id = p.often_bought_with
LEFT JOIN pairs ON pairs.store = p.store AND pairs.product_id = p.product_id
                AND pairs.partner_id = p.often_bought_with
LEFT JOIN tot ON tot.store = p.store AND tot.product_id = p.product_id
"""

ORDER_HEADERS_SQL = """
SELECT store, order_id, min(line_seq) AS line_seq, arg_min(user_id, line_seq) AS user_id,
       arg_min(order_date, line_seq) AS order_date, count(*) AS line_count
FROM order_lines GROUP BY store, order_id
"""

LAST_BASKET_SQL = """
WITH latest AS (
  SELECT store, user_id, order_id FROM (
    SELECT store, user_id, order_id, row_number() OVER (
      PARTITION BY store, user_id ORDER BY order_date DESC, line_seq) AS rn
    FROM order_lines) WHERE rn = 1
), items AS (
  SELECT l.store, l.user_id, l.product_id, min(l.line_seq) AS first_seq
  FROM order_lines l JOIN latest t
    ON l.store = t.store AND l.user_id = t.user_id AND l.order_id = t.order_id
  GROUP BY ALL
)
SELECT latest.store, latest.user_id, latest.order_id,
       coalesce((SELECT list(i.product_id ORDER BY i.first_seq) FROM items i
                 WHERE i.store = latest.store AND i.user_id = latest.user_id),
                []::BIGINT[]) AS products
FROM latest
"""

CUSTOMER_SPEND_CHURN_SQL = f"""
SELECT store, user_id, orders_count, total_spent, days_since_last_purchase,
       days_since_last_purchase > 90 AS is_churned
FROM ({USER_TABLE_SQL})
"""

STORE_OVERVIEW_SQL = f"""
WITH u AS ({USER_TABLE_SQL}),
bu AS (SELECT store, count(*) AS users,
              count(*) FILTER (WHERE days_since_last_purchase > 90) AS churned_users
       FROM u GROUP BY store)
SELECT l.store, count(*) AS lines, count(DISTINCT order_id) AS orders,
       coalesce(any_value(bu.users), 0) AS users,
       coalesce(any_value(bu.churned_users), 0) AS churned_users,
       CAST(coalesce(sum(price) FILTER (WHERE order_id IS NOT NULL), 0) AS DECIMAL(28, 2))
         AS revenue,
       count(DISTINCT product_id) AS products,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM order_lines l LEFT JOIN bu USING (store)
GROUP BY l.store
"""

CUSTOMER_360_SQL = f"""
WITH u AS ({USER_TABLE_SQL}), b AS ({LAST_BASKET_SQL}),
sa AS (SELECT DISTINCT * FROM segment_assignments),
lg AS (SELECT DISTINCT * FROM ledger)
SELECT u.store, u.user_id, u.orders_count, u.total_spent, u.days_since_last_purchase,
       u.day_of_week, u.hour, u.prefered_product,
       u.days_since_last_purchase > 90 AS is_churned, sa.cluster, b.products AS last_basket,
       lg.subs_plan_sent, lg.subs_plan_accepted, lg.is_subs_plan_active
FROM u
LEFT JOIN sa ON sa.store = u.store AND sa.user_id = u.user_id
LEFT JOIN b ON b.store = u.store AND b.user_id = u.user_id
LEFT JOIN lg ON lg.store = u.store AND lg.user_id = u.user_id
"""
