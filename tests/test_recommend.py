"""Recommendations against plain Python, and how many rows they move between tasks."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import recommend


def shop(spark, customers, products, each):
    """Customers with up to ``each`` products, chosen by a hash."""
    lines = spark.range(customers * each).withColumn("user_id", F.floor(F.col("id") / each) + 1)
    return lines.select(F.lit("shop").alias("store"), "user_id", (F.pmod(F.hash("id"), F.lit(products)) + 1).cast("long").alias("product_id"))


def by_hand(lines, top=5):
    owned = {}
    for row in lines.collect():
        owned.setdefault(row["user_id"], set()).add(row["product_id"])
    both = Counter((a, b) for has in owned.values() for a in has for b in has)
    found = set()
    for user, has in owned.items():
        scores = {}
        for b in {b for _, b in both} - has:
            score = sum(both[a, b] / (both[a, a] * both[b, b]) ** 0.5 for a in has)
            scores[b] = float(Decimal(f"{score:.12f}").quantize(Decimal("0.000001"), ROUND_HALF_UP))
        best = sorted((-s, b) for b, s in scores.items() if s > 0)[:top]
        found |= {("shop", user, i + 1, b, -s) for i, (s, b) in enumerate(best)}
    return found


@pytest.mark.parametrize("part, block", [(1 << 18, 1 << 21), (50, 100)])
def test_parts_and_blocks_give_the_same_products(spark, monkeypatch, part, block):
    monkeypatch.setattr(recommend, "LINES_PER_PART", part)
    monkeypatch.setattr(recommend, "PAIRS_PER_BLOCK", block)
    lines = shop(spark, 60, 25, 4)
    assert set(map(tuple, recommend.recommend_products(lines).collect())) == by_hand(lines)


def test_customers_without_common_products_get_none(spark):
    lines = spark.createDataFrame([("shop", 1, 1), ("shop", 2, 2), ("shop", 0, 1), ("shop", 0, 2)], "store string, user_id long, product_id long")
    assert recommend.recommend_products(lines).count() == 0


def most_rows_shuffled(spark, build):
    """Rows of the largest exchange when the result of ``build`` is computed."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then keeps its counts
    try:
        result = build()
        result.collect()
        nodes, written = [result._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Exchange":
                written.append(node.metrics().apply("shuffleRecordsWritten").value())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return max(written)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_more_rows_than_lines_are_shuffled(spark):
    """Scores of all products for all customers would be 120,000 rows here."""
    lines = shop(spark, 3000, 40, 6)
    assert 0 < most_rows_shuffled(spark, lambda: recommend.recommend_products(lines)) <= 18_000


def test_backtest_shuffles_no_more_rows_than_lines(spark):
    lines = shop(spark, 3000, 40, 6).withColumn("line_seq", F.monotonically_increasing_id())
    lines = lines.selectExpr(
        "line_seq", "store", "line_seq AS order_id", "TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(pmod(hash(line_seq), 90)) AS order_date",
        "user_id", "product_id", "'food' AS taste", "1L AS amount", "CAST(1 AS DECIMAL(18, 2)) AS price",
    )
    history = lines.selectExpr("store", "user_id", "DATE '2024-01-15' AS run_date", "0 AS cluster").distinct()
    assert 0 < most_rows_shuffled(spark, lambda: recommend.backtest(lines, history)) <= 18_000
