"""Approximate shop reports: distinct customers per day, order value
quantiles per month, and the most sold products.

Sketches keep the per-group state small and mergeable: HyperLogLog++ for
distinct counts and a quantile summary for percentiles, both combined
partially on the map side.  The top-products report counts exactly, since
its group count is bounded by the product catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.revenue import per_order_revenue
from cartwheel.plans.shop import items_once
from cartwheel.sources.tables import Tables

QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_daily_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order day (HyperLogLog++, ~1 % error)."""
    return orders.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 99th percentile of order values per month, with exact counts.

    An order's value is the exact sum of its distinct items' subtotals; the
    percentile summary has rank error about 1/``accuracy`` of the month's orders.
    """
    months = orders.select("order_id", F.date_format("order_date", "yyyy-MM").alias("month")).distinct()
    values = per_order_revenue(items).join(months, "order_id").select(
        "month", F.coalesce("total", F.lit(0)).cast("double").alias("value"))
    agg = values.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", QUANTILES, accuracy).alias("q"))
    return agg.select("month", "orders", *[F.col("q")[i].alias(n) for i, n in
                                           enumerate(["p25", "p50", "p75", "p99"])])


def approx_top_products(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most distinct items (ties by product id)."""
    counts = items_once(items, "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    return counts.orderBy(F.col("items").desc(), "product_id").limit(k)


def approx_daily_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_customers(Tables(spark, base).retail_orders)


def approx_order_value_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx_order_value_quantiles(t.retail_orders, t.retail_order_items)


def approx_top_products_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_products(Tables(spark, base).retail_order_items)


# Exact versions, for checking the estimates' error bounds.
EXACT_DAILY_CUSTOMERS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, COUNT(DISTINCT customer_id) AS customers
FROM retail_orders GROUP BY 1
"""

EXACT_ORDER_VALUES_SQL = """
SELECT m.month, COALESCE(v.total, 0) AS value
FROM (SELECT order_id, SUM(subtotal) AS total FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY 1) v
JOIN (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS month FROM retail_orders) m
  ON v.order_id = m.order_id
"""

EXACT_PRODUCT_ITEMS_SQL = """
SELECT product_id, COUNT(*) AS items FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY 1
"""
