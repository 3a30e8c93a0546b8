"""One drill-down report over both sales channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.orders import CURRENT_ORDERS_SQL
from cartwheel.plans.shop import current_status, items_once
from cartwheel.schemas import MONEY_SUM
from cartwheel.sources.tables import Tables

LEVELS = ["period", "channel", "category_name"]


def _levels(month: Column, channel: Column, category: Column) -> Column:
    """The twelve totals that a month, channel and category count in, each as one text
    with the category last, since only that may hold a colon."""
    every = F.lit("all")
    return F.array(*[F.concat_ws(":", period, c, name) for period in (month, F.substring(month, 1, 4), every)
                     for c in (channel, every) for name in (category, every)])


def sales_cube(facts: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, subcategories: DataFrame,
               categories: DataFrame) -> DataFrame:
    """Lines, orders, customers and amount for every period (month, year or all), channel
    and category, with totals at every level.

    Lines and amounts are first added up per month, channel and category; only those sums are
    repeated for the levels above.  An order or customer counts once in each total: the cells
    it is found in are gathered, at most as many as the report has.  Those with the same cells
    are then counted together, so that no row per order and total is shuffled.
    """
    named = products.select("product_id", "subcategory_id").join(subcategories.select("subcategory_id", "category_id"), "subcategory_id").join(
        categories.select("category_id", "category_name"), "category_id").select("product_id", "category_name")
    web = facts.dropDuplicates(["order_number", "line_number"]).select(
        F.lit("web").alias("channel"), F.col("order_number").alias("order"), "order_date", "customer_id", "product_id", F.col("sales_amount").alias("amount"))
    heads = current_status(orders).select("order_id", "order_date", "customer_id")
    shop = items_once(items, "order_id", "product_id", "subtotal").join(heads, "order_id").select(
        F.lit("shop"), F.col("order_id").cast("string"), "order_date", "customer_id", "product_id", "subtotal")
    lines = web.union(shop).join(named, "product_id", "left").select(
        F.date_format("order_date", "yyyy-MM").alias("month"), "channel", F.coalesce("category_name", F.lit("Unassigned")).alias("category"),
        "order", "customer_id", "amount")
    sums = lines.groupBy("month", "channel", "category").agg(F.count("*").alias("lines"), F.sum("amount").alias("amount")).select(
        F.explode(_levels(F.col("month"), F.col("channel"), F.col("category"))).alias("level"), "lines", F.lit(0).alias("orders"), F.lit(0).alias("customers"), "amount")
    # Each line stands for its order, named with its channel, and for its customer.
    counted = F.explode(F.array(F.struct(F.col("channel").alias("kind"), F.col("order").alias("id")),
                                F.struct(F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("id"))))
    cells = lines.select(counted.alias("of"), F.struct("month", "channel", "category").alias("cell")).where("of.id is not null").groupBy("of").agg(
        F.sort_array(F.collect_set("cell")).alias("cells"))
    alike = cells.groupBy((F.col("of.kind") == "customer").alias("customer"), "cells").agg(F.count("*").alias("n"))
    reached = F.array_distinct(F.flatten(F.transform("cells", lambda c: _levels(c["month"], c["channel"], c["category"]))))
    counts = alike.select(F.explode(reached).alias("level"), F.when(F.col("customer"), 0).otherwise(F.col("n")).alias("orders"),
                          F.when(F.col("customer"), F.col("n")).otherwise(0).alias("customers"))
    both = sums.unionByName(counts.select("level", F.lit(0).alias("lines"), "orders", "customers", F.lit(None).alias("amount")))
    level = F.split("level", ":", 3)
    return both.groupBy("level").agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.sum("customers").alias("customers"),
        F.sum("amount").cast(MONEY_SUM).alias("amount")).select(
        *[level[i].alias(name) for i, name in enumerate(LEVELS)], "lines", "orders", "customers", "amount")


def sales_cube_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_cube(t.order_facts, t.retail_orders, t.retail_order_items, t.product_dim, t.subcategory_dim, t.category_dim)


SALES_CUBE_SQL = f"""
WITH named AS (SELECT product_id, category_name FROM product_dim JOIN subcategory_dim USING (subcategory_id) JOIN category_dim USING (category_id)),
lines AS (
  SELECT 'web' AS channel, order_number AS o, order_date, customer_id, product_id, sales_amount AS amount
  FROM (SELECT DISTINCT ON (order_number, line_number) * FROM order_facts)
  UNION ALL SELECT 'shop', CAST(i.order_id AS VARCHAR), c.order_date, c.customer_id, product_id, subtotal
  FROM (SELECT DISTINCT ON (item_id) * FROM retail_order_items) i JOIN {CURRENT_ORDERS_SQL} c ON i.order_id = c.order_id),
l AS (SELECT strftime(order_date, '%Y-%m') AS month, strftime(order_date, '%Y') AS year, channel, o, customer_id, amount,
             coalesce(category_name, 'Unassigned') AS category FROM lines LEFT JOIN named USING (product_id))
SELECT coalesce(month, year, 'all') AS period, coalesce(channel, 'all') AS channel, coalesce(category, 'all') AS category_name,
       count(*) AS lines, count(DISTINCT channel_of || o) AS orders, count(DISTINCT customer_id) AS customers, CAST(sum(amount) AS DECIMAL(29,4)) AS amount
FROM (SELECT *, channel AS channel_of FROM l)
GROUP BY GROUPING SETS ((month, channel, category), (month, channel), (month, category), (month),
                        (year, channel, category), (year, channel), (year, category), (year), (channel, category), (channel), (category), ())
"""
