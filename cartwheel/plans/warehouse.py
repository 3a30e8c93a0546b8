"""Warehouse ETL over the web sales fact: dimension extracts, derived shop-style
orders and items with gap-free surrogate ids, loads into stored tables,
reconciliation, quality and incremental-load jobs, and web sales reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.row_ids import assign_row_ids
from cartwheel.operators.tables import PartitionedTable, reload_table
from cartwheel.plans.datasets import dataset_dir
from cartwheel.plans.revenue import product_categories
from cartwheel.schemas import MONEY_DIFF, MONEY_SUM
from cartwheel.sources.tables import Tables

ORDERS_DDL = "order_id BIGINT, order_date TIMESTAMP_NTZ, customer_id BIGINT, status STRING"
ITEMS_DDL = ("item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
             "subtotal DECIMAL(19,4), price DECIMAL(19,4)")
FACT_KEY = ["order_number", "line_number"]


def order_number_to_id(c) -> F.Column:
    """Order number with every 'SO' removed, as an integer; the job fails on
    a number that does not convert (whatever the session's ANSI setting)."""
    digits = F.replace(c, F.lit("SO"), F.lit(""))
    parsed = digits.try_cast("bigint")
    return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit("order number does not convert: "), c))) \
        .otherwise(parsed)


def product_catalog(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products labelled with their category name through the subcategory (inner joins)."""
    sub = subcategories.select("subcategory_id", "category_id")
    cat = categories.select("category_id", "category_name")
    return (products.select("product_id", "subcategory_id", "product_name")
            .join(sub, "subcategory_id").join(cat, "category_id")
            .select("product_id", "category_name", "product_name"))


def derive_orders(facts: DataFrame) -> DataFrame:
    """One order per distinct (order number, date, customer), status 'Closed'.

    Grouping happens on the raw number first; the numeric id is derived after,
    so an order number seen with two dates yields two rows with one id.
    """
    distinct = facts.select("order_number", "order_date", "customer_id").distinct()
    return distinct.select(
        order_number_to_id(F.col("order_number")).alias("order_id"),
        "order_date", "customer_id", F.lit("Closed").alias("status"))


def derive_items(facts: DataFrame) -> DataFrame:
    """One item per fact row with ids 1..N in (order id, line number) order."""
    rows = facts.select(
        order_number_to_id(F.col("order_number")).alias("order_id"),
        "line_number", "product_id", "sales_amount")
    numbered = assign_row_ids(rows, ["order_id", "line_number"], id_col="item_id")
    return numbered.select(
        "item_id", "order_id", "product_id", F.lit(1).alias("quantity"),
        F.col("sales_amount").alias("subtotal"), F.col("sales_amount").alias("price"))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Derived orders rejoined to their derived items on the order id."""
    return orders.join(items, "order_id").select(
        "order_id", "order_date", "customer_id", "status",
        "item_id", "product_id", "quantity", "subtotal", "price")


def revenue_reconciliation(facts: DataFrame) -> DataFrame:
    """Per order day: fact sales total vs. the total of derived order lines.

    The derived side needs no item ids (only amounts), so it joins fact amounts
    to derived orders directly instead of materialising numbered items.
    """
    fact = facts.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.sum("sales_amount").alias("fact_total"))
    amounts = facts.select(order_number_to_id(F.col("order_number")).alias("order_id"), "sales_amount")
    per_order = amounts.groupBy("order_id").agg(F.sum("sales_amount").alias("amount"))
    orders = derive_orders(facts).select("order_id", "order_date")
    derived = (orders.join(per_order, "order_id")
               .groupBy(F.to_date("order_date").alias("order_day"))
               .agg(F.sum("amount").alias("derived_total")))
    out = fact.join(derived, "order_day", "left")
    return out.select(
        "order_day",
        F.col("fact_total").cast(MONEY_SUM).alias("fact_total"),
        F.col("derived_total").cast(MONEY_SUM).alias("derived_total"),
        (F.col("derived_total") - F.col("fact_total")).cast(MONEY_DIFF).alias("difference"))


def fact_quality_report(facts: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Order numbers with any defect: repeated lines, several dates or customers,
    unknown customers, unknown products.

    Repeated lines are merged, with their number, before anything else moves; an order's
    few distinct values are then gathered as sets.
    """
    lines = facts.groupBy("order_number", "line_number", "order_date", "customer_id", "product_id").agg(F.count("*").alias("rows"))
    cust_ids = facts.select("customer_id").distinct()
    unknown_c = cust_ids.join(shoppers.select("customer_id"), "customer_id", "left_anti") \
        .withColumn("_unknown_c", F.lit(True))
    known_p = products.select("product_id").withColumn("_known_p", F.lit(True))
    distinct = lambda c: F.size(F.collect_set(c)).cast("bigint")
    flagged = (lines.join(unknown_c, "customer_id", "left")
               .join(known_p, "product_id", "left"))
    report = flagged.groupBy("order_number").agg(
        (F.sum("rows") - distinct("line_number")).alias("repeated_rows"),
        distinct("order_date").alias("dates"),
        distinct("customer_id").alias("customers"),
        F.coalesce(F.bool_or("_unknown_c"), F.lit(False)).alias("unknown_customer"),
        distinct(F.when(F.col("_known_p").isNull(), F.col("product_id"))).alias("unknown_products"),
    )
    return report.where((F.col("repeated_rows") > 0) | (F.col("dates") > 1) | (F.col("customers") > 1)
                        | F.col("unknown_customer") | (F.col("unknown_products") > 0))


def fact_load_latency(facts: DataFrame, late_days: int = 30) -> DataFrame:
    """How late web sale lines reach the warehouse, per 'yyyy-MM' order month.

    Lines count once (resent copies are identical rows).  The delay is the
    number of calendar days from the order date to the load time.  Per month:
    lines, lines with a load time, lines loaded more than ``late_days`` days
    after the order, and the mean and longest delay in days.  One grouping
    over a small key, with map-side partial aggregates.
    """
    lines = facts.select("order_number", "line_number", "order_date", "loaded_at").distinct()
    delay = F.datediff(F.to_date("loaded_at"), F.to_date("order_date"))
    per_line = lines.select(F.date_format("order_date", "yyyy-MM").alias("month"), delay.alias("d"))
    return per_line.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("d").alias("loaded_lines"),
        F.count(F.when(F.col("d") > late_days, 1)).alias("late_lines"),
        F.avg("d").alias("avg_delay_days"),
        F.max("d").alias("max_delay_days"),
    )


def fact_incremental_load(spark: SparkSession, facts: DataFrame, table_path: str,
                          max_batches: int | None = None) -> DataFrame:
    """Merge fact rows into a stored table in batches by load day.

    Batches are the calendar days of ``loaded_at``; the last one merged is the last in
    the table.  A run merges that day again, as more of its rows may have arrived, and
    every later one (or the next ``max_batches``) at once on (order_number, line_number),
    where the row from the latest day wins.  Lines lie in one folder per month of their
    order date; a merge rewrites the months it changes, and a rerun none.
    """
    schema = facts.withColumn("order_month", F.lit("")).schema
    table = PartitionedTable(spark, table_path, schema, "order_month")
    day = F.to_date("loaded_at")
    last = table.rows().agg(F.max(day)).first()[0]
    pending = facts.where(day >= F.lit(last)) if last else facts
    if max_batches:
        days = pending.where(day > F.lit(last)) if last else pending
        until = days.select(day.alias("day")).distinct().orderBy("day").limit(max_batches).agg(F.max("day")).first()[0]
        pending = pending.where(day <= F.lit(until or last))
    others = [c for c in facts.columns if c not in FACT_KEY]
    latest = pending.groupBy(*FACT_KEY).agg(F.max(F.struct(day.alias("_day"), *others)).alias("_r"))
    updates = latest.select(*FACT_KEY, *[F.col(f"_r.{c}").alias(c) for c in others])
    updates = updates.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    return table.merge(updates, FACT_KEY).select(facts.columns)


def order_margin(facts: DataFrame) -> DataFrame:
    """Per web order: distinct lines, amount, cost and margin."""
    lines = (facts.select("order_number", "line_number", "sales_amount", "product_cost")
             .dropDuplicates(FACT_KEY))
    agg = lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("amount"),
        F.sum("product_cost").cast(MONEY_SUM).alias("cost"))
    return agg.withColumn("margin", (F.col("amount") - F.col("cost")).cast(MONEY_DIFF))


def web_category_sales_yearly(facts: DataFrame, products: DataFrame, subcategories: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Web lines, amount, cost and margin per year and product category.

    Lines are pre-aggregated per (year, product) before labelling, so the
    label join sees one row per product and year.
    """
    lines = facts.select("order_number", "line_number", "order_date", "product_id", "sales_amount",
                         "product_cost").dropDuplicates(FACT_KEY)
    per_product = lines.groupBy(F.year("order_date").alias("year"), "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("amount"),
        F.sum("product_cost").alias("cost"))
    labels = product_categories(products, subcategories, categories)
    labelled = per_product.join(labels, "product_id", "left").withColumn(
        "category_name", F.coalesce("category_name", F.lit("Unassigned")))
    agg = labelled.groupBy("year", "category_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.sum("cost").cast(MONEY_SUM).alias("cost"))
    return agg.withColumn("margin", (F.col("amount") - F.col("cost")).cast(MONEY_DIFF))


def product_sales_by_channel(facts: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: web and shop units and amounts side by side (0 where none)."""
    from cartwheel.plans.shop import items_once

    web = (facts.select("order_number", "line_number", "product_id", "quantity", "sales_amount")
           .dropDuplicates(FACT_KEY).groupBy("product_id")
           .agg(F.sum("quantity").alias("web_units"), F.sum("sales_amount").alias("web_amount")))
    shop = (items_once(items, "product_id", "quantity", "subtotal").groupBy("product_id")
            .agg(F.sum("quantity").alias("shop_units"), F.sum("subtotal").alias("shop_amount")))
    both = web.join(shop, "product_id", "full")
    names = products.select("product_id", "product_name")
    return both.join(names, "product_id", "left").select(
        "product_id", "product_name",
        F.coalesce("web_units", F.lit(0)).cast("bigint").alias("web_units"),
        F.coalesce("web_amount", F.lit(0)).cast(MONEY_SUM).alias("web_amount"),
        F.coalesce("shop_units", F.lit(0)).cast("bigint").alias("shop_units"),
        F.coalesce("shop_amount", F.lit(0)).cast(MONEY_SUM).alias("shop_amount"))


def basket_size_distribution(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Orders per basket size (distinct products in the order), web and shop.

    Web orders are order numbers over distinct sale lines; shop orders are
    order ids over distinct items.  Each order is first reduced to one row
    (its distinct product count and total value) on its own, uniformly spread
    key; the final grouping is over (channel, size), a small key, with
    map-side partial sums.  Per channel and size: orders and their total value.
    """
    web = (facts.select("order_number", "line_number", "product_id", "sales_amount").distinct()
           .groupBy("order_number")
           .agg(F.count_distinct("product_id").alias("products"), F.sum("sales_amount").alias("value"))
           .select(F.lit("web").alias("channel"), "products", "value"))
    shop = (items.select("order_id", "item_id", "product_id", "subtotal").distinct()
            .groupBy("order_id")
            .agg(F.count_distinct("product_id").alias("products"), F.sum("subtotal").alias("value"))
            .select(F.lit("shop").alias("channel"), "products", "value"))
    return web.unionByName(shop).groupBy("channel", "products").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").cast(MONEY_SUM).alias("total_value"))


def all_sales_lines(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Web fact lines and shop items in one table, duplicates kept."""
    web = facts.select(F.lit("web").alias("channel"), F.col("order_number").alias("order_ref"),
                       "product_id", "quantity", F.col("sales_amount").alias("amount"))
    shop = items.select(F.lit("shop").alias("channel"), F.col("order_id").cast("string").alias("order_ref"),
                        "product_id", "quantity", F.col("subtotal").alias("amount"))
    return web.unionByName(shop)


# --- stored warehouse tables ---------------------------------------------------------

def warehouse_database(spark: SparkSession, base: str) -> str:
    """A catalog database for the warehouse tables of one dataset."""
    folder = dataset_dir(spark, base)
    name = "cartwheel_" + re.sub(r"[^0-9a-zA-Z]", "_", folder.rsplit("/", 1)[-1]).lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/warehouse.db'")
    return name


def load_warehouse_orders(spark: SparkSession, facts: DataFrame, database: str, location: str) -> DataFrame:
    """Replace the rows of ``<database>.orders`` with the derived orders (by position)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.orders ({ORDERS_DDL}) USING parquet "
              f"LOCATION '{location}/orders'")
    return reload_table(spark, derive_orders(facts), f"{database}.orders", ORDERS_DDL)


def load_warehouse_items(spark: SparkSession, facts: DataFrame, database: str, location: str) -> DataFrame:
    """Empty ``<database>.order_items``, then load the derived items (by position)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.order_items ({ITEMS_DDL}) USING parquet "
              f"LOCATION '{location}/order_items'")
    return reload_table(spark, derive_items(facts), f"{database}.order_items", ITEMS_DDL)


# --- jobs -------------------------------------------------------------------------

def product_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_catalog(t.product_dim, t.subcategory_dim, t.category_dim)


def warehouse_orders_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Derived orders loaded (replacing earlier rows) into the dataset's warehouse orders table."""
    db = warehouse_database(spark, base)
    return load_warehouse_orders(spark, Tables(spark, base).order_facts, db,
                                 f"{dataset_dir(spark, base)}/warehouse")


def warehouse_items_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Derived items with gap-free ids loaded (after emptying it) into the warehouse items table."""
    db = warehouse_database(spark, base)
    return load_warehouse_items(spark, Tables(spark, base).order_facts, db,
                                f"{dataset_dir(spark, base)}/warehouse")


def order_lines_job(spark: SparkSession, base: str) -> DataFrame:
    facts = Tables(spark, base).order_facts
    return order_lines(derive_orders(facts), derive_items(facts))


def revenue_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_reconciliation(Tables(spark, base).order_facts)


def fact_load_latency_job(spark: SparkSession, base: str) -> DataFrame:
    return fact_load_latency(Tables(spark, base).order_facts)


def fact_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fact_quality_report(t.order_facts, t.shoppers, t.product_dim)


def fact_incremental_load_job(spark: SparkSession, base: str) -> DataFrame:
    return fact_incremental_load(spark, Tables(spark, base).order_facts,
                                 f"{dataset_dir(spark, base)}/fact_incremental")


def order_margin_job(spark: SparkSession, base: str) -> DataFrame:
    return order_margin(Tables(spark, base).order_facts)


def web_category_sales_yearly_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return web_category_sales_yearly(t.order_facts, t.product_dim, t.subcategory_dim, t.category_dim)


def product_sales_by_channel_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_sales_by_channel(t.order_facts, t.retail_order_items, t.product_dim)


def basket_size_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return basket_size_distribution(t.order_facts, t.retail_order_items)


def all_sales_lines_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return all_sales_lines(t.order_facts, t.retail_order_items)


# --- result SQL (DuckDB) ------------------------------------------------------------

_LABELS = """(SELECT p.product_id, c.category_name FROM product_dim p
  JOIN subcategory_dim s ON p.subcategory_id = s.subcategory_id JOIN category_dim c ON s.category_id = c.category_id)"""
_ORDER_ID = "CAST(replace(order_number, 'SO', '') AS BIGINT)"

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, c.category_name, p.product_name
FROM product_dim p JOIN subcategory_dim s ON p.subcategory_id = s.subcategory_id
JOIN category_dim c ON s.category_id = c.category_id
"""

WAREHOUSE_ORDERS_LOAD_SQL = f"""
SELECT {_ORDER_ID} AS order_id, order_date, customer_id, 'Closed' AS status
FROM (SELECT DISTINCT order_number, order_date, customer_id FROM order_facts)
"""

WAREHOUSE_ITEMS_LOAD_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY {_ORDER_ID}, line_number) AS item_id, {_ORDER_ID} AS order_id,
       product_id, 1 AS quantity, sales_amount AS subtotal, sales_amount AS price
FROM order_facts
"""

ORDER_LINES_SQL = f"""
SELECT o.order_id, o.order_date, o.customer_id, o.status, i.item_id, i.product_id, i.quantity,
       i.subtotal, i.price
FROM ({WAREHOUSE_ORDERS_LOAD_SQL}) o JOIN ({WAREHOUSE_ITEMS_LOAD_SQL}) i ON o.order_id = i.order_id
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT CAST(order_date AS DATE) AS order_day, SUM(sales_amount) AS t FROM order_facts GROUP BY 1),
d AS (SELECT CAST(o.order_date AS DATE) AS order_day, SUM(i.subtotal) AS t
      FROM ({WAREHOUSE_ORDERS_LOAD_SQL}) o
      JOIN (SELECT {_ORDER_ID} AS order_id, sales_amount AS subtotal FROM order_facts) i
        ON o.order_id = i.order_id GROUP BY 1)
SELECT f.order_day, CAST(f.t AS DECIMAL(29,4)) AS fact_total, CAST(d.t AS DECIMAL(29,4)) AS derived_total,
       CAST(d.t - f.t AS DECIMAL(30,4)) AS difference
FROM f LEFT JOIN d ON f.order_day = d.order_day
"""

FACT_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT order_number,
         COUNT(*) - COUNT(DISTINCT line_number) AS repeated_rows,
         COUNT(DISTINCT order_date) AS dates,
         COUNT(DISTINCT customer_id) AS customers,
         bool_or(customer_id NOT IN (SELECT customer_id FROM shoppers)) AS unknown_customer,
         COUNT(DISTINCT CASE WHEN product_id NOT IN (SELECT product_id FROM product_dim) THEN product_id END)
           AS unknown_products
  FROM order_facts GROUP BY order_number)
WHERE repeated_rows > 0 OR dates > 1 OR customers > 1 OR unknown_customer OR unknown_products > 0
"""

FACT_INCREMENTAL_LOAD_SQL = "SELECT DISTINCT ON (order_number, line_number) * FROM order_facts"

ORDER_MARGIN_SQL = """
SELECT order_number, COUNT(*) AS lines, CAST(SUM(sales_amount) AS DECIMAL(29,4)) AS amount,
       CAST(SUM(product_cost) AS DECIMAL(29,4)) AS cost,
       CAST(SUM(sales_amount) - SUM(product_cost) AS DECIMAL(30,4)) AS margin
FROM (SELECT DISTINCT ON (order_number, line_number) * FROM order_facts) GROUP BY order_number
"""

WEB_CATEGORY_SALES_YEARLY_SQL = f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year, COALESCE(l.category_name, 'Unassigned') AS category_name,
       COUNT(*) AS lines, CAST(SUM(sales_amount) AS DECIMAL(29,4)) AS amount,
       CAST(SUM(product_cost) AS DECIMAL(29,4)) AS cost,
       CAST(SUM(sales_amount) - SUM(product_cost) AS DECIMAL(30,4)) AS margin
FROM (SELECT DISTINCT ON (order_number, line_number) * FROM order_facts) f
LEFT JOIN {_LABELS} l ON f.product_id = l.product_id
GROUP BY 1, 2
"""

PRODUCT_SALES_BY_CHANNEL_SQL = """
WITH w AS (SELECT product_id, SUM(quantity) AS u, SUM(sales_amount) AS a
           FROM (SELECT DISTINCT ON (order_number, line_number) * FROM order_facts) GROUP BY 1),
s AS (SELECT product_id, SUM(quantity) AS u, SUM(subtotal) AS a
      FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY 1),
b AS (SELECT COALESCE(w.product_id, s.product_id) AS product_id, w.u AS wu, w.a AS wa, s.u AS su, s.a AS sa
      FROM w FULL OUTER JOIN s ON w.product_id = s.product_id)
SELECT b.product_id, p.product_name, CAST(COALESCE(wu, 0) AS BIGINT) AS web_units,
       CAST(COALESCE(wa, 0) AS DECIMAL(29,4)) AS web_amount, CAST(COALESCE(su, 0) AS BIGINT) AS shop_units,
       CAST(COALESCE(sa, 0) AS DECIMAL(29,4)) AS shop_amount
FROM b LEFT JOIN product_dim p ON b.product_id = p.product_id
"""

ALL_SALES_LINES_SQL = """
SELECT 'web' AS channel, order_number AS order_ref, product_id, quantity, sales_amount AS amount FROM order_facts
UNION ALL
SELECT 'shop', CAST(order_id AS VARCHAR), product_id, quantity, subtotal FROM retail_order_items
"""

FACT_LOAD_LATENCY_SQL = """
WITH l AS (SELECT DISTINCT order_number, line_number, order_date, loaded_at FROM order_facts),
d AS (SELECT strftime(order_date, '%Y-%m') AS month,
             CAST(loaded_at AS DATE) - CAST(order_date AS DATE) AS d FROM l)
SELECT month, COUNT(*) AS lines, COUNT(d) AS loaded_lines, COUNT(CASE WHEN d > 30 THEN 1 END) AS late_lines,
       AVG(d) AS avg_delay_days, CAST(MAX(d) AS INTEGER) AS max_delay_days
FROM d GROUP BY month
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH w AS (SELECT order_number, COUNT(DISTINCT product_id) AS products, SUM(sales_amount) AS value
           FROM (SELECT DISTINCT order_number, line_number, product_id, sales_amount FROM order_facts) GROUP BY 1),
s AS (SELECT order_id, COUNT(DISTINCT product_id) AS products, SUM(subtotal) AS value
      FROM (SELECT DISTINCT order_id, item_id, product_id, subtotal FROM retail_order_items) GROUP BY 1)
SELECT channel, products, COUNT(*) AS orders, CAST(SUM(value) AS DECIMAL(29,4)) AS total_value
FROM (SELECT 'web' AS channel, products, value FROM w UNION ALL SELECT 'shop', products, value FROM s)
GROUP BY 1, 2
"""
