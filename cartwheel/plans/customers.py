"""Web customer reports over the sales fact and the shopper dimension.

Totals are aggregated *before* joining to shoppers (one row per customer
reaches the join), which keeps the join free of the guest account's skew.
Joins that must carry every fact row (exports, per-customer listings) join
the fact to the shopper dimension on the customer id, where adaptive
execution splits the hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.text import lower_email, normalize_gender, null_text, trim_ws
from cartwheel.operators.keyed import sorted_multiset
from cartwheel.plans.datasets import dataset_dir, run_stamp
from cartwheel.plans.revenue import per_order_revenue
from cartwheel.schemas import CUSTOMERS, MONEY, MONEY_SUM
from cartwheel.sources.sinks import read_text, snapshot_path, write_snapshot, write_text
from cartwheel.sources.tables import Tables

DEFAULT_CUSTOMER = 11000
DEFAULT_BOUND = 11004
CUSTOMER_COLUMNS = ["customer_id", "first_name", "middle_name", "last_name", "gender", "email"]


def customer_totals(facts: DataFrame) -> DataFrame:
    """Total product cost per customer id, unknown customers included."""
    return facts.groupBy("customer_id").agg(F.sum("product_cost").cast(MONEY_SUM).alias("total"))


def customer_totals_named(shoppers: DataFrame, facts: DataFrame) -> DataFrame:
    """Totals of known customers with names, smallest total first (ties by id)."""
    named = customer_totals(facts).join(shoppers.select("customer_id", "first_name", "last_name"), "customer_id")
    return named.select("customer_id", "first_name", "last_name", "total").orderBy("total", "customer_id")


def lowest_customer_totals(shoppers: DataFrame, facts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` named customers with the smallest totals (a top-k report)."""
    return customer_totals_named(shoppers, facts).limit(n)


def customer_purchases(shoppers: DataFrame, facts: DataFrame, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    """Every sale line of one known customer (product and cost), repeats kept."""
    known = shoppers.where(F.col("customer_id") == customer_id).select("customer_id")
    lines = facts.where(F.col("customer_id") == customer_id)
    return lines.join(known, "customer_id", "left_semi").select(
        "customer_id", "product_id", F.col("product_cost").alias("total"))


def customer_sales_below(shoppers: DataFrame, facts: DataFrame, bound: int = DEFAULT_BOUND) -> DataFrame:
    """Customers with id below ``bound`` joined to all their sale lines.

    The bound filters both scans; Spark chooses the join by the size of what is left.
    """
    left = shoppers.where(F.col("customer_id") < bound)
    right = facts.where(F.col("customer_id") < bound)
    fact_cols = [c for c in facts.columns if c != "customer_id"]
    return right.join(left, "customer_id").select(*left.columns, *fact_cols)


def customer_sales(shoppers: DataFrame, facts: DataFrame) -> DataFrame:
    """Every sale line paired with its customer's six columns, as stored.

    Adaptive execution splits the lines of a customer with very many, such as a
    shared guest account.
    """
    lines = facts.select("customer_id", "product_id", F.col("product_cost").alias("total"))
    return lines.join(shoppers.select(*CUSTOMER_COLUMNS), "customer_id").select(*CUSTOMER_COLUMNS, "product_id", "total")


EXPORT_SCHEMA = T.StructType(CUSTOMERS.fields + [
    T.StructField("product_id", T.LongType()), T.StructField("total", MONEY)])


def customer_sales_export(spark: SparkSession, shoppers: DataFrame, facts: DataFrame, base: str,
                          stamp: str) -> DataFrame:
    """Write customer-sale pairs as text lines into ``<base>/run=<stamp>`` and
    return the rows read back from that folder.  Fails if the run exists."""
    path = snapshot_path(base, stamp)
    write_text(customer_sales(shoppers, facts), path)
    return read_text(spark, path, EXPORT_SCHEMA)


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Standardised shopper rows; applying it twice gives the same rows."""
    return shoppers.select(
        "customer_id",
        null_text("first_name").alias("first_name"),
        null_text("middle_name").alias("middle_name"),
        null_text("last_name").alias("last_name"),
        normalize_gender("gender").alias("gender"),
        lower_email("email").alias("email"),
        "created_at",
    )


def shopper_snapshot_parquet(spark: SparkSession, shoppers: DataFrame, base: str, stamp: str) -> DataFrame:
    """Write cleaned shoppers as Parquet under ``<base>/run=<stamp>``; return the read-back."""
    path = write_snapshot(clean_shoppers(shoppers), base, stamp)
    return spark.read.parquet(path)


def shared_email_accounts(shoppers: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower-cased) held by two or more customer ids."""
    emails = shoppers.select(F.lower(trim_ws("email")).alias("email"), "customer_id").where(
        F.col("email").isNotNull())
    grouped = emails.groupBy("email").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"))
    return grouped.where(F.col("accounts") >= 2)


def customers_in_both_channels(facts: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customer ids that bought on the web and also have a shop order with items."""
    web = facts.select("customer_id").distinct()
    with_items = orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull()).join(
        items.select("order_id").distinct(), "order_id", "left_semi")
    shop = with_items.select("customer_id").distinct()
    return web.join(shop, "customer_id", "left_semi")


def customer_extract(shoppers: DataFrame) -> DataFrame:
    """The six customer columns, as stored."""
    return shoppers.select(*CUSTOMER_COLUMNS)


def sales_extract(facts: DataFrame) -> DataFrame:
    """Customer, product and cost of every fact row, repeats kept."""
    return facts.select("customer_id", "product_id", F.col("product_cost").alias("total"))


def customer_product_lists(facts: DataFrame) -> DataFrame:
    """Per customer: every product bought (one per distinct order line), sorted."""
    lines = facts.select("order_number", "line_number", "customer_id", "product_id").dropDuplicates(
        ["order_number", "line_number"])
    lists = sorted_multiset(lines, ["customer_id"], "product_id", "products")
    return lists.select("customer_id", "products", F.size("products").cast("bigint").alias("lines"))


def customer_channel_summary(facts: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer id: web and shop activity side by side, with the channel(s) used.

    Web: distinct sale lines (resent copies once), their distinct order
    numbers and sales amount.  Shop: orders with at least one item (any
    status) and their item revenue.  Each channel is aggregated to one row per
    customer with map-side partial sums before the full outer join, so the
    busiest account meets the join as a single row.  Missing amounts count
    as 0; rows without a customer id are left out.
    """
    lines = facts.select("order_number", "line_number", "customer_id", "sales_amount").distinct()
    web = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("web_orders"),
        F.sum("sales_amount").alias("web_sales"))
    headers = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    shop = (headers.where(F.col("customer_id").isNotNull())
            .join(per_order_revenue(items).select("order_id", "total"), "order_id")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("shop_orders"),
                                        F.sum("total").alias("shop_revenue")))
    both = web.withColumn("_web", F.lit(True)).join(shop.withColumn("_shop", F.lit(True)), "customer_id", "full")
    channel = (F.when(F.col("_web") & F.col("_shop"), F.lit("both"))
               .when(F.col("_web"), F.lit("web")).otherwise(F.lit("shop")))
    zero = F.lit(0).cast(MONEY_SUM)
    return both.select(
        "customer_id", channel.alias("channel"),
        F.coalesce("web_orders", F.lit(0)).cast("bigint").alias("web_orders"),
        F.coalesce(F.col("web_sales").cast(MONEY_SUM), zero).alias("web_sales"),
        F.coalesce("shop_orders", F.lit(0)).cast("bigint").alias("shop_orders"),
        F.coalesce(F.col("shop_revenue").cast(MONEY_SUM), zero).alias("shop_revenue"),
    )


def monthly_active_customers(facts: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month: distinct customers buying on the web, in the shop (orders
    with at least one item), and in both channels that month.

    Each channel is first reduced to distinct (customer, month) pairs with
    partial aggregation, so a busy account contributes one pair per month.
    """
    web = (facts.select("customer_id", F.date_format("order_date", "yyyy-MM").alias("month"))
           .distinct().withColumn("web", F.lit(True)))
    with_items = orders.where(F.col("customer_id").isNotNull()).join(
        items.select("order_id").distinct(), "order_id", "left_semi")
    shop = (with_items.select("customer_id", F.date_format("order_date", "yyyy-MM").alias("month"))
            .distinct().withColumn("shop", F.lit(True)))
    both = web.join(shop, ["customer_id", "month"], "full")
    return both.groupBy("month").agg(
        F.count(F.when(F.col("web"), 1)).alias("web_customers"),
        F.count(F.when(F.col("shop"), 1)).alias("shop_customers"),
        F.count(F.when(F.col("web") & F.col("shop"), 1)).alias("both_customers"))


# --- jobs -------------------------------------------------------------------------

def customer_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_totals(Tables(spark, base).order_facts)


def customer_totals_named_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_totals_named(t.shoppers, t.order_facts)


def lowest_customer_totals_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lowest_customer_totals(t.shoppers, t.order_facts)


def customer_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_purchases(t.shoppers, t.order_facts)


def customer_sales_below_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_sales_below(t.shoppers, t.order_facts)


def customer_sales_export_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    out = f"{dataset_dir(spark, base)}/exports/customer_sales"
    return customer_sales_export(spark, t.shoppers, t.order_facts, out, run_stamp())


def clean_shoppers_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_shoppers(Tables(spark, base).shoppers)


def shopper_snapshot_parquet_job(spark: SparkSession, base: str) -> DataFrame:
    out = f"{dataset_dir(spark, base)}/snapshots/shoppers"
    return shopper_snapshot_parquet(spark, Tables(spark, base).shoppers, out, run_stamp())


def shared_email_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return shared_email_accounts(Tables(spark, base).shoppers)


def customers_in_both_channels_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customers_in_both_channels(t.order_facts, t.retail_orders, t.retail_order_items)


def customer_extract_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_extract(Tables(spark, base).shoppers)


def sales_extract_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_extract(Tables(spark, base).order_facts)


def customer_channel_summary_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_channel_summary(t.order_facts, t.retail_orders, t.retail_order_items)


def monthly_active_customers_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return monthly_active_customers(t.order_facts, t.retail_orders, t.retail_order_items)


def customer_product_lists_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_product_lists(Tables(spark, base).order_facts)


# --- result SQL (DuckDB) ------------------------------------------------------------

CUSTOMER_TOTALS_SQL = """
SELECT customer_id, CAST(SUM(product_cost) AS DECIMAL(29,4)) AS total FROM order_facts GROUP BY customer_id
"""

CUSTOMER_TOTALS_NAMED_SQL = f"""
SELECT s.customer_id, s.first_name, s.last_name, t.total
FROM ({CUSTOMER_TOTALS_SQL}) t JOIN shoppers s ON s.customer_id = t.customer_id
ORDER BY t.total, s.customer_id
"""

LOWEST_CUSTOMER_TOTALS_SQL = f"{CUSTOMER_TOTALS_NAMED_SQL} LIMIT 20"

CUSTOMER_PURCHASES_SQL = """
SELECT f.customer_id, f.product_id, f.product_cost AS total FROM order_facts f
WHERE f.customer_id = 11000 AND EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = 11000)
"""

CUSTOMER_SALES_BELOW_SQL = """
SELECT s.*, f.order_number, f.line_number, f.order_date, f.product_id, f.quantity, f.unit_price,
       f.sales_amount, f.product_cost, f.loaded_at
FROM shoppers s JOIN order_facts f ON s.customer_id = f.customer_id WHERE s.customer_id < 11004
"""

CUSTOMER_SALES_EXPORT_SQL = """
SELECT s.customer_id, s.first_name, s.middle_name, s.last_name, s.gender, s.email, f.product_id,
       f.product_cost AS total
FROM order_facts f JOIN shoppers s ON s.customer_id = f.customer_id
"""

_CLEAN = """
CASE WHEN {t} = '' OR upper({t}) = 'NULL' THEN NULL ELSE {t} END
"""
_T = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

CLEAN_SHOPPERS_SQL = f"""
SELECT customer_id,
       {_CLEAN.format(t=_T.format(c='first_name'))} AS first_name,
       {_CLEAN.format(t=_T.format(c='middle_name'))} AS middle_name,
       {_CLEAN.format(t=_T.format(c='last_name'))} AS last_name,
       CASE WHEN upper({_T.format(c='gender')}) IN ('M', 'F') THEN upper({_T.format(c='gender')}) END AS gender,
       NULLIF(lower({_T.format(c='email')}), '') AS email,
       created_at
FROM shoppers
"""

SHOPPER_SNAPSHOT_PARQUET_SQL = CLEAN_SHOPPERS_SQL

SHARED_EMAIL_ACCOUNTS_SQL = f"""
SELECT lower({_T.format(c='email')}) AS email, COUNT(DISTINCT customer_id) AS accounts,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM shoppers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT customer_id) >= 2
"""

CUSTOMERS_IN_BOTH_CHANNELS_SQL = """
SELECT DISTINCT customer_id FROM order_facts
INTERSECT
SELECT DISTINCT o.customer_id FROM retail_orders o
WHERE o.customer_id IS NOT NULL AND EXISTS (SELECT 1 FROM retail_order_items i WHERE i.order_id = o.order_id)
"""

CUSTOMER_EXTRACT_SQL = "SELECT customer_id, first_name, middle_name, last_name, gender, email FROM shoppers"

SALES_EXTRACT_SQL = "SELECT customer_id, product_id, product_cost AS total FROM order_facts"

CUSTOMER_PRODUCT_LISTS_SQL = """
SELECT customer_id, list_sort(list(product_id)) AS products, COUNT(*) AS lines
FROM (SELECT DISTINCT ON (order_number, line_number) customer_id, product_id FROM order_facts)
GROUP BY customer_id
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH w AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS month FROM order_facts),
s AS (SELECT DISTINCT o.customer_id, strftime(o.order_date, '%Y-%m') AS month FROM retail_orders o
      WHERE o.customer_id IS NOT NULL
        AND EXISTS (SELECT 1 FROM retail_order_items i WHERE i.order_id = o.order_id)),
b AS (SELECT COALESCE(w.month, s.month) AS month, w.customer_id IS NOT NULL AS web, s.customer_id IS NOT NULL AS shop
      FROM w FULL OUTER JOIN s ON w.customer_id = s.customer_id AND w.month = s.month)
SELECT month, COUNT(*) FILTER (WHERE web) AS web_customers, COUNT(*) FILTER (WHERE shop) AS shop_customers,
       COUNT(*) FILTER (WHERE web AND shop) AS both_customers
FROM b GROUP BY month
"""


CUSTOMER_CHANNEL_SUMMARY_SQL = """
WITH w AS (SELECT customer_id, COUNT(DISTINCT order_number) AS web_orders, SUM(sales_amount) AS web_sales
           FROM (SELECT DISTINCT order_number, line_number, customer_id, sales_amount FROM order_facts)
           WHERE customer_id IS NOT NULL GROUP BY 1),
h AS (SELECT order_id, MIN(customer_id) AS customer_id FROM retail_orders GROUP BY 1),
r AS (SELECT order_id, SUM(subtotal) AS total FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY 1),
s AS (SELECT h.customer_id, COUNT(*) AS shop_orders, SUM(r.total) AS shop_revenue
      FROM h JOIN r ON h.order_id = r.order_id WHERE h.customer_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(w.customer_id, s.customer_id) AS customer_id,
       CASE WHEN w.customer_id IS NOT NULL AND s.customer_id IS NOT NULL THEN 'both'
            WHEN w.customer_id IS NOT NULL THEN 'web' ELSE 'shop' END AS channel,
       COALESCE(w.web_orders, 0) AS web_orders, CAST(COALESCE(w.web_sales, 0) AS DECIMAL(29,4)) AS web_sales,
       COALESCE(s.shop_orders, 0) AS shop_orders, CAST(COALESCE(s.shop_revenue, 0) AS DECIMAL(29,4)) AS shop_revenue
FROM w FULL JOIN s ON w.customer_id = s.customer_id
"""
