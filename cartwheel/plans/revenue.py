"""Shop revenue reports: items joined to their orders and totalled by day,
month, category or product, in exact decimal arithmetic.

Plan shape (all reports): resent item copies are removed with map-side
partial de-duplication, then items are pre-aggregated per order, so only
per-order sums reach the join with the distinct order days on ``order_id``;
the final grouping is over a small key (a day or month) and runs with
map-side partial sums.  One-day reports first semi-join the items to that
day's (broadcast) order ids, so other days' items never shuffle.  Amounts stay ``decimal`` end to end, so totals do not
depend on partitioning or row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.plans.shop import items_once, items_once_by_order, order_days
from cartwheel.schemas import MONEY_SUM
from cartwheel.sources.tables import Tables

DEFAULT_DAY = dt.date(2023, 1, 31)


def per_order_revenue(items: DataFrame) -> DataFrame:
    """Per order id: subtotal sum (nulls ignored) and distinct item count."""
    return items_once_by_order(items, "subtotal").groupBy("order_id").agg(
        F.sum("subtotal").alias("total"),
        F.count("*").alias("items"),
    )


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per calendar day of the order date, any status.

    Items count once per item id; items of unknown orders drop out; the total
    is null on a day whose subtotals are all null.
    """
    joined = per_order_revenue(items).join(order_days(orders), "order_id")
    return joined.groupBy("order_day").agg(
        F.sum("total").cast(MONEY_SUM).alias("total"),
        F.sum("items").cast("bigint").alias("items"),
    )


def _orders_on(orders: DataFrame, day: dt.date) -> DataFrame:
    """Order rows whose order time falls on ``day`` (a range filter that reaches the scan)."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return orders.where((F.col("order_date") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("order_date") < F.lit(end).cast("timestamp_ntz")))


def _items_of(items: DataFrame, day_orders: DataFrame) -> DataFrame:
    """Items of the given orders, filtered before any shuffle.

    One day's order ids are few, so Spark sends them to the item scan if their size
    allows; only that day's items are ever de-duplicated and aggregated.
    """
    ids = day_orders.select("order_id").distinct()
    return items.join(ids, "order_id", "left_semi")


def revenue_on_date(orders: DataFrame, items: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The daily revenue row of one day; no row when nothing sold that day.

    The day filter becomes a range predicate on ``order_date`` that reaches the
    orders scan; the items are reduced to that day's orders before shuffling.
    """
    day_orders = _orders_on(orders, day)
    return daily_revenue(day_orders, _items_of(items, day_orders))


def price_total_on_date(orders: DataFrame, items: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Sum of unit prices (quantity ignored) over items of orders placed on ``day``."""
    day_orders = _orders_on(orders, day)
    per_order = items_once_by_order(_items_of(items, day_orders), "price").groupBy("order_id").agg(
        F.sum("price").alias("price_total"), F.count("*").alias("items"))
    return per_order.join(order_days(day_orders), "order_id").groupBy("order_day").agg(
        F.sum("price_total").cast(MONEY_SUM).alias("price_total"),
        F.sum("items").cast("bigint").alias("items"),
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, orders with items and distinct items per 'yyyy-MM' month."""
    months = orders.select("order_id", F.date_format("order_date", "yyyy-MM").alias("month")).distinct()
    joined = per_order_revenue(items).join(months, "order_id")
    return joined.groupBy("month").agg(
        F.sum("total").cast(MONEY_SUM).alias("total"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
    )


def revenue_trend(orders: DataFrame, items: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue with its month-to-date total and the trailing ``days``-day total.

    Both running figures are computed over the daily rows, never over items,
    and the daily revenue is computed once.  Each day's row is spread onto
    itself (offset 0) and the following ``days - 1`` days; one grouping per
    target day then gives the day's own total (offset 0) and the trailing
    total (all offsets): a fixed ``days``-fold expansion with partial sums
    instead of one window over all days.  Month-to-date is a running sum in a
    window per calendar month (at most 31 rows per window).  The rows are the
    days with sales; days without sales count as nothing.
    """
    daily = daily_revenue(orders, items).select("order_day", "total")
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "order_day", "total")
    own = F.col("k") == 0
    by_day = spread.groupBy(F.date_add("order_day", F.col("k")).alias("order_day")).agg(
        F.max(F.when(own, F.lit(True))).alias("sold"),
        F.sum(F.when(own, F.col("total"))).cast(MONEY_SUM).alias("total"),
        F.sum("total").cast(MONEY_SUM).alias("trailing_total"))
    month = Window.partitionBy(F.trunc("order_day", "month")).orderBy("order_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return by_day.where(F.col("sold")).select(
        "order_day", "total", F.sum("total").over(month).cast(MONEY_SUM).alias("month_to_date"),
        "trailing_total")


def product_categories(products: DataFrame, subcategories: DataFrame, categories: DataFrame,
                       unassigned: str = "Unassigned") -> DataFrame:
    """product_id -> category_name through the subcategory; products without a
    (known) subcategory or category are labelled ``unassigned``."""
    sub = subcategories.select("subcategory_id", "category_id")
    cat = categories.select("category_id", "category_name")
    labelled = (products.select("product_id", "subcategory_id")
                .join(sub, "subcategory_id", "left")
                .join(cat, "category_id", "left"))
    return labelled.select("product_id", F.coalesce("category_name", F.lit(unassigned)).alias("category_name"))


def category_revenue_monthly(orders: DataFrame, items: DataFrame, products: DataFrame,
                             subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Shop revenue and units per month and product category.

    Items are labelled through product -> subcategory -> category (unknown or
    unlabelled products go to 'Unassigned'), pre-aggregated per (order,
    product) so the hot product never forms a large group, then joined to
    the order month.
    """
    months = orders.select("order_id", F.date_format("order_date", "yyyy-MM").alias("month")).distinct()
    per_order_product = (items_once_by_order(items, "product_id", "quantity", "subtotal")
                         .groupBy("order_id", "product_id")
                         .agg(F.sum("subtotal").alias("total"), F.sum("quantity").alias("units")))
    labels = product_categories(products, subcategories, categories)
    labelled = (per_order_product.join(months, "order_id")
                .join(labels, "product_id", "left")
                .withColumn("category_name", F.coalesce("category_name", F.lit("Unassigned"))))
    return labelled.groupBy("month", "category_name").agg(
        F.sum("total").cast(MONEY_SUM).alias("total"),
        F.sum("units").cast("bigint").alias("units"),
    )


def product_quantity(items: DataFrame) -> DataFrame:
    """Units, revenue and distinct items per product over all shop items."""
    once = items_once(items, "product_id", "quantity", "subtotal")
    return once.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("subtotal").cast(MONEY_SUM).alias("revenue"),
        F.count("*").alias("items"),
    )


def top_products_by_category(items: DataFrame, products: DataFrame, subcategories: DataFrame,
                             categories: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most shop revenue in each product category.

    Items count once per item id and are totalled per product first, so the
    ranking sees one row per product.  Products are labelled through their
    subcategory ('Unassigned' for none or unknown products).  Ties on revenue
    go to the smaller product id; products whose subtotals are all null rank
    last.  The ``row_number() <= k`` filter lets Spark keep only the first
    ``k`` rows per category in each task before the shuffle (a window group
    limit), so no category moves whole.
    """
    totals = product_quantity(items)
    labels = product_categories(products, subcategories, categories).join(
        products.select("product_id", "product_name"), "product_id")
    labelled = (totals.join(labels, "product_id", "left")
                .withColumn("category_name", F.coalesce("category_name", F.lit("Unassigned"))))
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc_nulls_last(), "product_id")
    ranked = labelled.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category_name", "rank", "product_id", "product_name", "revenue", "units")


def late_item_report(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order day: matched items, items ingested more than 24 hours after
    the order time, and the largest delay in whole hours."""
    order_times = orders.select("order_id", "order_date").distinct()
    once = items_once_by_order(items, "ingested_at")
    # Wall-clock difference of two zone-less timestamps (no session-zone shifts).
    delay = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("ingested_at"))
    hour = F.lit(3_600_000_000)
    joined = once.join(order_times, "order_id").select(
        F.to_date("order_date").alias("order_day"), delay.alias("delay_us"))
    return joined.groupBy("order_day").agg(
        F.count("*").alias("items"),
        F.sum(F.when(F.col("delay_us") > 24 * 3_600_000_000, 1).otherwise(0)).cast("bigint").alias("late_items"),
        F.floor(F.max("delay_us") / hour).cast("bigint").alias("max_delay_hours"),
    )


def item_id_mismatch_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order day, the correct total (items joined on their order id) next
    to the wrong total obtained by joining the item id to the order id."""
    days = order_days(orders)
    once = items_once(items, "order_id", "subtotal")
    correct = (once.join(days, "order_id").groupBy("order_day")
               .agg(F.sum("subtotal").alias("correct_total")))
    wrong = (once.select(F.col("item_id").alias("order_id"), "subtotal")
             .join(days, "order_id").groupBy("order_day")
             .agg(F.sum("subtotal").alias("wrong_total")))
    out = correct.join(wrong, "order_day", "full")
    return out.where(F.col("correct_total").isNotNull() | F.col("wrong_total").isNotNull()).select(
        "order_day",
        F.col("correct_total").cast(MONEY_SUM).alias("correct_total"),
        F.col("wrong_total").cast(MONEY_SUM).alias("wrong_total"),
    )


def multi_unit_items(items: DataFrame) -> DataFrame:
    """Items bought in more than one unit, flagging whether subtotal equals
    quantity times price exactly (null when the subtotal is null)."""
    once = items_once(items, "order_id", "product_id", "quantity", "subtotal", "price")
    return once.where(F.col("quantity") > 1).select(
        "item_id", "order_id", "product_id", "quantity", "subtotal", "price",
        (F.col("subtotal") == F.col("quantity") * F.col("price")).alias("full_price"),
    )


def item_units(items: DataFrame) -> DataFrame:
    """One row per unit bought, numbered 1..quantity within each item."""
    once = items_once(items, "product_id", "quantity", "price")
    return once.where(F.col("quantity") >= 1).select(
        "item_id",
        F.explode(F.sequence(F.lit(1), F.col("quantity"))).alias("unit_no"),
        "product_id", "price",
    )


def average_item_value(items: DataFrame) -> DataFrame:
    """Per product: count, exact sum and half-up rounded average of non-null
    subtotals, folded from a (sum, count) pair per key."""
    from cartwheel.operators.keyed import aggregate_by_key

    once = items_once(items, "product_id", "subtotal").where(F.col("subtotal").isNotNull())
    return aggregate_by_key(
        once, ["product_id"],
        zero={"n": F.count("subtotal"), "total": F.sum("subtotal")},
        finish=lambda acc: [
            acc["n"].alias("n"),
            acc["total"].cast(MONEY_SUM).alias("total"),
            F.round(acc["total"] / acc["n"], 4).cast(MONEY_SUM).alias("average"),
        ],
    )


def discount_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order month: matched items, items sold below full price and the
    discount given (quantity times price minus subtotal over those items).

    Items with a null subtotal count as items but never as discounted.
    """
    months = orders.select("order_id", F.date_format("order_date", "yyyy-MM").alias("month")).distinct()
    full = F.col("quantity") * F.col("price")
    once = items_once_by_order(items, "quantity", "subtotal", "price")
    per_order = once.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("subtotal") < full, 1)).alias("discounted"),
        F.sum(F.when(F.col("subtotal") < full, full - F.col("subtotal"))).alias("discount"))
    joined = per_order.join(months, "order_id")
    return joined.groupBy("month").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("discounted").cast("bigint").alias("discounted_items"),
        F.coalesce(F.sum("discount"), F.lit(0)).cast(MONEY_SUM).alias("discount"))


# --- jobs over a dataset folder -------------------------------------------------

def daily_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_revenue(t.retail_orders, t.retail_order_items)


def revenue_on_date_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue_on_date(t.retail_orders, t.retail_order_items, DEFAULT_DAY)


def price_total_on_date_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_total_on_date(t.retail_orders, t.retail_order_items, DEFAULT_DAY)


def monthly_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return monthly_revenue(t.retail_orders, t.retail_order_items)


def revenue_trend_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue_trend(t.retail_orders, t.retail_order_items)


def category_revenue_monthly_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return category_revenue_monthly(t.retail_orders, t.retail_order_items, t.product_dim,
                                    t.subcategory_dim, t.category_dim)


def product_quantity_job(spark: SparkSession, base: str) -> DataFrame:
    return product_quantity(Tables(spark, base).retail_order_items)


def top_products_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_products_by_category(t.retail_order_items, t.product_dim, t.subcategory_dim,
                                    t.category_dim)


def late_item_report_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return late_item_report(t.retail_orders, t.retail_order_items)


def item_id_mismatch_check_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return item_id_mismatch_check(t.retail_orders, t.retail_order_items)


def multi_unit_items_job(spark: SparkSession, base: str) -> DataFrame:
    return multi_unit_items(Tables(spark, base).retail_order_items)


def item_units_job(spark: SparkSession, base: str) -> DataFrame:
    return item_units(Tables(spark, base).retail_order_items)


def discount_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discount_by_month(t.retail_orders, t.retail_order_items)


def average_item_value_job(spark: SparkSession, base: str) -> DataFrame:
    return average_item_value(Tables(spark, base).retail_order_items)


# --- result SQL (DuckDB) stating what each report returns ------------------------

_ITEMS_ONCE = "(SELECT DISTINCT * FROM retail_order_items)"
_DAYS = "(SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_day FROM retail_orders)"

DAILY_REVENUE_SQL = f"""
SELECT d.order_day, CAST(SUM(i.subtotal) AS DECIMAL(29,4)) AS total, COUNT(DISTINCT i.item_id) AS items
FROM {_ITEMS_ONCE} i JOIN {_DAYS} d ON i.order_id = d.order_id
GROUP BY d.order_day
"""

REVENUE_ON_DATE_SQL = f"""
SELECT * FROM ({DAILY_REVENUE_SQL}) WHERE order_day = DATE '2023-01-31'
"""

PRICE_TOTAL_ON_DATE_SQL = f"""
SELECT d.order_day, CAST(SUM(i.price) AS DECIMAL(29,4)) AS price_total, COUNT(*) AS items
FROM {_ITEMS_ONCE} i JOIN {_DAYS} d ON i.order_id = d.order_id
WHERE d.order_day = DATE '2023-01-31'
GROUP BY d.order_day
"""

MONTHLY_REVENUE_SQL = f"""
SELECT m.month, CAST(SUM(i.subtotal) AS DECIMAL(29,4)) AS total,
       COUNT(DISTINCT i.order_id) AS orders, COUNT(DISTINCT i.item_id) AS items
FROM {_ITEMS_ONCE} i
JOIN (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS month FROM retail_orders) m
  ON i.order_id = m.order_id
GROUP BY m.month
"""

CATEGORY_REVENUE_MONTHLY_SQL = f"""
WITH labels AS (
  SELECT p.product_id, c.category_name
  FROM product_dim p JOIN subcategory_dim s ON p.subcategory_id = s.subcategory_id
  JOIN category_dim c ON s.category_id = c.category_id)
SELECT m.month, COALESCE(l.category_name, 'Unassigned') AS category_name,
       CAST(SUM(i.subtotal) AS DECIMAL(29,4)) AS total, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM {_ITEMS_ONCE} i
JOIN (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS month FROM retail_orders) m
  ON i.order_id = m.order_id
LEFT JOIN labels l ON i.product_id = l.product_id
GROUP BY 1, 2
"""

PRODUCT_QUANTITY_SQL = f"""
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(subtotal) AS DECIMAL(29,4)) AS revenue, COUNT(*) AS items
FROM {_ITEMS_ONCE} GROUP BY product_id
"""

LATE_ITEM_REPORT_SQL = f"""
WITH j AS (
  SELECT CAST(o.order_date AS DATE) AS order_day,
         epoch_us(i.ingested_at) - epoch_us(o.order_date) AS delay_us
  FROM {_ITEMS_ONCE} i
  JOIN (SELECT DISTINCT order_id, order_date FROM retail_orders) o ON i.order_id = o.order_id)
SELECT order_day, COUNT(*) AS items,
       CAST(SUM(CASE WHEN delay_us > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_items,
       CAST(floor(MAX(delay_us) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM j GROUP BY order_day
"""

ITEM_ID_MISMATCH_CHECK_SQL = f"""
WITH c AS (SELECT d.order_day, SUM(i.subtotal) AS correct_total
           FROM {_ITEMS_ONCE} i JOIN {_DAYS} d ON i.order_id = d.order_id GROUP BY 1),
     w AS (SELECT d.order_day, SUM(i.subtotal) AS wrong_total
           FROM {_ITEMS_ONCE} i JOIN {_DAYS} d ON i.item_id = d.order_id GROUP BY 1)
SELECT COALESCE(c.order_day, w.order_day) AS order_day,
       CAST(c.correct_total AS DECIMAL(29,4)) AS correct_total,
       CAST(w.wrong_total AS DECIMAL(29,4)) AS wrong_total
FROM c FULL OUTER JOIN w ON c.order_day = w.order_day
WHERE c.correct_total IS NOT NULL OR w.wrong_total IS NOT NULL
"""

MULTI_UNIT_ITEMS_SQL = f"""
SELECT item_id, order_id, product_id, quantity, subtotal, price,
       subtotal = quantity * price AS full_price
FROM {_ITEMS_ONCE} WHERE quantity > 1
"""

ITEM_UNITS_SQL = f"""
SELECT i.item_id, CAST(u.unit_no AS INTEGER) AS unit_no, i.product_id, i.price
FROM {_ITEMS_ONCE} i, LATERAL (SELECT unnest(range(1, i.quantity + 1)) AS unit_no) u
WHERE i.quantity >= 1
"""

# The average is rounded half-up in exact integer arithmetic (ten-thousandths).
AVERAGE_ITEM_VALUE_SQL = f"""
SELECT product_id, COUNT(subtotal) AS n, CAST(SUM(subtotal) AS DECIMAL(29,4)) AS total,
       CAST(CAST((CAST(SUM(subtotal) * 10000 AS HUGEINT) * 2 + COUNT(subtotal))
                 // (2 * COUNT(subtotal)) AS DECIMAL(29,0)) * 0.0001 AS DECIMAL(29,4)) AS average
FROM {_ITEMS_ONCE} WHERE subtotal IS NOT NULL GROUP BY product_id
"""

DISCOUNT_BY_MONTH_SQL = f"""
SELECT m.month, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE i.subtotal < i.quantity * i.price) AS discounted_items,
       CAST(COALESCE(SUM(i.quantity * i.price - i.subtotal) FILTER (WHERE i.subtotal < i.quantity * i.price), 0)
            AS DECIMAL(29,4)) AS discount
FROM {_ITEMS_ONCE} i
JOIN (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS month FROM retail_orders) m
  ON i.order_id = m.order_id
GROUP BY m.month
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH t AS (SELECT product_id, CAST(SUM(subtotal) AS DECIMAL(29,4)) AS revenue,
                  CAST(SUM(quantity) AS BIGINT) AS units
           FROM (SELECT DISTINCT item_id, product_id, quantity, subtotal FROM retail_order_items)
           GROUP BY product_id),
l AS (SELECT p.product_id, p.product_name, COALESCE(c.category_name, 'Unassigned') AS category_name
      FROM product_dim p LEFT JOIN subcategory_dim s ON p.subcategory_id = s.subcategory_id
      LEFT JOIN category_dim c ON s.category_id = c.category_id),
r AS (SELECT COALESCE(l.category_name, 'Unassigned') AS category_name, t.product_id, l.product_name,
             t.revenue, t.units,
             ROW_NUMBER() OVER (PARTITION BY COALESCE(l.category_name, 'Unassigned')
                                ORDER BY t.revenue DESC NULLS LAST, t.product_id) AS rank
      FROM t LEFT JOIN l ON t.product_id = l.product_id)
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, units
FROM r WHERE rank <= 5
"""

REVENUE_TREND_SQL = f"""
WITH d AS (SELECT order_day, total FROM ({DAILY_REVENUE_SQL}))
SELECT d.order_day, d.total,
       CAST(SUM(d.total) OVER (PARTITION BY date_trunc('month', d.order_day) ORDER BY d.order_day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(29,4)) AS month_to_date,
       CAST((SELECT SUM(e.total) FROM d e WHERE e.order_day BETWEEN d.order_day - 6 AND d.order_day)
            AS DECIMAL(29,4)) AS trailing_total
FROM d
"""
