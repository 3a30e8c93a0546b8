"""Shop order reports: current status, status groups, order lists, baskets,
customer status maps, cohorts, samples and the orders-items nested join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.text import normalize_status
from cartwheel.operators.joins import join_pairs
from cartwheel.operators.sampling import hash_sample, sample_with_replacement
from cartwheel.operators.tables import PartitionedTable
from cartwheel.plans.datasets import dataset_dir
from cartwheel.plans.revenue import per_order_revenue
from cartwheel.plans.shop import current_row_struct, current_status, items_once_by_order
from cartwheel.schemas import MONEY_SUM
from cartwheel.sources.tables import Tables

DEFAULT_DAY = dt.date(2023, 1, 31)
# Current statuses of orders whose sale is final.
FINISHED_STATUSES = ("COMPLETE", "CLOSED")

# Status groups: the fixed lookup attached to an order's current status.
STATUS_GROUPS = [
    ("COMPLETE", "done"),
    ("CLOSED", "done"),
    ("CANCELED", "stopped"),
    ("SUSPECTED_FRAUD", "stopped"),
    ("PENDING", "open"),
    ("PENDING_PAYMENT", "open"),
    ("PROCESSING", "open"),
    ("ON_HOLD", "open"),
    ("PAYMENT_REVIEW", "open"),
]


def merge_current_status(spark: SparkSession, orders: DataFrame, table_path: str) -> DataFrame:
    """Merge status rows into the stored table of current orders and return it.

    A stored order is replaced only by a row with an equal or newer update time, so
    replaying old input never rolls a status back.  The table keeps each order's update
    times, so ``versions`` also counts those of earlier merges.  Orders lie in one folder
    per month of their order date; a merge rewrites the months it changes.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    times = orders.groupBy("order_id").agg(F.sort_array(F.collect_set("updated_at")).alias("times"))
    current = current_status(orders).drop("versions").join(times, "order_id").withColumn("month", month)
    table = PartitionedTable(spark, table_path, current.schema, "month")
    stored = table.merge(current, ["order_id"], newer=F.col("new.updated_at") >= F.col("old.updated_at"),
                         combined={"times": F.sort_array(F.array_union("new.times", "old.times"))})
    return stored.select("order_id", "order_date", "customer_id", "status", "updated_at", F.size("times").cast("bigint").alias("versions"))


def order_status_labels(orders: DataFrame, spark: SparkSession) -> DataFrame:
    """Current status of each order with its status group (inner lookup join)."""
    lookup = spark.createDataFrame(STATUS_GROUPS, "status string, status_group string")
    cur = current_status(orders).select("order_id", "status")
    return cur.join(F.broadcast(lookup), "status").select("order_id", "status", "status_group")


def order_backlog_daily(orders: DataFrame) -> DataFrame:
    """How many orders stand in each open status at the end of every day.

    An order enters a status on the day of an update and leaves it on the day of the next
    one.  Entries and exits are added up per day and status; running sums over the
    calendar, a row per day and status, give the backlog.  Days without updates appear.
    """
    newest = F.max(F.struct("ingested_at", normalize_status("status").alias("status"))).alias("row")
    updates = orders.groupBy("order_id", "updated_at").agg(newest).select("order_id", "updated_at", "row.status")
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    open_statuses = [status for status, group in STATUS_GROUPS if group == "open"]
    stays = updates.withColumn("next", following).where(F.col("status").isin(open_statuses))
    moves = F.explode(F.array(F.struct(F.to_date("updated_at").alias("day"), F.lit(1).alias("change")),
                              F.struct(F.to_date("next").alias("day"), F.lit(-1).alias("change"))))
    changes = stays.select("status", moves.alias("move")).groupBy("move.day", "status").agg(F.sum("move.change").alias("change"))
    days = orders.agg(F.explode(F.sequence(F.to_date(F.min("updated_at")), F.to_date(F.max("updated_at")))).alias("day"))
    calendar = days.select("day", F.explode(F.array(*map(F.lit, open_statuses))).alias("status"))
    so_far = F.sum("change").over(Window.partitionBy("status").orderBy("day"))
    return calendar.join(changes, ["day", "status"], "left").select("day", "status", so_far.alias("orders")).where("orders > 0")


def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per current status; null status is its own group."""
    return current_status(orders).groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def _order_header(orders: DataFrame) -> DataFrame:
    """One row per order id with its order time and customer."""
    return orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.min("customer_id").alias("customer_id"))


def orders_on_day(orders: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Distinct orders placed on ``day`` (any time of day)."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    on_day = orders.where((F.col("order_date") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("order_date") < F.lit(end).cast("timestamp_ntz")))
    return _order_header(on_day)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no item names, with their current status."""
    cur = current_status(orders).select("order_id", "order_date", "customer_id", "status")
    # Distinct ids collapse multi-item orders and copies map-side before the shuffle.
    return cur.join(items.select("order_id").distinct(), "order_id", "left_anti")


def orphan_item_report(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose order id never appears among the orders, with copy counts."""
    grouped = items.groupBy("item_id", "order_id", "product_id", "subtotal", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"))
    return grouped.join(orders.select("order_id").distinct(), "order_id", "left_anti").select(
        "item_id", "order_id", "product_id", "subtotal", "ingested_at", "copies")


def distinct_items(items: DataFrame) -> DataFrame:
    """Each distinct item row once (resent copies removed)."""
    return items.distinct()


def order_baskets(items: DataFrame) -> DataFrame:
    """Per order: its distinct products as a sorted list, as text, count and first.

    (order, product) pairs are de-duplicated before gathering, so a basket's
    size is bounded by the number of distinct products, not by its rows.
    """
    pairs = items.select("order_id", "product_id").distinct()
    baskets = pairs.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    return baskets.select(
        "order_id", "products",
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_text"),
        F.size("products").alias("n_products"),
        F.col("products")[0].alias("first_product"),
    )


def customer_status_map(orders: DataFrame) -> DataFrame:
    """Per customer: map of current status -> number of orders, and key count.

    Counts are taken per (customer, status) first, so a customer's map is
    built from at most one row per status.
    """
    cur = current_status(orders).where(F.col("customer_id").isNotNull() & F.col("status").isNotNull())
    counts = cur.groupBy("customer_id", "status").agg(F.count(F.lit(1)).alias("n"))
    maps = counts.groupBy("customer_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("status", "n")))).alias("status_orders"))
    return maps.select("customer_id", "status_orders", F.size("status_orders").alias("statuses"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers per (first-order month, months since), counting returns.

    Orders are reduced to distinct (customer, month) first, so the per-customer
    window that finds the cohort sees at most one row per active month.
    """
    months = (orders.where(F.col("customer_id").isNotNull())
              .select("customer_id",
                      (F.year("order_date") * 12 + F.month("order_date") - 1).alias("m"))
              .distinct())
    w = Window.partitionBy("customer_id")
    aged = months.withColumn("c", F.min("m").over(w))
    cohort = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return aged.groupBy(cohort.alias("cohort"), (F.col("m") - F.col("c")).cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("customers"))


def new_vs_returning_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly shop revenue split between new and returning customers.

    A customer is new in the first 'yyyy-MM' month in which they have an
    order with items, and returning in every later such month.  Orders are
    joined to their per-order item revenue, then reduced to one row per
    (customer, month) with partial sums, so the per-customer window that finds
    the first month sees at most one row per month, bounded by the calendar
    even for the shared guest account.  Per month: new and returning customers
    and their revenue (missing amounts as 0).
    """
    headers = _order_header(orders).where(F.col("customer_id").isNotNull())
    revenue = per_order_revenue(items).select("order_id", "total")
    per_month = (headers.join(revenue, "order_id")
                 .groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("month"))
                 .agg(F.sum("total").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    labelled = per_month.withColumn("is_new", F.col("month") == first)
    zero = F.lit(0).cast(MONEY_SUM)
    return labelled.groupBy("month").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))).cast(MONEY_SUM), zero).alias("new_revenue"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))).cast(MONEY_SUM), zero)
        .alias("returning_revenue"),
    )


def order_time_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """When shop orders are placed: orders and item revenue per ISO weekday
    (1 = Monday) and hour of day of the order time, any status.

    Orders are reduced to one header row each and joined to their per-order
    item revenue (orders without items add 0), so only one row per order
    reaches the final grouping over at most 7 x 24 keys, which runs with
    map-side partial sums.
    """
    headers = _order_header(orders)
    revenue = per_order_revenue(items).select("order_id", "total")
    joined = headers.join(revenue, "order_id", "left")
    return joined.groupBy((F.weekday("order_date") + 1).alias("weekday"), F.hour("order_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total").cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM)).alias("revenue"),
    )


def customer_lifetime_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per shop customer: first/last order day, orders, item revenue, average order value."""
    per_order = (orders.where(F.col("customer_id").isNotNull())
                 .groupBy("order_id", "customer_id")
                 .agg(F.min(F.to_date("order_date")).alias("first_day"),
                      F.max(F.to_date("order_date")).alias("last_day")))
    revenue = per_order_revenue(items).select("order_id", "total")
    joined = per_order.join(revenue, "order_id", "left")
    summary = joined.groupBy("customer_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    return summary.withColumn(
        "avg_order_value", F.round(F.col("revenue") / F.col("orders"), 4).cast(MONEY_SUM))


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Per shop customer: how often they come back, in days between order days.

    Output: orders, distinct order days, first and last order day, the longest
    gap between consecutive order days and the mean gap (both null for a
    customer with a single order day).

    Orders are first reduced to one header row each, then to (customer, day)
    counts with partial aggregation, so the per-customer window that finds
    consecutive days sees at most one row per calendar day; its size is bounded
    by the calendar, not by the customer's orders (the shared guest account
    included).
    """
    headers = _order_header(orders).where(F.col("customer_id").isNotNull())
    per_day = headers.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = per_day.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    summary = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("order_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").alias("max_gap_days"),
    )
    mean_gap = F.when(F.col("order_days") > 1, F.datediff("last_day", "first_day")
                      / (F.col("order_days") - 1))
    return summary.select("customer_id", "orders", "order_days", "first_day", "last_day",
                          "max_gap_days", mean_gap.cast("double").alias("mean_gap_days"))


def daily_product_revenue(orders: DataFrame, items: DataFrame, products: DataFrame,
                          statuses: tuple[str, ...] = FINISHED_STATUSES) -> DataFrame:
    """Revenue and units per order day and product over finished orders,
    sorted by day, then by revenue (largest first), then by product id.

    An order counts when its current status is one of ``statuses``.  Items
    count once and are pre-aggregated per (order, product) before the join to
    the one current row per order, so the join is on a uniformly spread key;
    the per-(day, product) sums run partially on the map side, so the hot
    product never gathers its rows in one task.  Product names are
    joined last.
    """
    done = (current_status(orders).where(F.col("status").isin(*statuses))
            .select("order_id", F.to_date("order_date").alias("order_day")))
    per_order_product = (items_once_by_order(items, "product_id", "quantity", "subtotal")
                         .groupBy("order_id", "product_id")
                         .agg(F.sum("subtotal").alias("revenue"), F.sum("quantity").alias("units")))
    daily = per_order_product.join(done, "order_id").groupBy("order_day", "product_id").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    names = products.select("product_id", "product_name")
    return (daily.join(names, "product_id", "left")
            .select("order_day", "product_id", "product_name", "revenue", "units")
            .orderBy("order_day", F.col("revenue").desc(), "product_id"))


def sample_orders(orders: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample of orders by a hash of seed and order id."""
    return _order_header(hash_sample(orders, "order_id", fraction, seed))


def sample_items_with_replacement(items: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded sample of item rows with replacement."""
    return sample_with_replacement(items, fraction, seed)


def order_item_nested(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders joined to distinct items on order id, each side nested."""
    cur = current_status(orders).select("order_id", "order_date", "customer_id", "status")
    its = distinct_items(items).select("order_id", "item_id", "product_id", "quantity", "subtotal", "price")
    pairs = join_pairs(cur, its, "order_id", left_name="order", right_name="item_row")
    return pairs.select(
        "order_id",
        F.col("item_row.item_id").alias("item_id"),
        "order",
        F.struct(*[F.col(f"item_row.{c}").alias(c) for c in ("product_id", "quantity", "subtotal", "price")]).alias("item"),
    )


def _status_history(orders: DataFrame) -> DataFrame:
    """One row per (order, distinct update time) with the current-row struct
    ``r`` of that time (resent copies collapse, partially on the map side)."""
    return (orders.select("order_id", "updated_at", current_row_struct().alias("r"))
            .groupBy("order_id", "updated_at").agg(F.max("r").alias("r")))


def status_transition_counts(orders: DataFrame) -> DataFrame:
    """How orders move between statuses: counts of consecutive status changes.

    Each order's history is first reduced to one row per distinct update time
    (the current-row rule among resent copies), with partial aggregation
    before the shuffle.  Consecutive update times whose statuses differ form a
    transition (null statuses included).  Per (from, to): transitions and
    distinct orders making it.
    """
    per_time = _status_history(orders)
    w = Window.partitionBy("order_id").orderBy("updated_at")
    steps = per_time.select("order_id", F.lag("r.status").over(w).alias("from_status"),
                            F.col("r.status").alias("to_status"), F.row_number().over(w).alias("k"))
    moves = steps.where((F.col("k") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))


def status_durations(orders: DataFrame) -> DataFrame:
    """How long orders stay in each status before the next update.

    Each order's history is reduced to one row per distinct update time (as
    in :func:`status_transition_counts`; rows without an update time are left
    out).  A stay runs from one update time to the next, so an order's last
    status has no stay.  Per status: orders with a stay, stays, and the mean
    and longest stay in hours.  The per-order window sees one row per update
    time of that order.
    """
    per_time = _status_history(orders.where(F.col("updated_at").isNotNull()))
    w = Window.partitionBy("order_id").orderBy("updated_at")
    us = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.lead("updated_at").over(w))
    stays = (per_time.select("order_id", F.col("r.status").alias("status"), us.alias("us"))
             .where(F.col("us").isNotNull()))
    hour = F.lit(3_600_000_000)
    return stays.groupBy("status").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("stays"),
        (F.sum("us") / F.count(F.lit(1)) / hour).alias("avg_hours"),
        (F.max("us") / hour).alias("max_hours"),
    )


# --- jobs -------------------------------------------------------------------------

def current_order_status_job(spark: SparkSession, base: str) -> DataFrame:
    """One current row per order, merged into the dataset's stored current-orders table."""
    return merge_current_status(spark, Tables(spark, base).retail_orders, f"{dataset_dir(spark, base)}/current_orders")


def order_status_labels_job(spark: SparkSession, base: str) -> DataFrame:
    return order_status_labels(Tables(spark, base).retail_orders, spark)


def order_backlog_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return order_backlog_daily(Tables(spark, base).retail_orders)


def status_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return status_counts(Tables(spark, base).retail_orders)


def orders_on_day_job(spark: SparkSession, base: str) -> DataFrame:
    return orders_on_day(Tables(spark, base).retail_orders, DEFAULT_DAY)


def orders_without_items_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders_without_items(t.retail_orders, t.retail_order_items)


def orphan_item_report_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orphan_item_report(t.retail_orders, t.retail_order_items)


def distinct_items_job(spark: SparkSession, base: str) -> DataFrame:
    return distinct_items(Tables(spark, base).retail_order_items)


def order_baskets_job(spark: SparkSession, base: str) -> DataFrame:
    return order_baskets(Tables(spark, base).retail_order_items)


def customer_status_map_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_status_map(Tables(spark, base).retail_orders)


def customer_cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_cohort_retention(Tables(spark, base).retail_orders)


def new_vs_returning_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return new_vs_returning_revenue(t.retail_orders, t.retail_order_items)


def order_time_profile_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return order_time_profile(t.retail_orders, t.retail_order_items)


def customer_lifetime_summary_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_lifetime_summary(t.retail_orders, t.retail_order_items)


def repeat_purchase_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return repeat_purchase_gaps(Tables(spark, base).retail_orders)


def daily_product_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_product_revenue(t.retail_orders, t.retail_order_items, t.product_dim)


def status_durations_job(spark: SparkSession, base: str) -> DataFrame:
    return status_durations(Tables(spark, base).retail_orders)


def sample_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return sample_orders(Tables(spark, base).retail_orders)


def sample_items_with_replacement_job(spark: SparkSession, base: str) -> DataFrame:
    return sample_items_with_replacement(Tables(spark, base).retail_order_items)


def status_transition_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return status_transition_counts(Tables(spark, base).retail_orders)


def order_item_nested_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return order_item_nested(t.retail_orders, t.retail_order_items)


# --- result SQL (DuckDB) ------------------------------------------------------------

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_CURRENT = f"""
(SELECT order_id, order_date, customer_id, status, updated_at, versions FROM (
  SELECT order_id, order_date, customer_id, upper({_TRIM.format(c='status')}) AS status, updated_at,
         COUNT(DISTINCT updated_at) OVER (PARTITION BY order_id) AS versions,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC, ingested_at DESC,
                            upper({_TRIM.format(c='status')}) DESC, order_date DESC, customer_id DESC) AS rn
  FROM retail_orders) WHERE rn = 1)
"""

CURRENT_ORDERS_SQL = _CURRENT
CURRENT_ORDER_STATUS_SQL = f"SELECT * FROM {_CURRENT}"

ORDER_STATUS_LABELS_SQL = f"""
SELECT c.order_id, c.status, g.status_group
FROM {_CURRENT} c JOIN (VALUES ('COMPLETE','done'), ('CLOSED','done'), ('CANCELED','stopped'),
  ('SUSPECTED_FRAUD','stopped'), ('PENDING','open'), ('PENDING_PAYMENT','open'), ('PROCESSING','open'),
  ('ON_HOLD','open'), ('PAYMENT_REVIEW','open')) g(status, status_group) ON c.status = g.status
"""

ORDER_BACKLOG_DAILY_SQL = f"""
WITH u AS (SELECT order_id, updated_at, upper({_TRIM.format(c='status')}) AS status FROM retail_orders
           QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY ingested_at DESC, upper({_TRIM.format(c='status')}) DESC NULLS LAST) = 1),
d AS (SELECT CAST(unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM retail_orders),
s AS (SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS next FROM u)
SELECT day, status, count(*) AS orders
FROM d JOIN s ON s.updated_at < d.day + INTERVAL 1 DAY AND (s.next IS NULL OR s.next >= d.day + INTERVAL 1 DAY)
WHERE status IN ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'ON_HOLD', 'PAYMENT_REVIEW') GROUP BY ALL
"""

STATUS_COUNTS_SQL = f"SELECT status, COUNT(*) AS orders FROM {_CURRENT} GROUP BY status"

ORDERS_ON_DAY_SQL = """
SELECT order_id, MIN(order_date) AS order_date, MIN(customer_id) AS customer_id
FROM retail_orders WHERE CAST(order_date AS DATE) = DATE '2023-01-31' GROUP BY order_id
"""

ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT order_id, order_date, customer_id, status FROM {_CURRENT} c
WHERE NOT EXISTS (SELECT 1 FROM retail_order_items i WHERE i.order_id = c.order_id)
"""

ORPHAN_ITEM_REPORT_SQL = """
SELECT item_id, order_id, product_id, subtotal, ingested_at, COUNT(*) AS copies
FROM retail_order_items i
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = i.order_id)
GROUP BY item_id, order_id, product_id, subtotal, ingested_at
"""

DISTINCT_ITEMS_SQL = "SELECT DISTINCT * FROM retail_order_items"

ORDER_BASKETS_SQL = """
SELECT order_id, list_sort(list(DISTINCT product_id)) AS products,
       array_to_string(list_sort(list(DISTINCT product_id)), ',') AS product_text,
       CAST(COUNT(DISTINCT product_id) AS INTEGER) AS n_products, MIN(product_id) AS first_product
FROM retail_order_items GROUP BY order_id
"""

CUSTOMER_STATUS_MAP_SQL = f"""
SELECT customer_id, map_from_entries(list(struct_pack(k := status, v := n))) AS status_orders,
       CAST(COUNT(*) AS INTEGER) AS statuses
FROM (SELECT customer_id, status, COUNT(*) AS n FROM {_CURRENT}
      WHERE customer_id IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2)
GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
           FROM retail_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, m, MIN(m) OVER (PARTITION BY customer_id) AS c FROM m)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort, CAST(m - c AS INTEGER) AS age, COUNT(*) AS customers
FROM c GROUP BY 1, 2
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH o AS (SELECT order_id, customer_id, MIN(CAST(order_date AS DATE)) AS first_day,
                  MAX(CAST(order_date AS DATE)) AS last_day
           FROM retail_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT order_id, SUM(subtotal) AS total FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY 1),
s AS (SELECT o.customer_id, MIN(first_day) AS first_day, MAX(last_day) AS last_day,
             COUNT(DISTINCT o.order_id) AS orders, COALESCE(SUM(r.total), 0) AS revenue
      FROM o LEFT JOIN r ON o.order_id = r.order_id GROUP BY 1)
SELECT customer_id, first_day, last_day, orders, CAST(revenue AS DECIMAL(29,4)) AS revenue,
       CAST(CAST((CAST(revenue * 10000 AS HUGEINT) * 2 + orders) // (2 * orders) AS DECIMAL(29,0))
            * 0.0001 AS DECIMAL(29,4)) AS avg_order_value
FROM s
"""

SAMPLE_ORDERS_SQL = """
SELECT order_id, MIN(order_date) AS order_date, MIN(customer_id) AS customer_id
FROM retail_orders
WHERE CAST(('0x' || substr(md5('42:' || CAST(order_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
GROUP BY order_id
"""

ORDER_ITEM_NESTED_SQL = f"""
SELECT c.order_id, i.item_id,
       struct_pack(order_date := c.order_date, customer_id := c.customer_id, status := c.status) AS "order",
       struct_pack(product_id := i.product_id, quantity := i.quantity, subtotal := i.subtotal,
                   price := i.price) AS item
FROM {_CURRENT} c JOIN (SELECT DISTINCT * FROM retail_order_items) i ON c.order_id = i.order_id
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH t AS (
  SELECT order_id, updated_at, status FROM (
    SELECT order_id, updated_at, upper({_TRIM.format(c='status')}) AS status,
           ROW_NUMBER() OVER (PARTITION BY order_id, updated_at ORDER BY ingested_at DESC,
                              upper({_TRIM.format(c='status')}) DESC, order_date DESC, customer_id DESC) AS rn
    FROM retail_orders) WHERE rn = 1),
s AS (SELECT order_id, LAG(status) OVER (PARTITION BY order_id ORDER BY updated_at) AS from_status,
             status AS to_status, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at) AS k FROM t)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM s WHERE k > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
"""

REPEAT_PURCHASE_GAPS_SQL = """
WITH h AS (SELECT order_id, MIN(order_date) AS order_date, MIN(customer_id) AS customer_id
           FROM retail_orders GROUP BY order_id),
d AS (SELECT customer_id, CAST(order_date AS DATE) AS day, COUNT(*) AS n
      FROM h WHERE customer_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT customer_id, day, n,
             day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d)
SELECT customer_id, SUM(n) AS orders, COUNT(*) AS order_days, MIN(day) AS first_day,
       MAX(day) AS last_day, CAST(MAX(gap) AS INTEGER) AS max_gap_days,
       CASE WHEN COUNT(*) > 1 THEN (MAX(day) - MIN(day)) / (COUNT(*) - 1.0) END AS mean_gap_days
FROM g GROUP BY customer_id
"""

DAILY_PRODUCT_REVENUE_SQL = f"""
WITH i AS (SELECT order_id, product_id, SUM(subtotal) AS revenue, SUM(quantity) AS units
           FROM (SELECT DISTINCT order_id, item_id, product_id, quantity, subtotal FROM retail_order_items)
           GROUP BY 1, 2)
SELECT CAST(c.order_date AS DATE) AS order_day, i.product_id, p.product_name,
       CAST(SUM(i.revenue) AS DECIMAL(29,4)) AS revenue, CAST(SUM(i.units) AS BIGINT) AS units
FROM i JOIN {_CURRENT} c ON i.order_id = c.order_id
LEFT JOIN product_dim p ON p.product_id = i.product_id
WHERE c.status IN ('COMPLETE', 'CLOSED')
GROUP BY 1, 2, 3
ORDER BY 1, 4 DESC, 2
"""

STATUS_DURATIONS_SQL = f"""
WITH t AS (
  SELECT order_id, updated_at, status FROM (
    SELECT order_id, updated_at, upper({_TRIM.format(c='status')}) AS status,
           ROW_NUMBER() OVER (PARTITION BY order_id, updated_at ORDER BY ingested_at DESC,
                              upper({_TRIM.format(c='status')}) DESC, order_date DESC, customer_id DESC) AS rn
    FROM retail_orders WHERE updated_at IS NOT NULL) WHERE rn = 1),
s AS (SELECT order_id, status,
             epoch_us(LEAD(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at)) - epoch_us(updated_at) AS us
      FROM t)
SELECT status, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS stays,
       SUM(us) / COUNT(*) / 3600000000 AS avg_hours, MAX(us) / 3600000000 AS max_hours
FROM s WHERE us IS NOT NULL GROUP BY status
"""

NEW_VS_RETURNING_REVENUE_SQL = """
WITH h AS (SELECT order_id, MIN(order_date) AS order_date, MIN(customer_id) AS customer_id
           FROM retail_orders GROUP BY 1),
r AS (SELECT order_id, SUM(subtotal) AS total FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY 1),
cm AS (SELECT h.customer_id, strftime(h.order_date, '%Y-%m') AS month, SUM(r.total) AS revenue
       FROM h JOIN r ON h.order_id = r.order_id WHERE h.customer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT month, revenue, month = MIN(month) OVER (PARTITION BY customer_id) AS is_new FROM cm)
SELECT month,
       COUNT(*) FILTER (WHERE is_new) AS new_customers,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE is_new), 0) AS DECIMAL(29,4)) AS new_revenue,
       COUNT(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE NOT is_new), 0) AS DECIMAL(29,4)) AS returning_revenue
FROM f GROUP BY month
"""

ORDER_TIME_PROFILE_SQL = """
WITH h AS (SELECT order_id, MIN(order_date) AS order_date FROM retail_orders GROUP BY 1),
r AS (SELECT order_id, SUM(subtotal) AS total FROM (SELECT DISTINCT * FROM retail_order_items) GROUP BY 1)
SELECT CAST(isodow(h.order_date) AS INTEGER) AS weekday, CAST(hour(h.order_date) AS INTEGER) AS hour,
       COUNT(*) AS orders, CAST(COALESCE(SUM(r.total), 0) AS DECIMAL(29,4)) AS revenue
FROM h LEFT JOIN r ON h.order_id = r.order_id GROUP BY 1, 2
"""
