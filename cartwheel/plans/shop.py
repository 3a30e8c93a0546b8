"""Building blocks over the shop tables (order status history and items).

The shop tables are append-only feeds: ``retail_orders`` holds one row per
status an order passed through, and ``retail_order_items`` may contain resent
copies of an item (identical rows sharing ``item_id``).  Every report first
reduces them to one row per order or item with the helpers below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import normalize_status


def items_once(items: DataFrame, *cols: str) -> DataFrame:
    """One row per ``item_id`` with the requested columns.

    Copies of an item are identical, so de-duplicating the projected columns
    on ``item_id`` is exact.  Spark de-duplicates partially on the map side,
    then once more after a shuffle on the item id (a uniformly spread key).
    """
    wanted = ["item_id"] + [c for c in cols if c != "item_id"]
    return items.select(*wanted).dropDuplicates(["item_id"])


def items_once_by_order(items: DataFrame, *cols: str) -> DataFrame:
    """Like :func:`items_once`, keeping ``order_id`` for per-order work.

    De-duplication runs partially on the map side before the shuffle, so even
    a very large group of resent copies of one item is reduced to one row per
    task before it moves; the following per-order aggregation shuffles only
    those reduced rows.
    """
    wanted = ["order_id", "item_id"] + [c for c in cols if c not in ("order_id", "item_id")]
    return items.select(*wanted).dropDuplicates(["order_id", "item_id"])


def order_days(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, order_day): the calendar day of each order."""
    return orders.select("order_id", F.to_date("order_date").alias("order_day")).distinct()


def current_row_struct() -> Column:
    """The ordering struct of a status row: newest update time, then newest
    ingest time, then the normalised status and remaining fields."""
    return F.struct(
        F.col("updated_at").alias("u"),
        F.col("ingested_at").alias("i"),
        normalize_status("status").alias("status"),
        F.col("order_date").alias("order_date"),
        F.col("customer_id").alias("customer_id"),
    )


def current_status(orders: DataFrame) -> DataFrame:
    """One current row per order from its status history.

    The current row has the newest ``updated_at``; among rows tied on it
    (resent copies) the newest ``ingested_at`` wins.  ``versions`` counts the
    distinct update times.  Both steps aggregate partially before their
    shuffle: resent copies collapse per (order, update time) on the map side,
    then one row per update time and order moves to the per-order step.
    """
    rows = orders.select("order_id", "updated_at", current_row_struct().alias("r"))
    per_time = rows.groupBy("order_id", "updated_at").agg(F.max("r").alias("r"))
    agg = per_time.groupBy("order_id").agg(F.max("r").alias("r"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        "order_id",
        F.col("r.order_date").alias("order_date"),
        F.col("r.customer_id").alias("customer_id"),
        F.col("r.status").alias("status"),
        F.col("r.u").alias("updated_at"),
        "versions",
    )
