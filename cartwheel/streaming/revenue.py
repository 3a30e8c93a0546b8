"""Daily shop revenue maintained incrementally from the order and item streams.

Built from Spark's own stateful streaming operators, all JVM-side.  One streaming
aggregation per order id keeps the distinct days and the distinct items of the order,
whichever arrive first and however late, in a single row of state.  Each micro-batch
stores what the orders it changed have come to, in a folder of its own, which a replay
overwrites; of an order's stored rows the newest count.

By default nothing is dropped for lateness, so the state keeps every order.  It lies on
local disk with checkpoints, not in executor memory.  A ``retention``
window bounds the state to that span of ingest time instead, for feeds whose
lateness is known to be bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import MONEY_SUM
from cartwheel.streaming.sinks import batch_writer, read_batches, state_on_disk

BATCH_SCHEMA = "order_id bigint, order_day date, total decimal(29,4), items bigint"


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Stream of changed orders (update output mode): each day of the order with the sum and
    number of its distinct items.  Copies of an item are identical, so a set holds them once."""
    days = orders.select("order_id", F.to_date("order_date").alias("day"), F.lit(None).cast(items.select(F.struct("item_id", "subtotal")).schema[0].dataType).alias("item"))
    rows = days.union(items.select("order_id", F.lit(None).cast("date"), F.struct("item_id", "subtotal")))
    held = rows.where("order_id is not null").groupBy("order_id").agg(F.collect_set("day").alias("days"), F.collect_set("item").alias("items"))
    total = F.aggregate(F.filter(F.col("items")["subtotal"], lambda s: s.isNotNull()), F.lit(None).cast(MONEY_SUM),
                        lambda total, s: (F.coalesce(total, F.lit(0)) + s).cast(MONEY_SUM))
    return held.where(F.size("items") > 0).select("order_id", F.explode("days").alias("order_day"), total.alias("total"), F.size("items").cast("bigint").alias("items"))


def revenue_pairs(orders: DataFrame, items: DataFrame, retention: str) -> DataFrame:
    """Stream of (order_day, item_id, subtotal): each distinct item once per day of its order.

    State is bounded by ``retention`` (e.g. ``"60 days"``): copies are de-duplicated
    within that window of ingest time, and an item is joined to its order only if the
    two arrived within ``retention`` of each other; rows outside the window are not counted.
    """
    days = (orders.select("order_id", F.to_date("order_date").alias("order_day"),
                          F.col("ingested_at").cast("timestamp").alias("o_at"))
            .withWatermark("o_at", retention).dropDuplicatesWithinWatermark(["order_id", "order_day"]))
    once = (items.select(F.col("order_id").alias("i_order_id"), "item_id", "subtotal",
                         F.col("ingested_at").cast("timestamp").alias("i_at"))
            .withWatermark("i_at", retention).dropDuplicatesWithinWatermark(["item_id"]))
    window = F.expr(f"INTERVAL {retention}")
    cond = ((F.col("i_order_id") == F.col("order_id"))
            & F.col("i_at").between(F.col("o_at") - window, F.col("o_at") + window))
    return once.join(days, cond).select("order_day", "item_id", "subtotal")


def start_daily_revenue_stream(spark: SparkSession, orders: DataFrame, items: DataFrame, table_path: str,
                               checkpoint: str, available_now: bool = True, retention: str | None = None):
    """Start the incremental daily revenue query; returns the StreamingQuery.

    ``orders`` and ``items`` are streaming DataFrames with the shop tables'
    columns.  Progress and operator state live in ``checkpoint``; each micro-batch's
    results are stored under ``table_path``.
    """
    def per_day(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.lit(None).cast("bigint").alias("order_id"), "order_day").agg(
            F.sum("subtotal").cast(MONEY_SUM).alias("total"), F.count("*").alias("items"))

    if retention is None:
        changes, result, mode = order_revenue(orders, items), lambda batch: batch, "update"
    else:
        changes, result, mode = revenue_pairs(orders, items, retention), per_day, "append"
    stream = changes.writeStream.foreachBatch(batch_writer(spark, table_path, result)).option(
        "checkpointLocation", checkpoint).outputMode(mode)
    stream = stream.trigger(availableNow=True) if available_now else stream
    with state_on_disk(spark):
        return stream.start()


def daily_revenue_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Revenue and items per order day, added up over what the micro-batches stored so far.

    Rows of an order replace those of earlier micro-batches; rows without an order id are
    sums of one micro-batch, which all count.
    """
    rows = read_batches(spark, table_path, BATCH_SCHEMA)
    own = F.when(F.col("order_id").isNull(), F.col("epoch")).alias("own")
    newest = rows.groupBy("stream", "order_id", own, "order_day").agg(F.max(F.struct("epoch", "total", "items")).alias("r"))
    return newest.groupBy("order_day").agg(F.sum("r.total").cast(MONEY_SUM).alias("total"), F.sum("r.items").alias("items"))
