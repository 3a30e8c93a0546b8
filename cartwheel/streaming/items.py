"""Item stream de-duplication and hourly new-order counts with watermarks.

Both rely on event-time watermarks so their state stays bounded: a resent
item copy arrives within an hour of the first, so item ids are remembered for
an hour of ingest time; an hour of order time is closed, emitted and
forgotten once the watermark passes it by the lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "subtotal", "price", "ingested_at"]


def dedup_items(items: DataFrame, copy_window: str = "1 hour") -> DataFrame:
    """Each item id once; copies arriving within ``copy_window`` are dropped."""
    # Watermarks need a zoned timestamp; the session runs in UTC, so the
    # instant equals the stored wall-clock time.
    return (items.select(*ITEM_COLUMNS, F.col("ingested_at").cast("timestamp").alias("_arrived"))
            .withWatermark("_arrived", copy_window)
            .dropDuplicatesWithinWatermark(["item_id"])
            .select(*ITEM_COLUMNS))


def start_item_dedup_stream(items: DataFrame, sink_path: str, checkpoint: str, copy_window: str = "1 hour",
                            available_now: bool = True):
    """Append each new item once to the Parquet table at ``sink_path``.

    The file sink commits every micro-batch in its metadata log together with
    the checkpoint, so a restart never writes an item twice.
    """
    stream = (dedup_items(items, copy_window).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append"))
    stream = stream.trigger(availableNow=True) if available_now else stream
    return stream.start()


def hourly_new_orders(orders: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """New orders per hour of order time, each hour emitted once it is closed.

    An order is new on its first status row; later rows of the same order are
    de-duplicated within the watermark and count nothing.  Orders whose time
    is behind the watermark when they arrive are too late and are not counted.
    """
    firsts = (orders.select("order_id", F.col("order_date").cast("timestamp").alias("order_time"))
              .withWatermark("order_time", lateness)
              .dropDuplicatesWithinWatermark(["order_id"]))
    counts = firsts.groupBy(F.window("order_time", "1 hour")).agg(F.count(F.lit(1)).alias("orders"))
    return counts.select(F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
                         F.col("window.end").cast("timestamp_ntz").alias("hour_end"), "orders")


def start_hourly_orders_stream(orders: DataFrame, sink_path: str, checkpoint: str, lateness: str = "2 hours",
                               available_now: bool = True):
    """Append closed hours with their new-order counts to a Parquet table."""
    stream = (hourly_new_orders(orders, lateness).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint).outputMode("append"))
    stream = stream.trigger(availableNow=True) if available_now else stream
    return stream.start()


def read_sink(spark: SparkSession, sink_path: str, schema) -> DataFrame:
    """Committed rows of a streaming Parquet sink (only files in its log)."""
    return spark.read.schema(schema).parquet(sink_path)
