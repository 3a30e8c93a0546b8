"""Current order status kept up to date from the stream of status rows.

A streaming aggregation per order id keeps, in Spark's state store, the
newest row seen (by update time, then ingest time) and the set of distinct
update times.  In update mode each micro-batch emits the orders whose
aggregate changed; those rows are merged into a stored table keyed by order
id, which rewrites the months of these orders.  A late row older than the stored status adds to
the version count but never replaces the status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.tables import PartitionedTable
from cartwheel.plans.shop import current_row_struct
from cartwheel.streaming.sinks import setting, state_on_disk

CURRENT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("versions", T.LongType()),
])


def current_status_changes(orders: DataFrame) -> DataFrame:
    """Stream of changed current rows per order id (update output mode)."""
    agg = orders.groupBy("order_id").agg(
        F.max(current_row_struct()).alias("r"),
        F.collect_set("updated_at").alias("times"))
    return agg.select(
        "order_id", F.col("r.order_date").alias("order_date"), F.col("r.customer_id").alias("customer_id"),
        F.col("r.status").alias("status"), F.col("r.u").alias("updated_at"),
        F.size("times").cast("bigint").alias("versions"))


def _table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, T.StructType([*CURRENT_SCHEMA.fields, T.StructField("month", T.StringType())]), "month")


def start_status_upsert_stream(spark: SparkSession, orders: DataFrame, table_path: str, checkpoint: str,
                               available_now: bool = True):
    """Start the status upsert query over the streaming ``orders`` DataFrame."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        # Update mode emits each changed order once per micro-batch, with its full
        # aggregate, so the incoming row always wins and a replayed batch changes nothing.
        # Streams turn adaptive execution off, without which every task adds a small file to each month.
        with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            _table(spark, table_path).merge(batch.withColumn("month", F.date_format("order_date", "yyyy-MM")), ["order_id"])

    stream = current_status_changes(orders).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint).outputMode("update")
    stream = stream.trigger(availableNow=True) if available_now else stream
    with state_on_disk(spark):
        return stream.start()


def current_status_table(spark: SparkSession, table_path: str) -> DataFrame:
    return _table(spark, table_path).rows().select(CURRENT_SCHEMA.names)
