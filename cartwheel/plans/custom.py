"""Jobs built on caller-supplied Python: per-partition summaries and a keyed
merge with a caller's associative function."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.caller import apply_aggregate, map_partitions
from cartwheel.schemas import MONEY
from cartwheel.sources.files import infer_delimited_lines
from cartwheel.sources.tables import Tables

PARTITION_SUMMARY = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("min_item_id", T.LongType()),
    T.StructField("max_item_id", T.LongType()),
])


def summarise_partition(partition_id: int | None, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows, units and item id range of one partition (batches streamed, not held)."""
    rows = units = 0
    lo = hi = None
    for pdf in batches:
        if not len(pdf):
            continue
        rows += len(pdf)
        units += int(pdf["quantity"].sum())
        lo = int(pdf["item_id"].min()) if lo is None else min(lo, int(pdf["item_id"].min()))
        hi = int(pdf["item_id"].max()) if hi is None else max(hi, int(pdf["item_id"].max()))
    yield pd.DataFrame([{"partition_id": partition_id, "rows": rows, "units": units,
                         "min_item_id": lo, "max_item_id": hi}])


def per_partition_summaries(items: DataFrame, numbered: bool = True) -> DataFrame:
    """One summary row per data partition of the item table, with its number or without."""
    rows = items.select("item_id", "quantity")
    if numbered:
        return map_partitions(rows, summarise_partition, PARTITION_SUMMARY, with_index=True)
    return map_partitions(rows, lambda batches: summarise_partition(None, batches), PARTITION_SUMMARY)


PRICE_RANGE = T.StructType([
    T.StructField("min_price", MONEY),
    T.StructField("max_price", MONEY),
    T.StructField("rows", T.LongType()),
])


def price_range_init(pdf: pd.DataFrame) -> pd.DataFrame:
    """Each item row as an accumulator: (price, price, 1)."""
    return pd.DataFrame({"product_id": pdf["product_id"], "min_price": pdf["price"],
                         "max_price": pdf["price"], "rows": 1})


def price_range_merge(acc: pd.DataFrame) -> dict:
    """Associative, commutative merge of accumulators of one product."""
    return {"min_price": acc["min_price"].min(), "max_price": acc["max_price"].max(),
            "rows": int(acc["rows"].sum())}


def product_price_range(items: DataFrame) -> DataFrame:
    """Per product: lowest and highest unit price and row count (copies included),
    merged with a caller function in partial, salted and final steps."""
    return apply_aggregate(items.select("product_id", "price"), ["product_id"],
                           price_range_init, price_range_merge, PRICE_RANGE)


def inferred_customer_read(raw_lines: DataFrame, folder: str = "exports/customers/") -> DataFrame:
    """Customer TSV export lines read with header names and inferred types."""
    lines = raw_lines.where(F.col("file_name").startswith(folder))
    return infer_delimited_lines(lines, sep="\t")


def per_partition_summaries_job(spark: SparkSession, base: str) -> DataFrame:
    return per_partition_summaries(Tables(spark, base).retail_order_items)


def product_price_range_job(spark: SparkSession, base: str) -> DataFrame:
    return product_price_range(Tables(spark, base).retail_order_items)


def inferred_customer_read_job(spark: SparkSession, base: str) -> DataFrame:
    return inferred_customer_read(Tables(spark, base).raw_lines)


PRODUCT_PRICE_RANGE_SQL = """
SELECT product_id, MIN(price) AS min_price, MAX(price) AS max_price, COUNT(*) AS rows
FROM retail_order_items GROUP BY product_id
"""
