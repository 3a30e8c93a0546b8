"""Canonical types and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Money is exact: every amount is decimal(19,4) and sums widen to decimal(29,4).
MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(29, 4)
MONEY_DIFF = T.DecimalType(30, 4)

ORDER_STATUSES = (
    "CLOSED", "COMPLETE", "PENDING", "PENDING_PAYMENT", "PROCESSING",
    "ON_HOLD", "CANCELED", "SUSPECTED_FRAUD", "PAYMENT_REVIEW",
)

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("subtotal", MONEY),
    T.StructField("price", MONEY),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("email", T.StringType()),
])

SALES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("total", MONEY),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])
