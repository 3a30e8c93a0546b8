"""Forecasts of product demand and returning customers, and customer segments.

Each is fitted on the past of the given data: what a forecast would have said at earlier
days is held against what came then.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.shop import current_status, items_once_by_order
from cartwheel.schemas import MONEY_SUM
from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources.tables import Tables

DEMAND_FROM = dt.date(2024, 12, 4)
RETURNS_FROM = dt.date(2024, 10, 3)
PERIOD = 28  # days of a demand forecast
YEAR = 13  # periods in a year
TESTED = 6  # earlier periods on which the demand forecast is fitted
RETURN_DAYS = 90


def _mean(units: Column, first: int, count: int) -> Column:
    return F.aggregate(F.slice(units, first, count), F.lit(0.0), lambda total, q: total + q) / count


def product_demand_forecast(facts: DataFrame, first_day: dt.date = DEMAND_FROM) -> DataFrame:
    """Units of each product that the web shop will sell in the 28 days from ``first_day`` on.

    A product's forecast is a weighted sum of its sales in the last period, in the last
    three, and in the last year times the season: how the same period a year ago compared
    with the year before it, over all products.  The weights fit the last six periods
    best, by least squares.  Only sales before ``first_day`` are used.
    """
    once = facts.select("order_number", "line_number", "order_date", "product_id", "quantity").where(F.col("order_date") < F.lit(first_day))
    once = once.dropDuplicates(["order_number", "line_number"])
    # Periods count back from the first day: 0 is the forecast, 1 the last period.
    ago = F.ceil(F.datediff(F.lit(first_day), F.to_date("order_date")) / PERIOD)
    periods = TESTED + 1 + 2 * YEAR
    units = F.array(*[F.sum(F.when(F.col("ago") == i, F.col("quantity")).otherwise(0)).cast("double") for i in range(1, periods + 1)])
    products = once.withColumn("ago", ago).groupBy("product_id").agg(units.alias("units"))
    totals = products.agg(*[F.sum(F.col("units")[i]) for i in range(periods)]).first()
    totals = np.array([float(total or 0) for total in totals])

    def features(period: int) -> list[Column]:
        """What is known of a product when ``period`` begins; units[period] is the one before."""
        year_before = totals[period + YEAR : period + 2 * YEAR].mean()
        season = totals[period + YEAR - 1] / year_before if year_before else 1.0
        return [F.col("units")[period], _mean(F.col("units"), period + 1, 3), _mean(F.col("units"), period + 1, YEAR) * float(season)]

    tested = F.explode(F.array(*[F.struct(F.array(*features(k)).alias("x"), F.col("units")[k - 1].alias("y")) for k in range(1, TESTED + 1)]))
    rows = products.select(tested.alias("t")).select("t.*")
    x, y = [F.col("x")[i] for i in range(3)], F.col("y")
    sums = rows.agg(*[F.sum(a * b) for a in x for b in [*x, y]]).first()
    sums = np.array([float(s or 0) for s in sums]).reshape(3, 4)
    # A small constant on the diagonal draws the weights to the plain mean of the features.
    ridge = np.eye(3) * (1 + 0.01 * sums[:, :3].diagonal())
    weights = np.linalg.solve(sums[:, :3] + ridge, sums[:, 3] + ridge @ np.full(3, 1 / 3))
    forecast = sum((float(w) * f for w, f in zip(weights, features(0))), F.lit(0.0))
    return products.select("product_id", F.greatest(forecast, F.lit(0.0)).alias("units"))


def _habits(orders: DataFrame, until: dt.date) -> DataFrame:
    """Per customer known before ``until``: the days since the last order and the number
    of days with orders, as logarithms."""
    known = orders.where((F.col("order_date") < F.lit(until)) & (F.col("ingested_at") < F.lit(until)))
    days = known.select("customer_id", F.to_date("order_date").alias("day")).distinct()
    since, often = F.log1p(F.datediff(F.lit(until), F.max("day"))), F.log(F.count("*").cast("double"))
    return days.groupBy("customer_id").agg(array_to_vector(F.array(since, often)).alias("habits"))


def customer_return_forecast(orders: DataFrame, first_day: dt.date = RETURNS_FROM) -> DataFrame:
    """The chance that each customer orders again in the 90 days from ``first_day`` on.

    A logistic regression on how recently and how often customers had ordered 90 days
    earlier learns who came back since, and is applied to the customers of today.  Only
    rows that lie, and arrived, before ``first_day`` are used.  Without customers 90 days
    earlier, every chance is one half.
    """
    known = orders.where("customer_id is not null").where((F.col("order_date") < F.lit(first_day)) & (F.col("ingested_at") < F.lit(first_day)))
    earlier = first_day - dt.timedelta(days=RETURN_DAYS)
    returned = known.where(F.col("order_date") >= F.lit(earlier)).select("customer_id", F.lit(1.0).alias("returned")).distinct()
    past = _habits(known, earlier).join(returned, "customer_id", "left").fillna(0.0, "returned")
    today = _habits(known, first_day)
    if past.isEmpty():
        return today.select("customer_id", F.lit(0.5).alias("chance"))
    model = LogisticRegression(featuresCol="habits", labelCol="returned", probabilityCol="chances", regParam=0.001).fit(past)
    return model.transform(today).select("customer_id", vector_to_array("chances")[1].alias("chance"))


def customer_segments(orders: DataFrame, items: DataFrame, segments: int = 5) -> DataFrame:
    """Customers divided into ``segments`` groups of similar buying behaviour.

    Behaviour is the days since the last order, the number of orders and the revenue, as
    logarithms of equal spread; k-means finds the groups.
    """
    paid = items_once_by_order(items, "subtotal").groupBy("order_id").agg(F.sum("subtotal").alias("revenue"))
    own = current_status(orders).where("customer_id is not null").join(paid, "order_id", "left")
    customers = own.groupBy("customer_id").agg(
        F.max(F.to_date("order_date")).alias("last"), F.count("*").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    # Every pass below reads one stored row per customer instead of all orders and items.
    ensure_checkpoint_dir(orders.sparkSession)
    customers = customers.checkpoint()
    latest = customers.agg(F.max("last")).first()[0]
    values = ["recency_days", "orders", "revenue"]
    customers = customers.withColumn("recency_days", F.datediff(F.lit(latest), "last")).select("customer_id", *values)
    if latest is None:
        return customers.withColumn("segment", F.lit(1))
    scaled = [F.log1p(F.greatest(F.col(v).cast("double"), F.lit(0.0))) for v in values]
    spread = customers.agg(*[f(v) for v in scaled for f in (F.avg, F.stddev_pop)]).first()
    place = F.array(*[(v - spread[2 * i]) / (spread[2 * i + 1] or 1.0) for i, v in enumerate(scaled)])
    # Rows in order of their id, so that the groups do not depend on how the table is stored.
    placed = customers.withColumn("place", array_to_vector(place))
    model = KMeans(k=segments, featuresCol="place", predictionCol="segment", seed=1, maxIter=100, tol=1e-6).fit(placed)
    return model.transform(placed).select("customer_id", *values, (F.col("segment") + 1).cast("int").alias("segment"))


def product_demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return product_demand_forecast(Tables(spark, base).order_facts)


def customer_return_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_return_forecast(Tables(spark, base).retail_orders)


def customer_segments_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_segments(t.retail_orders, t.retail_order_items)
