"""Forecasts are held against what came, and do not look ahead; segments are close groups."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.plans import forecasts
from cartwheel.sources.tables import Tables


@pytest.fixture(params=["sf_dir", "odd_dir"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def test_demand_is_closer_than_the_last_period(tables):
    first = forecasts.DEMAND_FROM
    lines = tables.order_facts.dropDuplicates(["order_number", "line_number"])
    units = lambda start: {r[0]: r[1] for r in lines.where(F.col("order_date") >= F.lit(start)).where(
        F.col("order_date") < F.lit(start + dt.timedelta(days=28))).groupBy("product_id").agg(F.sum("quantity")).collect()}
    actual, before = units(first), units(first - dt.timedelta(days=28))
    found = {r.product_id: r.units for r in forecasts.product_demand_forecast(tables.order_facts).collect()}
    assert set(found) == {r[0] for r in lines.where(F.col("order_date") < F.lit(first)).select("product_id").distinct().collect()}
    assert min(found.values()) >= 0
    error = lambda guess: sum((guess.get(p, 0) - actual.get(p, 0)) ** 2 for p in found)
    print(error(found), error(before))
    assert error(found) <= error(before)
    past = forecasts.product_demand_forecast(tables.order_facts.where(F.col("order_date") < F.lit(first)))
    assert {r.product_id: r.units for r in past.collect()} == pytest.approx(found)


def test_returning_customers_are_told_apart(tables):
    first = forecasts.RETURNS_FROM
    orders = tables.retail_orders
    found = {r.customer_id: r.chance for r in forecasts.customer_return_forecast(orders).collect()}
    known = orders.where("customer_id is not null").where((F.col("order_date") < F.lit(first)) & (F.col("ingested_at") < F.lit(first)))
    assert set(found) == {r[0] for r in known.select("customer_id").distinct().collect()}
    period = orders.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(first + dt.timedelta(days=90))))
    returned = {r[0] for r in period.select("customer_id").distinct().collect()}
    chance, outcome = np.array(list(found.values())), np.array([c in returned for c in found], float)
    print(((chance - outcome) ** 2).mean(), outcome.var())
    assert ((chance - outcome) ** 2).mean() <= 0.9 * outcome.var() and 0 <= chance.min() and chance.max() <= 1
    again = {r.customer_id: r.chance for r in forecasts.customer_return_forecast(known).collect()}
    assert again == pytest.approx(found)


def test_segments_are_close_groups(tables):
    rows = forecasts.customer_segments(tables.retail_orders, tables.retail_order_items).collect()
    place = np.log1p(np.maximum([[r.recency_days, r.orders, float(r.revenue)] for r in rows], 0))
    place = (place - place.mean(0)) / place.std(0)
    segment = np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4, 5}
    centres = np.array([place[segment == s].mean(0) for s in range(1, 6)])
    distance = ((place[:, None] - centres) ** 2).sum(2)
    assert (distance.argmin(1) + 1 == segment).mean() >= 0.99
    print(distance[np.arange(len(rows)), segment - 1].sum() / (place**2).sum())
    assert distance[np.arange(len(rows)), segment - 1].sum() <= 0.3 * (place**2).sum()


def test_empty_tables_give_no_rows(spark, sf_dir):
    t = Tables(spark, sf_dir)
    assert forecasts.product_demand_forecast(t.order_facts.limit(0)).count() == 0
    assert forecasts.customer_return_forecast(t.retail_orders.limit(0)).count() == 0
    assert forecasts.customer_segments(t.retail_orders.limit(0), t.retail_order_items).count() == 0


def test_segments_add_up_orders_and_items_only_once(spark, tmp_path):
    day = dt.datetime(2024, 1, 5)
    spark.createDataFrame([(i, day + dt.timedelta(days=i), i % 9, "NEW", day, day) for i in range(30)],
                          "order_id long, order_date timestamp_ntz, customer_id long, status string, updated_at timestamp_ntz, ingested_at timestamp_ntz"
                          ).write.parquet(f"{tmp_path}/orders")
    spark.createDataFrame([(i, i, Decimal(i)) for i in range(30)], "item_id long, order_id long, subtotal decimal(19,4)").write.parquet(f"{tmp_path}/items")
    found = forecasts.customer_segments(spark.read.parquet(f"{tmp_path}/orders"), spark.read.parquet(f"{tmp_path}/items"))
    assert found.count() == 9 and found.inputFiles() == []
