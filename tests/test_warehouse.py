import datetime as dt
from decimal import Decimal as D

import pytest

from cartwheel.plans import warehouse
from tests.oracle import assert_same

CASES = [
    (warehouse.product_catalog_job, warehouse.PRODUCT_CATALOG_SQL),
    (warehouse.warehouse_orders_load_job, warehouse.WAREHOUSE_ORDERS_LOAD_SQL),
    (warehouse.warehouse_items_load_job, warehouse.WAREHOUSE_ITEMS_LOAD_SQL),
    (warehouse.order_lines_job, warehouse.ORDER_LINES_SQL),
    (warehouse.revenue_reconciliation_job, warehouse.REVENUE_RECONCILIATION_SQL),
    (warehouse.fact_quality_report_job, warehouse.FACT_QUALITY_REPORT_SQL),
    (warehouse.fact_load_latency_job, warehouse.FACT_LOAD_LATENCY_SQL),
    (warehouse.fact_incremental_load_job, warehouse.FACT_INCREMENTAL_LOAD_SQL),
    (warehouse.order_margin_job, warehouse.ORDER_MARGIN_SQL),
    (warehouse.web_category_sales_yearly_job, warehouse.WEB_CATEGORY_SALES_YEARLY_SQL),
    (warehouse.product_sales_by_channel_job, warehouse.PRODUCT_SALES_BY_CHANNEL_SQL),
    (warehouse.basket_size_distribution_job, warehouse.BASKET_SIZE_DISTRIBUTION_SQL),
    (warehouse.all_sales_lines_job, warehouse.ALL_SALES_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_reload_replaces_rows(spark, odd_dir):
    first = warehouse.warehouse_orders_load_job(spark, odd_dir).count()
    second = warehouse.warehouse_orders_load_job(spark, odd_dir).count()
    assert first == second


def test_fact_load_latency_small(spark):
    jan = dt.datetime(2023, 1, 10)
    rows = [
        ("SO1", 1, jan, dt.datetime(2023, 2, 9, 23, 59)),  # 30 days: not late
        ("SO1", 1, jan, dt.datetime(2023, 2, 9, 23, 59)),  # resent copy counts once
        ("SO1", 2, jan, dt.datetime(2023, 2, 10, 0, 1)),  # 31 days: late
        ("SO2", 1, jan, None),  # no load time yet
        ("SO3", 1, dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 3)),
    ]
    facts = spark.createDataFrame(rows, "order_number string, line_number int, order_date timestamp_ntz, "
                                        "loaded_at timestamp_ntz")
    got = {r.month: tuple(r)[1:] for r in warehouse.fact_load_latency(facts).collect()}
    assert got == {"2023-01": (3, 2, 1, 30.5, 31), "2023-02": (1, 1, 0, 2.0, 2)}


def test_basket_size_distribution_small(spark):
    facts = spark.createDataFrame(
        [("SO1", 1, 7, D("10")), ("SO1", 1, 7, D("10")),  # resent line counts once
         ("SO1", 2, 7, D("5")),  # same product twice: basket of one product
         ("SO2", 1, 7, D("1")), ("SO2", 2, 8, D("2")),
         ("SO3", 1, 9, None)],
        "order_number string, line_number int, product_id bigint, sales_amount decimal(19,4)")
    items = spark.createDataFrame(
        [(1, 100, 7, D("3")), (1, 100, 7, D("3")), (2, 101, 7, D("4")), (3, 101, 8, D("6")), (4, 101, 9, None)],
        "item_id bigint, order_id bigint, product_id bigint, subtotal decimal(19,4)")
    got = {(r.channel, r.products): (r.orders, r.total_value)
           for r in warehouse.basket_size_distribution(facts, items).collect()}
    assert got == {("web", 1): (2, D("15.0000")), ("web", 2): (1, D("3.0000")),
                   ("shop", 1): (1, D("3.0000")), ("shop", 3): (1, D("10.0000"))}
