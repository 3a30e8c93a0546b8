import datetime as dt
from decimal import Decimal as D

import pytest

from cartwheel.plans import revenue
from tests.oracle import assert_same

CASES = [
    (revenue.daily_revenue_job, revenue.DAILY_REVENUE_SQL),
    (revenue.revenue_on_date_job, revenue.REVENUE_ON_DATE_SQL),
    (revenue.price_total_on_date_job, revenue.PRICE_TOTAL_ON_DATE_SQL),
    (revenue.monthly_revenue_job, revenue.MONTHLY_REVENUE_SQL),
    (revenue.revenue_trend_job, revenue.REVENUE_TREND_SQL),
    (revenue.category_revenue_monthly_job, revenue.CATEGORY_REVENUE_MONTHLY_SQL),
    (revenue.product_quantity_job, revenue.PRODUCT_QUANTITY_SQL),
    (revenue.top_products_by_category_job, revenue.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (revenue.late_item_report_job, revenue.LATE_ITEM_REPORT_SQL),
    (revenue.item_id_mismatch_check_job, revenue.ITEM_ID_MISMATCH_CHECK_SQL),
    (revenue.multi_unit_items_job, revenue.MULTI_UNIT_ITEMS_SQL),
    (revenue.item_units_job, revenue.ITEM_UNITS_SQL),
    (revenue.average_item_value_job, revenue.AVERAGE_ITEM_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("base_fixture,duck_fixture", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_discount_by_month(request, spark, base_fixture, duck_fixture):
    base = request.getfixturevalue(base_fixture)
    con = request.getfixturevalue(duck_fixture)
    assert_same(revenue.discount_by_month_job(spark, base), con, revenue.DISCOUNT_BY_MONTH_SQL)


def test_top_products_by_category_small(spark):
    products = spark.createDataFrame(
        [(p, f"Product {p}", 1 if p <= 7 else None) for p in range(1, 10)],
        "product_id bigint, product_name string, subcategory_id int")
    subcategories = spark.createDataFrame([(1, 10, "Road Bikes")],
                                          "subcategory_id int, category_id int, subcategory_name string")
    categories = spark.createDataFrame([(10, "Bikes")], "category_id int, category_name string")
    # Revenue per product 1..7 in "Bikes": 2 and 3 tie, 7 has only a null subtotal.
    amounts = {1: "5", 2: "30", 3: "30", 4: "10", 5: "20", 6: "1", 7: None}
    rows = [(100 + p, 1000 + p, p, 1, None if a is None else D(a)) for p, a in amounts.items()]
    rows.append(rows[1])  # a resent copy of product 2's item counts once
    rows.append((200, 2000, 8, 2, D("7")))  # no subcategory
    rows.append((201, 2001, 99, 1, D("3")))  # not in the product table
    items = spark.createDataFrame(rows, "item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                        "subtotal decimal(19,4)")
    got = [tuple(r) for r in revenue.top_products_by_category(items, products, subcategories, categories, k=5)
           .orderBy("category_name", "rank").collect()]
    assert got == [
        ("Bikes", 1, 2, "Product 2", D("30.0000"), 1),
        ("Bikes", 2, 3, "Product 3", D("30.0000"), 1),
        ("Bikes", 3, 5, "Product 5", D("20.0000"), 1),
        ("Bikes", 4, 4, "Product 4", D("10.0000"), 1),
        ("Bikes", 5, 1, "Product 1", D("5.0000"), 1),
        ("Unassigned", 1, 8, "Product 8", D("7.0000"), 2),
        ("Unassigned", 2, 99, None, D("3.0000"), 1),
    ]


def test_revenue_trend_small(spark):
    days = {1: dt.datetime(2023, 1, 30, 10), 2: dt.datetime(2023, 1, 31, 23), 3: dt.datetime(2023, 2, 1, 1),
            4: dt.datetime(2023, 2, 6), 5: dt.datetime(2023, 2, 8), 6: dt.datetime(2023, 2, 9)}
    orders_df = spark.createDataFrame([(o, d, 1, "CLOSED", d, d) for o, d in days.items()],
                                      "order_id bigint, order_date timestamp_ntz, customer_id bigint, "
                                      "status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    item_rows = [(10, 1, D("1")), (11, 2, D("2")), (11, 2, D("2")), (12, 3, D("4")), (13, 4, D("8")),
                 (14, 5, D("16")), (15, 6, None)]
    items_df = spark.createDataFrame([(i, o, 1, 1, s, s) for i, o, s in item_rows],
                                     "item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                     "subtotal decimal(19,4), price decimal(19,4)")
    got = [tuple(r) for r in revenue.revenue_trend(orders_df, items_df).orderBy("order_day").collect()]
    assert got == [
        (dt.date(2023, 1, 30), D("1.0000"), D("1.0000"), D("1.0000")),
        (dt.date(2023, 1, 31), D("2.0000"), D("3.0000"), D("3.0000")),
        (dt.date(2023, 2, 1), D("4.0000"), D("4.0000"), D("7.0000")),
        (dt.date(2023, 2, 6), D("8.0000"), D("12.0000"), D("14.0000")),
        (dt.date(2023, 2, 8), D("16.0000"), D("28.0000"), D("24.0000")),  # Feb 2-8: 8 + 16
        (dt.date(2023, 2, 9), None, D("28.0000"), D("24.0000")),
    ]
