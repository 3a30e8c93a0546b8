"""Business rules on small invented rows (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from cartwheel.plans import customers, revenue, warehouse

ORDERS = "order_id bigint, order_date timestamp_ntz, customer_id bigint, status string, " \
         "updated_at timestamp_ntz, ingested_at timestamp_ntz"
ITEMS = "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal decimal(19,4), " \
        "price decimal(19,4), ingested_at timestamp_ntz"


def _t(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


def _shop(spark):
    orders = spark.createDataFrame([
        (1, _t(5, 9), 100, "PENDING", _t(5, 9), _t(5, 9)),
        (1, _t(5, 9), 100, " complete", _t(6, 1), _t(6, 2)),
        (2, _t(5, 17), 101, "CLOSED", _t(5, 18), _t(5, 18)),
        (3, _t(6, 0), None, "CANCELED", _t(6, 1), _t(6, 1)),
    ], ORDERS)
    items = spark.createDataFrame([
        # item 1 is also an order id: joining on it would attach it to order 1
        (1, 2, 10, 3, Decimal("30.0003"), Decimal("10.0001"), _t(5, 18)),
        (1, 2, 10, 3, Decimal("30.0003"), Decimal("10.0001"), _t(5, 19)),  # resent copy
        (7, 1, 11, 1, Decimal("0.0001"), Decimal("0.0001"), _t(5, 10)),
        (8, 1, 12, 2, None, Decimal("5.0000"), _t(5, 10)),
        (9, 99, 13, 1, Decimal("1.0000"), Decimal("1.0000"), _t(5, 10)),  # orphan
    ], ITEMS)
    return orders, items


def test_daily_revenue_joins_on_order_id_and_counts_items_once(spark):
    orders, items = _shop(spark)
    rows = {r["order_day"]: (r["total"], r["items"]) for r in revenue.daily_revenue(orders, items).collect()}
    # Orders 1 and 2 are both on 5 January, at different times of day.
    assert rows == {dt.date(2023, 1, 5): (Decimal("30.0004"), 3)}


def test_price_total_sums_unit_prices(spark):
    orders, items = _shop(spark)
    row = revenue.price_total_on_date(orders, items, dt.date(2023, 1, 5)).first()
    assert row["price_total"] == Decimal("15.0002") and row["items"] == 3
    assert revenue.price_total_on_date(orders, items, dt.date(2023, 1, 7)).count() == 0


def test_wrong_key_join_is_reported(spark):
    orders, items = _shop(spark)
    row = revenue.item_id_mismatch_check(orders, items).first()
    assert row["correct_total"] == Decimal("30.0004") and row["wrong_total"] == Decimal("30.0003")


def test_exact_money_on_many_partitions(spark):
    amounts = [Decimal("0.1000")] * 999 + [Decimal("0.0001")]
    facts = spark.createDataFrame([(i % 3, a) for i, a in enumerate(amounts)],
                                  "customer_id bigint, product_cost decimal(19,4)").repartition(7)
    total = sum(r["total"] for r in customers.customer_totals(facts).collect())
    assert total == Decimal("99.9001")


def _web(spark):
    shoppers = spark.createDataFrame([
        (11000, "Guest", None, "Checkout", "M", "g@x.test", _t(1)),
        (11001, "Ann", "NULL", "Lee", " f", "A@X.test ", _t(1)),
        (11002, "Bo", None, "Kim", "M", "a@x.test", _t(1)),
        (11003, "Cy", None, "Ng", None, None, _t(1)),  # no sales
    ], "customer_id bigint, first_name string, middle_name string, last_name string, gender string, "
       "email string, created_at timestamp_ntz")
    facts = spark.createDataFrame([
        ("SO1", 1, _t(2), 11001, 5, 1, Decimal("2.0000"), Decimal("2.0000"), Decimal("1.5000"), _t(3)),
        ("SO1", 1, _t(2), 11001, 5, 1, Decimal("2.0000"), Decimal("2.0000"), Decimal("1.5000"), _t(3)),
        ("SO2", 1, _t(2), 11002, 6, 1, Decimal("4.0000"), Decimal("4.0000"), Decimal("3.0000"), _t(3)),
        ("SO3", 1, _t(2), 11000, 6, 1, Decimal("4.0000"), Decimal("4.0000"), Decimal("3.0000"), _t(3)),
        ("SO4", 1, _t(2), 11009, 7, 1, Decimal("9.0000"), Decimal("9.0000"), Decimal("8.0000"), _t(3)),
    ], "order_number string, line_number int, order_date timestamp_ntz, customer_id bigint, product_id bigint, "
       "quantity int, unit_price decimal(19,4), sales_amount decimal(19,4), product_cost decimal(19,4), "
       "loaded_at timestamp_ntz")
    return shoppers, facts


def test_customer_totals_keep_duplicates_and_unknown_customers(spark):
    shoppers, facts = _web(spark)
    totals = {r["customer_id"]: r["total"] for r in customers.customer_totals(facts).collect()}
    assert totals == {11001: Decimal("3.0000"), 11002: Decimal("3.0000"), 11000: Decimal("3.0000"),
                      11009: Decimal("8.0000")}
    named = [r["customer_id"] for r in customers.customer_totals_named(shoppers, facts).collect()]
    assert named == [11000, 11001, 11002]  # ties ordered by id, unknown 11009 dropped


def test_export_pairs_every_sale_with_its_customer(spark):
    shoppers, facts = _web(spark)
    rows = customers.customer_sales(shoppers, facts).collect()
    assert len(rows) == 4 and {r["customer_id"] for r in rows} == {11000, 11001, 11002}


def test_clean_shoppers_rules(spark):
    shoppers, _ = _web(spark)
    rows = {r["customer_id"]: r for r in customers.clean_shoppers(shoppers).collect()}
    assert rows[11001]["middle_name"] is None and rows[11001]["gender"] == "F"
    assert rows[11001]["email"] == "a@x.test"
    shared = customers.shared_email_accounts(shoppers).collect()
    assert [(r["email"], r["customer_ids"]) for r in shared] == [("a@x.test", [11001, 11002])]


def test_derived_orders_and_items_keep_totals(spark):
    _, facts = _web(spark)
    derived_orders = warehouse.derive_orders(facts)
    items = warehouse.derive_items(facts)
    assert sorted(r["item_id"] for r in items.collect()) == [1, 2, 3, 4, 5]
    lines = warehouse.order_lines(derived_orders, items)
    assert lines.count() == facts.count()
    total = sum(r["subtotal"] for r in lines.collect())
    assert total == sum(r["sales_amount"] for r in facts.collect())


def test_sql_over_views_matches_dataframe_job(spark, sf_dir):
    from cartwheel.sources.tables import register_views

    register_views(spark, sf_dir, ["retail_orders", "retail_order_items"])
    sql = spark.sql("""
        SELECT d.order_day, CAST(SUM(i.subtotal) AS DECIMAL(29,4)) AS total, COUNT(*) AS items
        FROM (SELECT DISTINCT item_id, order_id, subtotal FROM Retail_Order_Items) i
        JOIN (SELECT DISTINCT order_id, to_date(order_date) AS order_day FROM RETAIL_ORDERS) d
          ON i.order_id = d.order_id
        GROUP BY d.order_day""")
    job = revenue.daily_revenue_job(spark, sf_dir)
    assert sorted(sql.collect()) == sorted(job.collect())
