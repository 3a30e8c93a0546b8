import datetime as dt
from decimal import Decimal as D

import pytest

from cartwheel.plans import customers
from tests.oracle import assert_same

CASES = [
    (customers.customer_totals_job, customers.CUSTOMER_TOTALS_SQL),
    (customers.customer_purchases_job, customers.CUSTOMER_PURCHASES_SQL),
    (customers.customer_sales_below_job, customers.CUSTOMER_SALES_BELOW_SQL),
    (customers.customer_sales_export_job, customers.CUSTOMER_SALES_EXPORT_SQL),
    (customers.clean_shoppers_job, customers.CLEAN_SHOPPERS_SQL),
    (customers.shopper_snapshot_parquet_job, customers.SHOPPER_SNAPSHOT_PARQUET_SQL),
    (customers.shared_email_accounts_job, customers.SHARED_EMAIL_ACCOUNTS_SQL),
    (customers.customers_in_both_channels_job, customers.CUSTOMERS_IN_BOTH_CHANNELS_SQL),
    (customers.customer_channel_summary_job, customers.CUSTOMER_CHANNEL_SUMMARY_SQL),
    (customers.customer_extract_job, customers.CUSTOMER_EXTRACT_SQL),
    (customers.sales_extract_job, customers.SALES_EXTRACT_SQL),
    (customers.customer_product_lists_job, customers.CUSTOMER_PRODUCT_LISTS_SQL),
    (customers.monthly_active_customers_job, customers.MONTHLY_ACTIVE_CUSTOMERS_SQL),
]
ORDERED = [
    (customers.customer_totals_named_job, customers.CUSTOMER_TOTALS_NAMED_SQL),
    (customers.lowest_customer_totals_job, customers.LOWEST_CUSTOMER_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_reports_keep_their_order(spark, sf_dir, duck, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, sf_dir), duck, sql, check_order=True)
    assert_same(job(spark, odd_dir), duck_odd, sql, check_order=True)


def test_clean_shoppers_is_idempotent(spark, odd_dir):
    from cartwheel.sources.tables import read_table

    once = customers.clean_shoppers(read_table(spark, odd_dir, "shoppers"))
    twice = customers.clean_shoppers(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_export_refuses_existing_run(spark, odd_dir, tmp_path):
    from cartwheel.sources.tables import read_table

    shoppers = read_table(spark, odd_dir, "shoppers")
    facts = read_table(spark, odd_dir, "order_facts")
    base = str(tmp_path / "exports")
    customers.customer_sales_export(spark, shoppers, facts, base, "20250101T000000.000Z")
    with pytest.raises(Exception):
        customers.customer_sales_export(spark, shoppers, facts, base, "20250101T000000.000Z")
    second = customers.customer_sales_export(spark, shoppers, facts, base, "20250101T000000.001Z")
    assert second.count() > 0


def test_customer_sales_pairs_every_line(spark, sf_dir, duck):
    from cartwheel.sources.tables import read_table

    shoppers = read_table(spark, sf_dir, "shoppers")
    facts = read_table(spark, sf_dir, "order_facts")
    assert_same(customers.customer_sales(shoppers, facts), duck, customers.CUSTOMER_SALES_EXPORT_SQL)


def test_customer_channel_summary_small(spark):
    day = dt.datetime(2023, 4, 1)
    facts = spark.createDataFrame(
        [("SO1", 1, 1, D("10")), ("SO1", 1, 1, D("10")),  # resent line counts once
         ("SO1", 2, 1, D("5")), ("SO2", 1, 1, None),
         ("SO3", 1, 2, D("7")),
         ("SO4", 1, None, D("99"))],  # no customer: left out
        "order_number string, line_number int, customer_id bigint, sales_amount decimal(19,4)")
    orders_df = spark.createDataFrame(
        [(100, day, 2, "PENDING"), (100, day, 2, "COMPLETE"),  # two status rows, one order
         (101, day, 3, "CLOSED"),
         (102, day, 3, "CLOSED"),  # no items: not a shop order with items
         (103, day, None, "CLOSED")],
        "order_id bigint, order_date timestamp_ntz, customer_id bigint, status string")
    items_df = spark.createDataFrame(
        [(1, 100, D("3")), (1, 100, D("3")), (2, 100, D("4")), (3, 101, None), (4, 103, D("50"))],
        "item_id bigint, order_id bigint, subtotal decimal(19,4)")
    got = {r.customer_id: tuple(r)[1:] for r in
           customers.customer_channel_summary(facts, orders_df, items_df).collect()}
    assert got == {
        1: ("web", 2, D("15.0000"), 0, D("0.0000")),
        2: ("both", 1, D("7.0000"), 1, D("7.0000")),
        3: ("shop", 0, D("0.0000"), 1, D("0.0000")),
    }
