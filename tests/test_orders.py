import datetime as dt
from decimal import Decimal as D

import pytest

from cartwheel.plans import orders
from tests.oracle import assert_same

CASES = [
    (orders.current_order_status_job, orders.CURRENT_ORDER_STATUS_SQL),
    (orders.order_status_labels_job, orders.ORDER_STATUS_LABELS_SQL),
    (orders.status_counts_job, orders.STATUS_COUNTS_SQL),
    (orders.orders_on_day_job, orders.ORDERS_ON_DAY_SQL),
    (orders.orders_without_items_job, orders.ORDERS_WITHOUT_ITEMS_SQL),
    (orders.orphan_item_report_job, orders.ORPHAN_ITEM_REPORT_SQL),
    (orders.distinct_items_job, orders.DISTINCT_ITEMS_SQL),
    (orders.order_baskets_job, orders.ORDER_BASKETS_SQL),
    (orders.customer_status_map_job, orders.CUSTOMER_STATUS_MAP_SQL),
    (orders.customer_cohort_retention_job, orders.CUSTOMER_COHORT_RETENTION_SQL),
    (orders.customer_lifetime_summary_job, orders.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (orders.new_vs_returning_revenue_job, orders.NEW_VS_RETURNING_REVENUE_SQL),
    (orders.order_time_profile_job, orders.ORDER_TIME_PROFILE_SQL),
    (orders.repeat_purchase_gaps_job, orders.REPEAT_PURCHASE_GAPS_SQL),
    (orders.sample_orders_job, orders.SAMPLE_ORDERS_SQL),
    (orders.order_item_nested_job, orders.ORDER_ITEM_NESTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_current_status_rerun_leaves_table_unchanged(spark, odd_dir):
    first = sorted(orders.current_order_status_job(spark, odd_dir).collect())
    second = sorted(orders.current_order_status_job(spark, odd_dir).collect())
    assert first == second


def test_sample_with_replacement_is_seeded_and_near_fraction(spark, sf_dir):
    a = orders.sample_items_with_replacement_job(spark, sf_dir)
    b = orders.sample_items_with_replacement_job(spark, sf_dir)
    assert sorted(a.collect()) == sorted(b.collect())
    total = spark.read.parquet(f"{sf_dir}/retail_order_items.parquet").count()
    n = a.count()
    # Poisson(0.1) per row: mean 0.1 * total, sd sqrt(0.1 * total).
    assert abs(n - 0.1 * total) < 5 * (0.1 * total) ** 0.5


@pytest.mark.parametrize("base_fixture,duck_fixture", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_status_transition_counts(request, spark, base_fixture, duck_fixture):
    base = request.getfixturevalue(base_fixture)
    con = request.getfixturevalue(duck_fixture)
    assert_same(orders.status_transition_counts_job(spark, base), con, orders.STATUS_TRANSITION_COUNTS_SQL)


@pytest.mark.parametrize("base_fixture,duck_fixture", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_daily_product_revenue_in_order(request, spark, base_fixture, duck_fixture):
    base = request.getfixturevalue(base_fixture)
    con = request.getfixturevalue(duck_fixture)
    assert_same(orders.daily_product_revenue_job(spark, base), con, orders.DAILY_PRODUCT_REVENUE_SQL,
                check_order=True)


def test_repeat_purchase_gaps_small(spark):
    def t(day, hour=0):
        return dt.datetime(2023, 1, day, hour)

    rows = [
        # customer 1: three orders on days 1, 1 and 5, one order resent as a second status row
        (1, t(1, 9), 1, "PENDING", t(1, 9), t(1, 9)),
        (1, t(1, 9), 1, "COMPLETE", t(2), t(2)),
        (2, t(1, 15), 1, "COMPLETE", t(1, 15), t(1, 15)),
        (3, t(5), 1, "CLOSED", t(5), t(5)),
        # customer 2: one order only, so no gaps
        (4, t(3), 2, "CLOSED", t(3), t(3)),
        # customer 3: days 2, 4 and 10 -> gaps 2 and 6
        (5, t(2), 3, "CLOSED", t(2), t(2)),
        (6, t(4), 3, "CLOSED", t(4), t(4)),
        (7, t(10), 3, "CLOSED", t(10), t(10)),
        # no customer: left out
        (8, t(7), None, "CLOSED", t(7), t(7)),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, order_date timestamp_ntz, customer_id bigint, "
                                     "status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    got = {r.customer_id: r for r in orders.repeat_purchase_gaps(df).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].orders, got[1].order_days, got[1].max_gap_days, got[1].mean_gap_days) == (3, 2, 4, 4.0)
    assert (got[2].orders, got[2].order_days, got[2].max_gap_days, got[2].mean_gap_days) == (1, 1, None, None)
    assert (got[3].orders, got[3].order_days, got[3].max_gap_days, got[3].mean_gap_days) == (3, 3, 6, 4.0)
    assert (got[3].first_day, got[3].last_day) == (dt.date(2023, 1, 2), dt.date(2023, 1, 10))


def test_daily_product_revenue_small(spark):
    def t(day, hour=0):
        return dt.datetime(2023, 3, day, hour)

    status_rows = [
        # order 1: finished, status written in lower case with padding, row resent
        (1, t(1, 8), 5, "pending", t(1, 8), t(1, 8)),
        (1, t(1, 8), 5, " complete ", t(2), t(2)),
        (1, t(1, 8), 5, " complete ", t(2), t(3)),
        # order 2: closed on the same day
        (2, t(1, 20), 6, "CLOSED", t(1, 21), t(1, 21)),
        # order 3: once complete, now canceled -> left out
        (3, t(1, 9), 7, "COMPLETE", t(1, 9), t(1, 9)),
        (3, t(1, 9), 7, "CANCELED", t(4), t(4)),
        # order 4: next day, null status history ends finished
        (4, t(2, 1), 8, None, t(2, 1), t(2, 1)),
        (4, t(2, 1), 8, "CLOSED", t(2, 5), t(2, 5)),
    ]
    orders_df = spark.createDataFrame(status_rows, "order_id bigint, order_date timestamp_ntz, "
                                                   "customer_id bigint, status string, "
                                                   "updated_at timestamp_ntz, ingested_at timestamp_ntz")
    item_rows = [
        (10, 1, 477, 2, D("20")), (10, 1, 477, 2, D("20")),  # resent copy
        (11, 1, 500, 1, D("5")),
        (12, 2, 477, 1, D("10")),
        (13, 3, 477, 9, D("90")),
        (14, 4, 500, 3, D("15")),
        (15, 9, 477, 1, D("1")),  # order unknown
    ]
    items_df = spark.createDataFrame(item_rows, "item_id bigint, order_id bigint, product_id bigint, "
                                                "quantity int, subtotal decimal(19,4)")
    products = spark.createDataFrame([(477, "Bottle"), (500, "Helmet")], "product_id bigint, product_name string")
    got = [tuple(r) for r in orders.daily_product_revenue(orders_df, items_df, products).collect()]
    assert got == [
        (dt.date(2023, 3, 1), 477, "Bottle", D("30.0000"), 3),
        (dt.date(2023, 3, 1), 500, "Helmet", D("5.0000"), 1),
        (dt.date(2023, 3, 2), 500, "Helmet", D("15.0000"), 3),
    ]


@pytest.mark.parametrize("base_fixture,duck_fixture", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_status_durations(request, spark, base_fixture, duck_fixture):
    base = request.getfixturevalue(base_fixture)
    con = request.getfixturevalue(duck_fixture)
    assert_same(orders.status_durations_job(spark, base), con, orders.STATUS_DURATIONS_SQL)


def test_status_durations_small(spark):
    def t(hour, minute=0):
        return dt.datetime(2023, 5, 1, hour, minute)

    rows = [
        # order 1: PENDING 2 h, then PROCESSING 1.5 h, then COMPLETE (last, no stay); PENDING row resent
        (1, "pending ", t(0), t(0)), (1, "PENDING", t(0), t(1)),
        (1, "PROCESSING", t(2), t(2)), (1, "COMPLETE", t(3, 30), t(3, 30)),
        # order 2: PENDING 4 h, then CANCELED; a row without update time is left out
        (2, "PENDING", t(1), t(1)), (2, "CANCELED", t(5), t(5)), (2, "CLOSED", None, t(6)),
        # order 3: a single status, no stay
        (3, "CLOSED", t(4), t(4)),
    ]
    df = spark.createDataFrame(
        [(o, t(0), 7, st, u, i) for o, st, u, i in rows],
        "order_id bigint, order_date timestamp_ntz, customer_id bigint, status string, "
        "updated_at timestamp_ntz, ingested_at timestamp_ntz")
    got = {r.status: tuple(r)[1:] for r in orders.status_durations(df).collect()}
    assert got == {"PENDING": (2, 2, 3.0, 4.0), "PROCESSING": (1, 1, 1.5, 1.5)}


def test_new_vs_returning_revenue_small(spark):
    def t(month, day=1):
        return dt.datetime(2023, month, day, 12)

    order_rows = [
        # customer 1: first order with items in January (an earlier order without items does not count)
        (1, t(1, 5), 1), (2, t(1, 20), 1), (3, t(3), 1), (9, t(1, 1), 1),
        # customer 2: first in March
        (4, t(3, 2), 2), (4, t(3, 2), 2),  # second status row of the same order
        # no customer: left out
        (5, t(3), None),
    ]
    orders_df = spark.createDataFrame([(o, d, c, "CLOSED", d, d) for o, d, c in order_rows],
                                      "order_id bigint, order_date timestamp_ntz, customer_id bigint, "
                                      "status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    item_rows = [(10, 1, D("5")), (11, 2, D("7")), (12, 3, D("11")), (13, 4, None), (14, 5, D("100"))]
    items_df = spark.createDataFrame([(i, o, 1, 1, s, s) for i, o, s in item_rows],
                                     "item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                     "subtotal decimal(19,4), price decimal(19,4)")
    got = {r.month: tuple(r)[1:] for r in orders.new_vs_returning_revenue(orders_df, items_df).collect()}
    assert got == {
        "2023-01": (1, D("12.0000"), 0, D("0.0000")),
        "2023-03": (1, D("0.0000"), 1, D("11.0000")),
    }


def test_order_time_profile_small(spark):
    monday_9 = dt.datetime(2023, 1, 2, 9, 15)
    sunday_23 = dt.datetime(2023, 1, 8, 23, 59)
    order_rows = [(1, monday_9), (1, monday_9),  # two status rows of one order
                  (2, monday_9 + dt.timedelta(minutes=30)), (3, sunday_23)]
    orders_df = spark.createDataFrame([(o, d, 1, "CLOSED", d, d) for o, d in order_rows],
                                      "order_id bigint, order_date timestamp_ntz, customer_id bigint, "
                                      "status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    items_df = spark.createDataFrame([(10, 1, D("5")), (10, 1, D("5")), (11, 3, D("2"))],
                                     "item_id bigint, order_id bigint, subtotal decimal(19,4)")
    got = {(r.weekday, r.hour): (r.orders, r.revenue)
           for r in orders.order_time_profile(orders_df, items_df).collect()}
    assert got == {(1, 9): (2, D("5.0000")), (7, 23): (1, D("2.0000"))}
