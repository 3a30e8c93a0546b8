"""Physical-plan properties that matter on large data."""

from cartwheel.plans import customers, orders, revenue, shop, warehouse
from cartwheel.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_day_filter_reaches_the_orders_scan(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = _plan(revenue.revenue_on_date(t.retail_orders, t.retail_order_items))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_customer_filter_reaches_both_scans(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = _plan(customers.customer_purchases(t.shoppers, t.order_facts))
    assert plan.count("EqualTo(customer_id,11000)") == 2
    below = _plan(customers.customer_sales_below(t.shoppers, t.order_facts))
    assert below.count("LessThan(customer_id,11004)") == 2


def test_scans_read_only_needed_columns(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = _plan(revenue.daily_revenue(t.retail_orders, t.retail_order_items))
    assert "ReadSchema: struct<item_id:bigint,order_id:bigint,subtotal:decimal(19,4)>" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan


def test_core_reports_stay_in_the_jvm(spark, sf_dir):
    t = Tables(spark, sf_dir)
    for df in (revenue.daily_revenue(t.retail_orders, t.retail_order_items),
               shop.current_status(t.retail_orders),
               customers.customer_totals_named(t.shoppers, t.order_facts),
               warehouse.order_margin(t.order_facts)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_no_fact_table_goes_through_one_partition(spark, sf_dir):
    t = Tables(spark, sf_dir)
    for df in (revenue.daily_revenue(t.retail_orders, t.retail_order_items),
               customers.customer_product_lists(t.order_facts),
               warehouse.fact_quality_report(t.order_facts, t.shoppers, t.product_dim),
               orders.customer_cohort_retention(t.retail_orders)):
        assert "SinglePartition" not in _plan(df)


def test_totals_are_aggregated_before_the_shopper_join(spark, sf_dir):
    t = Tables(spark, sf_dir)
    plan = _optimized(customers.customer_totals_named(t.shoppers, t.order_facts))
    join_at = plan.index("Join Inner")
    assert "Aggregate [customer_id" in plan[join_at:]


def test_one_day_reports_filter_items_before_shuffling(spark, sf_dir):
    t = Tables(spark, sf_dir)
    for df in (revenue.revenue_on_date(t.retail_orders, t.retail_order_items),
               revenue.price_total_on_date(t.retail_orders, t.retail_order_items)):
        plan = _plan(df)
        assert "BroadcastHashJoin [order_id" in plan and "LeftSemi" in plan
