"""Products bought together: against SQL, and with one huge made-up basket."""

import datetime as dt
from decimal import Decimal
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartwheel.plans import baskets, cube, orders
from tests.oracle import assert_same

CASES = [
    (baskets.product_affinity_job, baskets.PRODUCT_AFFINITY_SQL),
    (baskets.product_recommendations_job, baskets.PRODUCT_RECOMMENDATIONS_SQL),
    (cube.sales_cube_job, cube.SALES_CUBE_SQL),
    (orders.order_backlog_daily_job, orders.ORDER_BACKLOG_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_pairs_of_a_huge_basket_are_spread_and_complete(spark):
    rows = [(1, p) for p in range(300)] + [(2, 5), (2, 7), (3, 9), (4, 7), (4, 5), (4, 5)]
    items = spark.createDataFrame(rows, "order_id long, product_id long")
    found = {(r.product_a, r.product_b): r for r in baskets.product_affinity(items, block=20).collect()}
    assert set(found) == set(combinations(range(300), 2))
    assert found[5, 7].together == 3 and found[5, 7].lift == pytest.approx(3 * 4 / 9) and found[5, 9].a_to_b == pytest.approx(1 / 3)
    assert baskets.product_affinity(items.limit(0)).count() == 0


def steps(plan):
    """The operators of an executed plan."""
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else None
    if inner is None:
        yield plan
        inner = [plan.children().apply(i) for i in range(plan.children().size())]
    for child in inner:
        yield from steps(child)


def test_recommendations_match_brute_force_and_read_only_the_heads_of_most_lists(spark):
    rng = np.random.default_rng(3)
    sold = {order: set(rng.choice(120, 3, replace=False).tolist()) for order in range(1200)}
    sold |= {1200 + p: {p, (p + 1) % 120} for p in range(120)}  # customer 40 has everything, 41 all but two products
    sold |= {1320 + p: {p, p + 1} for p in range(117)}
    buyer = {order: order // 30 if order < 1200 else 40 if order < 1320 else 41 for order in sold}
    day = dt.datetime(2024, 1, 5)
    heads = spark.createDataFrame([(order, day, customer, "NEW", day, day) for order, customer in buyer.items()],
                                  "order_id long, order_date timestamp_ntz, customer_id long, status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    items = spark.createDataFrame([(order, p) for order, products in sold.items() for p in products], "order_id long, product_id long")
    with_one, with_both = Counter(p for b in sold.values() for p in b), Counter((p, q) for b in sold.values() for p in b for q in b if p != q)
    expected, had = {}, {c: set().union(*(sold[o] for o in sold if buyer[o] == c)) for c in set(buyer.values())}
    for customer, products in had.items():
        scores = {}
        for (p, q), n in with_both.items():
            if p in products and q not in products:
                scores[q] = max(scores.get(q, 0), n / with_one[p])
        for rank, q in enumerate(sorted(scores, key=lambda q: (-scores[q], q))[:5], 1):
            expected[customer, rank] = (q, scores[q])
    report = baskets.product_recommendations(heads, items)
    assert {(r.customer_id, r.rank): (r.product_id, r.score) for r in report.collect()} == expected
    run = report._jdf.queryExecution()
    run.toRdd().count()
    rows = [m.get().value() for m in (step.metrics().get("numOutputRows") for step in steps(run.executedPlan())) if m.isDefined()]
    assert max(rows) < 12 * sum(map(len, had.values()))


def test_cube_counts_orders_and_customers_once_in_each_total_without_repeating_rows(spark):
    day, later = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    facts = spark.createDataFrame([("a", 1, day, 7, 1, Decimal(2)), ("a", 2, day, 7, 2, Decimal(3)), ("b", 1, later, 7, 1, Decimal(4))],
                                  "order_number string, line_number int, order_date timestamp_ntz, customer_id long, product_id long, sales_amount decimal(19,4)")
    heads = spark.createDataFrame([(1, day, 7, "NEW", day, day), (2, day, None, "NEW", day, day)],
                                  "order_id long, order_date timestamp_ntz, customer_id long, status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    items = spark.createDataFrame([(1, 1, 1, Decimal(5)), (2, 2, 9, None)], "item_id long, order_id long, product_id long, subtotal decimal(19,4)")
    products = spark.createDataFrame([(1, 1), (2, 2)], "product_id long, subcategory_id long")
    subcategories = spark.createDataFrame([(1, 1), (2, 2)], "subcategory_id long, category_id long")
    categories = spark.createDataFrame([(1, "Bikes: all"), (2, "Helmets")], "category_id long, category_name string")
    report = cube.sales_cube(facts, heads, items, products, subcategories, categories)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()}
    assert found["all", "all", "all"] == (5, 4, 1, 14) and found["2024", "web", "all"] == (3, 2, 1, 9)
    assert found["2024-01", "all", "Bikes: all"] == (2, 2, 1, 7) and found["all", "shop", "Unassigned"] == (1, 1, 0, None)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
