"""Jobs stay exact when one key or one group of copies holds a third of the rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from cartwheel.operators.row_ids import assign_row_ids
from cartwheel.plans import revenue

ORDERS = "order_id bigint, order_date timestamp_ntz, customer_id bigint, status string, " \
         "updated_at timestamp_ntz, ingested_at timestamp_ntz"
ITEMS = "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal decimal(19,4), " \
        "price decimal(19,4), ingested_at timestamp_ntz"


def _skewed(spark, n=30000):
    t0 = dt.datetime(2023, 1, 1)
    orders = [(o, t0 + dt.timedelta(days=o % 20), 11000, "COMPLETE", t0, t0) for o in range(1, 2001)]
    items = []
    for i in range(1, n // 3 + 1):  # one order holds a third of the items
        items.append((i, 1, 477, 1, Decimal("1.0001"), Decimal("1.0001"), t0))
    for i in range(n // 3 + 1, 2 * n // 3 + 1):  # the rest spread over all orders
        items.append((i, i % 2000 + 1, i % 600, 2, Decimal(i % 97) / 4, Decimal(i % 97) / 8, t0))
    copies = [(10**9, 7, 1, 1, Decimal("5.5000"), Decimal("5.5000"), t0)] * (n // 3)  # resent copies
    return (spark.createDataFrame(orders, ORDERS).repartition(4),
            spark.createDataFrame(items + copies, ITEMS).repartition(7), orders, items + copies)


def test_daily_revenue_exact_under_skew(spark):
    orders_df, items_df, orders, items = _skewed(spark)
    day = {o[0]: o[1].date() for o in orders}
    seen, totals, counts = set(), defaultdict(Decimal), defaultdict(int)
    for item_id, order_id, _, _, subtotal, _, _ in items:
        if item_id in seen or order_id not in day:
            continue
        seen.add(item_id)
        totals[day[order_id]] += subtotal
        counts[day[order_id]] += 1
    got = {r["order_day"]: (r["total"], r["items"]) for r in revenue.daily_revenue(orders_df, items_df).collect()}
    assert got == {d: (totals[d], counts[d]) for d in totals}


def test_row_ids_exact_when_copies_are_a_third(spark):
    _, items_df, _, items = _skewed(spark)
    out = assign_row_ids(items_df.select("order_id", "item_id"), ["order_id", "item_id"], num_ranges=8).collect()
    assert sorted(r["row_id"] for r in out) == list(range(1, len(items) + 1))
    ordered = [(r["order_id"], r["item_id"]) for r in sorted(out, key=lambda r: r["row_id"])]
    assert ordered == sorted((i[1], i[0]) for i in items)


def test_row_id_ranges_split_a_hot_key(spark):
    from pyspark.sql import functions as F

    _, items_df, _, items = _skewed(spark)
    numbered = assign_row_ids(items_df.select("order_id", "item_id"), ["order_id", "item_id"], num_ranges=8)
    sizes = [r["n"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n"))
             .collect()]
    # Without splitting, the resent copies alone would make one range hold a third of the rows.
    assert max(sizes) <= 0.25 * len(items)
