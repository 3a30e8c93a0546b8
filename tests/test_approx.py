import math

from cartwheel.plans import approx


def test_daily_customers_within_error(spark, sf_dir, duck):
    got = {r["order_day"]: r["customers"] for r in approx.approx_daily_customers_job(spark, sf_dir).collect()}
    exact = dict(duck.execute(approx.EXACT_DAILY_CUSTOMERS_SQL).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n >= 100:
            assert abs(got[day] - n) <= 0.05 * n
        else:
            assert abs(got[day] - n) <= 5


def test_order_value_quantiles_within_rank_error(spark, sf_dir, duck):
    rows = approx.approx_order_value_quantiles_job(spark, sf_dir).collect()
    values = {}
    for month, value in duck.execute(approx.EXACT_ORDER_VALUES_SQL).fetchall():
        values.setdefault(month, []).append(float(value))
    assert {r["month"] for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r["month"]])
        n = len(vs)
        assert r["orders"] == n
        for q, name in zip(approx.QUANTILES, ["p25", "p50", "p75", "p99"]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - r[name]) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_products_within_error(spark, sf_dir, duck):
    got = {r["product_id"]: r["items"] for r in approx.approx_top_products_job(spark, sf_dir).collect()}
    exact = dict(duck.execute(approx.EXACT_PRODUCT_ITEMS_SQL).fetchall())
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10
    for p, n in exact.items():
        if n > kth + 0.001 * total:
            assert p in got
    for p, n in got.items():
        assert abs(n - exact[p]) <= 0.001 * total
