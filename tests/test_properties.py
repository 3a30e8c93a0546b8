"""Property tests: column expressions against plain-Python definitions on
generated messy text (signs, spaces, letters, punctuation, non-ASCII), and
running revenue totals, purchase gaps and per-category product rankings
against plain-Python folds over generated sales."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from cartwheel.functions.text import null_text, strip_bom_and_cr
from cartwheel.functions.tokens import space_tokens
from cartwheel.plans.orders import repeat_purchase_gaps
from cartwheel.plans.revenue import revenue_trend, top_products_by_category

FIELD = st.text(alphabet=list("0123456789+-. ,:OabNUL\t") + ["é", " "], max_size=12)
STAMP = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61))


def py_long(s):
    if re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63:
        return int(s)
    return None


def py_decimal(s):
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 15 else None


def py_timestamp(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


TEXT = st.text(alphabet=list("ab .,\t") + ["﻿", "\r", "é"], max_size=20)


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_text_helpers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", strip_bom_and_cr("s").alias("c"), null_text("s").alias("n"),
                     space_tokens(df["s"]).alias("t")).collect()
    for r in rows:
        s = r["s"]
        cleaned = s[1:] if s.startswith("﻿") else s
        cleaned = cleaned[:-1] if cleaned.endswith("\r") else cleaned
        assert r["c"] == cleaned
        trimmed = s.strip()
        assert r["n"] == (None if trimmed == "" or trimmed.upper() == "NULL" else trimmed)
        assert r["t"] == [tok for tok in s.split(" ") if tok != ""]


def _sum_or_none(values):
    known = [v for v in values if v is not None]
    return sum(known, Decimal(0)) if known else None


SALE = st.tuples(st.integers(0, 75), st.one_of(st.none(), st.integers(0, 99999)), st.booleans())


@settings(max_examples=6, deadline=None)
@given(st.lists(SALE, min_size=1, max_size=40))
def test_revenue_trend_matches_python(spark, sales):
    start = dt.datetime(2023, 1, 20, 13)
    orders, items, per_day = [], [], {}
    for n, (offset, cents, resent) in enumerate(sales):
        when = start + dt.timedelta(days=offset)
        amount = None if cents is None else Decimal(cents) / 100
        orders.append((n, when, 1, "CLOSED", when, when))
        items.extend([(n, n, 1, 1, amount, amount)] * (2 if resent else 1))
        per_day.setdefault(when.date(), []).append(amount)
    orders_df = spark.createDataFrame(orders, "order_id bigint, order_date timestamp_ntz, customer_id bigint, "
                                              "status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    items_df = spark.createDataFrame(items, "item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                            "subtotal decimal(19,4), price decimal(19,4)")
    totals = {d: _sum_or_none(v) for d, v in per_day.items()}
    expected = []
    for d in sorted(totals):
        month = [totals[e] for e in totals if e <= d and (e.year, e.month) == (d.year, d.month)]
        week = [totals[e] for e in totals if d - dt.timedelta(days=6) <= e <= d]
        expected.append((d, totals[d], _sum_or_none(month), _sum_or_none(week)))
    got = [tuple(r) for r in revenue_trend(orders_df, items_df).orderBy("order_day").collect()]
    assert got == expected


VISIT = st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.integers(0, 60), st.integers(0, 23),
                  st.integers(1, 3))


@settings(max_examples=6, deadline=None)
@given(st.lists(VISIT, min_size=1, max_size=40))
def test_repeat_purchase_gaps_match_python(spark, visits):
    start = dt.datetime(2023, 2, 1)
    rows, days = [], {}
    for n, (customer, offset, hour, status_rows) in enumerate(visits):
        when = start + dt.timedelta(days=offset, hours=hour)
        rows.extend((n, when, customer, "CLOSED", when + dt.timedelta(hours=k), when) for k in range(status_rows))
        if customer is not None:
            days.setdefault(customer, []).append(when.date())
    orders_df = spark.createDataFrame(rows, "order_id bigint, order_date timestamp_ntz, customer_id bigint, "
                                            "status string, updated_at timestamp_ntz, ingested_at timestamp_ntz")
    expected = {}
    for customer, order_days in days.items():
        distinct = sorted(set(order_days))
        gaps = [(b - a).days for a, b in zip(distinct, distinct[1:])]
        span = (distinct[-1] - distinct[0]).days
        expected[customer] = (len(order_days), len(distinct), distinct[0], distinct[-1],
                              max(gaps) if gaps else None, span / (len(distinct) - 1) if gaps else None)
    got = {r.customer_id: tuple(r)[1:] for r in repeat_purchase_gaps(orders_df).collect()}
    assert got == expected


ITEM_SALE = st.tuples(st.integers(1, 12), st.one_of(st.none(), st.sampled_from([1, 2, 3, 5])), st.booleans())


@settings(max_examples=6, deadline=None)
@given(st.lists(ITEM_SALE, min_size=1, max_size=50), st.integers(1, 4))
def test_top_products_match_brute_force(spark, sales, k):
    # Products 1-8 sit in two categories, 9-10 have no subcategory, 11-12 are unknown.
    products = spark.createDataFrame(
        [(p, f"P{p}", 1 if p <= 4 else (2 if p <= 8 else None)) for p in range(1, 11)],
        "product_id bigint, product_name string, subcategory_id int")
    subcategories = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")],
                                          "subcategory_id int, category_id int, subcategory_name string")
    categories = spark.createDataFrame([(10, "Bikes"), (20, "Gear")], "category_id int, category_name string")
    items, per_product = [], {}
    for n, (product, amount, resent) in enumerate(sales):
        value = None if amount is None else Decimal(amount)
        items.extend([(n, n, product, 1, value)] * (2 if resent else 1))
        per_product.setdefault(product, []).append(value)
    items_df = spark.createDataFrame(items, "item_id bigint, order_id bigint, product_id bigint, quantity int, "
                                            "subtotal decimal(19,4)")

    def category(p):
        return "Bikes" if p <= 4 else "Gear" if p <= 8 else "Unassigned"

    expected = []
    for cat in {category(p) for p in per_product}:
        rows = [(p, _sum_or_none(v), len(v)) for p, v in per_product.items() if category(p) == cat]
        rows.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
        expected += [(cat, i + 1, p, f"P{p}" if p <= 10 else None, rev, units)
                     for i, (p, rev, units) in enumerate(rows[:k])]
    got = top_products_by_category(items_df, products, subcategories, categories, k=k).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)
