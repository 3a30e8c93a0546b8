from decimal import Decimal as D

from cartwheel.plans.profiles import customer_category_profile, sales_ledger


def test_category_profile_small(spark):
    facts = spark.createDataFrame(
        [("A", 1, 1, 10, D(5)), ("A", 1, 1, 10, D(5)), ("A", 2, 1, 11, D(5)), ("B", 1, 1, 12, D(9)), ("C", 1, 2, 99, D(1))],
        "order_number string, line_number int, customer_id bigint, product_id bigint, sales_amount decimal(19,4)")
    products = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "product_id bigint, subcategory_id int")
    subs = spark.createDataFrame([(1, 1), (2, 2)], "subcategory_id int, category_id int")
    names = spark.createDataFrame([(1, "Parts"), (2, "Gear")], "category_id int, category_name string")
    rows = {r.customer_id: r for r in customer_category_profile(facts, products, subs, names).collect()}
    assert rows[1].spend == {"Gear": D(5), "Parts": D(5)} and rows[1].categories == ["Gear", "Parts"]
    assert rows[1].amounts == [D(5), D(5)] and rows[1].favourite == "Gear" and not rows[1].no_category
    assert rows[2].spend == {} and rows[2].categories == [] and rows[2].favourite is None and rows[2].no_category


def test_ledger_balances_and_takes_another_function(spark):
    items = spark.createDataFrame(
        [(1, 7, 5, 2, D(8), D(5)), (1, 7, 5, 2, D(8), D(5)), (2, 7, 5, 1, D(5), D(5)), (3, 7, 5, 1, None, D(5))],
        "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal decimal(19,4), price decimal(19,4)")
    rows = sorted((r.item_id, r.account, r.amount) for r in sales_ledger(items).collect())
    assert rows == [(1, "discount", D(2)), (1, "receivable", D(8)), (1, "revenue", D(-10)), (2, "receivable", D(5)), (2, "revenue", D(-5))]
    some = sales_ledger(items, lambda item: [("x", item["price"])] * item["quantity"] if item["subtotal"] else [])
    assert sorted(tuple(r) for r in some.collect()) == [(1, 7, "x", D(5)), (1, 7, "x", D(5)), (2, 7, "x", D(5))]
