"""Customer spending by product category, and ledger postings of shop items."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.caller import apply_generator
from cartwheel.plans.shop import items_once
from cartwheel.schemas import MONEY_SUM
from cartwheel.sources.tables import Tables


def customer_category_profile(facts: DataFrame, products: DataFrame, subcategories: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Per web customer: spend by category as a map, its categories and amounts as
    lists, the favourite category, and whether there is none.

    A resent order line counts once.  Lines of unknown or uncategorised products enter
    no category, but their customer still gets a row.  Lines are summed per customer
    and category before the map is built, so it holds one entry per category.
    """
    lines = facts.dropDuplicates(["order_number", "line_number"]).groupBy("customer_id", "product_id").agg(
        F.sum("sales_amount").alias("amount"))
    named = products.select("product_id", "subcategory_id").join(
        subcategories.select("subcategory_id", "category_id"), "subcategory_id").join(
        categories.select("category_id", "category_name"), "category_id").select("product_id", "category_name")
    spent = lines.join(named, "product_id", "left").groupBy("customer_id", "category_name").agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"))
    entry = F.when(F.col("category_name").isNotNull(), F.struct("category_name", "amount"))
    profile = spent.groupBy("customer_id").agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("spend"))
    categories_bought, amounts = F.map_keys("spend"), F.map_values("spend")
    return profile.select(
        "customer_id", "spend", categories_bought.alias("categories"), amounts.alias("amounts"),
        F.get(categories_bought, F.array_position(amounts, F.array_max(amounts)).cast("int") - 1).alias("favourite"),
        (F.size("spend") == 0).alias("no_category"))


def balanced_postings() -> Column:
    """What is owed, the full price as revenue, and the discount where there is one."""
    full, owed = F.col("quantity") * F.col("price"), F.col("subtotal")
    posting = lambda account, amount: F.struct(F.lit(account).alias("account"), amount.cast(MONEY_SUM).alias("amount"))
    postings = F.array(posting("receivable", owed), posting("revenue", -full), posting("discount", full - owed))
    return F.when(owed.isNotNull(), F.filter(postings, lambda p: (p["account"] != "discount") | (p["amount"] != 0)))


def sales_ledger(items: DataFrame, postings: Callable[[dict], Iterable[tuple]] | None = None) -> DataFrame:
    """Ledger postings of shop items, resent copies left out.

    ``postings`` is a function of one item, a dict of its columns, that returns any
    number of postings (account, amount).  By default every item is posted so that its
    amounts sum to zero; that needs no Python.
    """
    once = items_once(items, "order_id", "quantity", "subtotal", "price")
    if postings is None:
        return once.select("item_id", "order_id", F.inline(balanced_postings()))

    def post(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [(item["item_id"], item["order_id"], *posting) for item in batch.to_dict("records") for posting in postings(item)]
        return pd.DataFrame(rows, columns=["item_id", "order_id", "account", "amount"])
    return apply_generator(once, post, "item_id bigint, order_id bigint, account string, amount decimal(29,4)")


def customer_category_profile_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_category_profile(t.order_facts, t.product_dim, t.subcategory_dim, t.category_dim)


def sales_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_ledger(Tables(spark, base).retail_order_items)
