"""Products bought together in shop orders, and recommendations made from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.plans.orders import CURRENT_ORDERS_SQL
from cartwheel.plans.shop import current_row_struct
from cartwheel.sources.tables import Tables

BLOCK = 256  # products of a basket that are paired in one group, at most about


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair product_a < product_b of each basket (order_id, product_id, distinct rows).

    A large basket is dealt into blocks of products, and each two blocks are paired in a
    group of their own, so that no task gets all pairs of one basket.
    """
    blocks = F.ceil(F.count("*").over(Window.partitionBy("order_id")) / block)
    dealt = baskets.select("order_id", "product_id", blocks.alias("blocks")).withColumn(
        "own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = dealt.select("order_id", F.col("own").alias("a"), other.alias("b"), F.col("product_id").alias("product_a"))
    b = dealt.select("order_id", other.alias("a"), F.col("own").alias("b"), F.col("product_id").alias("product_b"))
    return a.join(b, ["order_id", "a", "b"]).where("product_a < product_b").select("order_id", "product_a", "product_b")


def product_affinity(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each pair of products that share an order: the orders with each and with both,
    the share of one's orders that also hold the other, and how often they meet for each
    time expected by chance (lift)."""
    baskets = items.select("order_id", "product_id").distinct()
    orders = baskets.select("order_id").distinct().count()
    single = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    together = basket_pairs(baskets, block).groupBy("product_a", "product_b").agg(F.count("*").alias("together"))
    for side in "ab":
        together = together.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    return together.select(
        "product_a", "product_b", "orders_a", "orders_b", "together", (F.col("together") / F.col("orders_a")).alias("a_to_b"),
        (F.col("together") / F.col("orders_b")).alias("b_to_a"),
        (F.col("together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def product_recommendations(orders: DataFrame, items: DataFrame, most: int = 5) -> DataFrame:
    """For each customer, the ``most`` products not yet bought that are most often in
    orders with one already bought.

    Each bought product has a list of those that go with it, best first.  The heads of the
    lists give nearly every customer ``most`` products, and what follows in a list matters
    only if it scores no less than the last of these.  Of any list, only the first ``most``
    and as many more as the customer has products can matter, since at most those are taken out.
    """
    way = lambda had, other, score: F.struct(F.col(had).alias("had"), F.col(other).alias("candidate"), F.col(score).alias("score"))
    ways = product_affinity(items).select(F.inline(F.array(way("product_a", "product_b", "a_to_b"), way("product_b", "product_a", "b_to_a"))))
    ways = ways.withColumn("place", F.row_number().over(Window.partitionBy("had").orderBy(F.desc("score"), "candidate")))
    current = orders.groupBy("order_id").agg(F.max(current_row_struct()).alias("r"))
    buyers = current.select("order_id", "r.customer_id").where("customer_id is not null")
    bought = items.select("order_id", "product_id").distinct().join(buyers, "order_id").select("customer_id", "product_id").distinct()

    def best(found: DataFrame) -> DataFrame:
        scores = found.groupBy("customer_id", F.col("candidate").alias("product_id")).agg(F.max("score").alias("score"))
        new = scores.join(bought, ["customer_id", "product_id"], "left_anti")
        rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
        return new.withColumn("rank", rank).where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score")

    head = most + 2
    had = bought.withColumnRenamed("product_id", "had")
    first = best(had.join(ways.where(F.col("place") <= head), "had"))
    reached = first.where(F.col("rank") == most).select("customer_id", F.col("score").alias("reached"))
    counts = had.groupBy("customer_id").agg(F.count("*").alias("products")).join(reached, "customer_id", "left")
    matters = (F.col("place") <= F.col("products") + most) & (F.col("reached").isNull() | (F.col("score") >= F.col("reached")))
    # Most lists end with the head: what follows it is looked at before the rest is read.
    longer = had.join(counts, "customer_id").join(ways.where(F.col("place") == head + 1), "had").where(matters).drop("candidate", "score", "place")
    rest = longer.join(ways.where(F.col("place") > head), "had").where(matters)
    return best(first.withColumnRenamed("product_id", "candidate").select("customer_id", "candidate", "score").union(
        rest.select("customer_id", "candidate", "score")))


def product_affinity_job(spark: SparkSession, base: str) -> DataFrame:
    return product_affinity(Tables(spark, base).retail_order_items)


def product_recommendations_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_recommendations(t.retail_orders, t.retail_order_items)


PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM retail_order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM b), s AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, sa.orders AS orders_a, sb.orders AS orders_b, together, together / sa.orders AS a_to_b,
       together / sb.orders AS b_to_a, together * n.n / (CAST(sa.orders AS DOUBLE) * sb.orders) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b CROSS JOIN n
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH ways AS (SELECT product_a AS had, product_b AS product_id, a_to_b AS score FROM ({PRODUCT_AFFINITY_SQL})
              UNION ALL SELECT product_b, product_a, b_to_a FROM ({PRODUCT_AFFINITY_SQL})),
bought AS (SELECT DISTINCT customer_id, product_id FROM {CURRENT_ORDERS_SQL} c JOIN retail_order_items USING (order_id) WHERE customer_id IS NOT NULL),
best AS (SELECT customer_id, w.product_id, max(score) AS score FROM bought b JOIN ways w ON b.product_id = w.had GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INT) AS rank, product_id, score
FROM best ANTI JOIN bought USING (customer_id, product_id) QUALIFY rank <= 5
"""
