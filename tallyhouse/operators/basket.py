"""Market-basket analysis: products bought together in the same order.

An order is the set of its distinct product keys.  Pair counting first drops
products that cannot reach the support threshold on their own (a pair is
never in more orders than either of its products), then joins each order's
remaining items with themselves on the order key.  Itemsets of any size use
Spark's parallel FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_items(fact: DataFrame) -> DataFrame:
    """Distinct (order_number, product_key) pairs of the fact; repeated lines count once."""
    return (
        fact.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
        .select("order_number", "product_key")
        .distinct()
    )


def product_pairs(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs product_a < product_b found together in at least `min_orders` orders."""
    items = order_items(fact)
    frequent = (
        items.groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .where(F.col("_orders") >= min_orders)
        .select("product_key")
    )
    # The join deals both sides by order itself, so adaptive execution can split an order with very many products.
    kept = items.join(frequent, "product_key", "left_semi")
    a = kept.select("order_number", F.col("product_key").alias("product_a"))
    b = kept.select(F.col("order_number").alias("_order"), F.col("product_key").alias("product_b"))
    pairs = a.join(b, (F.col("order_number") == F.col("_order")) & (F.col("product_a") < F.col("product_b")))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


def frequent_itemsets(fact: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Every itemset contained in at least ceil(min_support * M) orders, M the orders with a product.

    Orders become item arrays with one grouped aggregate; FP-growth then mines
    them in parallel.  The threshold is passed as the exact count FP-growth
    derives from the same ceiling, and items come back sorted ascending.
    """
    baskets = order_items(fact).groupBy("order_number").agg(F.collect_list("product_key").alias("items"))
    orders = baskets.count()
    if orders == 0:
        return fact.sparkSession.createDataFrame([], "items array<bigint>, order_count bigint")
    min_count = math.ceil(min_support * orders)
    # FP-growth keeps itemsets with freq >= ceil(minSupport * M); pick minSupport to land on min_count exactly.
    support = (min_count - 0.5) / orders if min_count > 0 else 0.0
    model = FPGrowth(itemsCol="items", minSupport=max(support, 0.0), minConfidence=1.0).fit(baskets)
    found = model.freqItemsets
    return found.select(
        F.array_sort(F.col("items")).cast("array<bigint>").alias("items"),
        F.col("freq").cast("long").alias("order_count"),
    ).where(F.col("order_count") >= min_count)


PRODUCT_PAIRS_SQL = """
WITH i AS (
    SELECT DISTINCT order_number, product_key FROM fact_sales
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
FROM i a JOIN i b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY 1, 2 HAVING count(*) >= 2
"""
