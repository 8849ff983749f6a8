"""Sales lines whose price is unusual for their product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import match_key
from tallyhouse.operators.joins import lookup_join


def weighted_median(counted: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per `key` the exact median of `value`, each row counting `n` times; the mean of the middle two of an even number.

    Values are read in order with a running count, so a key may have any number
    of them.
    """
    ordered = Window.partitionBy(key).orderBy("_value")
    reached = counted.withColumn("_value", value).groupBy(key, "_value").agg(F.sum("n").alias("n"))
    reached = reached.withColumn("_upto", F.sum("n").over(ordered))
    totals = reached.groupBy(key).agg(F.sum("n").alias("_total")).withColumnRenamed(key, "_key")
    joined = reached.join(totals, F.col(key) == F.col("_key"))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("_value")))

    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    return joined.groupBy(key).agg(((at(lower) + at(upper)) / 2).cast("double").alias(name))


def unusual_prices(sales: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Silver sales lines priced more than `threshold` spreads away from their product's usual price.

    The usual price is the median of the product's prices and the spread the
    median of their distances from it, so a few wild prices move neither.  Both
    come from a count per product and price; the lines meet only the prices
    found unusual.
    """
    number = match_key("sls_prd_key")
    counted = sales.where(F.col("sls_prd_key").isNotNull() & F.col("sls_price").isNotNull()).groupBy(
        number.alias("_number"), F.col("sls_price").cast("long").alias("_price")
    ).agg(F.count("*").alias("n"))
    usual = weighted_median(counted, "_number", F.col("_price"), "usual_price")
    away = F.abs(F.col("_price") - F.col("usual_price"))
    priced = counted.join(usual, "_number")
    spread = weighted_median(priced, "_number", away, "spread")
    unusual = priced.join(spread, "_number").where(away > threshold * F.col("spread")).drop("n")
    lines = lookup_join(sales, unusual, (number == F.col("_number")) & (F.col("sls_price") == F.col("_price")), "inner")
    return lines.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price", "usual_price", "spread")


UNUSUAL_PRICES_SQL = """
WITH priced AS (
    SELECT *, median(sls_price) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' '))) AS usual_price
    FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL
),
spreads AS (
    SELECT *, median(abs(sls_price - usual_price)) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' '))) AS spread FROM priced
)
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity, sls_price, usual_price, spread
FROM spreads WHERE abs(sls_price - usual_price) > 5 * spread
"""
