"""Estimates that stay cheap at any scale: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.gold import Gold, with_customers, with_products


def approx_distinct_customers_by_country(gold: Gold, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per country (relative error about `rsd`)."""
    buyers = gold.fact_sales.select("customer_key").distinct()
    return with_customers(buyers, gold.customers(), ["country"]).groupBy("country").agg(
        F.approx_count_distinct("customer_key", rsd).cast("long").alias("approx_customers")
    )


def approx_sales_quantiles(gold: Gold, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile line amount per category from a mergeable quantile sketch.

    The rank error is about n / accuracy.
    """
    amounts = gold.fact_sales.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount")
    return (
        with_products(amounts, gold.products(), ["category"])
        .groupBy("category")
        .agg(F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        .select(
            "category",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least `share` of all fact rows, with their line counts.

    Line counts per product are a map-side combined aggregate over a key of
    dimension size, so the exact count costs no more than a sketch here, and it
    satisfies any error bound.  The total is one more aggregate.
    """
    counts = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = fact.count()
    return counts.where(F.col("approx_lines") >= F.lit(share * total))
