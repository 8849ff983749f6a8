"""Gross profit per product, each line at the cost its product had when it was ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import match_key


def product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product number its costed and uncosted lines, revenue, cost and profit, from the silver tables.

    A line takes the cost of the latest version that had started by its order
    date; of versions that start together, the highest id and then cost counts.
    Lines without such a version, amount or quantity are uncosted.

    Lines are first summed per product and day, and versions reduced to one per
    product and start.  The two are then read in order of date, each day taking
    the cost last seen.  So no line is ever joined, and a product's group is no
    longer than its calendar.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.count("*").alias("lines"),
        F.count_if(whole).alias("whole"),
        F.sum(F.when(whole, F.col("sls_sales").cast("long"))).alias("revenue"),
        F.sum(F.when(whole, F.col("sls_quantity").cast("long"))).alias("quantity"),
    )
    started = products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull())
    versions = started.groupBy(match_key("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day")).agg(
        F.max(F.struct("prd_id", "prd_cost"))["prd_cost"].alias("cost")
    )
    both = days.unionByName(versions, allowMissingColumns=True)
    until = Window.partitionBy("product_number").orderBy(F.col("day").asc_nulls_first(), F.col("lines").asc_nulls_first())
    dated = both.withColumn("cost", F.last("cost", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, 0)))

    costed = F.col("cost").isNotNull()
    totals = dated.where("lines is not null").groupBy("product_number").agg(
        F.coalesce(F.sum(F.when(costed, F.col("whole"))), F.lit(0)).alias("costed_lines"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(costed, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(costed, F.col("quantity") * F.col("cost"))).alias("total_cost"),
    )
    profit = F.col("revenue") - F.col("total_cost")
    return totals.select(
        "product_number", "costed_lines", (F.col("lines") - F.col("costed_lines")).alias("uncosted_lines"), "revenue", "total_cost",
        profit.alias("gross_profit"), F.try_divide(profit.cast("double"), F.col("revenue").cast("double")).alias("margin_rate"),
    )


PRODUCT_MARGINS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
costs AS (
    SELECT s.line, arg_max(p.prd_cost, (p.prd_start_dt, coalesce(p.prd_id, -9e18), p.prd_cost)) AS cost
    FROM numbered s
    JOIN silver_products p
      ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')) AND p.prd_start_dt <= s.sls_order_dt
    WHERE s.sls_sales IS NOT NULL AND s.sls_quantity IS NOT NULL
    GROUP BY s.line
)
SELECT upper(rtrim(s.sls_prd_key, ' ')) AS product_number, count(c.cost) AS costed_lines, count(*) - count(c.cost) AS uncosted_lines,
       CAST(sum(CASE WHEN c.cost IS NOT NULL THEN s.sls_sales END) AS BIGINT) AS revenue,
       CAST(sum(s.sls_quantity * CAST(c.cost AS BIGINT)) AS BIGINT) AS total_cost,
       CAST(sum(s.sls_sales - s.sls_quantity * CAST(c.cost AS BIGINT)) AS BIGINT) AS gross_profit,
       sum(s.sls_sales - s.sls_quantity * CAST(c.cost AS BIGINT))
           / nullif(CAST(sum(CASE WHEN c.cost IS NOT NULL THEN s.sls_sales END) AS DOUBLE), 0) AS margin_rate
FROM numbered s LEFT JOIN costs c ON c.line = s.line
GROUP BY 1
"""
