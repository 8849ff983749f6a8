"""Sales analytics over the star schema: trends, profiles, orders, fulfilment, cohorts.

Each report is a grouped aggregate with map-side partial aggregation; the few
windows run over already-aggregated rows (months, years, customer-months), so
their partitions are bounded by the calendar, not by the sales volume.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.aggregates import long_sum
from tallyhouse.functions.cleanse import as_of_literal
from tallyhouse.functions.keys import match_key
from tallyhouse.operators.aggregation import aggregate_with_distinct_counts, dealt_by
from tallyhouse.operators.gold import Gold, with_products
from tallyhouse.operators.joins import lookup_join


def month_of(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_index(c) -> Column:
    """12 * year + month: whole months are differences of this."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def monthly_sales_trend(gold: Gold) -> DataFrame:
    """Revenue, units, customers and orders per order month, with a running revenue total."""
    monthly = gold.fact_sales.groupBy(month_of("order_date").alias("order_month")).agg(
        long_sum("sales_amount").alias("total_sales"),
        long_sum("quantity").alias("total_quantity"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct("order_number").alias("total_orders"),
    )
    undated = F.col("order_month").isNull()
    running = Window.partitionBy(undated).orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn(
        "cumulative_sales", F.when(~undated, F.sum("total_sales").over(running)).cast("long")
    )


def category_sales_by_year(gold: Gold) -> DataFrame:
    """Yearly revenue per category, the prior year's revenue and the category's share of the year."""
    per_product = (
        gold.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("order_year"), "product_key")
        .agg(long_sum("sales_amount").alias("total_revenue"))
    )
    yearly = (
        with_products(per_product, gold.products(), ["category"])
        .groupBy("order_year", "category")
        .agg(long_sum("total_revenue").alias("total_revenue"))
    )
    # A range of exactly one year back: a category that sold nothing last year has no earlier revenue.
    last_year = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    year_total = F.sum("total_revenue").over(Window.partitionBy("order_year"))
    share = F.when(year_total != 0, F.col("total_revenue") / year_total)
    return yearly.select(
        "order_year",
        "category",
        "total_revenue",
        F.sum("total_revenue").over(last_year).cast("long").alias("previous_year_revenue"),
        share.cast("double").alias("revenue_share"),
    )


def customer_summary(gold: Gold, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One profile row per buying customer."""
    per_customer = aggregate_with_distinct_counts(
        gold.fact_sales.where(F.col("customer_key").isNotNull()),
        ["customer_key"],
        [
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            long_sum("sales_amount").alias("total_sales"),
            long_sum("quantity").alias("total_quantity"),
        ],
        {"total_orders": "order_number", "total_products": "product_key"},
    )
    numbers = gold.dim_customers.select(F.col("customer_key").alias("_ck"), "customer_number")
    joined = lookup_join(per_customer, numbers, F.col("customer_key") == F.col("_ck"), "left",
                         gold.rows.get("dim_customers"))
    return joined.select(
        "customer_key",
        "customer_number",
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        (month_index("last_order_date") - month_index("first_order_date")).cast("int").alias("lifespan_months"),
        (month_index(as_of_literal(as_of)) - month_index("last_order_date")).cast("int").alias("recency_months"),
    )


def product_summary(gold: Gold) -> DataFrame:
    """One performance row per product sold."""
    per_product = aggregate_with_distinct_counts(
        gold.fact_sales.where(F.col("product_key").isNotNull()),
        ["product_key"],
        [
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            long_sum("sales_amount").alias("total_sales"),
            long_sum("quantity").alias("total_quantity"),
        ],
        {"total_orders": "order_number", "total_customers": "customer_key"},
    )
    attrs = gold.dim_products.select(F.col("product_key").alias("_pk"), "product_number", "product_name", "category")
    joined = lookup_join(per_product, attrs, F.col("product_key") == F.col("_pk"), "left",
                         gold.rows.get("dim_products"))
    return joined.select(
        "product_key", "product_number", "product_name", "category", "first_order_date", "last_order_date",
        "total_orders", "total_customers", "total_sales", "total_quantity",
    )


def order_totals(gold: Gold) -> DataFrame:
    """One row per order number (exact text; NULL one group)."""
    aggs = [
        F.count(F.lit(1)).alias("line_count"),
        long_sum("sales_amount").alias("total_amount"),
        long_sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("order_date"),
    ]
    distinct = {"product_count": "product_key", "customer_count": "customer_key"}
    numbered = F.col("order_number").isNotNull()
    totals = aggregate_with_distinct_counts(gold.fact_sales.where(numbered), ["order_number"], aggs, distinct)
    unnumbered = gold.fact_sales.where(~numbered).groupBy("order_number").agg(
        *aggs, *[F.count_distinct(c).alias(name) for name, c in distinct.items()]
    )
    return totals.unionByName(unnumbered).select(
        "order_number", "line_count", "product_count", "customer_count", "total_amount", "total_quantity", "order_date"
    )


def shipping_lead_times(gold: Gold) -> DataFrame:
    """Days from order to shipment per order month, with late and impossible shipments."""
    ship, order, due = F.col("shipping_date"), F.col("order_date"), F.col("due_date")
    return (
        gold.fact_sales.where(order.isNotNull())
        .groupBy(month_of(order).alias("order_month"))
        .agg(
            F.count(ship).alias("shipped_lines"),
            F.avg(F.datediff(ship, order)).cast("double").alias("avg_ship_days"),
            F.count_if(ship > due).alias("late_lines"),
            F.count_if(ship < order).alias("early_ship_lines"),
        )
    )


def customer_cohort_retention(gold: Gold) -> DataFrame:
    """Active customers per (first-purchase month, months since).

    Sales are first reduced to distinct (customer, month) pairs, so the
    per-customer window sees at most one row per calendar month.
    """
    active = (
        gold.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_of("order_date").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    counts = with_cohort.groupBy("cohort_month", (month_index("month") - month_index("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        F.col("cohort_month").alias("_cm"), F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, F.col("cohort_month") == F.col("_cm"), "left").select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
    )


class KeyLink(NamedTuple):
    """Rows of one source that name a key of another."""

    name: str
    child: DataFrame
    child_key: Column
    parent: DataFrame
    parent_key: Column
    parent_rows: int | None


def key_links(silver, products_dim: DataFrame, products_rows: int | None = None) -> list[KeyLink]:
    """The five links between the sources, with their keys cleansed as the joins compare them."""
    rows_of = getattr(silver, "rows", {}) or {}
    customers = rows_of.get("crm_cust_info")
    sales = silver.sales
    return [
        KeyLink("sales_customer", sales.where("sls_cust_id is not null"), F.col("sls_cust_id"), silver.customers, F.col("cst_id"), customers),
        KeyLink("sales_product", sales.where("sls_prd_key is not null"), match_key("sls_prd_key"), products_dim,
                match_key("product_number"), products_rows),
        KeyLink("demographics_customer", silver.demographics, match_key("cid"), silver.customers, match_key("cst_key"), customers),
        KeyLink("location_customer", silver.locations, match_key("cid"), silver.customers, match_key("cst_key"), customers),
        KeyLink("product_category", silver.products, match_key("cat_id"), silver.categories, match_key("id"),
                rows_of.get("erp_px_cat_g1v2")),
    ]


def linked_keys(link: KeyLink) -> DataFrame:
    """Each child key `_child` with its number of `_rows`, and the parent key `_parent` it finds, if any.

    Keys are gathered before the join, which so follows their number, and a key
    that many rows share is as light as any other.
    """
    parents = link.parent.select(link.parent_key.alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    keys = link.child.groupBy(link.child_key.alias("_child")).agg(F.count(F.lit(1)).alias("_rows"))
    return lookup_join(keys, parents, F.col("_child") == F.col("_parent"), "left", link.parent_rows)


def key_match_rates(silver, products_dim: DataFrame, products_rows: int | None = None) -> DataFrame:
    """How many rows of each cross-source link find their parent key after cleansing."""

    def rate(link: KeyLink) -> DataFrame:
        matched = F.when(F.col("_parent").isNotNull(), F.col("_rows"))
        return linked_keys(link).agg(
            F.lit(link.name).alias("link"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(matched), F.lit(0)).alias("matched_rows"),
        )

    out = reduce(DataFrame.unionByName, map(rate, key_links(silver, products_dim, products_rows)))
    return out.select(
        "link", "total_rows", "matched_rows", (F.col("total_rows") - F.col("matched_rows")).alias("unmatched_rows")
    )


# Reference SQL over the gold views, in DuckDB's dialect.
MONTHLY_SALES_TREND_SQL = """
SELECT order_month, total_sales, total_quantity, total_customers, total_orders,
       CASE WHEN order_month IS NOT NULL THEN CAST(sum(total_sales) OVER (
           PARTITION BY order_month IS NULL ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS BIGINT) END AS cumulative_sales
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           count(DISTINCT customer_key) AS total_customers, count(DISTINCT order_number) AS total_orders
    FROM fact_sales GROUP BY 1
) m
"""
CATEGORY_SALES_BY_YEAR_SQL = """
WITH y AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, CAST(sum(sales_amount) AS BIGINT) AS total_revenue
    FROM sales_star WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.order_year, a.category, a.total_revenue, b.total_revenue AS previous_year_revenue,
       CASE WHEN sum(a.total_revenue) OVER (PARTITION BY a.order_year) <> 0
            THEN CAST(a.total_revenue AS DOUBLE) / sum(a.total_revenue) OVER (PARTITION BY a.order_year) END
           AS revenue_share
FROM y a LEFT JOIN y b ON b.order_year = a.order_year - 1 AND b.category IS NOT DISTINCT FROM a.category
"""
CUSTOMER_SUMMARY_SQL = """
SELECT f.customer_key, c.customer_number, min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.product_key) AS total_products,
       CAST((year(max(f.order_date)) * 12 + month(max(f.order_date)))
            - (year(min(f.order_date)) * 12 + month(min(f.order_date))) AS INTEGER) AS lifespan_months,
       CAST((2026 * 12 + 1) - (year(max(f.order_date)) * 12 + month(max(f.order_date))) AS INTEGER) AS recency_months
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY f.customer_key, c.customer_number
"""
PRODUCT_SUMMARY_SQL = """
SELECT f.product_key, p.product_number, p.product_name, p.category,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.product_key IS NOT NULL
GROUP BY f.product_key, p.product_number, p.product_name, p.category
"""
ORDER_TOTALS_SQL = """
SELECT order_number, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
       count(DISTINCT customer_key) AS customer_count, CAST(sum(sales_amount) AS BIGINT) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(order_date) AS order_date
FROM fact_sales GROUP BY order_number
"""
SHIPPING_LEAD_TIMES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(shipping_date) AS shipped_lines,
       avg(shipping_date - order_date) AS avg_ship_days,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS early_ship_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""
CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), c AS (
    SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY customer_key
), m AS (
    SELECT c.cohort_month,
           CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
               AS months_since,
           count(*) AS active_customers
    FROM a JOIN c USING (customer_key) GROUP BY 1, 2
)
SELECT m.cohort_month, m.months_since, s.cohort_size, m.active_customers
FROM m JOIN (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1) s USING (cohort_month)
"""
KEY_MATCH_RATES_SQL = """
SELECT link, total_rows, matched_rows, total_rows - matched_rows AS unmatched_rows FROM (
    SELECT 'sales_customer' AS link, count(*) AS total_rows,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id))
               AS matched_rows
    FROM silver_sales s WHERE s.sls_cust_id IS NOT NULL
    UNION ALL
    SELECT 'sales_product', count(*),
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_products p
               WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))))
    FROM silver_sales s WHERE s.sls_prd_key IS NOT NULL
    UNION ALL
    SELECT 'demographics_customer', count(*),
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_customers c
               WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))))
    FROM silver_demographics d
    UNION ALL
    SELECT 'location_customer', count(*),
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_customers c
               WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))))
    FROM silver_locations l
    UNION ALL
    SELECT 'product_category', count(*),
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_categories g
               WHERE upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))))
    FROM silver_products p
) t
"""


def revenue_by_product_line(gold: Gold) -> DataFrame:
    """Revenue, units and distinct orders per decoded product line (NULL for unmatched lines)."""
    keys = ["product_key", "order_number"]
    lines = dealt_by(gold.fact_sales.select(*keys, "sales_amount", "quantity"), keys, gold.rows.get("fact_sales"))
    per_order = lines.groupBy(*keys).agg(
        long_sum("sales_amount").alias("sales_amount"), long_sum("quantity").alias("quantity")
    )
    star = with_products(per_order, gold.products(), ["product_line"])
    return star.groupBy("product_line").agg(
        long_sum("sales_amount").alias("total_revenue"),
        long_sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def late_shipments_by_product(gold: Gold) -> DataFrame:
    """Per product sold: lines with both dates known, lines shipped after the due date, and their share."""
    ship, due = F.col("shipping_date"), F.col("due_date")
    per_product = (
        gold.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count_if(ship.isNotNull() & due.isNotNull()).alias("dated_lines"),
            F.count_if(ship > due).alias("late_lines"),
        )
    )
    attrs = gold.dim_products.select(F.col("product_key").alias("_pk"), "product_number", "product_name")
    joined = lookup_join(per_product, attrs, F.col("product_key") == F.col("_pk"), "left",
                         gold.rows.get("dim_products"))
    share = F.when(F.col("dated_lines") > 0, F.col("late_lines") / F.col("dated_lines"))
    return joined.select(
        "product_key", "product_number", "product_name", "dated_lines", "late_lines",
        share.cast("double").alias("late_share"),
    )


REVENUE_BY_PRODUCT_LINE_SQL = """
SELECT p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_line
"""
LATE_SHIPMENTS_BY_PRODUCT_SQL = """
SELECT f.product_key, p.product_number, p.product_name,
       count(*) FILTER (WHERE f.shipping_date IS NOT NULL AND f.due_date IS NOT NULL) AS dated_lines,
       count(*) FILTER (WHERE f.shipping_date > f.due_date) AS late_lines,
       CASE WHEN count(*) FILTER (WHERE f.shipping_date IS NOT NULL AND f.due_date IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE f.shipping_date > f.due_date) AS DOUBLE)
                 / count(*) FILTER (WHERE f.shipping_date IS NOT NULL AND f.due_date IS NOT NULL) END AS late_share
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.product_key IS NOT NULL
GROUP BY f.product_key, p.product_number, p.product_name
"""
