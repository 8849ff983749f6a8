"""Exploration reports over the star schema.

Measures are summed as 64-bit integers and integer means truncate toward
zero.  Top-k reports use a limit over a sort, which Spark runs as a per-partition
top-k followed by one small merge, never a whole-table single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.aggregates import int_avg, long_sum
from tallyhouse.functions.cleanse import as_of_literal
from tallyhouse.operators.gold import Gold, with_customers, with_products


def _count_rows() -> Column:
    return F.count(F.lit(1))


def distinct_countries(gold: Gold) -> DataFrame:
    return gold.dim_customers.select("country").distinct()


def product_hierarchy(gold: Gold) -> DataFrame:
    cols = ["category", "subcategory", "product_name"]
    return gold.dim_products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(gold: Gold) -> DataFrame:
    d = F.col("order_date")
    return gold.fact_sales.agg(F.min(d).alias("first_order_date"), F.max(d).alias("last_order_date")).select(
        "first_order_date",
        "last_order_date",
        (F.year("last_order_date") - F.year("first_order_date")).cast("int").alias("order_range_year"),
    )


def customer_age_range(gold: Gold, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    b = F.col("birthdate")
    now_year = F.year(as_of_literal(as_of))
    return gold.dim_customers.agg(F.min(b).alias("oldest_birthdate"), F.max(b).alias("youngest_birthdate")).select(
        "oldest_birthdate",
        (now_year - F.year("oldest_birthdate")).cast("int").alias("oldest_age"),
        "youngest_birthdate",
        (now_year - F.year("youngest_birthdate")).cast("int").alias("youngest_age"),
    )


def total_sales(gold: Gold) -> DataFrame:
    return gold.fact_sales.agg(long_sum("sales_amount").alias("total_sales"))


def total_quantity(gold: Gold) -> DataFrame:
    return gold.fact_sales.agg(long_sum("quantity").alias("total_quantity"))


def avg_price(gold: Gold) -> DataFrame:
    return gold.fact_sales.agg(int_avg("price").alias("avg_price"))


def order_counts(gold: Gold) -> DataFrame:
    o = F.col("order_number")
    return gold.fact_sales.agg(F.count(o).alias("row_count"), F.count_distinct(o).alias("total_order"))


def product_counts(gold: Gold) -> DataFrame:
    k = F.col("product_key")
    return gold.dim_products.agg(F.count(k).alias("row_count"), F.count_distinct(k).alias("total_products"))


def customer_count(gold: Gold) -> DataFrame:
    return gold.dim_customers.agg(F.count("customer_key").alias("total_customers"))


def ordering_customer_counts(gold: Gold) -> DataFrame:
    k = F.col("customer_key")
    return gold.fact_sales.agg(F.count(k).alias("row_count"), F.count_distinct(k).alias("total_customers"))


def measure_by(df: DataFrame, dims: list[str], measure: Column, name: str) -> DataFrame:
    """One row per distinct `dims` (NULL a group of its own), highest measure first."""
    return df.groupBy(*dims).agg(measure.alias(name)).orderBy(F.col(name).desc_nulls_last())


def customers_by_country(gold: Gold) -> DataFrame:
    return measure_by(gold.dim_customers, ["country"], _count_rows(), "total_customers")


def customers_by_gender(gold: Gold) -> DataFrame:
    return measure_by(gold.dim_customers, ["gender"], _count_rows(), "total_customers")


def products_by_category(gold: Gold) -> DataFrame:
    return measure_by(gold.dim_products, ["category"], _count_rows(), "total_products")


def avg_cost_by_category(gold: Gold) -> DataFrame:
    return measure_by(gold.dim_products, ["category"], int_avg("cost"), "avg_costs")


def _summed(gold: Gold, key: str, measure: str) -> DataFrame:
    """`measure` summed per surrogate key, so that only one row per key meets the dimension."""
    return gold.fact_sales.groupBy(key).agg(long_sum(measure).alias(measure))


def revenue_by_category(gold: Gold) -> DataFrame:
    """Total revenue per product category; unmatched lines form the NULL category."""
    sold = with_products(_summed(gold, "product_key", "sales_amount"), gold.products(), ["category"])
    return measure_by(sold, ["category"], long_sum("sales_amount"), "total_revenue")


def _name_customers(per_customer: DataFrame, gold: Gold, measure: str) -> DataFrame:
    named = with_customers(per_customer, gold.customers(), ["first_name", "last_name"])
    return named.select("customer_key", "first_name", "last_name", measure)


def _revenue_per_customer(gold: Gold) -> DataFrame:
    return _summed(gold, "customer_key", "sales_amount").withColumnRenamed("sales_amount", "total_revenue")


def revenue_by_customer(gold: Gold) -> DataFrame:
    named = _name_customers(_revenue_per_customer(gold), gold, "total_revenue")
    return named.orderBy(F.col("total_revenue").desc_nulls_last())


def quantity_by_country(gold: Gold) -> DataFrame:
    bought = with_customers(_summed(gold, "customer_key", "quantity"), gold.customers(), ["country"])
    return measure_by(bought, ["country"], long_sum("quantity"), "total_quantity_sold")


def revenue_by_country_category(gold: Gold) -> DataFrame:
    """Revenue, units and distinct orders per (customer country, product category).

    Each join takes only the columns that are still needed.
    """
    lines = gold.fact_sales.select("order_number", "sales_amount", "quantity", "product_key", "customer_key")
    lines = with_products(lines, gold.products(), ["category"]).drop("product_key")
    return with_customers(lines, gold.customers(), ["country"]).groupBy("country", "category").agg(
        long_sum("sales_amount").alias("total_revenue"),
        long_sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def _revenue_by_product_name(gold: Gold) -> DataFrame:
    sold = with_products(_summed(gold, "product_key", "sales_amount"), gold.products(), ["product_name"])
    return sold.groupBy("product_name").agg(long_sum("sales_amount").alias("total_revenue"))


def _best_first() -> list[Column]:
    return [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]


def top_products(gold: Gold, n: int = 5) -> DataFrame:
    """The n product names with the most revenue; names shared by products form one group."""
    return _revenue_by_product_name(gold).orderBy(*_best_first()).limit(n)


def rank_products(gold: Gold, n: int = 5) -> DataFrame:
    """The n best product names numbered 1..n; the numbering window only sees the n kept rows."""
    top = top_products(gold, n)
    return top.withColumn("rank_products", F.row_number().over(Window.orderBy(*_best_first())).cast("long"))


def bottom_products(gold: Gold, n: int = 5) -> DataFrame:
    """The n product names with the least revenue among those sold; a NULL sum comes first."""
    order = [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()]
    return _revenue_by_product_name(gold).orderBy(*order).limit(n)


def top_customers(gold: Gold, n: int = 10) -> DataFrame:
    """The n customers with the most revenue; names are looked up for those n only."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()]
    top = _revenue_per_customer(gold).orderBy(*order).limit(n)
    return _name_customers(top, gold, "total_revenue").orderBy(*order)


def fewest_order_customers(gold: Gold, n: int = 10) -> DataFrame:
    """The n buying customers with the fewest distinct orders."""
    order = [F.col("total_order").asc(), F.col("customer_key").asc_nulls_first()]
    orders = gold.fact_sales.groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_order"))
    return _name_customers(orders.orderBy(*order).limit(n), gold, "total_order").orderBy(*order)


def kpi_report(gold: Gold) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows.

    One aggregate per gold table (the fact is scanned once for four
    measures), each unpivoted into rows and unioned.
    """
    fact = gold.fact_sales.agg(
        long_sum("sales_amount").alias("Total Sales"),
        long_sum("quantity").alias("Total Quantity"),
        int_avg("price").alias("Average Price"),
        F.count_distinct("order_number").cast("long").alias("Total Nr. Orders"),
    )
    products = gold.dim_products.agg(F.count_distinct("product_key").cast("long").alias("Total Nr. Products"))
    customers = gold.dim_customers.agg(F.count("customer_key").cast("long").alias("Total Nr. Customers"))

    def rows(df: DataFrame) -> DataFrame:
        values = [F.col(f"`{c}`") for c in df.columns]
        return df.unpivot([], values, "measure_name", "measure_value")

    return rows(fact).unionByName(rows(products)).unionByName(rows(customers))


def customers_without_sales(gold: Gold) -> DataFrame:
    """Dimension customers that no fact row names; keys are de-duplicated before the anti join."""
    buyers = gold.fact_sales.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    return gold.dim_customers.join(buyers, "customer_key", "left_anti").select(
        "customer_key", "customer_number", "first_name", "last_name", "country", "create_date"
    )


def products_without_sales(gold: Gold) -> DataFrame:
    sold = gold.fact_sales.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    return gold.dim_products.join(sold, "product_key", "left_anti").select(
        "product_key", "product_number", "product_name", "category", "start_date"
    )


# Reference SQL of each report over the gold views, in DuckDB's dialect.
DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"
PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST
"""
ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_year
FROM fact_sales
"""
CUSTOMER_AGE_RANGE_SQL = """
SELECT min(birthdate) AS oldest_birthdate, CAST(2026 - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate, CAST(2026 - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
"""
TOTAL_SALES_SQL = "SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales"
TOTAL_QUANTITY_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales"
AVG_PRICE_SQL = "SELECT CAST(sum(price) // nullif(count(price), 0) AS BIGINT) AS avg_price FROM fact_sales"
ORDER_COUNTS_SQL = """
SELECT count(order_number) AS row_count, count(DISTINCT order_number) AS total_order FROM fact_sales
"""
PRODUCT_COUNTS_SQL = """
SELECT count(product_key) AS row_count, count(DISTINCT product_key) AS total_products FROM dim_products
"""
CUSTOMER_COUNT_SQL = "SELECT count(customer_key) AS total_customers FROM dim_customers"
ORDERING_CUSTOMER_COUNTS_SQL = """
SELECT count(customer_key) AS row_count, count(DISTINCT customer_key) AS total_customers FROM fact_sales
"""
CUSTOMERS_BY_COUNTRY_SQL = "SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country"
CUSTOMERS_BY_GENDER_SQL = "SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender"
PRODUCTS_BY_CATEGORY_SQL = "SELECT category, count(*) AS total_products FROM dim_products GROUP BY category"
AVG_COST_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(cost) // nullif(count(cost), 0) AS BIGINT) AS avg_costs FROM dim_products GROUP BY category
"""
REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category
"""
REVENUE_BY_CUSTOMER_SQL = """
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
"""
QUANTITY_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country
"""
REVENUE_BY_COUNTRY_CATEGORY_SQL = """
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS total_orders
FROM sales_star GROUP BY country, category
"""
_REVENUE_BY_PRODUCT_NAME_SQL = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name
"""
TOP_PRODUCTS_SQL = f"""
SELECT product_name, total_revenue FROM ({_REVENUE_BY_PRODUCT_NAME_SQL}) g
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5
"""
RANK_PRODUCTS_SQL = f"""
SELECT * FROM (
    SELECT product_name, total_revenue,
           CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS BIGINT)
               AS rank_products
    FROM ({_REVENUE_BY_PRODUCT_NAME_SQL}) g
) r WHERE rank_products <= 5
"""
BOTTOM_PRODUCTS_SQL = f"""
SELECT product_name, total_revenue FROM ({_REVENUE_BY_PRODUCT_NAME_SQL}) g
ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
"""
TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({REVENUE_BY_CUSTOMER_SQL}) r
ORDER BY total_revenue DESC NULLS LAST, customer_key ASC NULLS FIRST LIMIT 10
"""
FEWEST_ORDER_CUSTOMERS_SQL = """
SELECT f.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_order
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_order ASC, f.customer_key ASC NULLS FIRST LIMIT 10
"""
KPI_REPORT_SQL = """
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) // nullif(count(price), 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total Nr. Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total Nr. Products', count(DISTINCT product_key) FROM dim_products
UNION ALL SELECT 'Total Nr. Customers', count(customer_key) FROM dim_customers
"""
CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT customer_key, customer_number, first_name, last_name, country, create_date FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key)
"""
PRODUCTS_WITHOUT_SALES_SQL = """
SELECT product_key, product_number, product_name, category, start_date FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = p.product_key)
"""
