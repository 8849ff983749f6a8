"""Silver to gold: the star schema of customers, products and sales.

Dimensions get gap-free surrogate keys in a fixed total order; the fact swaps
natural keys for surrogate keys.  All joins are left joins, so unmatched rows
stay with NULL keys, and repeated matches multiply rows as the checks report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleanse import resolve_gender
from tallyhouse.functions.keys import match_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import number_rows
from tallyhouse.plans.storage import materialize

DIM_CUSTOMERS_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
)
DIM_PRODUCTS_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "product_line", "cost", "start_date",
)
FACT_SALES_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
)
# The fact's columns that come from the silver sales line, with their names there.
FACT_SALES_LINE_COLUMNS = {
    "order_number": "sls_ord_num", "order_date": "sls_order_dt", "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt", "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price",
}

# Surrogate-key orders: the stated keys first, then every other column, so ties
# are broken the same way on every run.
CUSTOMER_KEY_ORDER = (
    "customer_id", "country", "gender", "birthdate", "customer_number", "first_name", "last_name",
    "marital_status", "create_date",
)
PRODUCT_KEY_ORDER = (
    "start_date", "product_number", "product_id", "category", "subcategory", "maintenance",
    "category_id", "product_name", "product_line", "cost",
)


def with_erp_attributes(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with the ERP birth date `bdate`, gender `_erp_gen` and country `_cntry`.

    Customer numbers are compared ignoring case and trailing spaces; a
    repeated ERP number multiplies the customer's rows.
    """
    c = customers.alias("c")
    d = demographics.select(match_key("cid").alias("_d_key"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(match_key("cid").alias("_l_key"), F.col("cntry").alias("_cntry"))
    keyed = c.withColumn("_c_key", match_key("cst_key"))
    joined = lookup_join(keyed, d, F.col("_c_key") == F.col("_d_key"), "left",
                         keys=(F.col("_c_key"), F.col("_d_key")))
    return lookup_join(joined, loc, F.col("_c_key") == F.col("_l_key"), "left",
                       keys=(F.col("_c_key"), F.col("_l_key")))


def customers_enriched(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender and country, before numbering."""
    return with_erp_attributes(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def current_versions(products: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Open-ended product versions (no end date)."""
    return products.filter(F.col(end).isNull())


def products_enriched(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, before numbering."""
    current = current_versions(products)
    cats = categories.select(
        match_key("id").alias("_cat_key"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )
    joined = lookup_join(current.withColumn("_p_cat_key", match_key("cat_id")), cats,
                         F.col("_p_cat_key") == F.col("_cat_key"), "left",
                         keys=(F.col("_p_cat_key"), F.col("_cat_key")))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        "category",
        "subcategory",
        "maintenance",
        F.col("prd_line").alias("product_line"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    enriched = customers_enriched(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER]
    return number_rows(enriched, order, "customer_key", write=write).select(*DIM_CUSTOMERS_COLUMNS)


def dim_products(
    products: DataFrame,
    categories: DataFrame,
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    enriched = products_enriched(products, categories)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER]
    return number_rows(enriched, order, "product_key", write=write).select(*DIM_PRODUCTS_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_rows: int | None = None, customer_rows: int | None = None,
               columns: Sequence[str] = FACT_SALES_COLUMNS) -> DataFrame:
    """Silver sales lines with surrogate keys of the current product and the customer.

    A line links to the current product version whatever its order date.
    `columns` chooses what the rows hold: columns of the fact, and attributes of
    the dimensions, which the same joins bring along.
    Each dimension is projected to its keys and these attributes before the join, and
    broadcast when its checked size allows, so the hot product and customer
    keys of the sales table never meet in one shuffle partition.  A join that
    shuffles moves only the fact's own columns and the keys still to be looked up.
    """
    lines = sales.select(
        match_key("sls_prd_key").alias("_spn"),
        "sls_cust_id",
        *[F.col(c).alias(name) for name, c in FACT_SALES_LINE_COLUMNS.items() if name in columns],
    )
    prod_keys = products.select(match_key("product_number").alias("_pn"),
                                *[c for c in DIM_PRODUCTS_COLUMNS if c in columns])
    cust_keys = customers.select(F.col("customer_id").alias("_cid"),
                                 *[c for c in DIM_CUSTOMERS_COLUMNS if c in columns])
    linked = lookup_join(lines, prod_keys, F.col("_spn") == F.col("_pn"), "left", product_rows,
                         keys=(F.col("_spn"), F.col("_pn"))).drop("_spn", "_pn")
    linked = lookup_join(linked, cust_keys, F.col("sls_cust_id") == F.col("_cid"), "left", customer_rows,
                         keys=(F.col("sls_cust_id"), F.col("_cid")))
    return linked.select(*columns)


@dataclass(frozen=True)
class Gold:
    """The published star schema, with the row counts recorded when it was built.

    Where only the dimensions are stored yet, `fact_sales` is None and `lines`
    holds the silver sales lines that the fact is made of.
    """

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame | None
    rows: dict = field(default_factory=dict)
    lines: DataFrame | None = None

    def products(self) -> "Lookup":
        return Lookup(self.dim_products, self.rows.get("dim_products"))

    def customers(self) -> "Lookup":
        return Lookup(self.dim_customers, self.rows.get("dim_customers"))


@dataclass(frozen=True)
class Lookup:
    """A dimension and its row count when known."""

    df: DataFrame
    rows: int | None = None


SALES_STAR_PRODUCT_COLUMNS = ("product_name", "category", "subcategory", "product_line")
SALES_STAR_CUSTOMER_COLUMNS = ("first_name", "last_name", "country", "gender")
SALES_STAR_FACT_COLUMNS = (
    "order_number", "order_date", "sales_amount", "quantity", "price", "product_key", "customer_key",
)


def _lookup(dim) -> "Lookup":
    return dim if isinstance(dim, Lookup) else Lookup(dim)


def with_products(fact: DataFrame, products, columns) -> DataFrame:
    """Fact rows with product attributes by surrogate key; unmatched rows keep NULLs.

    `products` is the dimension DataFrame, or a `Lookup` carrying its row count.
    """
    products = _lookup(products)
    dim = products.df.select(F.col("product_key").alias("_pk"), *columns)
    on = F.col("product_key") == F.col("_pk")
    keys = (F.col("product_key"), F.col("_pk"))
    return lookup_join(fact, dim, on, "left", products.rows, keys).drop("_pk")


def with_customers(fact: DataFrame, customers, columns) -> DataFrame:
    customers = _lookup(customers)
    dim = customers.df.select(F.col("customer_key").alias("_ck"), *columns)
    on = F.col("customer_key") == F.col("_ck")
    keys = (F.col("customer_key"), F.col("_ck"))
    return lookup_join(fact, dim, on, "left", customers.rows, keys).drop("_ck")


def sales_star(gold: Gold) -> DataFrame:
    """Every fact row with the product and customer attributes reports slice by.

    Without a stored fact, the joins that give the lines their surrogate keys
    also bring the attributes, so the lines move once per dimension, not twice.
    """
    if gold.fact_sales is None:
        columns = (*SALES_STAR_FACT_COLUMNS, *SALES_STAR_PRODUCT_COLUMNS, *SALES_STAR_CUSTOMER_COLUMNS)
        return fact_sales(gold.lines, gold.dim_products, gold.dim_customers,
                          gold.rows.get("dim_products"), gold.rows.get("dim_customers"), columns)
    fact = gold.fact_sales.select(*SALES_STAR_FACT_COLUMNS)
    star = with_products(fact, gold.products(), SALES_STAR_PRODUCT_COLUMNS)
    return with_customers(star, gold.customers(), SALES_STAR_CUSTOMER_COLUMNS)


# Reference SQL of the gold relations over the silver views, in DuckDB's dialect.
DIM_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (
           ORDER BY customer_id ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
                    birthdate ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
                    last_name ASC NULLS FIRST, marital_status ASC NULLS FIRST, create_date ASC NULLS FIRST
       ) AS BIGINT) AS customer_key,
       customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
) t
"""

DIM_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (
           ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST, product_id ASC NULLS FIRST,
                    category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
                    category_id ASC NULLS FIRST, product_name ASC NULLS FIRST, product_line ASC NULLS FIRST,
                    cost ASC NULLS FIRST
       ) AS BIGINT) AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, maintenance,
       product_line, cost, start_date
FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
           p.prd_line AS product_line, p.prd_cost AS cost, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories g ON upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
    WHERE p.prd_end_dt IS NULL
) t
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
"""

SALES_STAR_SQL = """
SELECT f.order_number, f.order_date, f.sales_amount, f.quantity, f.price, f.product_key, f.customer_key,
       p.product_name, p.category, p.subcategory, p.product_line,
       c.first_name, c.last_name, c.country, c.gender
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_key = f.product_key
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
"""

# Gold view name -> defining SQL, in dependency order.
GOLD_VIEWS_SQL = {
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "sales_star": SALES_STAR_SQL,
}
