"""Versioned history: customer record versions, product cost changes, and the
product version valid on each sale's order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cleanse as C
from tallyhouse.functions.keys import match_key
from tallyhouse.operators.gold import with_erp_attributes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.silver import CUSTOMER_TIE_ORDER, PRODUCT_VERSION_ORDER
from tallyhouse.operators.windows import latest_per_key, next_value, number_rows, previous_value


def customer_history(crm_cust_info: DataFrame) -> DataFrame:
    """Every dated CRM record of a customer as a version with validity bounds.

    Records of one id with the same create time collapse to the one the
    silver table would choose; exact repeats count once.
    """
    dated = crm_cust_info.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    versions = latest_per_key(dated, ["cst_id", "cst_create_date"], "cst_create_date", CUSTOMER_TIE_ORDER)
    versions = next_value(versions, "cst_id", [F.col("cst_create_date").asc()], "cst_create_date", "valid_to")
    return versions.select(
        "cst_id",
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
    )


def customer_dimension_history(history: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension with a row per version, so that a sale can meet the attributes its customer had then.

    ERP attributes carry no dates and hold for all versions; repeated ERP numbers
    multiply rows, as in the plain dimension.  A version holds from `valid_from`
    until just before `valid_to`.  `customer_version_key` numbers all rows without
    gaps by customer, start and attributes.
    """
    rows = with_erp_attributes(history, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        C.resolve_gender("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        "valid_from",
        "valid_to",
        "is_current",
    )
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "valid_from", "country", "gender", "birthdate")]
    return number_rows(rows, order, "customer_version_key").select("customer_version_key", *rows.columns)


def product_cost_history(crm_prd_info: DataFrame) -> DataFrame:
    """Each product version's cost beside the previous version's cost of the same raw key.

    The previous version is found by a range-bucketed lead over the reversed
    order, so a key with very many versions is split across tasks.
    """
    cost = C.default_missing("prd_cost", 0).cast("int")
    costed = previous_value(crm_prd_info.withColumn("_cost", cost), "prd_key", PRODUCT_VERSION_ORDER, "_cost",
                            "_previous")
    previous = F.col("_previous")
    cost = F.col("_cost")
    return costed.select(
        "prd_id",
        C.category_id_of("prd_key").alias("cat_id"),
        C.product_number_of("prd_key").alias("prd_key"),
        C.to_day("prd_start_dt").alias("prd_start_dt"),
        cost.alias("prd_cost"),
        previous.alias("previous_cost"),
        (cost - previous).cast("int").alias("cost_change"),
    )


def sales_at_order_version(sales: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Each silver sales line joined to the product versions valid on its order date.

    An equi-join on the product number with the validity range as a join
    condition; the versions table is broadcast when its checked size allows.
    """
    versions = products.select(
        match_key("prd_key").alias("_pn"), "prd_id", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    od = F.col("sls_order_dt")
    keyed = sales.withColumn("_spn", match_key("sls_prd_key"))
    cond = (
        (F.col("_spn") == F.col("_pn"))
        & (F.col("prd_start_dt") <= od)
        & (F.col("prd_end_dt").isNull() | (od <= F.col("prd_end_dt")))
    )
    joined = lookup_join(keyed, versions, cond, "left", product_rows, keys=(F.col("_spn"), F.col("_pn")))
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "prd_id", "cat_id", "prd_cost"
    )


CUSTOMER_HISTORY_SQL = """
SELECT cst_id, cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current,
       cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                 cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
) t WHERE rn = 1
"""
CUSTOMER_DIMENSION_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, valid_from NULLS FIRST, country NULLS FIRST, gender NULLS FIRST,
                                   birthdate NULLS FIRST) AS customer_version_key, *
FROM (
    SELECT h.cst_id AS customer_id, h.cst_key AS customer_number, h.cst_firstname AS first_name, h.cst_lastname AS last_name,
           l.cntry AS country, h.cst_marital_status AS marital_status,
           CASE WHEN h.cst_gndr <> 'n/a' THEN h.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate, h.valid_from, h.valid_to, h.is_current
    FROM ({CUSTOMER_HISTORY_SQL}) h
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(h.cst_key, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(h.cst_key, ' '))
) v
"""
PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key,
       CAST(prd_start_dt AS DATE) AS prd_start_dt, CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CAST(previous_cost AS INTEGER) AS previous_cost,
       CAST(coalesce(prd_cost, 0) - previous_cost AS INTEGER) AS cost_change
FROM (
    SELECT *, lag(coalesce(prd_cost, 0)) OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                 prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
    ) AS previous_cost
    FROM crm_prd_info
) t
"""
SALES_AT_ORDER_VERSION_SQL = """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales, p.prd_id, p.cat_id, p.prd_cost
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""
