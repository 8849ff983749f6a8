"""Bronze to silver: the cleansing rules of each source table.

Each function is one DataFrame plan over a bronze table.  Only customers
change the row count (one row per id); products need one window on the raw
product key; the other four are single projections with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions import cleanse as C
from tallyhouse.operators.windows import latest_per_key, with_next_start_end_date

CUSTOMER_TIE_ORDER = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
# Product versions of one raw key are ordered by start, then id; the remaining
# columns only make the order total for rows that repeat start and id.
PRODUCT_VERSION_ORDER = ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def silver_customers(crm_cust_info: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded.

    NULL ids are dropped; a NULL create date loses to any date; ties go to the
    smallest raw (key, first name, last name, marital status, gender).
    """
    latest = latest_per_key(
        crm_cust_info.filter(F.col("cst_id").isNotNull()),
        keys=["cst_id"],
        newest="cst_create_date",
        ties=CUSTOMER_TIE_ORDER,
    )
    return latest.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        C.to_day("cst_create_date").alias("cst_create_date"),
        C.as_of_literal(as_of).alias("dwh_create_date"),
    )


def silver_products(crm_prd_info: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product versions with the key split into category id and product number.

    The source end date is discarded: a version ends the day before the next
    version of the same full raw key starts.  Versions are ordered on the raw
    key, before the split, so a product number under two category codes keeps
    two open versions.
    """
    ended = with_next_start_end_date(crm_prd_info, "prd_key", "prd_start_dt", PRODUCT_VERSION_ORDER, "_end")
    return ended.select(
        "prd_id",
        C.category_id_of("prd_key").alias("cat_id"),
        C.product_number_of("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_missing("prd_cost", 0).cast("int").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        C.to_day("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        C.as_of_literal(as_of).alias("dwh_create_date"),
    )


def silver_sales(crm_sales_details: DataFrame, as_of: str = DEFAULT_AS_OF, extra: Sequence[Column] = ()) -> DataFrame:
    """Sales lines with dates parsed and amount and price repaired from raw values.

    `extra` columns are computed from the raw values too, and come last.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        C.repaired_sales(s, q, p).cast("int").alias("sls_sales"),
        "sls_quantity",
        C.repaired_price(s, q, p).alias("sls_price"),
        C.as_of_literal(as_of).alias("dwh_create_date"),
        *extra,
    )


def silver_demographics(erp_cust_az12: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer numbers without the NAS prefix, future birth dates dropped, gender words normalized."""
    return erp_cust_az12.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after("bdate", C.as_of_literal(as_of)).alias("bdate"),
        C.normalize_erp_gender("gen").alias("gen"),
        C.as_of_literal(as_of).alias("dwh_create_date"),
    )


def silver_locations(erp_loc_a101: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer numbers without hyphens and standardized country names."""
    return erp_loc_a101.select(
        C.strip_separator("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
        C.as_of_literal(as_of).alias("dwh_create_date"),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The category lookup unchanged, with the load stamp."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", C.as_of_literal(as_of).alias("dwh_create_date"))


SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


# Reference SQL of the silver tables over the raw tables, in DuckDB's dialect,
# for the default as_of.  Trimming names the space character explicitly and
# every ascending sort puts NULLs first.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       CAST(cst_create_date AS DATE) AS cst_create_date,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sport'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(next_start AS DATE) - 1 AS prd_end_dt,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT *, lead(prd_start_dt) OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                 prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
    ) AS next_start
    FROM crm_prd_info
) t
"""

_INT_DATE_SQL = (
    "CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
    "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
)

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_INT_DATE_SQL.format(c='sls_order_dt')} AS sls_order_dt,
       {_INT_DATE_SQL.format(c='sls_ship_dt')} AS sls_ship_dt,
       {_INT_DATE_SQL.format(c='sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                       AND sls_sales <> sls_quantity * abs(sls_price))
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
                 ELSE sls_price END AS INTEGER) AS sls_price,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= TIMESTAMP '2026-01-01 00:00:00' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""

# Silver view name -> defining SQL; views are named after the silver tables.
SILVER_VIEWS_SQL = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
}


def preview_validity(crm_prd_info: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Raw product versions beside the end date rebuilt from the next version's start.

    The window runs over all rows of a key before the key filter, so
    `prd_end_test` equals the silver end date of the same row.
    """
    ended = with_next_start_end_date(crm_prd_info, "prd_key", "prd_start_dt", PRODUCT_VERSION_ORDER, "prd_end_test")
    out = ended.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "prd_end_test")
    if keys is not None:
        out = out.where(F.col("prd_key").isin(list(keys)))
    return out


PREVIEW_VALIDITY_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                    prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
       ) AS DATE) - 1 AS prd_end_test
FROM crm_prd_info
"""
