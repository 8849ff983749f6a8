"""Data-quality checks on the raw, silver and gold layers.

A `check_*` operator returns the offending rows, so an empty result passes.
`profile_*` and `preview_*` operators show value domains or a rule's effect
beside the raw value.  Checks aggregate before they shuffle, and membership
tests de-duplicate the parent keys first.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions import cleanse as C
from tallyhouse.functions.keys import match_key
from tallyhouse.operators.aggregation import dealt_by
from tallyhouse.operators.gold import Gold, customers_enriched, products_enriched, with_customers, with_products
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.schemas import SALES_COLUMNS

# Columns whose raw text is checked for outer spaces.
UNTRIMMED_COLUMNS = (
    ("crm_cust_info", "cst_firstname"),
    ("crm_cust_info", "cst_lastname"),
    ("crm_prd_info", "prd_nm"),
    ("crm_sales_details", "sls_ord_num"),
    ("erp_px_cat_g1v2", "cat"),
    ("erp_px_cat_g1v2", "subcat"),
    ("erp_px_cat_g1v2", "maintenance"),
)
# Coded columns whose raw domains are profiled.
CODED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _count() -> Column:
    return F.count(F.lit(1))


def check_repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """Key values (NULL one value) on more than one row, or NULL: key and row_count."""
    counts = df.groupBy(key).agg(_count().alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | F.col(key).isNull())


def _value_counts(tables: dict, columns, keep) -> DataFrame:
    parts = []
    for table, column in columns:
        value = F.col(column)
        part = (
            tables[table]
            .select(value.alias("value"))
            .filter(keep(F.col("value")))
            .groupBy("value")
            .agg(_count().alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_whitespace(df: DataFrame, cols, leading_only: bool = False) -> DataFrame:
    """Rows where any listed text column differs from its trimmed form.

    With `leading_only`, only leading spaces count, as when trailing spaces
    are ignored by comparisons.
    """
    def padded(c):
        v = F.col(c)
        return (F.rtrim(v) != F.trim(v)) if leading_only else (v != F.trim(v))

    cond = None
    for c in cols:
        cond = padded(c) if cond is None else cond | padded(c)
    return df.filter(cond)


def profile_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column (NULL included) with their row counts."""
    return df.groupBy(col).agg(_count().alias("row_count"))


def untrimmed_values(tables: dict) -> DataFrame:
    """Distinct raw values with leading or trailing U+0020, per checked column."""
    return _value_counts(tables, UNTRIMMED_COLUMNS, lambda v: v.isNotNull() & (v != F.trim(v)))


def profile_domains(tables: dict) -> DataFrame:
    """Distinct raw values (NULL included) of every coded column with their row counts."""
    return _value_counts(tables, CODED_COLUMNS, lambda v: F.lit(True))


def check_costs(products: DataFrame) -> DataFrame:
    cost = F.col("prd_cost")
    return products.filter((cost < 0) | cost.isNull()).select("prd_id", "prd_key", "prd_cost")


def check_validity_order(products: DataFrame) -> DataFrame:
    return products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_event_order(df: DataFrame, first: str, later) -> DataFrame:
    """Rows whose `first` value is greater than any of the `later` columns; NULL never flags."""
    cond = None
    for c in later:
        gt = F.col(first) > F.col(c)
        cond = gt if cond is None else cond | gt
    return df.filter(cond)


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Lines ordered after their ship or due date, comparing raw yyyymmdd integers."""
    return check_event_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_int_dates(sales: DataFrame, lo: int = 19000000, hi: int = 20500101, cols=SALES_DATE_COLUMNS) -> DataFrame:
    """Raw dates that cannot be yyyymmdd: not positive, not 8 digits, or outside lo..hi.

    One row per (column_name, bad_value) with its row count.
    """
    parts = []
    v = F.col("bad_value")
    bad = v.isNotNull() & ((v <= 0) | (F.length(v.cast("string")) != 8) | (v < lo) | (v > hi))
    for column in cols:
        parts.append(
            sales.select(F.col(column).alias("bad_value"))
            .filter(bad)
            .groupBy("bad_value")
            .agg(_count().alias("row_count"))
            .select(F.lit(column).alias("column_name"), "bad_value", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_zero_dates(sales: DataFrame) -> DataFrame:
    o = F.col("sls_order_dt")
    return sales.filter(o <= 0).select(F.nullif(o, F.lit(0)).alias("sls_order_dt"))


def _inconsistent(s: Column, q: Column, p: Column) -> Column:
    return s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q.cast("long") * p.cast("long"))


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) where one is missing or not positive, or sales != quantity * price."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        sales.filter(_inconsistent(s, q, p))
        .select("sls_sales", "sls_quantity", "sls_price")
        .distinct()
        .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def preview_sales_repair(sales: DataFrame) -> DataFrame:
    """Each inconsistent raw triple beside the amount and price silver repairs it to."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    triples = sales.filter(_inconsistent(F.col(s), F.col(q), F.col(p))).select(s, q, p).distinct()
    return triples.select(
        F.col(s).alias("old_sales"),
        q,
        F.col(p).alias("old_price"),
        C.repaired_sales(s, q, p).cast("int").alias("sls_sales"),
        C.repaired_price(s, q, p).alias("sls_price"),
    )


def orphans(child: DataFrame, child_key: Column, parent_keys: DataFrame, parent_rows: int | None = None) -> DataFrame:
    """Rows of `child` whose non-NULL key is not among `parent_keys` (one column, `_parent`).

    Parent keys are de-duplicated, then joined as a checked broadcast or a
    shuffle anti join; a NULL parent key hides nothing.  `parent_rows`, the
    parent table's row count when known, bounds the number of distinct keys.
    """
    parents = parent_keys.where(F.col("_parent").isNotNull()).distinct()
    keyed = child.withColumn("_child", child_key).where(F.col("_child").isNotNull())
    cond = F.col("_child") == F.col("_parent")
    return lookup_join(keyed, parents, cond, "left_anti", parent_rows).drop("_child")


def check_sales_customer_orphans(sales: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    return orphans(sales, F.col("sls_cust_id"), customers.select(F.col("cst_id").alias("_parent")), customer_rows)


def check_sales_product_orphans(sales: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    keys = products.select(match_key("prd_key").alias("_parent"))
    return orphans(sales, match_key("sls_prd_key"), keys, product_rows)


def check_demographic_orphans(demographics_raw: DataFrame, customers: DataFrame,
                              customer_rows: int | None = None) -> DataFrame:
    keyed = demographics_raw.withColumn("clean_cid", C.strip_prefix("cid", "NAS"))
    keys = customers.select(match_key("cst_key").alias("_parent"))
    return orphans(keyed, match_key("clean_cid"), keys, customer_rows).select("cid", "clean_cid", "bdate", "gen")


def check_category_orphans(products: DataFrame, categories: DataFrame, category_rows: int | None = None) -> DataFrame:
    keys = categories.select(match_key("id").alias("_parent"))
    return orphans(products, match_key("cat_id"), keys, category_rows).select("prd_id", "cat_id", "prd_key")


def check_birthdates(demographics_raw: DataFrame, as_of: str = DEFAULT_AS_OF, lo: str = "1925-02-01") -> DataFrame:
    b = F.col("bdate")
    now = C.as_of_literal(as_of)
    return demographics_raw.filter((b < F.lit(lo).cast("date")) | (b > now)).select(
        "cid", "bdate", C.null_after(b, now).alias("clean_bdate")
    )


def preview_mapping(df: DataFrame, column: str, rule, name: str) -> DataFrame:
    """Distinct raw values beside their cleansed form."""
    return df.select(column).distinct().select(column, rule(F.col(column)).alias(name))


def preview_gender_mapping(demographics_raw: DataFrame) -> DataFrame:
    return preview_mapping(demographics_raw, "gen", C.normalize_erp_gender, "clean_gen")


def preview_country_mapping(locations_raw: DataFrame) -> DataFrame:
    return preview_mapping(locations_raw, "cntry", C.normalize_country, "clean_cntry")


def reconcile_gender(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """How each (CRM gender, ERP gender) pair is settled by the customer dimension."""
    d = demographics.select(match_key("cid").alias("_d_key"), "gen")
    pairs = (
        customers.select(match_key("cst_key").alias("_c_key"), "cst_gndr")
        .join(d, F.col("_c_key") == F.col("_d_key"), "left")
        .select("cst_gndr", "gen")
        .distinct()
    )
    return pairs.select("cst_gndr", "gen", C.resolve_gender("cst_gndr", "gen").alias("new_gen")).orderBy(
        F.col("cst_gndr").asc_nulls_first(), F.col("gen").asc_nulls_first()
    )


def check_duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Lines identical in all nine columns (NULLs equal) that occur more than once."""
    lines = dealt_by(sales.select(*SALES_COLUMNS), SALES_COLUMNS)
    return lines.groupBy(*SALES_COLUMNS).agg(_count().alias("copies")).filter(F.col("copies") > 1)


def check_text_width(tables: dict, width: int = 50) -> DataFrame:
    """Values of any string column longer than `width` code points, with their row counts."""
    parts = []
    for table, df in tables.items():
        for field in df.schema.fields:
            if not isinstance(field.dataType, StringType):
                continue
            v = F.col(field.name)
            parts.append(
                df.select(v.alias("value"))
                .filter(F.char_length("value") > width)
                .groupBy("value")
                .agg(_count().alias("row_count"))
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    "value",
                    F.char_length("value").cast("int").alias("char_length"),
                    "row_count",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_customer_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    joined = customers_enriched(customers, demographics, locations)
    return (
        joined.groupBy(F.col("customer_id").alias("cst_id"))
        .agg(_count().alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def check_product_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    joined = products_enriched(products, categories)
    return (
        joined.groupBy(F.col("product_number").alias("prd_key"))
        .agg(_count().alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


FACT_INTEGRITY_CUSTOMER_COLUMNS = (
    "customer_id", "customer_number", "first_name", "last_name", "country", "marital_status", "gender",
    "birthdate", "create_date",
)
FACT_INTEGRITY_PRODUCT_COLUMNS = (
    "product_id", "product_number", "product_name", "category_id", "category", "subcategory", "maintenance",
    "product_line", "cost", "start_date",
)


def check_fact_integrity(gold: Gold) -> DataFrame:
    """Fact rows missing a customer or a product, with the attributes that did match.

    Each key of the fact is looked up once, not once per row.  The fact then meets only
    the keys found missing, and only the rows to be listed meet the attributes.
    """
    fact, customers, products = gold.fact_sales, gold.customers(), gold.products()
    for key, dim in (("customer_key", customers), ("product_key", products)):
        used = fact.select(key).where(F.col(key).isNotNull()).distinct()
        missing = used.join(dim.df.select(key), key, "left_anti").select(F.col(key).alias(f"_missing_{key}"))
        pair = (F.col(key), F.col(f"_missing_{key}"))
        fact = lookup_join(fact, missing, pair[0] == pair[1], "left", keys=pair)
    faults = [F.col(c).isNull() for c in ("customer_key", "product_key")] + [
        F.col(f"_missing_{c}").isNotNull() for c in ("customer_key", "product_key")]
    unmatched = fact.where(reduce(or_, faults)).select(*gold.fact_sales.columns)
    listed = with_customers(unmatched, customers, FACT_INTEGRITY_CUSTOMER_COLUMNS)
    return with_products(listed, products, FACT_INTEGRITY_PRODUCT_COLUMNS)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(_count().alias("n")).filter(F.col("n") > 1)


# Reference SQL of each check, in DuckDB's dialect, over the raw tables and the
# silver and gold views.
CHECK_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""
CHECK_PRODUCT_IDS_SQL = """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""
_UNTRIMMED_PART_SQL = (
    "SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} "
    "WHERE {c} IS NOT NULL AND {c} <> trim({c}, ' ') GROUP BY {c}"
)
UNTRIMMED_VALUES_SQL = "\nUNION ALL\n".join(_UNTRIMMED_PART_SQL.format(t=t, c=c) for t, c in UNTRIMMED_COLUMNS)
_DOMAIN_PART_SQL = (
    "SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} GROUP BY {c}"
)
PROFILE_DOMAINS_SQL = "\nUNION ALL\n".join(_DOMAIN_PART_SQL.format(t=t, c=c) for t, c in CODED_COLUMNS)
CHECK_COSTS_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"
CHECK_VALIDITY_ORDER_SQL = "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"
CHECK_SALES_DATE_ORDER_SQL = """
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""
_INT_DATE_PART_SQL = (
    "SELECT '{c}' AS column_name, {c} AS bad_value, count(*) AS row_count FROM crm_sales_details "
    "WHERE {c} IS NOT NULL AND ({c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} < 19000000 OR {c} > 20500101) "
    "GROUP BY {c}"
)
CHECK_INT_DATES_SQL = "\nUNION ALL\n".join(_INT_DATE_PART_SQL.format(c=c) for c in SALES_DATE_COLUMNS)
PREVIEW_ZERO_DATES_SQL = """
SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details WHERE sls_order_dt <= 0
"""
_INCONSISTENT_SQL = """
    sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
    OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price
"""
CHECK_SALES_CONSISTENCY_SQL = f"""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_INCONSISTENT_SQL}
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""
PREVIEW_SALES_REPAIR_SQL = f"""
SELECT sls_sales AS old_sales, sls_quantity, sls_price AS old_price,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                       AND sls_sales <> sls_quantity * abs(sls_price))
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
                 ELSE sls_price END AS INTEGER) AS sls_price
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_INCONSISTENT_SQL}) t
"""
CHECK_SALES_CUSTOMER_ORPHANS_SQL = """
SELECT * FROM crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
"""
CHECK_SALES_PRODUCT_ORPHANS_SQL = """
SELECT * FROM crm_sales_details s
WHERE s.sls_prd_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM silver_products p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
"""
CHECK_DEMOGRAPHIC_ORPHANS_SQL = """
SELECT cid, clean_cid, bdate, gen FROM (
    SELECT cid, CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS clean_cid, bdate, gen
    FROM erp_cust_az12
) d
WHERE clean_cid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.clean_cid, ' ')))
"""
CHECK_CATEGORY_ORPHANS_SQL = """
SELECT prd_id, cat_id, prd_key FROM silver_products p
WHERE cat_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM silver_categories g WHERE upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
"""
CHECK_BIRTHDATES_SQL = """
SELECT cid, bdate, CASE WHEN bdate <= TIMESTAMP '2026-01-01 00:00:00' THEN bdate END AS clean_bdate
FROM erp_cust_az12 WHERE bdate < DATE '1925-02-01' OR bdate > TIMESTAMP '2026-01-01 00:00:00'
"""
PREVIEW_GENDER_MAPPING_SQL = """
SELECT gen, CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                 WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS clean_gen
FROM (SELECT DISTINCT gen FROM erp_cust_az12) t
"""
PREVIEW_COUNTRY_MAPPING_SQL = """
SELECT cntry, CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
                   WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
                   WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                   ELSE trim(cntry, ' ') END AS clean_cntry
FROM (SELECT DISTINCT cntry FROM erp_loc_a101) t
"""
RECONCILE_GENDER_SQL = """
SELECT DISTINCT c.cst_gndr, d.gen, coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
"""
CHECK_DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""
_RAW_STRING_COLUMNS = (
    ("crm_cust_info", ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")),
    ("crm_prd_info", ("prd_key", "prd_nm", "prd_line")),
    ("crm_sales_details", ("sls_ord_num", "sls_prd_key")),
    ("erp_cust_az12", ("cid", "gen")),
    ("erp_loc_a101", ("cid", "cntry")),
    ("erp_px_cat_g1v2", ("id", "cat", "subcat", "maintenance")),
)
_WIDTH_PART_SQL = (
    "SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS char_length, "
    "count(*) AS row_count FROM {t} WHERE length({c}) > 50 GROUP BY {c}"
)
CHECK_TEXT_WIDTH_SQL = "\nUNION ALL\n".join(
    _WIDTH_PART_SQL.format(t=t, c=c) for t, cols in _RAW_STRING_COLUMNS for c in cols
)
_CUSTOMERS_JOINED_SQL = """
SELECT c.cst_id FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
"""
CHECK_CUSTOMER_FANOUT_SQL = f"""
SELECT cst_id, count(*) AS duplicate_count FROM ({_CUSTOMERS_JOINED_SQL}) j GROUP BY cst_id HAVING count(*) > 1
"""
CHECK_PRODUCT_FANOUT_SQL = """
SELECT p.prd_key, count(*) AS duplicate_count
FROM silver_products p
LEFT JOIN silver_categories g ON upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
WHERE p.prd_end_dt IS NULL
GROUP BY p.prd_key HAVING count(*) > 1
"""
CHECK_FACT_INTEGRITY_SQL = """
SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.marital_status, c.gender,
       c.birthdate, c.create_date, p.product_id, p.product_number, p.product_name, p.category_id, p.category,
       p.subcategory, p.maintenance, p.product_line, p.cost, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
"""
DISTINCT_CUSTOMER_ROWS_SQL = "SELECT DISTINCT * FROM dim_customers"
