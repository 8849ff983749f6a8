"""Declared schemas of the six raw extracts and of the sales extract files.

The sources promise nothing about keys or NULLs, so every field is nullable.
Schemas are declared, never inferred, so a file that does not fit fails.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", LongType()),
    ("cst_key", StringType()),
    ("cst_firstname", StringType()),
    ("cst_lastname", StringType()),
    ("cst_marital_status", StringType()),
    ("cst_gndr", StringType()),
    ("cst_create_date", TimestampNTZType()),
)

CRM_PRD_INFO = _schema(
    ("prd_id", LongType()),
    ("prd_key", StringType()),
    ("prd_nm", StringType()),
    ("prd_cost", IntegerType()),
    ("prd_line", StringType()),
    ("prd_start_dt", TimestampNTZType()),
    ("prd_end_dt", TimestampNTZType()),
)

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", StringType()),
    ("sls_prd_key", StringType()),
    ("sls_cust_id", LongType()),
    ("sls_order_dt", IntegerType()),
    ("sls_ship_dt", IntegerType()),
    ("sls_due_dt", IntegerType()),
    ("sls_sales", IntegerType()),
    ("sls_quantity", IntegerType()),
    ("sls_price", IntegerType()),
)

ERP_CUST_AZ12 = _schema(
    ("cid", StringType()),
    ("bdate", DateType()),
    ("gen", StringType()),
)

ERP_LOC_A101 = _schema(
    ("cid", StringType()),
    ("cntry", StringType()),
)

ERP_PX_CAT_G1V2 = _schema(
    ("id", StringType()),
    ("cat", StringType()),
    ("subcat", StringType()),
    ("maintenance", StringType()),
)

CRM_SALES_EXTRACT = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# The six warehouse sources, in load order.
SOURCE_SCHEMAS = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)

SALES_COLUMNS = tuple(f.name for f in CRM_SALES_DETAILS.fields)

# The CSV file each source delivers.
SOURCE_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "cust_az12.csv",
    "erp_loc_a101": "loc_a101.csv",
    "erp_px_cat_g1v2": "px_cat_g1v2.csv",
}
