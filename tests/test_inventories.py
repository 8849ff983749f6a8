"""The values of inventories and quality reports, counted independently from the raw tables, and margins worked out by hand."""

from datetime import date

import pytest

from tallyhouse import jobs
from tallyhouse.operators.margins import product_margins
from tallyhouse.operators.prices import unusual_prices
from tallyhouse.sources.schemas import SOURCE_NAMES
from tallyhouse.sql_views import with_views
from tests.compare import duckdb_result
from tests.conftest import data_dir
from tests.oracle_cases import CASES

SILVER = {
    "crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics", "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories",
}
GOLD = "dim_customers", "dim_products", "fact_sales"


def count(source, sql):
    return duckdb_result(source, f"SELECT count(*) FROM ({sql}) counted")[1][0][0]


def test_table_inventory_counts_every_relation(spark):
    source = data_dir("odd")
    want = {("bronze", n): count(source, f"SELECT * FROM {n}") for n in SOURCE_NAMES}
    want |= {("silver", n): count(source, with_views(f"SELECT * FROM {SILVER[n]}")) for n in SOURCE_NAMES}
    want |= {("gold", n): count(source, with_views(f"SELECT * FROM {n}")) for n in GOLD}
    rows = jobs.table_inventory(spark, source).collect()
    assert {(r.layer, r.table_name): r.row_count for r in rows} == want and len(rows) == 15


def test_column_inventory_describes_the_customer_dimension(spark):
    source = data_dir("odd")
    columns = {
        "customer_key": "bigint", "customer_id": "bigint", "customer_number": "string", "first_name": "string", "last_name": "string",
        "country": "string", "marital_status": "string", "gender": "string", "birthdate": "date", "create_date": "date",
    }
    nulls = ", ".join(f"count(*) - count({c})" for c in columns)
    missing = duckdb_result(source, with_views(f"SELECT {nulls} FROM dim_customers"))[1][0]
    got = sorted(map(tuple, jobs.column_inventory(spark, source).collect()), key=lambda r: r[1])
    assert got == [(c, i + 1, t, n) for i, ((c, t), n) in enumerate(zip(columns.items(), missing))]
    assert sum(missing) > 0


@pytest.mark.parametrize("report", ["silver_quality_report", "gold_quality_report"])
def test_quality_reports_count_what_each_check_flags(spark, report):
    source = data_dir("odd")
    rows = getattr(jobs, report)(spark, source).collect()
    assert len(rows) == {"silver_quality_report": 13, "gold_quality_report": 5}[report]
    for r in rows:
        if r.check_name.endswith("_key_repeats"):
            assert r.flagged_rows == 0  # surrogate keys are unique by construction
        else:
            assert r.flagged_rows == count(source, CASES[r.check_name][1]), r.check_name
        assert r.passed == (r.flagged_rows == 0)


def test_margins_by_hand(spark):
    # Made-up lines of a product with a later version, two that start together, and lines that can't be costed.
    versions = [("p1 ", 1, 10, date(2020, 1, 1)), ("P1", 2, 12, date(2021, 1, 1)), ("P1", 3, 15, date(2021, 1, 1)), ("P1", 9, 99, None), (None, 4, 1, date(2020, 1, 1))]
    lines = [
        ("P1", date(2020, 12, 31), 30, 2), ("p1", date(2021, 1, 1), 40, 2), ("P1", date(2021, 1, 1), 40, 2),
        ("P1", date(2019, 1, 1), 5, 1), ("P1", None, 5, 1), ("P1", date(2022, 1, 1), None, 1),
        ("P2", date(2022, 1, 1), 5, 1), (None, date(2022, 1, 1), 5, 1),
    ]
    sales = spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    products = spark.createDataFrame(versions, "prd_key string, prd_id long, prd_cost int, prd_start_dt date")
    got = {r.product_number: tuple(r)[1:] for r in product_margins(sales, products).collect()}
    assert got == {
        "P1": (3, 3, 110, 80, 30, 30 / 110),  # 2 x 10 before the new version, 2 x 15 twice after it
        "P2": (0, 1, None, None, None, None),
        None: (0, 1, None, None, None, None),
    }


def test_unusual_prices_by_hand(spark):
    prices = {"A": [10, 11, 12, 13, 70], "b": [5, 5, 5, 6], "C": [1, 3], None: [1, 1, 900]}
    rows = [(None, k, None, 1, 1, p) for k, values in prices.items() for p in values] + [(None, "A", None, 1, 1, None)]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int, sls_price int")
    got = {tuple(r)[1:2] + tuple(r)[5:] for r in unusual_prices(sales).collect()}
    assert got == {("A", 70, 12.0, 1.0), ("b", 6, 5.0, 0.0)}
