"""Silver loads with declared limits: faults are found, rows are split, and a failing load changes nothing."""

import json

import pytest

from tallyhouse.operators.limits import BAD_DATE, OVERFLOW, WIDE_TEXT
from tallyhouse.plans.warehouse import LoadError, Warehouse
from tallyhouse.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS
from tests.conftest import data_dir

BIG = 2**31 - 1
# Made-up rows; the last value tells which faults are due.
SALES = [
    (("SO1", "P1", 1, 20250101, 20250102, 20250103, 20, 2, 10), []),
    (("SO1", "P1", 1, 20250101, 20250102, 20250103, 20, 2, 10), []),
    (("SO2", "P1", 1, 0, 123, None, 20, 2, 10), []),  # missing dates of other lengths only become NULL
    (("SO3", "P1", 1, 20250231, 20250102, 20251301, 20, 2, 10), [("sls_order_dt", BAD_DATE), ("sls_due_dt", BAD_DATE)]),
    (("SO4", "P1", 1, -1234567, None, None, 20, 2, 10), [("sls_order_dt", BAD_DATE)]),
    (("SO5", "P1", 1, 20250101, None, None, None, BIG, 2), [("sls_sales", OVERFLOW)]),
    (("SO6", "P1", 1, 20250101, None, None, -BIG - 1, -1, None), [("sls_price", OVERFLOW)]),
    (("S" * 51, "P1", 1, 20250101, None, 20259999, 2, 1, 2), [("sls_due_dt", BAD_DATE), ("sls_ord_num", WIDE_TEXT)]),
    (("é" * 50, None, None, None, None, None, None, None, None), []),
]
CUSTOMERS = [(1, "CU1", "x" * 51, None, "S", "F", "2025-01-01"), (1, "CU1", "Ann", None, "S", "F", "2024-01-01"), (2, "CU2", f" {'y' * 50} ", None, None, None, None)]


def _write_sources(spark, folder):
    rows = {"crm_sales_details": [r for r, _ in SALES]}
    for name in SOURCE_NAMES:
        df = spark.createDataFrame(rows.get(name, []), SOURCE_SCHEMAS[name])
        if name == "crm_cust_info":
            columns = ", ".join(f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in SOURCE_SCHEMAS[name].fields)
            df = spark.createDataFrame(CUSTOMERS, ", ".join(f"{c} string" if c != "cst_id" else "cst_id long" for c in SOURCE_SCHEMAS[name].names))
            df = df.selectExpr(*columns.split(", "))
        df.write.parquet(f"{folder}/{name}.parquet")


def test_faulty_rows_are_quarantined_with_their_reasons(spark, scratch_dir):
    _write_sources(spark, f"{scratch_dir}/in")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.load_bronze(f"{scratch_dir}/in")
    report = {r.table_name: tuple(r)[1:] for r in wh.load_silver_strict().collect()}
    assert report["crm_sales_details"] == (9, 4, 5, 1, 3, 2)
    assert report["crm_cust_info"] == (3, 1, 1, 1, 0, 0)  # no older record takes the refused one's place
    assert report["erp_loc_a101"] == (0, 0, 0, 0, 0, 0)
    written = wh.read("silver", "crm_sales_details")
    assert "faults" not in written.columns
    assert sorted(r.sls_ord_num for r in written.collect()) == sorted(r[0] for r, faults in SALES if not faults)
    found = {}
    for r in wh.quarantine().where("table_name = 'crm_sales_details'").collect():
        found.setdefault(json.loads(r.row)["sls_ord_num"], []).append((r.column_name, r.reason))
    assert found == {r[0]: faults for r, faults in SALES if faults}
    # The same input again is not loaded again, and a lenient load takes every row.
    assert {r.table_name: tuple(r)[1:] for r in wh.load_silver_strict().collect()} == report
    lenient = {r.table_name: r.rows_written for r in wh.load_silver().collect()}
    assert lenient == {n: r[1] + r[2] for n, r in report.items()}
    assert wh.quarantine().count() == 0


def test_failing_on_a_fault_keeps_the_old_table(spark, scratch_dir):
    _write_sources(spark, f"{scratch_dir}/in")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.load_bronze(f"{scratch_dir}/in")
    wh.load_silver()
    with pytest.raises(LoadError, match=r"silver\.crm_\w+ failed to load.*crm_\w+\.(sls|cst)_\w+: (bad date|wide text|overflow)"):
        wh.load_silver_strict(on_fault="fail")
    assert wh.read("silver", "crm_sales_details").count() == 9 and wh.read("silver", "crm_cust_info").count() == 2
    wide_enough = wh.load_silver_strict(width=60).where("table_name = 'crm_cust_info'").first()
    assert (wide_enough.rows_written, wide_enough.rows_refused) == (2, 0)


def test_strict_and_lenient_loads_account_for_the_same_rows(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.load_bronze(data_dir("odd"))
    strict = {r.table_name: r for r in wh.load_silver_strict().collect()}
    lenient = {r.table_name: r.rows_written for r in wh.load_silver().collect()}
    assert {n: r.rows_written + r.rows_refused for n, r in strict.items()} == lenient
    sales = strict["crm_sales_details"]
    assert sales.bad_date_rows > 0 and sales.rows_refused >= max(sales.bad_date_rows, sales.wide_text_rows, sales.overflow_rows)
