"""Warehouse refresh: counts, reruns, resume after a stop, and failure handling."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans.warehouse import LoadError, Warehouse, warehouse_for
from tallyhouse.sources.schemas import SOURCE_NAMES
from tallyhouse.sources.tables import read_source
from tests.conftest import data_dir


def _counts(df):
    return {(r.layer, r.table_name): r.row_count for r in df.collect()}


def test_refresh_twice_gives_the_same_tables(spark, scratch_dir):
    source = data_dir("odd")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    first = _counts(wh.refresh(source))
    assert len(first) == 15
    for name in SOURCE_NAMES:
        assert first[("bronze", name)] == read_source(spark, source, name).count()
    ids = read_source(spark, source, "crm_cust_info").where("cst_id IS NOT NULL").select("cst_id").distinct().count()
    assert first[("silver", "crm_cust_info")] == ids
    assert first[("silver", "crm_prd_info")] == first[("bronze", "crm_prd_info")]
    assert first[("gold", "fact_sales")] >= first[("silver", "crm_sales_details")]
    second = _counts(Warehouse(spark, f"{scratch_dir}/wh").refresh(source))
    assert second == first
    assert _counts(wh.inventory()) == first
    assert spark.table("fact_sales").count() == first[("gold", "fact_sales")]


def test_resume_after_a_stop_skips_finished_tables(spark, scratch_dir):
    source = data_dir("sf0.001")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.load_bronze(source)
    resumed = Warehouse(spark, f"{scratch_dir}/wh")
    counts = _counts(resumed.refresh(source))
    assert len(counts) == 15
    audit = resumed.load_audit().where(F.col("run_id") == resumed.run_id)
    assert audit.where("layer = 'bronze'").count() == 0
    assert audit.where("layer = 'silver' AND status = 'ok'").count() == 6


def _write_csv(folder, name, header, rows):
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as fh:
        fh.write(header + "\r\n")
        for row in rows:
            fh.write(row + "\r\n")


def _csv_sources(folder, sales_rows):
    # Made-up rows for the six extracts, with padded text and empty fields.
    _write_csv(folder, "crm_cust_info",
               "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
               ["1,CU1, Ann ,Lee,S,F,2020-01-01 10:00:00", "1,CU1,Old,Lee,M,M,2019-01-01 10:00:00",
                ",CU9,X,Y,,,"])
    _write_csv(folder, "crm_prd_info", "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
               ["1,AB-CD-P1,Tent ,10,M ,2020-01-01,", "2,AB-CD-P1,Tent ,,R ,2021-01-01,2000-01-01"])
    _write_csv(folder, "crm_sales_details",
               "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
               sales_rows)
    _write_csv(folder, "erp_cust_az12", "cid,bdate,gen", ["NASCU1,1980-05-05,Female", "CU9,2099-01-01, m"])
    _write_csv(folder, "erp_loc_a101", "cid,cntry", ["CU-1,DE", "CU-9,"])
    _write_csv(folder, "erp_px_cat_g1v2", "id,cat,subcat,maintenance", ["AB_CD,Camping,Tents,Yes"])


def test_csv_load_and_a_malformed_file(spark, scratch_dir):
    good, bad = f"{scratch_dir}/good", f"{scratch_dir}/bad"
    os.makedirs(good)
    os.makedirs(bad)
    _csv_sources(good, ["SO1,P1,1,20210105,20210110,20210120,20,2,10", "SO2,P1,,0,,,,1,"])
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    counts = _counts(wh.refresh(good, source_format="csv"))
    assert counts[("bronze", "crm_sales_details")] == 2
    assert counts[("silver", "crm_cust_info")] == 1
    first = wh.read("silver", "crm_cust_info").first()
    assert (first.cst_firstname, first.cst_marital_status) == ("Ann", "Single")

    # A made-up corrupt line: text where an integer belongs.
    _csv_sources(bad, ["SO1,P1,1,20210105,20210110,20210120,twenty,2,10"])
    with pytest.raises(LoadError, match="crm_sales_details"):
        Warehouse(spark, f"{scratch_dir}/wh").load_bronze(bad, source_format="csv")
    failed = wh.load_audit("bronze").where("status = 'failed'").collect()
    assert [r.table_name for r in failed] == ["crm_sales_details"]
    assert wh.read("bronze", "crm_sales_details").count() == 2
    assert wh.read("gold", "fact_sales").count() == 2


def test_conform_casts_by_name_and_guards_width(spark):
    from pyspark.errors import PySparkException

    from tallyhouse.plans.storage import conform

    df = spark.createDataFrame([("7", "abc")], "n string, t string")
    out = conform(df, spark.createDataFrame([], "t string, n int").schema, max_text_width=3).first()
    assert (out.t, out.n) == ("abc", 7)
    wide = spark.createDataFrame([("7", "abcd")], "n string, t string")
    with pytest.raises(PySparkException, match="exceeds 3"):
        conform(wide, spark.createDataFrame([], "t string").schema, max_text_width=3).collect()


def test_report_totals_agree(spark):
    from tallyhouse import jobs

    source = data_dir("odd")
    total = jobs.total_sales(spark, source).first().total_sales
    by_category = jobs.revenue_by_category(spark, source).agg(F.sum("total_revenue")).first()[0]
    by_pair = jobs.revenue_by_country_category(spark, source).agg(F.sum("total_revenue")).first()[0]
    assert total == by_category == by_pair
    customers = jobs.customer_count(spark, source).first()[0]
    assert jobs.customers_by_country(spark, source).agg(F.sum("total_customers")).first()[0] == customers
    kpi = {r.measure_name: r.measure_value for r in jobs.kpi_report(spark, source).collect()}
    assert kpi["Total Sales"] == total and kpi["Total Nr. Customers"] == customers


def test_jobs_over_silver_leave_gold_alone(spark, scratch_dir):
    source = shutil.copytree(data_dir("odd"), f"{scratch_dir}/source")
    assert jobs.customer_dimension_history(spark, source).count() > 0
    assert not warehouse_for(spark, source).gold_version().exists()
    assert jobs.fact_sales(spark, source).count() > 0
