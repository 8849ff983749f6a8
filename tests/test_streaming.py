"""Streams fed in several files, stopped and restarted, end equal to the batch results."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.silver import silver_customers, silver_sales
from tallyhouse.sources.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS
from tallyhouse.sources.tables import read_source, stream_source
from tallyhouse.streaming.customers import compact_customers, merged_customers, run_customer_upsert_stream
from tallyhouse.streaming.sales import read_daily_totals, run_daily_revenue_stream, run_silver_sales_stream
from tests.conftest import data_dir


def _split(table_path, landing, parts, order=None):
    """Writes the table's rows, in table order, as `parts` files named so they sort in that order."""
    table = pq.read_table(table_path)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if order is not None:
        chunks = [chunks[i] for i in order]
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(landing, f"part-{i:04d}.parquet")
        paths.append((path, chunk))
    return paths


def _land(paths):
    for path, chunk in paths:
        pq.write_table(chunk, path)


def _key(row):
    return tuple((v is None, v) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_silver_sales_stream_survives_a_restart(spark, scratch_dir):
    source = data_dir("sf0.001")
    files = _split(f"{source}/crm_sales_details.parquet", f"{scratch_dir}/landing", 5)
    table, ck = f"{scratch_dir}/silver_sales", f"{scratch_dir}/ck"
    _land(files[:2])
    lines = stream_source(spark, f"{scratch_dir}/landing", CRM_SALES_DETAILS, max_files_per_trigger=1)
    run_silver_sales_stream(lines, table, ck).awaitTermination()
    _land(files[2:])
    lines = stream_source(spark, f"{scratch_dir}/landing", CRM_SALES_DETAILS, max_files_per_trigger=2)
    run_silver_sales_stream(lines, table, ck).awaitTermination()
    run_silver_sales_stream(lines, table, ck).awaitTermination()
    want = silver_sales(read_source(spark, source, "crm_sales_details"))
    assert sorted(_rows(spark.read.parquet(table)), key=_key) == sorted(_rows(want), key=_key)


def test_daily_revenue_counts_late_lines_once(spark, scratch_dir):
    source = data_dir("sf0.001")
    files = _split(f"{source}/crm_sales_details.parquet", f"{scratch_dir}/landing", 6)
    table, ck = f"{scratch_dir}/daily", f"{scratch_dir}/ck"
    _land(files[:3])
    lines = stream_source(spark, f"{scratch_dir}/landing", CRM_SALES_DETAILS, max_files_per_trigger=1)
    run_daily_revenue_stream(lines, table, ck).awaitTermination()
    _land(files[3:])
    run_daily_revenue_stream(lines, table, ck).awaitTermination()
    clean = silver_sales(read_source(spark, source, "crm_sales_details")).where("sls_order_dt IS NOT NULL")
    want = clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
    )
    assert _rows(read_daily_totals(spark, table)) == _rows(want)


def test_customer_upserts_in_any_order_equal_silver(spark, scratch_dir):
    source = data_dir("odd")
    order = list(range(6))
    random.Random(3).shuffle(order)
    files = _split(f"{source}/crm_cust_info.parquet", f"{scratch_dir}/landing", 6, order)
    _land(files[:3])
    # The first batch lands a second time under another name: re-applying it must change nothing.
    pq.write_table(files[0][1], f"{scratch_dir}/landing/part-9999.parquet")
    table, ck = f"{scratch_dir}/customers", f"{scratch_dir}/ck"
    records = stream_source(spark, f"{scratch_dir}/landing", CRM_CUST_INFO, max_files_per_trigger=1)
    run_customer_upsert_stream(records, table, ck).awaitTermination()
    compact_customers(spark, table)
    _land(files[3:])
    run_customer_upsert_stream(records, table, ck).awaitTermination()
    want = silver_customers(read_source(spark, source, "crm_cust_info"))
    assert sorted(_rows(merged_customers(spark, table)), key=_key) == sorted(_rows(want), key=_key)
