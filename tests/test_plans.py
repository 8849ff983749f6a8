"""Physical plans stay on the JVM and never pair all rows."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.sources.tables import ensure_parallelism
from tests.conftest import data_dir
from tests.oracle_cases import CASES

EXTRA = ["approx_distinct_customers_by_country", "approx_sales_quantiles", "approx_top_products",
         "revenue_forecast", "column_inventory", "product_pairs"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(set(CASES) | set(EXTRA)))
def test_plan_has_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_fact_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.revenue_by_category(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "sales_amount" in line]
    assert scan and "order_number" not in scan[0]


def test_raw_filters_reach_the_parquet_scan(spark):
    plan = _plan(jobs.check_costs(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(LessThan(prd_cost,0),IsNull(prd_cost))]" in plan
    plan = _plan(jobs.preview_zero_dates(spark, data_dir("sf0.001")))
    assert "LessThanOrEqual(sls_order_dt,0)" in plan


def test_spread_rows_fill_every_partition(spark):
    rows = ensure_parallelism(spark.range(0, 8000, numPartitions=1), 16)
    sizes = rows.groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in sizes] == [500] * 16
