"""What a load does when a source, an amount or a publish goes wrong.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import forecast, quality, segments, silver
from tallyhouse.plans import storage
from tallyhouse.sources.tables import MissingColumns, read_source

SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
    "sls_sales int, sls_quantity int, sls_price int"
)


def test_a_failed_publish_leaves_the_old_version_readable(spark, scratch_dir, monkeypatch):
    table = storage.VersionedTable(spark, f"{scratch_dir}/t")
    table.replace(spark.range(3))

    def broken(*_):
        raise OSError("no room")

    with monkeypatch.context() as m:
        m.setattr(storage, "write_text_atomically", broken)
        with pytest.raises(OSError):
            table.replace(spark.range(5))
    assert table.read().count() == 3
    table.replace(spark.range(7))
    assert table.read().count() == 7


def test_a_source_without_a_declared_column_is_refused(spark, scratch_dir):
    spark.sql("select 'CU1' cst_key").write.parquet(f"{scratch_dir}/crm_cust_info.parquet")
    with pytest.raises(MissingColumns, match="crm_cust_info.*cst_id"):
        read_source(spark, scratch_dir, "crm_cust_info")


def test_amounts_beyond_the_column_are_reported_and_do_not_stop_a_load(spark):
    row = ("SO1", "P", 1, 20240101, 20240102, 20240103, 7, 100_000, 100_000)
    sales = spark.createDataFrame([row], SALES)
    assert [tuple(r) for r in quality.check_sales_consistency(sales).collect()] == [(7, 100_000, 100_000)]
    assert quality.preview_sales_repair(sales).first()["sls_sales"] is None
    assert silver.silver_sales(sales).first()["sls_sales"] is None


def test_segments_are_never_empty_even_with_few_distinct_customers(spark, monkeypatch):
    points = spark.createDataFrame([(i, float(i % 2), 0.0, 1.0) for i in range(10)], ["customer_key", *segments.Z])
    monkeypatch.setattr(segments, "standardized_rfm", lambda summary: summary)
    sizes = segments.customer_segments(points, k=4).groupBy("segment").count().collect()
    assert len(sizes) == 4 and sum(r["count"] for r in sizes) == 10


def test_forecasts_follow_the_last_month_of_all_sales_known_by_the_date(spark):
    rows = [("old", f"2019-{m:02}-05", 100) for m in (1, 2, 3)] + [("new", f"2019-{m:02}-05", 50) for m in range(1, 7)]
    star = spark.createDataFrame(rows + [("old", "2090-01-01", 9)], "category string, order_date string, sales_amount long")
    star = star.withColumn("order_date", F.to_date("order_date"))
    got = forecast.revenue_forecast(star, 3, as_of="2019-12-31").select("category", F.date_format("forecast_month", "yyyy-MM"))
    assert sorted(map(tuple, got.collect())) == [(c, f"2019-{m:02}") for c in ("new", "old") for m in (7, 8, 9)]
