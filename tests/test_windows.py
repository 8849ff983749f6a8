"""Row selection and numbering: exact under any partitioning and with a hot key."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.silver import silver_customers, silver_products
from tallyhouse.operators.windows import latest_per_key, number_rows
from tallyhouse.sources.schemas import CRM_CUST_INFO, CRM_PRD_INFO


def _by_c(rows):
    return sorted((r.c, r.key) for r in rows)


@pytest.mark.parametrize("buckets", [1, 3, 8, 17])
def test_number_rows_is_gap_free_and_ordered(spark, buckets):
    rows = [(i % 7, None if i % 11 == 0 else f"k{i % 13}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    got = number_rows(df, order, "key", buckets=buckets)
    want = df.withColumn("key", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert _by_c(got.collect()) == _by_c(want.collect())
    keys = [r[0] for r in got.select("key").collect()]
    assert sorted(keys) == list(range(1, 501))


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert number_rows(df, [F.col("a")], "key").count() == 0


def test_latest_record_per_customer(spark):
    t = dt.datetime
    rows = [
        (1, "K1", "a", "x", "S", "F", t(2020, 1, 1)),
        (1, "K1", "b", "x", "S", "F", t(2020, 1, 2)),
        (1, "K1", "c", "x", "S", "F", None),
        (None, "K9", "z", "z", "M", "M", t(2024, 1, 1)),
        (2, "K2", "b", "y", "M", "M", t(2021, 5, 5)),
        (2, "K2", "a", "y", "M", "M", t(2021, 5, 5)),
        (3, "K3", "n", "n", "M", "M", None),
    ]
    out = silver_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).orderBy("cst_id").collect()
    assert [(r.cst_id, r.cst_firstname) for r in out] == [(1, "b"), (2, "a"), (3, "n")]
    assert out[0].cst_create_date == dt.date(2020, 1, 2)


def test_latest_per_key_with_a_hot_key(spark):
    # One key holds a third of the rows; the winner must still be exact.
    n = 3000
    rows = [(0 if i % 3 == 0 else i, i, f"v{i}") for i in range(n)]
    df = spark.createDataFrame(rows, "k int, ts int, v string").repartition(8)
    got = latest_per_key(df, ["k"], "ts", ["v"])
    assert got.count() == 1 + (n - n // 3)
    assert got.where("k = 0").first().ts == max(i for i in range(n) if i % 3 == 0)


def test_validity_rebuilt_from_next_start(spark):
    t = dt.datetime
    rows = [
        (1, "AA-BB-X1", "n", 5, "M", t(2023, 3, 1), None),
        (2, "AA-BB-X1", "n", 6, "M", t(2024, 3, 1), t(2001, 1, 1)),
        (3, "CC-DD-X1", "n", 7, "R", t(2024, 3, 1), None),
    ]
    out = {r.prd_id: r for r in silver_products(spark.createDataFrame(rows, CRM_PRD_INFO)).collect()}
    assert out[1].prd_end_dt == dt.date(2024, 2, 29)
    assert out[2].prd_end_dt is None and out[3].prd_end_dt is None
    assert out[1].prd_key == "X1" and out[3].cat_id == "CC_DD"


@pytest.mark.parametrize("buckets", [1, 4, 9])
def test_next_value_equals_lead_with_a_hot_key(spark, buckets):
    from tallyhouse.operators.windows import next_value, previous_value

    # Key 0 holds a third of the rows and spans several buckets; NULL keys form one group.
    rows = [(0 if i % 3 == 0 else (None if i % 17 == 0 else i % 11), i, None if i % 13 == 0 else i * 10)
            for i in range(900)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = next_value(df, "k", [F.col("o").asc()], "v", "nxt", buckets=buckets)
    want = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(tuple(r) for r in got.select("o", "nxt").collect()) == sorted(
        tuple(r) for r in want.select("o", "nxt").collect())
    prev = previous_value(df, "k", ["o"], "v", "prv", buckets=buckets)
    want_prev = df.withColumn("prv", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(tuple(r) for r in prev.select("o", "prv").collect()) == sorted(
        tuple(r) for r in want_prev.select("o", "prv").collect())


def test_only_own_intermediate_folders_are_removed(spark, scratch_dir):
    from tallyhouse.plans.storage import materialize, path_exists, remove_created, source_folder

    kept = f"{scratch_dir}/given"
    spark.range(3).write.parquet(kept)
    assert not remove_created(spark, kept)
    assert path_exists(spark, kept)
    df = materialize(spark.range(5), f"{scratch_dir}/tmp")
    folder = source_folder(df)
    assert df.count() == 5
    assert remove_created(spark, folder)
    assert not path_exists(spark, folder)
