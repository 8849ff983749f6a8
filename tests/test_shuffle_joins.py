"""With broadcasts disabled every lookup shuffles; results must not change."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import analytics as A
from tallyhouse.operators import quality as Q
from tallyhouse.operators import reports as R
from tallyhouse.operators.gold import FACT_SALES_SQL, SALES_STAR_SQL, Gold, fact_sales, sales_star
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.build import read_gold, read_silver, silver_of, write_layers
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sql_views import with_views
from tests.compare import assert_same
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The physical plan, top operator first."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_star_schema_built_with_shuffle_joins(no_broadcast, scratch_dir):
    spark = no_broadcast
    source = data_dir("odd")
    write_layers(silver_of(spark, source), scratch_dir)
    gold = read_gold(spark, scratch_dir)
    assert_same(gold.fact_sales, source, with_views(FACT_SALES_SQL))
    assert_same(sales_star(gold), source, with_views(SALES_STAR_SQL))
    assert_same(R.revenue_by_category(gold), source, with_views(R.REVENUE_BY_CATEGORY_SQL))
    assert_same(R.fewest_order_customers(gold), source, with_views(R.FEWEST_ORDER_CUSTOMERS_SQL))
    assert_same(A.order_totals(gold), source, with_views(A.ORDER_TOTALS_SQL))
    assert_same(A.category_sales_by_year(gold), source, with_views(A.CATEGORY_SALES_BY_YEAR_SQL))
    for report in (R.revenue_by_category, R.quantity_by_country, R.top_products, R.top_customers):
        below_join = plan_of(report(gold)).split("Join", 1)[1]
        assert "partial_sum" in below_join, report.__name__
    assert plan_of(A.customer_summary(gold)).count("Exchange hashpartitioning") <= 6


def test_joins_move_only_needed_columns(no_broadcast, scratch_dir):
    spark = no_broadcast
    write_layers(silver_of(spark, data_dir("odd")), scratch_dir)
    gold, silver = read_gold(spark, scratch_dir), read_silver(spark, scratch_dir)
    assert "dwh_create_date" not in plan_of(fact_sales(silver.sales, gold.dim_products, gold.dim_customers))
    by_pair = plan_of(R.revenue_by_country_category(gold))
    assert not any(c in by_pair for c in ("product_name", "first_name", "order_date"))


def test_star_joins_lines_once_until_the_fact_is_stored(no_broadcast, scratch_dir):
    wh, source = Warehouse(no_broadcast, f"{scratch_dir}/wh"), data_dir("odd")
    wh.ensure_silver(source)
    star = sales_star(wh.linkable())
    plan = plan_of(star)
    assert plan.count("SortMergeJoin") == 2 and "sls_ship_dt" not in plan
    assert_same(star, source, with_views(SALES_STAR_SQL))
    assert not wh.gold_version().exists()
    wh.ensure(source)
    assert wh.linkable().fact_sales is not None
    assert_same(sales_star(wh.linkable()), source, with_views(SALES_STAR_SQL))


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_fact_rows_without_their_dimension_rows(no_broadcast, broadcast):
    spark = no_broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    customers = spark.createDataFrame([(1,)], "customer_key bigint").select("customer_key", *[F.lit("c").alias(c) for c in Q.FACT_INTEGRITY_CUSTOMER_COLUMNS])
    products = spark.createDataFrame([(5,)], "product_key bigint").select("product_key", *[F.lit("p").alias(c) for c in Q.FACT_INTEGRITY_PRODUCT_COLUMNS])
    fact = spark.createDataFrame([("a", 5, 1), ("b", 6, 1), ("b", 6, 1), ("c", 5, 2), ("d", None, 1), ("e", 7, None)],
                                 "order_number string, product_key bigint, customer_key bigint")
    found = Q.check_fact_integrity(Gold(customers, products, fact))
    assert sorted((r.order_number, r.product_name, r.last_name) for r in found.collect()) == [
        ("b", None, "c"), ("b", None, "c"), ("c", "p", None), ("d", None, "c"), ("e", None, None)]
    assert "_missing_customer_key" in plan_of(found)


def test_linked_rows_are_counted_before_the_join(no_broadcast):
    spark = no_broadcast
    child = spark.createDataFrame([("a",)] * 5 + [("b",), (None,), (None,)], "c string")
    parent = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "p string")
    found = A.linked_keys(A.KeyLink("x", child, F.col("c"), parent, F.col("p"), 4))
    assert "partial_count" in plan_of(found).split("Join", 1)[1]
    assert {tuple(r) for r in found.collect()} == {("a", 5, "a"), ("b", 1, None), (None, 2, None)}


def test_null_keys_are_spread_and_never_match(no_broadcast):
    spark = no_broadcast
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # A third of the rows have no key; the lookup also holds a NULL key.
    left = spark.createDataFrame([(None if i % 3 == 0 else i % 50, i) for i in range(3000)], "k bigint, v int")
    right = spark.createDataFrame([(k, f"n{k}") for k in range(40)] + [(None, "null")], "rk bigint, name string")
    out = lookup_join(left, right, F.col("k") == F.col("rk"), "left", keys=(F.col("k"), F.col("rk")))
    rows = out.collect()
    assert len(rows) == 3000
    for r in rows:
        expected = f"n{r.k}" if r.k is not None and r.k < 40 else None
        assert r.name == expected
    partitions = out.rdd.glom().map(lambda rows: sum(1 for r in rows if r.k is None)).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(1 for n in partitions if n > 0) > 1
