"""Estimates and mined patterns checked against exact brute-force answers."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import basket, forecast, segments, sketches
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_approx_distinct_within_five_percent(spark, folder):
    star = jobs.sales_star(spark, folder)
    exact = {r[0]: r[1] for r in star.groupBy("country").agg(F.count_distinct("customer_key")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    star = jobs.sales_star(spark, folder)
    amounts = {}
    for cat, amt in star.where("sales_amount IS NOT NULL").select("category", "sales_amount").collect():
        amounts.setdefault(cat, []).append(amt)
    got = {r.category: r for r in jobs.approx_sales_quantiles(spark, folder).collect()}
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = getattr(got[cat], name)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            slack = 0.01 * n
            assert first - slack <= exact_rank <= last + slack, (cat, name, v)


def test_heavy_hitters(spark, folder):
    fact = jobs.fact_sales(spark, folder)
    counts = Counter(r[0] for r in fact.select("product_key").collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in sketches.approx_top_products(fact, 0.01).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, c in got.items():
        assert abs(c - counts[key]) <= 0.005 * n


def _brute_itemsets(orders, min_count):
    counts = Counter()
    for items in orders:
        items = sorted(items)
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_itemsets_equal_brute_force(spark):
    fact = jobs.fact_sales(spark, data_dir("sf0.001"))
    orders = {}
    for o, p in basket.order_items(fact).collect():
        orders.setdefault(o, set()).add(p)
    min_count = math.ceil(0.002 * len(orders))
    want = _brute_itemsets(orders.values(), min_count)
    got = {tuple(r.items): r.order_count for r in basket.frequent_itemsets(fact, 0.002).collect()}
    assert got == want


def test_itemsets_on_built_orders(spark):
    rows = [("o1", 1), ("o1", 2), ("o1", 2), ("o2", 1), ("o2", 2), ("o2", 3), ("o3", 3), (None, 1), ("o4", None)]
    fact = spark.createDataFrame(rows, "order_number string, product_key bigint")
    got = {tuple(r.items): r.order_count for r in basket.frequent_itemsets(fact, 0.5).collect()}
    assert got == {(1,): 2, (2,): 2, (3,): 2, (1, 2): 2}
    pairs = {(r.product_a, r.product_b): r.orders_together for r in basket.product_pairs(fact, 2).collect()}
    assert pairs == {(1, 2): 2}


def test_segments_form_a_kmeans_fixed_point(spark):
    summary = jobs.customer_summary(spark, data_dir("sf0.01"))
    out = segments.customer_segments(summary, k=4).collect()
    assert len(out) == summary.where(
        "recency_months IS NOT NULL AND total_orders IS NOT NULL AND total_sales IS NOT NULL").count()
    groups = {}
    for r in out:
        groups.setdefault(r.segment, []).append((r.recency_z, r.frequency_z, r.monetary_z))
    assert sorted(groups) == [0, 1, 2, 3]
    means = {s: [sum(p[i] for p in pts) / len(pts) for i in range(3)] for s, pts in groups.items()}
    for r in out:
        p = (r.recency_z, r.frequency_z, r.monetary_z)
        d = {s: sum((p[i] - m[i]) ** 2 for i in range(3)) for s, m in means.items()}
        assert d[r.segment] <= min(d.values()) + 1e-9


def test_forecast_extends_a_linear_series(spark):
    import datetime as dt

    # Made-up sales: revenue grows by 10 a month from 100, for 12 months in one category.
    rows = [(dt.date(2024, m, 15), "Tents", 100 + 10 * (m - 1)) for m in range(1, 13)]
    star = spark.createDataFrame(rows, "order_date date, category string, sales_amount int")
    got = {r.forecast_month: r.forecast_revenue for r in forecast.revenue_forecast(star, 3).collect()}
    assert sorted(got) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    for i, month in enumerate(sorted(got)):
        assert got[month] == pytest.approx(220 + 10 * i)


def test_forecast_holds_out_three_months(spark):
    import datetime as dt

    # Made-up monthly revenue over four years: a trend plus a fixed yearly pattern.
    pattern = [30, -10, 0, 20, -20, 10, 40, -30, 0, -10, -20, -10]
    rows = []
    for i in range(48):
        y, m = 2021 + i // 12, i % 12 + 1
        rows.append((dt.date(y, m, 10), "Tents", 1000 + 8 * i + pattern[m - 1]))
    star = spark.createDataFrame(rows, "order_date date, category string, sales_amount int")
    history = star.where("order_date < DATE '2024-10-01'")
    got = {r.forecast_month: r.forecast_revenue for r in forecast.revenue_forecast(history, 3).collect()}
    actual = {r[0].replace(day=1): r[2] for r in rows if r[0] >= dt.date(2024, 10, 1)}
    assert sorted(got) == sorted(actual)
    for month, value in actual.items():
        assert abs(got[month] - value) <= 0.02 * value, (month, got[month], value)
