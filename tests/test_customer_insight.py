"""Buyer estimates against exact counts, and repurchase scores against what customers did."""

from datetime import date

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import repurchase
from tallyhouse.operators.buyers import active_buyers
from tallyhouse.operators.repurchase import repurchase_scores
from tests.conftest import data_dir


def _exact(star, first, last):
    held = star.where(F.col("order_date").between(first, last))
    return {r.country: r.n for r in held.groupBy("country").agg(F.count_distinct("customer_key").alias("n")).collect()}


def test_buyers_of_any_range_are_within_two_percent(spark):
    source = data_dir("sf0.01")
    star = jobs.sales_star(spark, source).where("customer_key is not null and order_date is not null").cache()
    got = jobs.active_buyers(spark, source).collect()
    months = star.select(F.trunc("order_date", "month")).distinct().count()
    assert len({r.last_day for r in got}) == months
    for last in (date(2019, 3, 31), date(2025, 12, 31)):
        mine = {r.country: r.approx_buyers for r in got if r.last_day == last}
        exact = _exact(star, [r.first_day for r in got if r.last_day == last][0], last)
        assert mine.keys() == exact.keys()
        assert all(abs(mine[c] - n) <= max(1, 0.02 * n) for c, n in exact.items())

    # Any ranges are answered by the stored summaries: one day, everything, one given twice, and an empty one.
    daily = jobs._warehouse(spark, source).table("gold", "daily_buyers").read()
    asked = [(date(2024, 5, 1), date(2024, 5, 1)), (date(1900, 1, 1), date(9999, 12, 31)), (date(2024, 5, 1), date(2024, 5, 1)), (date(2025, 1, 2), date(2025, 1, 1))]
    rows = active_buyers(daily, asked).collect()
    for first, last in asked[:2]:
        mine = [r for r in rows if (r.first_day, r.last_day) == (first, last)]
        exact = _exact(star, first, last)
        assert len(mine) == len(exact) and all(abs(r.approx_buyers - exact[r.country]) <= max(1, 0.02 * exact[r.country]) for r in mine)
    assert len({(r.first_day, r.last_day) for r in rows}) == 2
    star.unpersist()


def test_scores_beat_the_share_and_ignore_what_came_later(spark):
    fact = jobs.fact_sales(spark, data_dir("sf0.01"))
    rows = {r.customer_key: r for r in repurchase_scores(fact).collect()}
    later = fact.where("customer_key is not null and order_date >= '2025-07-01' and order_date < '2026-01-01'")
    again = {r[0] for r in later.select("customer_key").distinct().collect()}
    assert len(rows) > 1000 and all(r.bought_again == (k in again) and 0 <= r.probability <= 1 for k, r in rows.items())
    share = sum(r.bought_again for r in rows.values()) / len(rows)
    error = sum((r.probability - r.bought_again) ** 2 for r in rows.values()) / len(rows)
    assert error < 0.97 * share * (1 - share)
    before = repurchase_scores(fact.where("order_date < '2025-07-01'")).collect()
    assert {r.customer_key: round(r.probability, 9) for r in before} == {k: round(r.probability, 9) for k, r in rows.items()}
    assert not any(r.bought_again for r in before)


def test_scores_without_anything_to_learn_from(spark):
    # Made-up purchases: one customer before the cut-off, another after it.
    fact = spark.createDataFrame([(1, date(2025, 6, 1)), (1, date(2025, 7, 1)), (2, date(2025, 8, 1)), (None, date(2025, 6, 1)), (3, None)], "customer_key long, order_date date")
    assert [tuple(r) for r in repurchase_scores(fact).collect()] == [(1, 0.5, True)]


def test_training_customers_are_aggregated_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(repurchase, "materialize", lambda df: stored.append(df.columns) or df)
    rows = [(i, date(2024, 1 + i % 12, 1)) for i in range(40)] + [(i, date(2025, 3, 1 + i)) for i in range(9)]
    fact = spark.createDataFrame(rows, "customer_key bigint, order_date date")
    assert repurchase.repurchase_scores(fact).count() == 40
    assert len(stored) == 1 and "bought_again" in stored[0]
