"""Distinct buyers of any range of days, from one small summary per day and country."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.gold import Gold, with_customers

# 2^16 registers: a standard error of 0.4%, so one of 2% is five of them.
SKETCH_BITS = 16


def daily_buyers(gold: Gold) -> DataFrame:
    """Per order `day` and `country` a mergeable sketch of who bought."""
    bought = gold.fact_sales.where("customer_key is not null and order_date is not null").select("order_date", "customer_key").distinct()
    placed = with_customers(bought, gold.customers(), ["country"])
    return placed.groupBy(F.col("order_date").alias("day"), "country").agg(F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("buyers"))


def trailing_years(daily: DataFrame) -> DataFrame:
    """For each month with a summary, the twelve months that end with it."""
    month = F.trunc("day", "month")
    return daily.select(month.alias("month")).distinct().select(
        F.add_months("month", -11).alias("first_day"), F.last_day("month").alias("last_day")
    )


def active_buyers(daily: DataFrame, ranges: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """The estimated number of distinct buyers per range of days and country.

    Ranges include both their days, may overlap, and count once; without any,
    they are the trailing years.  Each range is met with the days it holds, and
    only sketches are merged.
    """
    if ranges is None:
        asked = trailing_years(daily)
    else:
        asked = daily.sparkSession.createDataFrame(list(ranges), "first_day date, last_day date").where("first_day <= last_day").distinct()
    # A range may reach far beyond the summaries.
    known = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    start, end = F.greatest("first_day", F.lit(known["first"])), F.least("last_day", F.lit(known["last"]))
    days = asked.where(start <= end).withColumn("day", F.explode(F.sequence(start, end)))
    merged = days.join(daily, "day").groupBy("first_day", "last_day", "country").agg(F.hll_union_agg("buyers").alias("buyers"))
    return merged.select("first_day", "last_day", "country", F.hll_sketch_estimate("buyers").alias("approx_buyers"))
