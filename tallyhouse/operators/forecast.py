"""Monthly revenue forecast per product category.

For each category the monthly revenue series (months without sales count as
0) is fitted with a least-squares trend plus an additive month-of-year
effect, both as grouped aggregates; the next `horizon` months are projected
from the last month with sales.  Every step is a grouped aggregate or a join
on (category, calendar month), so the work spreads by category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import long_sum
from tallyhouse.operators.gold import Gold, with_products


def daily_category_sales(gold: Gold) -> DataFrame:
    """Sales amounts by order date with their category, summed per product and day before the category is looked up."""
    daily = gold.fact_sales.groupBy("product_key", "order_date").agg(long_sum("sales_amount").alias("sales_amount"))
    return with_products(daily, gold.products(), ["category"])


def monthly_category_revenue(star: DataFrame) -> DataFrame:
    """Revenue per (category, month) with missing months filled with 0."""
    monthly = (
        star.where(F.col("order_date").isNotNull())
        .groupBy("category", F.trunc("order_date", "month").alias("month"))
        .agg(long_sum("sales_amount").alias("revenue"))
    )
    span = monthly.groupBy("category").agg(F.min("month").alias("_first"), F.lit(monthly.agg(F.max("month")).first()[0]).alias("_last"))
    calendar = span.select(
        F.col("category").alias("_cat"),
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month"),
    )
    filled = calendar.join(
        monthly,
        F.col("_cat").eqNullSafe(F.col("category")) & (F.col("_month") == F.col("month")),
        "left",
    )
    return filled.select(
        F.col("_cat").alias("category"),
        F.col("_month").alias("month"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


def revenue_forecast(
    star: DataFrame, horizon: int = 3, as_of: str | None = None
) -> DataFrame:
    """Revenue per category for the `horizon` months after the last month with sales of any category.

    Months without sales count as 0 up to that month.  Orders dated after
    `as_of` are ignored.  The effect of a calendar month seen n times is its mean
    distance from the trend times (n - 1) / n: what was seen once may be chance,
    and each further year makes it count for more.

    Columns: category, forecast_month, forecast_revenue (trend plus month-of-year
    effect, never below 0), trend_revenue, seasonal_effect (0 where there is none) and history_months.
    """
    known = star if as_of is None else star.where(F.col("order_date") <= F.lit(as_of).cast("timestamp"))
    series = monthly_category_revenue(known).withColumn(
        "t", (F.year("month") * 12 + F.month("month")).cast("double")
    )
    fit = series.groupBy("category").agg(
        F.regr_slope("revenue", "t").alias("_slope"),
        F.regr_intercept("revenue", "t").alias("_intercept"),
        F.avg("revenue").alias("_mean"),
        F.max("t").alias("_last_t"),
        F.max("month").alias("_last_month"),
        F.count(F.lit(1)).alias("history_months"),
    )
    trend = F.coalesce(F.col("_intercept") + F.col("_slope") * F.col("t"), F.col("_mean"))
    fit_k = fit.withColumnRenamed("category", "_c")
    residuals = series.join(fit_k, F.col("category").eqNullSafe(F.col("_c"))).select(
        "category", F.month("month").alias("moy"), (F.col("revenue") - trend).alias("_resid"), "history_months"
    )
    years = F.count("*")
    seasonal = residuals.groupBy("category", "moy").agg((F.avg("_resid") * (years - 1) / years).alias("seasonal_effect"))
    ahead = fit_k.select(
        "_c", "_slope", "_intercept", "_mean", "history_months",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last_t", "_last_month",
    ).select(
        "*",
        F.add_months("_last_month", F.col("_h")).alias("forecast_month"),
        (F.col("_last_t") + F.col("_h")).alias("t"),
    )
    projected = ahead.join(
        seasonal.withColumnRenamed("category", "_sc"),
        F.col("_c").eqNullSafe(F.col("_sc")) & (F.month("forecast_month") == F.col("moy")),
        "left",
    )
    season = F.coalesce(F.col("seasonal_effect"), F.lit(0.0))
    return projected.select(
        F.col("_c").alias("category"),
        "forecast_month",
        F.greatest(trend + season, F.lit(0.0)).alias("forecast_revenue"),
        trend.alias("trend_revenue"),
        season.alias("seasonal_effect"),
        "history_months",
    )
