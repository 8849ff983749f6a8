"""The chance that a customer buys again, learnt from how earlier customers went on."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.storage import materialize

FEATURES = ("since_last", "since_first", "buying_days")


def customers_at(days: DataFrame, cutoff: Column, end: Column) -> DataFrame:
    """Customers who bought before `cutoff`, described by those purchases, and whether they `bought_again` before `end`.

    `days` has a row per `customer_key` and `order_date`.
    """
    before = F.col("order_date") < cutoff
    last, first = F.max(F.when(before, F.col("order_date"))), F.min(F.when(before, F.col("order_date")))
    return days.where(F.col("order_date") < end).groupBy("customer_key").agg(
        F.log1p(F.datediff(cutoff, last)).alias("since_last"),
        F.log1p(F.datediff(cutoff, first)).alias("since_first"),
        F.log1p(F.count_if(before)).alias("buying_days"),
        F.coalesce(F.max(~before), F.lit(False)).alias("bought_again"),
    ).where("since_last is not null")


def repurchase_scores(fact: DataFrame, cutoff: str = "2025-07-01", months: int = 6) -> DataFrame:
    """Per customer who bought before `cutoff`, the probability of buying again within `months`, and whether that happened.

    The model is a logistic regression on how long ago the first and last purchase
    were and on how many days the customer bought.  It learns from the customers of
    `months` before the cut-off and what they did until then, so nothing later can
    change a probability.  Where all of them did the same, or there were none, every
    customer gets their share, with one of each kind added.
    """
    days = fact.where("customer_key is not null and order_date is not null").select("customer_key", "order_date").distinct()
    day = F.lit(cutoff).cast("date")
    earlier = materialize(customers_at(days, F.add_months(day, -months), day))  # read by each step of the fit
    scored = customers_at(days, day, F.add_months(day, months))
    n, again = earlier.agg(F.count("*"), F.count_if("bought_again")).first()
    if again in (0, n):
        return scored.select("customer_key", F.lit((again + 1) / (n + 2)).alias("probability"), "bought_again")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50)
    model = learner.fit(vectors.transform(earlier.withColumn("label", F.col("bought_again").cast("double"))))
    odds = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))
    return scored.select("customer_key", (1 / (1 + F.exp(-odds))).alias("probability"), "bought_again")
