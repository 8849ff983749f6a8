"""From the sales total of the source lines to the one the warehouse reports, step by step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cleanse as C


def reconcile_revenue(crm_sales_details: DataFrame, fact: DataFrame) -> DataFrame:
    """Six steps with the lines they concern and the amount they add; missing amounts count as 0.

    `raw` is what the source says.  `missing`, `not_positive` and `inconsistent` are
    the lines whose amount the silver rules replace, with what that changes.
    `join_copies` are fact rows beyond one per line, and `fact` is the total reported.
    """
    raw = "sls_sales", "sls_quantity", "sls_price"
    amount, repaired = F.coalesce(F.col("sls_sales").cast("long"), F.lit(0)), F.coalesce(C.repaired_sales(*raw).cast("long"), F.lit(0))
    reason = (
        F.when(F.col("sls_sales").isNull(), "missing")
        .when(F.col("sls_sales") <= 0, "not_positive")
        .when(C.exact_sales(*raw) != F.col("sls_sales"), "inconsistent")
    )
    steps = crm_sales_details.groupBy(reason.alias("reason")).agg(
        F.count("*").alias("lines"), F.sum(amount).alias("amount"), F.sum(repaired - amount).alias("change")
    )

    def total(column: str, where: Column | None = None) -> Column:
        c = F.col(column) if where is None else F.when(where, F.col(column))
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    reasons = "missing", "not_positive", "inconsistent"
    found = steps.agg(
        F.struct(total("lines").alias("n"), total("amount").alias("a")).alias("raw"),
        *[F.struct(total("lines", F.col("reason") == r).alias("n"), total("change", F.col("reason") == r).alias("a")).alias(r) for r in reasons],
        total("change").alias("change"),
    )
    reported = fact.agg(F.struct(F.count("*").alias("n"), F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("a")).alias("fact"))
    copies = F.struct(
        (F.col("fact.n") - F.col("raw.n")).alias("n"), (F.col("fact.a") - F.col("raw.a") - F.col("change")).alias("a")
    )
    one = found.unionByName(reported, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in ("raw", *reasons, "change", "fact")])
    both = one.withColumn("join_copies", copies)
    rows = [F.struct(F.lit(s).alias("step"), F.col(s)["n"].alias("line_count"), F.col(s)["a"].alias("amount")) for s in ("raw", *reasons, "join_copies", "fact")]
    return both.select(F.inline(F.array(*rows)))


RECONCILE_REVENUE_SQL = """
WITH lines AS (
    SELECT coalesce(sls_sales, 0) AS raw, sls_sales, sls_quantity * abs(sls_price) AS computed FROM crm_sales_details
),
judged AS (
    SELECT raw, CASE WHEN sls_sales IS NULL THEN 'missing' WHEN sls_sales <= 0 THEN 'not_positive'
                     WHEN computed IS NOT NULL AND computed <> sls_sales THEN 'inconsistent' END AS reason,
           coalesce(computed, 0) AS computed
    FROM lines
)
SELECT 'raw' AS step, count(*) AS line_count, CAST(coalesce(sum(raw), 0) AS BIGINT) AS amount FROM judged
UNION ALL
SELECT r.reason, count(j.reason), CAST(coalesce(sum(j.computed - j.raw), 0) AS BIGINT)
FROM (VALUES ('missing'), ('not_positive'), ('inconsistent')) r(reason) LEFT JOIN judged j ON j.reason = r.reason GROUP BY r.reason
UNION ALL
SELECT 'join_copies', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales),
       CAST(coalesce((SELECT sum(sales_amount) FROM fact_sales), 0) - coalesce((SELECT sum(sls_sales) FROM silver_sales), 0) AS BIGINT)
UNION ALL
SELECT 'fact', count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM fact_sales
"""
