"""Runs a suite of data-quality checks, keeps the flagged rows, reports counts.

Each check's offending rows are written as a new version under
`<root>/quality/<check>` so they can be inspected after the run; the count
comes from an observation on that same write, so no check runs twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import quality as Q
from tallyhouse.operators.gold import Gold
from tallyhouse.plans.build import Silver
from tallyhouse.plans.concurrency import run_together
from tallyhouse.plans.storage import VersionedTable

REPORT_SCHEMA = "check_name string, flagged_rows bigint, passed boolean"


def run_checks(spark: SparkSession, checks: dict, root: str) -> DataFrame:
    """Writes each check's flagged rows and reports how many there were; the checks run together."""

    def run(name: str, df: DataFrame) -> int:
        obs = Observation(f"check_{name}_{uuid.uuid4().hex}")
        VersionedTable(spark, f"{root.rstrip('/')}/quality/{name}").replace(
            df.observe(obs, F.count(F.lit(1)).alias("n"))
        )
        return int(obs.get["n"])

    flagged = run_together({name: (lambda n=name, d=df: run(n, d)) for name, df in checks.items()})
    return spark.createDataFrame([(n, flagged[n], flagged[n] == 0) for n in checks], REPORT_SCHEMA)


def silver_checks(raw: dict, silver: Silver, as_of: str) -> dict:
    """The bronze and silver checks, by name."""
    sales = raw["crm_sales_details"]
    return {
        "check_customer_ids": Q.check_repeated_ids(raw["crm_cust_info"], "cst_id"),
        "check_product_ids": Q.check_repeated_ids(raw["crm_prd_info"], "prd_id"),
        "untrimmed_values": Q.untrimmed_values(raw),
        "check_costs": Q.check_costs(raw["crm_prd_info"]),
        "check_validity_order": Q.check_validity_order(raw["crm_prd_info"]),
        "check_sales_date_order": Q.check_sales_date_order(sales),
        "check_int_dates": Q.check_int_dates(sales),
        "check_sales_consistency": Q.check_sales_consistency(sales),
        "check_sales_customer_orphans": Q.check_sales_customer_orphans(
            sales, silver.customers, silver.rows.get("crm_cust_info")),
        "check_demographic_orphans": Q.check_demographic_orphans(
            raw["erp_cust_az12"], silver.customers, silver.rows.get("crm_cust_info")),
        "check_birthdates": Q.check_birthdates(raw["erp_cust_az12"], as_of),
        "check_duplicate_sales_lines": Q.check_duplicate_sales_lines(sales),
        "check_text_width": Q.check_text_width(raw, 50),
    }


def gold_checks(silver: Silver, gold: Gold) -> dict:
    """The star-schema checks, by name."""
    return {
        "check_customer_fanout": Q.check_customer_fanout(silver.customers, silver.demographics, silver.locations),
        "check_product_fanout": Q.check_product_fanout(silver.products, silver.categories),
        "check_fact_integrity": Q.check_fact_integrity(gold),
        "customer_key_repeats": Q.repeated_keys(gold.dim_customers, "customer_key"),
        "product_key_repeats": Q.repeated_keys(gold.dim_products, "product_key"),
    }
