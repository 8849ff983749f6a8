"""Builds the silver and gold layers of one set of source extracts.

`write_gold` writes the three gold relations together from one build, so
their surrogate keys agree; `write_layers` writes silver and then gold.  Row
counts are observed on the writes and kept with the tables; they bound the
size of any lookup drawn from a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.operators import gold as G
from tallyhouse.operators.silver import SILVER_BUILDERS
from tallyhouse.plans.concurrency import run_together
from tallyhouse.plans.storage import created_here, materialize, read_text, remove_created
from tallyhouse.sources.schemas import SOURCE_NAMES
from tallyhouse.sources.tables import Sources, ensure_parallelism, read_sources

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


class Silver:
    """The six silver tables as DataFrames (lazy plans or stored tables)."""

    def __init__(self, customers, products, sales, demographics, locations, categories, rows=None):
        self.rows = rows or {}
        self.customers = customers
        self.products = products
        self.sales = sales
        self.demographics = demographics
        self.locations = locations
        self.categories = categories

    @classmethod
    def from_tables(cls, tables: dict, rows: dict | None = None) -> "Silver":
        """From silver tables keyed by their source names, with their row counts when known."""
        return cls(
            rows=rows,
            customers=tables["crm_cust_info"],
            products=tables["crm_prd_info"],
            sales=tables["crm_sales_details"],
            demographics=tables["erp_cust_az12"],
            locations=tables["erp_loc_a101"],
            categories=tables["erp_px_cat_g1v2"],
        )

    @classmethod
    def from_sources(cls, sources: Sources, as_of: str = DEFAULT_AS_OF) -> "Silver":
        return cls.from_tables({name: SILVER_BUILDERS[name](sources.get(name), as_of) for name in SOURCE_NAMES})

    def by_source(self) -> dict:
        return {
            "crm_cust_info": self.customers,
            "crm_prd_info": self.products,
            "crm_sales_details": self.sales,
            "erp_cust_az12": self.demographics,
            "erp_loc_a101": self.locations,
            "erp_px_cat_g1v2": self.categories,
        }


def silver_of(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> Silver:
    return Silver.from_sources(read_sources(spark, source_dir), as_of)


def _store_gold(df: DataFrame, target: str, name: str, counts: dict | None) -> None:
    obs = Observation(f"gold_{name}_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{target}/{name}")
    if counts is not None:
        counts[name] = int(obs.get["rows"])


def write_dimensions(silver: Silver, target: str, counts: dict | None = None) -> None:
    """Builds the two dimensions from `silver` and writes them under `target`; `counts` as in `write_gold`."""
    spark = silver.customers.sparkSession
    scratch = created_here(spark, f"{target}/_scratch")

    def write(df):
        return materialize(df, scratch)

    run_together({
        "dim_customers": lambda: _store_gold(
            G.dim_customers(silver.customers, silver.demographics, silver.locations, write=write),
            target, "dim_customers", counts),
        "dim_products": lambda: _store_gold(
            G.dim_products(silver.products, silver.categories, write=write), target, "dim_products", counts),
    })
    remove_created(spark, scratch)


def write_gold(silver: Silver, target: str, counts: dict | None = None) -> G.Gold:
    """Builds the three gold relations from `silver` and writes them under `target`.

    When `counts` is given it receives each relation's row count, observed on
    its write.
    """
    spark = silver.customers.sparkSession
    write_dimensions(silver, target, counts)
    customers = spark.read.parquet(f"{target}/dim_customers")
    products = spark.read.parquet(f"{target}/dim_products")
    known = counts if counts is not None else {}
    fact = G.fact_sales(ensure_parallelism(silver.sales), products, customers,
                        known.get("dim_products"), known.get("dim_customers"))
    _store_gold(fact, target, "fact_sales", counts)
    return read_gold(spark, target)


def read_gold(spark: SparkSession, path: str) -> G.Gold:
    text = read_text(spark, f"{path}/_counts.json")
    rows = json.loads(text) if text else {}
    return G.Gold(**{t: spark.read.parquet(f"{path}/{t}") for t in GOLD_TABLES}, rows=rows)


def read_silver(spark: SparkSession, path: str) -> Silver:
    text = read_text(spark, f"{path}/_counts.json")
    counts = json.loads(text) if text else {}
    rows = {n: counts[f"silver_{n}"] for n in SOURCE_NAMES if f"silver_{n}" in counts}
    return Silver.from_tables({n: spark.read.parquet(f"{path}/silver/{n}") for n in SOURCE_NAMES}, rows)


def write_layers(silver: Silver, target: str) -> dict:
    """Writes the six silver tables, then the star schema built from them; returns row counts."""
    spark = silver.customers.sparkSession
    counts: dict = {}

    def store(name, df):
        obs = Observation(f"silver_{name}_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{target}/silver/{name}")
        counts[f"silver_{name}"] = int(obs.get["rows"])

    run_together({name: (lambda n=name, d=df: store(n, d)) for name, df in silver.by_source().items()})
    stored = Silver.from_tables(
        {n: spark.read.parquet(f"{target}/silver/{n}") for n in SOURCE_NAMES},
        {n: counts[f"silver_{n}"] for n in SOURCE_NAMES},
    )
    write_gold(stored, target, counts)
    return counts
