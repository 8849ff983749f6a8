"""Runnable jobs: each takes a Spark session and the folder of source extracts.

Every job reads the six raw extracts (or the daily extract files) from
`source_dir` and returns its result as a DataFrame.  Reports and checks read
the stored silver and gold tables of the warehouse kept for `source_dir`
under the shared root (`spark.checkpoint.dir`); it is refreshed first, which
rebuilds only tables whose input or code changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.operators import analytics as A
from tallyhouse.operators import basket as B
from tallyhouse.operators import buyers as BY
from tallyhouse.operators import candidate_keys as CK
from tallyhouse.operators import forecast as FC
from tallyhouse.operators import gold as G
from tallyhouse.operators import history as H
from tallyhouse.operators import key_repairs as KR
from tallyhouse.operators import margins as M
from tallyhouse.operators import prices as PR
from tallyhouse.operators import quality as Q
from tallyhouse.operators import recommendations as RD
from tallyhouse.operators import reconciliation as RC
from tallyhouse.operators import reports as R
from tallyhouse.operators import repurchase as RP
from tallyhouse.operators import segments as SEG
from tallyhouse.operators import silver as S
from tallyhouse.operators import sketches as SK
from tallyhouse.plans.warehouse import current_layers
from tallyhouse.sources.schemas import SOURCE_NAMES
from tallyhouse.sources.tables import read_source


def _gold(spark: SparkSession, source_dir: str) -> G.Gold:
    return current_layers(spark, source_dir, DEFAULT_AS_OF).gold


def _silver(spark: SparkSession, source_dir: str):
    return current_layers(spark, source_dir, DEFAULT_AS_OF).silver


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _raw_tables(spark: SparkSession, source_dir: str) -> dict:
    return {name: read_source(spark, source_dir, name) for name in SOURCE_NAMES}


# Silver tables.
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).categories


# Gold relations.
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir).fact_sales


def sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.sales_star(current_layers(spark, source_dir, DEFAULT_AS_OF).linkable)


# Exploration reports.
def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.distinct_countries(_gold(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_hierarchy(_gold(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_date_range(_gold(spark, source_dir))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_age_range(_gold(spark, source_dir), DEFAULT_AS_OF)


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_sales(_gold(spark, source_dir))


def total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.total_quantity(_gold(spark, source_dir))


def avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.avg_price(_gold(spark, source_dir))


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.order_counts(_gold(spark, source_dir))


def product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_counts(_gold(spark, source_dir))


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_count(_gold(spark, source_dir))


def ordering_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.ordering_customer_counts(_gold(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_by_country(_gold(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_by_gender(_gold(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.products_by_category(_gold(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.avg_cost_by_category(_gold(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_by_category(_gold(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_by_customer(_gold(spark, source_dir))


def quantity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.quantity_by_country(_gold(spark, source_dir))


def revenue_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_by_country_category(_gold(spark, source_dir))


def rank_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rank_products(_gold(spark, source_dir), 5)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products(_gold(spark, source_dir), 5)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.bottom_products(_gold(spark, source_dir), 5)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_customers(_gold(spark, source_dir), 10)


def fewest_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.fewest_order_customers(_gold(spark, source_dir), 10)


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.kpi_report(_gold(spark, source_dir))


def customers_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customers_without_sales(_gold(spark, source_dir))


def products_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.products_without_sales(_gold(spark, source_dir))


# Analytics.
def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_sales_trend(_gold(spark, source_dir))


def category_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_sales_by_year(_gold(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_summary(_gold(spark, source_dir), DEFAULT_AS_OF)


def product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_summary(_gold(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_totals(_gold(spark, source_dir))


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.shipping_lead_times(_gold(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_cohort_retention(_gold(spark, source_dir))


def revenue_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revenue_by_product_line(_gold(spark, source_dir))


def late_shipments_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.late_shipments_by_product(_gold(spark, source_dir))


def key_match_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = _gold(spark, source_dir)
    return A.key_match_rates(_silver(spark, source_dir), gold.dim_products, gold.rows.get("dim_products"))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.product_pairs(_gold(spark, source_dir).fact_sales, 2)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.frequent_itemsets(_gold(spark, source_dir).fact_sales, 0.002)


def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_distinct_customers_by_country(_gold(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_sales_quantiles(_gold(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_top_products(_gold(spark, source_dir).fact_sales, 0.01)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = A.customer_summary(_gold(spark, source_dir), DEFAULT_AS_OF)
    return SEG.customer_segments(summary, k=4)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.revenue_forecast(FC.daily_category_sales(_gold(spark, source_dir)), horizon=3, as_of=DEFAULT_AS_OF)


def product_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return M.product_margins(silver.sales, silver.products)


def repurchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return RP.repurchase_scores(_gold(spark, source_dir).fact_sales)


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return RD.recommend_products(_gold(spark, source_dir).fact_sales)


def active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per country in each trailing year, from the daily summaries kept with the published fact."""
    gold, wh = _gold(spark, source_dir), _warehouse(spark, source_dir)
    daily, version = wh.table("gold", "daily_buyers"), wh.gold_version().current_path()
    if daily.meta().get("input") != version:
        daily.replace(BY.daily_buyers(gold), {"input": version})
    return BY.active_buyers(daily.read())


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.reconcile_revenue(_raw(spark, source_dir, "crm_sales_details"), _gold(spark, source_dir).fact_sales)


# History.
def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.customer_history(_raw(spark, source_dir, "crm_cust_info"))


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return H.customer_dimension_history(customer_history(spark, source_dir), silver.demographics, silver.locations)


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.product_cost_history(_raw(spark, source_dir, "crm_prd_info"))


def sales_at_order_version(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return H.sales_at_order_version(silver.sales, silver.products, silver.rows.get("crm_prd_info"))


def preview_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.preview_validity(_raw(spark, source_dir, "crm_prd_info"))


# Data-quality checks.
def check_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_repeated_ids(_raw(spark, source_dir, "crm_cust_info"), "cst_id")


def check_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_repeated_ids(_raw(spark, source_dir, "crm_prd_info"), "prd_id")


def untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.untrimmed_values(_raw_tables(spark, source_dir))


def profile_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_domains(_raw_tables(spark, source_dir))


def check_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_costs(_raw(spark, source_dir, "crm_prd_info"))


def check_validity_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_validity_order(_raw(spark, source_dir, "crm_prd_info"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_sales_date_order(_raw(spark, source_dir, "crm_sales_details"))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_int_dates(_raw(spark, source_dir, "crm_sales_details"))


def preview_zero_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.preview_zero_dates(_raw(spark, source_dir, "crm_sales_details"))


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_sales_consistency(_raw(spark, source_dir, "crm_sales_details"))


def preview_sales_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.preview_sales_repair(_raw(spark, source_dir, "crm_sales_details"))


def check_sales_customer_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return Q.check_sales_customer_orphans(_raw(spark, source_dir, "crm_sales_details"), silver.customers,
                                          silver.rows.get("crm_cust_info"))


def check_sales_product_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return Q.check_sales_product_orphans(_raw(spark, source_dir, "crm_sales_details"), silver.products,
                                         silver.rows.get("crm_prd_info"))


def check_demographic_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return Q.check_demographic_orphans(_raw(spark, source_dir, "erp_cust_az12"), silver.customers,
                                       silver.rows.get("crm_cust_info"))


def check_category_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return Q.check_category_orphans(silver.products, silver.categories, silver.rows.get("erp_px_cat_g1v2"))


def check_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_birthdates(_raw(spark, source_dir, "erp_cust_az12"), DEFAULT_AS_OF)


def preview_gender_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.preview_gender_mapping(_raw(spark, source_dir, "erp_cust_az12"))


def preview_country_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.preview_country_mapping(_raw(spark, source_dir, "erp_loc_a101"))


def reconcile_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return Q.reconcile_gender(silver.customers, silver.demographics)


def check_duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_duplicate_sales_lines(_raw(spark, source_dir, "crm_sales_details"))


def check_text_width(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_text_width(_raw_tables(spark, source_dir), 50)


def check_customer_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return Q.check_customer_fanout(silver.customers, silver.demographics, silver.locations)


def check_product_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = _silver(spark, source_dir)
    return Q.check_product_fanout(silver.products, silver.categories)


def check_fact_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_fact_integrity(_gold(spark, source_dir))


def distinct_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.distinct_rows(_gold(spark, source_dir).dim_customers)


def unusual_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return PR.unusual_prices(_silver(spark, source_dir).sales)


def suggest_key_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = _gold(spark, source_dir)
    return KR.suggest_key_repairs(_silver(spark, source_dir), gold.dim_products, gold.rows.get("dim_products"))


def candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return CK.candidate_key_report(_raw_tables(spark, source_dir))


# Warehouse loads.  Tables live under a warehouse root kept per source folder
# in the shared root; reruns replace tables and skip ones already built from
# the same input.
def _warehouse(spark: SparkSession, source_dir: str):
    from tallyhouse.plans.warehouse import warehouse_for

    return warehouse_for(spark, source_dir, DEFAULT_AS_OF)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).load_bronze(source_dir)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    wh.load_bronze(source_dir)
    return wh.load_silver()


def load_silver_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads silver with its declared limits enforced, into a warehouse of its own beside the one that reports read."""
    from tallyhouse.plans.warehouse import Warehouse

    wh = Warehouse(spark, f"{_warehouse(spark, source_dir).root}-strict", DEFAULT_AS_OF)
    wh.load_bronze(source_dir)
    return wh.load_silver_strict()


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    wh.load_bronze(source_dir)
    wh.load_silver()
    return wh.publish_gold()


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).refresh(source_dir)


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    wh.refresh(source_dir)
    return wh.inventory()


def column_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.operators.catalog import column_inventory as describe

    return describe(_gold(spark, source_dir).dim_customers)


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.plans.quality_runs import run_checks, silver_checks

    checks = silver_checks(_raw_tables(spark, source_dir), _silver(spark, source_dir), DEFAULT_AS_OF)
    return run_checks(spark, checks, _warehouse(spark, source_dir).root)


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.plans.quality_runs import gold_checks, run_checks

    checks = gold_checks(_silver(spark, source_dir), _gold(spark, source_dir))
    return run_checks(spark, checks, _warehouse(spark, source_dir).root)


def ingest_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses the extract files into typed bronze rows and quarantines malformed lines.

    Each file's lines, good and malformed, are stored together and replaced
    together, so ingesting a file again adds nothing twice.
    """
    from tallyhouse.sources.extract import parse_extract_lines, replace_files, well_formed
    from tallyhouse.sources.tables import read_sales_extract

    parsed = parse_extract_lines(read_sales_extract(spark, source_dir))
    replace_files(parsed, f"{_warehouse(spark, source_dir).root}/bronze/crm_sales_extract_lines")
    return well_formed(parsed)


# Streams.  Each runs until the source has been consumed, then returns the
# table it maintains; its checkpoint lives beside that table, keyed by input.
def _stream_root(spark: SparkSession, source_dir: str, name: str, job: str) -> str:
    import hashlib
    import json

    from tallyhouse.plans.storage import file_signature, qualified, shared_root
    from tallyhouse.sources.tables import source_path

    path = source_path(source_dir, name)
    from tallyhouse.version import CODE_FINGERPRINT

    signature = [qualified(spark, path), file_signature(spark, path), CODE_FINGERPRINT]
    tag = hashlib.sha256(json.dumps(signature).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/tallyhouse-streams/{tag}/{job}"


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.sources.schemas import CRM_SALES_DETAILS
    from tallyhouse.sources.tables import source_path, stream_source
    from tallyhouse.streaming.sales import run_silver_sales_stream

    root = _stream_root(spark, source_dir, "crm_sales_details", "silver_sales")
    lines = stream_source(spark, source_path(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    run_silver_sales_stream(lines, f"{root}/table", f"{root}/_checkpoint", DEFAULT_AS_OF).awaitTermination()
    return spark.read.parquet(f"{root}/table")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.sources.schemas import CRM_SALES_DETAILS
    from tallyhouse.sources.tables import source_path, stream_source
    from tallyhouse.streaming.sales import read_daily_totals, run_daily_revenue_stream

    root = _stream_root(spark, source_dir, "crm_sales_details", "daily_revenue")
    lines = stream_source(spark, source_path(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    run_daily_revenue_stream(lines, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return read_daily_totals(spark, f"{root}/table")


def stream_extract_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.sources.schemas import CRM_SALES_EXTRACT
    from tallyhouse.sources.tables import source_path, stream_source
    from tallyhouse.streaming.extracts import read_distinct_lines, run_extract_dedup_stream

    root = _stream_root(spark, source_dir, "crm_sales_extract", "extract_dedup")
    lines = stream_source(spark, source_path(source_dir, "crm_sales_extract"), CRM_SALES_EXTRACT)
    run_extract_dedup_stream(lines, f"{root}/table", f"{root}/quarantine", f"{root}/_checkpoint").awaitTermination()
    return read_distinct_lines(spark, f"{root}/table")


def extend_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published fact with the new lines of the daily extract files, which are stored beside it."""
    from tallyhouse.sources.schemas import CRM_SALES_DETAILS, CRM_SALES_EXTRACT
    from tallyhouse.sources.tables import source_path, stream_source
    from tallyhouse.streaming.fact import extended_fact, run_fact_extension

    gold = _gold(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    # Additions carry the surrogate keys of one version of the dimensions, so each version has its own.
    version = wh.gold_version().current_path().rsplit("/", 1)[1]
    root = f"{_stream_root(spark, source_dir, 'crm_sales_extract', 'fact')}/{version}"
    known = stream_source(spark, wh.table("bronze", "crm_sales_details").current_path(), CRM_SALES_DETAILS)
    lines = stream_source(spark, source_path(source_dir, "crm_sales_extract"), CRM_SALES_EXTRACT)
    run_fact_extension(known, lines, gold, f"{root}/additions", f"{root}/quarantine", f"{root}/_checkpoint").awaitTermination()
    return extended_fact(spark, gold.fact_sales, f"{root}/additions")


def upsert_customers_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.sources.schemas import CRM_CUST_INFO
    from tallyhouse.sources.tables import source_path, stream_source
    from tallyhouse.streaming.customers import merged_customers, run_customer_upsert_stream

    root = _stream_root(spark, source_dir, "crm_cust_info", "customers")
    records = stream_source(spark, source_path(source_dir, "crm_cust_info"), CRM_CUST_INFO)
    run_customer_upsert_stream(records, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return merged_customers(spark, f"{root}/table", DEFAULT_AS_OF)
