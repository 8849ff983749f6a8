"""Each query with a reference SQL statement: (job, SQL over the raw tables)."""

from tallyhouse import jobs
from tallyhouse.operators import analytics as A
from tallyhouse.operators import basket as B
from tallyhouse.operators import gold as G
from tallyhouse.operators import history as H
from tallyhouse.operators import margins as M
from tallyhouse.operators import prices as PR
from tallyhouse.operators import quality as Q
from tallyhouse.operators import reconciliation as RC
from tallyhouse.operators import reports as R
from tallyhouse.operators import silver as S
from tallyhouse.sql_views import with_views
from tallyhouse.streaming import sales as SS

CASES = {
    "silver_customers": (jobs.silver_customers, with_views("SELECT * FROM silver_customers")),
    "silver_products": (jobs.silver_products, with_views("SELECT * FROM silver_products")),
    "silver_sales": (jobs.silver_sales, with_views("SELECT * FROM silver_sales")),
    "silver_demographics": (jobs.silver_demographics, with_views("SELECT * FROM silver_demographics")),
    "silver_locations": (jobs.silver_locations, with_views("SELECT * FROM silver_locations")),
    "silver_categories": (jobs.silver_categories, with_views("SELECT * FROM silver_categories")),
    "dim_customers": (jobs.dim_customers, with_views("SELECT * FROM dim_customers")),
    "dim_products": (jobs.dim_products, with_views("SELECT * FROM dim_products")),
    "fact_sales": (jobs.fact_sales, with_views("SELECT * FROM fact_sales")),
    "sales_star": (jobs.sales_star, with_views(G.SALES_STAR_SQL)),
    "distinct_countries": (jobs.distinct_countries, with_views(R.DISTINCT_COUNTRIES_SQL)),
    "product_hierarchy": (jobs.product_hierarchy, with_views(R.PRODUCT_HIERARCHY_SQL)),
    "order_date_range": (jobs.order_date_range, with_views(R.ORDER_DATE_RANGE_SQL)),
    "customer_age_range": (jobs.customer_age_range, with_views(R.CUSTOMER_AGE_RANGE_SQL)),
    "total_sales": (jobs.total_sales, with_views(R.TOTAL_SALES_SQL)),
    "total_quantity": (jobs.total_quantity, with_views(R.TOTAL_QUANTITY_SQL)),
    "avg_price": (jobs.avg_price, with_views(R.AVG_PRICE_SQL)),
    "order_counts": (jobs.order_counts, with_views(R.ORDER_COUNTS_SQL)),
    "product_counts": (jobs.product_counts, with_views(R.PRODUCT_COUNTS_SQL)),
    "customer_count": (jobs.customer_count, with_views(R.CUSTOMER_COUNT_SQL)),
    "ordering_customer_counts": (jobs.ordering_customer_counts, with_views(R.ORDERING_CUSTOMER_COUNTS_SQL)),
    "customers_by_country": (jobs.customers_by_country, with_views(R.CUSTOMERS_BY_COUNTRY_SQL)),
    "customers_by_gender": (jobs.customers_by_gender, with_views(R.CUSTOMERS_BY_GENDER_SQL)),
    "products_by_category": (jobs.products_by_category, with_views(R.PRODUCTS_BY_CATEGORY_SQL)),
    "avg_cost_by_category": (jobs.avg_cost_by_category, with_views(R.AVG_COST_BY_CATEGORY_SQL)),
    "revenue_by_category": (jobs.revenue_by_category, with_views(R.REVENUE_BY_CATEGORY_SQL)),
    "revenue_by_customer": (jobs.revenue_by_customer, with_views(R.REVENUE_BY_CUSTOMER_SQL)),
    "quantity_by_country": (jobs.quantity_by_country, with_views(R.QUANTITY_BY_COUNTRY_SQL)),
    "revenue_by_country_category": (jobs.revenue_by_country_category, with_views(R.REVENUE_BY_COUNTRY_CATEGORY_SQL)),
    "rank_products": (jobs.rank_products, with_views(R.RANK_PRODUCTS_SQL)),
    "top_products": (jobs.top_products, with_views(R.TOP_PRODUCTS_SQL)),
    "bottom_products": (jobs.bottom_products, with_views(R.BOTTOM_PRODUCTS_SQL)),
    "top_customers": (jobs.top_customers, with_views(R.TOP_CUSTOMERS_SQL)),
    "fewest_order_customers": (jobs.fewest_order_customers, with_views(R.FEWEST_ORDER_CUSTOMERS_SQL)),
    "kpi_report": (jobs.kpi_report, with_views(R.KPI_REPORT_SQL)),
    "customers_without_sales": (jobs.customers_without_sales, with_views(R.CUSTOMERS_WITHOUT_SALES_SQL)),
    "products_without_sales": (jobs.products_without_sales, with_views(R.PRODUCTS_WITHOUT_SALES_SQL)),
    "monthly_sales_trend": (jobs.monthly_sales_trend, with_views(A.MONTHLY_SALES_TREND_SQL)),
    "category_sales_by_year": (jobs.category_sales_by_year, with_views(A.CATEGORY_SALES_BY_YEAR_SQL)),
    "customer_summary": (jobs.customer_summary, with_views(A.CUSTOMER_SUMMARY_SQL)),
    "product_summary": (jobs.product_summary, with_views(A.PRODUCT_SUMMARY_SQL)),
    "order_totals": (jobs.order_totals, with_views(A.ORDER_TOTALS_SQL)),
    "shipping_lead_times": (jobs.shipping_lead_times, with_views(A.SHIPPING_LEAD_TIMES_SQL)),
    "customer_cohort_retention": (jobs.customer_cohort_retention, with_views(A.CUSTOMER_COHORT_RETENTION_SQL)),
    "revenue_by_product_line": (jobs.revenue_by_product_line, with_views(A.REVENUE_BY_PRODUCT_LINE_SQL)),
    "late_shipments_by_product": (jobs.late_shipments_by_product, with_views(A.LATE_SHIPMENTS_BY_PRODUCT_SQL)),
    "key_match_rates": (jobs.key_match_rates, with_views(A.KEY_MATCH_RATES_SQL)),
    "product_pairs": (jobs.product_pairs, with_views(B.PRODUCT_PAIRS_SQL)),
    "customer_history": (jobs.customer_history, with_views(H.CUSTOMER_HISTORY_SQL)),
    "product_cost_history": (jobs.product_cost_history, with_views(H.PRODUCT_COST_HISTORY_SQL)),
    "sales_at_order_version": (jobs.sales_at_order_version, with_views(H.SALES_AT_ORDER_VERSION_SQL)),
    "preview_validity": (jobs.preview_validity, with_views(S.PREVIEW_VALIDITY_SQL)),
    "check_customer_ids": (jobs.check_customer_ids, with_views(Q.CHECK_CUSTOMER_IDS_SQL)),
    "check_product_ids": (jobs.check_product_ids, with_views(Q.CHECK_PRODUCT_IDS_SQL)),
    "untrimmed_values": (jobs.untrimmed_values, with_views(Q.UNTRIMMED_VALUES_SQL)),
    "profile_domains": (jobs.profile_domains, with_views(Q.PROFILE_DOMAINS_SQL)),
    "check_costs": (jobs.check_costs, with_views(Q.CHECK_COSTS_SQL)),
    "check_validity_order": (jobs.check_validity_order, with_views(Q.CHECK_VALIDITY_ORDER_SQL)),
    "check_sales_date_order": (jobs.check_sales_date_order, with_views(Q.CHECK_SALES_DATE_ORDER_SQL)),
    "check_int_dates": (jobs.check_int_dates, with_views(Q.CHECK_INT_DATES_SQL)),
    "preview_zero_dates": (jobs.preview_zero_dates, with_views(Q.PREVIEW_ZERO_DATES_SQL)),
    "check_sales_consistency": (jobs.check_sales_consistency, with_views(Q.CHECK_SALES_CONSISTENCY_SQL)),
    "preview_sales_repair": (jobs.preview_sales_repair, with_views(Q.PREVIEW_SALES_REPAIR_SQL)),
    "check_sales_customer_orphans": (jobs.check_sales_customer_orphans, with_views(Q.CHECK_SALES_CUSTOMER_ORPHANS_SQL)),
    "check_sales_product_orphans": (jobs.check_sales_product_orphans, with_views(Q.CHECK_SALES_PRODUCT_ORPHANS_SQL)),
    "check_demographic_orphans": (jobs.check_demographic_orphans, with_views(Q.CHECK_DEMOGRAPHIC_ORPHANS_SQL)),
    "check_category_orphans": (jobs.check_category_orphans, with_views(Q.CHECK_CATEGORY_ORPHANS_SQL)),
    "check_birthdates": (jobs.check_birthdates, with_views(Q.CHECK_BIRTHDATES_SQL)),
    "preview_gender_mapping": (jobs.preview_gender_mapping, with_views(Q.PREVIEW_GENDER_MAPPING_SQL)),
    "preview_country_mapping": (jobs.preview_country_mapping, with_views(Q.PREVIEW_COUNTRY_MAPPING_SQL)),
    "reconcile_gender": (jobs.reconcile_gender, with_views(Q.RECONCILE_GENDER_SQL)),
    "check_duplicate_sales_lines": (jobs.check_duplicate_sales_lines, with_views(Q.CHECK_DUPLICATE_SALES_LINES_SQL)),
    "check_text_width": (jobs.check_text_width, with_views(Q.CHECK_TEXT_WIDTH_SQL)),
    "check_customer_fanout": (jobs.check_customer_fanout, with_views(Q.CHECK_CUSTOMER_FANOUT_SQL)),
    "check_product_fanout": (jobs.check_product_fanout, with_views(Q.CHECK_PRODUCT_FANOUT_SQL)),
    "check_fact_integrity": (jobs.check_fact_integrity, with_views(Q.CHECK_FACT_INTEGRITY_SQL)),
    "stream_silver_sales": (jobs.stream_silver_sales, with_views("SELECT * FROM silver_sales")),
    "stream_daily_revenue": (jobs.stream_daily_revenue, with_views(SS.DAILY_REVENUE_SQL)),
    "upsert_customers_incremental": (jobs.upsert_customers_incremental, with_views("SELECT * FROM silver_customers")),
    "product_margins": (jobs.product_margins, with_views(M.PRODUCT_MARGINS_SQL)),
    "unusual_prices": (jobs.unusual_prices, with_views(PR.UNUSUAL_PRICES_SQL)),
    "customer_dimension_history": (jobs.customer_dimension_history, with_views(H.CUSTOMER_DIMENSION_HISTORY_SQL)),
    "reconcile_revenue": (jobs.reconcile_revenue, with_views(RC.RECONCILE_REVENUE_SQL)),
    "distinct_customer_rows": (jobs.distinct_customer_rows, with_views(Q.DISTINCT_CUSTOMER_ROWS_SQL)),
}
