"""tallyhouse: a sales warehouse on Spark.

Raw CRM and ERP extracts are loaded into bronze tables, cleansed into silver
tables, published as a star schema (gold) and queried by reports and
data-quality checks.  Every step is a DataFrame transformation, so Catalyst
plans it and the work spreads over the cluster.
"""

DEFAULT_AS_OF = "2026-01-01 00:00:00"
