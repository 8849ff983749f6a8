"""Sales lines as a stream: cleansed into silver, and totalled per order day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.functions.aggregates import long_sum
from tallyhouse.operators.silver import silver_sales
from tallyhouse.plans.storage import VersionedTable, list_dirs


def run_silver_sales_stream(
    lines: DataFrame, table_path: str, checkpoint: str, as_of: str = DEFAULT_AS_OF, once: bool = True
):
    """Cleanses each arriving sales line exactly as the batch silver table does and appends it.

    The Parquet file sink commits each micro-batch in its own log, and the
    checkpoint records which input files were consumed, so after a restart
    every source line appears exactly once.
    """
    writer = (
        silver_sales(lines, as_of)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(table_path)


def daily_totals(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Running lines, revenue and units per order day of cleansed lines (a stateful aggregate)."""
    clean = silver_sales(lines, as_of).where(F.col("sls_order_dt").isNotNull())
    return clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        long_sum("sls_sales").alias("total_sales"),
        long_sum("sls_quantity").alias("total_quantity"),
    )


def run_daily_revenue_stream(lines: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Keeps the per-day totals table current as lines arrive, late ones included.

    The aggregate keeps one state row per order day and emits the days a
    micro-batch changed (update mode).  Each batch writes a new version of the
    totals table: the previous version with those days replaced.  A replayed
    batch rewrites its own version from the same predecessor, so nothing is
    counted twice.
    """
    spark = lines.sparkSession
    table = VersionedTable(spark, table_path)

    def merge(updates: DataFrame, batch_id: int) -> None:
        earlier = [int(d[1:]) for d in list_dirs(spark, table.path) if d.startswith("v") and d[1:].isdigit()]
        earlier = [v for v in earlier if v < batch_id + 1]
        target = f"{table.path}/v{batch_id + 1}"
        if earlier:
            previous = spark.read.parquet(f"{table.path}/v{max(earlier)}")
            kept = previous.join(updates.select("order_date"), "order_date", "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = updates
        merged.write.mode("overwrite").parquet(target)
        table.publish(target)

    writer = (
        daily_totals(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return VersionedTable(spark, table_path).read().select("order_date", "line_count", "total_sales", "total_quantity")


# Reference SQL of the final totals over the silver sales view, in DuckDB's dialect.
DAILY_REVENUE_SQL = """
SELECT sls_order_dt AS order_date, count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt
"""
