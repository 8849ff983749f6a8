"""Incremental merge of CRM customer records into the silver customer table.

Per customer id the table holds the raw record that wins under the silver
rule (latest create time, NULL losing, then the tie order).  That choice is
associative, commutative and idempotent, so batches may arrive split in any
way and in any order, and re-applying one changes nothing.

The merge is a streaming aggregate keyed by `cst_id` whose state is the
current winner.  Each micro-batch emits only the ids it touched, with their
winners, and appends them to a folder named after the batch, so the work per
batch is proportional to the batch.  The table is read as the latest entry per
id across batches, cleansed exactly like the batch silver table.  A replayed
batch restores the state and overwrites its own folder.  `compact_customers`
writes the current winners as a snapshot, after which reads start from the
snapshot and take only later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.operators.silver import CUSTOMER_TIE_ORDER, silver_customers
from tallyhouse.operators.windows import latest_per_key, latest_rank
from tallyhouse.plans.storage import list_dirs

RAW_COLUMNS = (
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
)
PAYLOAD = RAW_COLUMNS[1:]


def merge_customers(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The winning raw record per id over a stored table and one batch (a batch merge)."""
    incoming = batch.where(F.col("cst_id").isNotNull()).select(*RAW_COLUMNS)
    both = incoming if current is None else current.select(*RAW_COLUMNS).unionByName(incoming)
    return latest_per_key(both, ["cst_id"], "cst_create_date", CUSTOMER_TIE_ORDER)


def run_customer_upsert_stream(records: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    keyed = records.where(F.col("cst_id").isNotNull()).select(*RAW_COLUMNS)
    winners = keyed.groupBy("cst_id").agg(
        F.min(latest_rank(keyed, ["cst_id"], "cst_create_date", CUSTOMER_TIE_ORDER)).alias("_best")
    )

    def commit(touched: DataFrame, batch_id: int) -> None:
        rows = touched.select("cst_id", *[F.col(f"_best._row.{c}").alias(c) for c in PAYLOAD])
        rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _numbered(spark: SparkSession, table_path: str, prefix: str) -> dict[int, str]:
    out = {}
    for d in list_dirs(spark, table_path):
        if d.startswith(prefix) and d[len(prefix):].isdigit():
            out[int(d[len(prefix):])] = f"{table_path}/{d}"
    return out


def merged_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The current raw winner per id: its entry from the latest batch that touched it.

    Starts from the newest snapshot, if any, and adds the batches after it.
    """
    snapshots = _numbered(spark, table_path, "snapshot=")
    last = max(snapshots) if snapshots else -1
    later = [p for b, p in sorted(_numbered(spark, table_path, "batch=").items()) if b > last]
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(snapshots[last]).select("cst_id", *PAYLOAD, F.lit(last).alias("_batch")))
    if later:
        batches = spark.read.option("basePath", table_path).parquet(*later)
        parts.append(batches.select("cst_id", *PAYLOAD, F.col("batch").cast("long").alias("_batch")))
    if not parts:
        return spark.createDataFrame([], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                         "cst_marital_status string, cst_gndr string, cst_create_date timestamp_ntz")
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = log.groupBy("cst_id").agg(F.max_by(F.struct(*PAYLOAD), F.col("_batch")).alias("_row"))
    return latest.select("cst_id", *[F.col(f"_row.{c}").alias(c) for c in PAYLOAD])


def compact_customers(spark: SparkSession, table_path: str) -> str | None:
    """Writes the current winners as `snapshot=<last batch>`; later reads start there."""
    batches = _numbered(spark, table_path, "batch=")
    if not batches:
        return None
    target = f"{table_path}/snapshot={max(batches)}"
    merged_records(spark, table_path).write.mode("overwrite").parquet(target)
    return target


def merged_customers(spark: SparkSession, table_path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The merged table, cleansed exactly like the silver customer table."""
    return silver_customers(merged_records(spark, table_path), as_of)
