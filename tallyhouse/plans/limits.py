"""Writing accepted and refused rows of a table together, in one pass."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.limits import FAULTS

ACCEPTED, REFUSED = "refused=false", "refused=true"
QUARANTINE_SCHEMA = "table_name string, column_name string, reason string, row string"


@contextmanager
def split_writes(spark: SparkSession) -> Iterator[None]:
    """Inside, a task keeps a file open for accepted and one for refused rows, instead of sorting its rows first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_checked(rows: DataFrame, path: str) -> dict[str, int]:
    """Writes rows with `faults` under `path`, split into `ACCEPTED` and `REFUSED`; returns how many there are of each, and per fault."""
    seen = Observation(f"checked_{uuid.uuid4().hex}")
    refused = F.size("faults") > 0
    per_fault = [F.count_if(F.array_contains("faults.reason", r)).alias(r.replace(" ", "_")) for r in FAULTS]
    observed = rows.observe(seen, F.count_if(~refused).alias("accepted"), F.count_if(refused).alias("refused"), *per_fault)
    observed.withColumn("refused", refused).write.partitionBy("refused").parquet(path)
    counts = {"accepted": seen.get["accepted"], "refused": seen.get["refused"]} | {r: seen.get[r.replace(" ", "_")] for r in FAULTS}
    if not counts["accepted"]:
        rows.limit(0).write.parquet(f"{path}/{ACCEPTED}")
    return {k: int(v) for k, v in counts.items()}


def quarantined_faults(refused: DataFrame, name: str) -> DataFrame:
    """A row per fault of the refused rows of a table."""
    columns = [c for c in refused.columns if c != "faults"]
    return refused.select(
        F.lit(name).alias("table_name"), F.explode("faults").alias("fault"), F.to_json(F.struct(*columns)).alias("row")
    ).select("table_name", F.col("fault.column").alias("column_name"), "fault.reason", "row")
