"""Read the raw extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import CRM_SALES_EXTRACT, SOURCE_SCHEMAS


# The fact-sized extracts, spread over all cores when loaded from few files.
LARGE_SOURCES = ("crm_sales_details", "crm_sales_extract")


class MissingColumns(ValueError):
    """A stored extract lacks declared columns, which would otherwise read as NULLs."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract stored as Parquet, read with its declared schema.

    Only the declared columns are read, so a wider file still loads and Parquet
    column pruning and filter pushdown apply to every later step.
    """
    schema = SOURCE_SCHEMAS[name]
    path = source_path(source_dir, name)
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in schema.fieldNames() if c.lower() not in stored]
    if missing:
        raise MissingColumns(f"{name} lacks the column {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def ensure_parallelism(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Spreads a file scan that yields fewer splits than the cluster has cores.

    A large table stored as one Parquet row group reads as a single task.
    Rows are dealt in turn to `minimum` partitions by their position in the
    scan, which a retried task reproduces exactly, so the shuffle needs neither
    a sort nor a hash of the row, and every partition gets its share.  Filters
    don't pass this step, so it belongs where whole tables are loaded.
    A scan that already has enough splits, as any large input on a cluster
    does, is returned unchanged, and so is one with over half as many: moving
    every row would cost more than the idle cores.
    """
    want = minimum or df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > want:
        return df
    return df.repartitionById(want, (F.monotonically_increasing_id() % want).cast("int"))


def read_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The physical lines of the daily sales-detail CSV extracts."""
    return ensure_parallelism(spark.read.schema(CRM_SALES_EXTRACT).parquet(source_path(source_dir, "crm_sales_extract")))


@dataclass(frozen=True)
class Sources:
    """The six raw extracts as DataFrames."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(**{name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of files: a landing folder, or a single file.

    New files in a folder arrive as new micro-batches, ordered by modification time.
    """
    from tallyhouse.plans.storage import is_directory

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A one-character class turns the file name into a pattern, so the parent is the base folder.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
