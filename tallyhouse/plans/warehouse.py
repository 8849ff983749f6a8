"""The warehouse refresh: files to bronze to silver to gold.

Each layer table is a `VersionedTable` under the warehouse root, so a reader
always sees a complete version and a failed write leaves the previous one.
The three gold relations are published together as one version folder, so
their surrogate keys always agree.  Every table load records an audit row
(rows in and out, seconds, status, error).  A refresh remembers which input
each table was built from, so a rerun after a stop skips finished tables and
repeats only the rest; a full rerun returns the same tables.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
import traceback
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyhouse import DEFAULT_AS_OF
from tallyhouse.operators import gold as G
from tallyhouse.operators.limits import FAULTS, checked_silver, failing_on_fault
from tallyhouse.operators.silver import SILVER_BUILDERS
from tallyhouse.plans.build import GOLD_TABLES, Silver, write_dimensions, write_gold
from tallyhouse.plans.concurrency import run_together
from tallyhouse.plans.limits import (
    ACCEPTED,
    QUARANTINE_SCHEMA,
    REFUSED,
    quarantined_faults,
    split_writes,
    write_checked,
)
from tallyhouse.plans.storage import VersionedTable, file_signature, qualified
from tallyhouse.sources.csv_files import read_csv_extract
from tallyhouse.sources.schemas import SOURCE_FILES, SOURCE_NAMES, SOURCE_SCHEMAS
from tallyhouse.sources.tables import LARGE_SOURCES, ensure_parallelism, read_source
from tallyhouse.version import CODE_FINGERPRINT

LAYERS = ("bronze", "silver", "gold")

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("rows_in", LongType()),
        StructField("rows_out", LongType()),
        StructField("seconds", DoubleType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
        StructField("recorded_at", StringType()),
    ]
)
LOAD_REPORT_SCHEMA = "layer string, table_name string, rows_read bigint, rows_written bigint"
STRICT_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_written bigint, rows_refused bigint, "
    "wide_text_rows bigint, bad_date_rows bigint, overflow_rows bigint"
)
FILE_REPORT_SCHEMA = "table_name string, file_name string, position int, column_name string, row_count bigint, null_count bigint"
COUNT_REPORT_SCHEMA = "layer string, table_name string, row_count bigint"


class LoadError(RuntimeError):
    """A table failed to load; the message names the layer and table."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.run_id = datetime.now().strftime("%Y%m%dT%H%M%S%f")
        self._pending: list[tuple] = []
        self._lock = threading.Lock()

    # Storage.
    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{layer}/{name}")

    def gold_version(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/gold/star")

    def read(self, layer: str, name: str, cols=None) -> DataFrame:
        """The current version of a layer table, whole or only the chosen columns."""
        if layer == "gold":
            path = self.gold_version().current_path()
            if path is None:
                raise FileNotFoundError("no gold published")
            df = self.spark.read.parquet(f"{path}/{name}")
        else:
            df = self.table(layer, name).read()
        return df if cols is None else df.select(*cols)

    def gold(self) -> G.Gold:
        counts = self.gold_version().meta().get("rows", {})
        return G.Gold(**{t: self.read("gold", t) for t in GOLD_TABLES}, rows=counts)

    # Audit.
    def _audit(self, layer, table, rows_in, rows_out, seconds, status, error=None) -> None:
        with self._lock:
                self._pending.append((self.run_id, layer, table, rows_in, rows_out, float(seconds), status, error,
                                  datetime.now().isoformat(timespec="seconds")))
        if status != "ok":
            self.flush_audit()

    def flush_audit(self) -> None:
        """Appends the buffered audit rows in one small write."""
        with self._lock:
            rows, self._pending = self._pending, []
        if not rows:
            return
        self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_audit")

    def load_audit(self, layer: str | None = None) -> DataFrame:
        """All recorded table loads, optionally of one layer."""
        df = self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.root}/_audit")
        return df if layer is None else df.where(F.col("layer") == layer)

    def _load_table(self, layer: str, name: str, build, rows_in, key: str) -> tuple[int, int]:
        """Writes one table version from `build()` and publishes it; records the audit row.

        `rows_in` is a count known beforehand, or None to take the rows the
        write consumed.
        """
        target = self.table(layer, name)
        start = time.time()
        try:
            obs = Observation(f"{layer}_{name}_{time.time_ns()}")
            path = target.next_path()
            build().observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            rows_out = int(obs.get["rows"])
            n_in = rows_out if rows_in is None else int(rows_in)
            target.publish(path, {"input": key, "rows_in": n_in, "rows_out": rows_out})
        except Exception as exc:
            self._audit(layer, name, None, None, time.time() - start, "failed", str(exc) or repr(exc))
            raise LoadError(f"{layer}.{name} failed to load: {_short(exc)}") from exc
        self._audit(layer, name, n_in, rows_out, time.time() - start, "ok")
        return n_in, rows_out

    def _done(self, layer: str, name: str, key: str) -> dict | None:
        meta = self.table(layer, name).meta()
        return meta if meta.get("input") == key else None

    # Layers.
    def _ensure_bronze(self, source_dir: str, source_format: str = "parquet") -> dict:
        """Loads each bronze table not yet built from this input; returns every table's notes.

        The six copies are independent and run together.
        """

        def load(name: str) -> dict:
            key = self._source_key(source_dir, name, source_format)
            done = self._done("bronze", name, key)
            if not done:
                self._load_table("bronze", name, self._reader(source_dir, name, source_format), None, key)
                done = self.table("bronze", name).meta()
            return done

        try:
            return run_together({name: (lambda n=name: load(n)) for name in SOURCE_NAMES})
        finally:
            self.flush_audit()

    def _ensure_silver(self) -> dict:
        """Cleanses each bronze table whose silver table is not built from its current version.

        Each silver table reads only its own bronze table, so the six run together.
        """

        def load(name: str) -> dict:
            bronze = self.table("bronze", name)
            key = f"{bronze.current_path()}|{self.as_of}|{CODE_FINGERPRINT}"
            done = self._done("silver", name, key)
            if not done:
                self._load_table("silver", name, self._cleanser(bronze, name), bronze.meta().get("rows_out"), key)
                done = self.table("silver", name).meta()
            return done

        try:
            return run_together({name: (lambda n=name: load(n)) for name in SOURCE_NAMES})
        finally:
            self.flush_audit()

    def load_bronze(self, source_dir: str, source_format: str = "parquet") -> DataFrame:
        """Copies the six extracts unchanged into bronze, each with its declared schema."""
        done = self._ensure_bronze(source_dir, source_format)
        rows = [("bronze", n, done[n]["rows_in"], done[n]["rows_out"]) for n in SOURCE_NAMES]
        return self.spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)

    def load_source_files(self, folder: str, files: dict[str, str] = SOURCE_FILES) -> DataFrame:
        """Loads the source CSV files, each under its own name, into bronze, binding columns by position.

        Returns per table and column the rows loaded and the missing values among
        them.  A line that doesn't fit the declared types fails its table's load,
        naming the file, and the table keeps its contents.
        """

        def load(name: str) -> dict:
            target, start, path = self.table("bronze", name), time.time(), f"{folder.rstrip('/')}/{files[name]}"
            schema = SOURCE_SCHEMAS[name]
            nulls = [F.count_if(F.col(f.name).isNull()).alias(f"null_{i}") for i, f in enumerate(schema.fields)]
            try:
                seen = Observation(f"bronze_{name}_{time.time_ns()}")
                rows = read_csv_extract(self.spark, path, schema, quote='"')
                version = target.next_path()
                rows.observe(seen, F.count("*").alias("rows"), *nulls).write.parquet(version)
                n = int(seen.get["rows"])
                missing = [int(seen.get[f"null_{i}"]) for i in range(len(nulls))]
                target.publish(version, {"input": path, "rows_in": n, "rows_out": n})
            except Exception as exc:
                self._audit("bronze", name, None, None, time.time() - start, "failed", str(exc) or repr(exc))
                raise LoadError(f"bronze.{name} failed to load {files[name]}: {_short(exc)}") from exc
            self._audit("bronze", name, n, n, time.time() - start, "ok")
            return {"rows": n, "nulls": missing}

        try:
            done = run_together({name: (lambda n=name: load(n)) for name in SOURCE_NAMES})
        finally:
            self.flush_audit()
        report = [
            (name, files[name], i + 1, column, done[name]["rows"], done[name]["nulls"][i])
            for name in SOURCE_NAMES for i, column in enumerate(SOURCE_SCHEMAS[name].names)
        ]
        return self.spark.createDataFrame(report, FILE_REPORT_SCHEMA)

    def load_silver(self) -> DataFrame:
        """Cleanses each bronze table into silver, replacing the previous contents."""
        done = self._ensure_silver()
        rows = [("silver", n, done[n]["rows_in"], done[n]["rows_out"]) for n in SOURCE_NAMES]
        return self.spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)

    def load_silver_strict(self, width: int = 50, on_fault: str = "quarantine") -> DataFrame:
        """Cleanses each bronze table into silver, refusing rows that break the tables' declared limits.

        Rows are marked and split in one pass; a version holds the accepted rows
        and, beside them, the refused ones, which `refused` and `quarantine`
        return.  With `on_fault="fail"` the first refused row fails its table's load
        instead, naming table and column, and the table keeps its contents.
        Returns per table the rows read, written and refused, and those with each fault.
        """
        if on_fault not in ("quarantine", "fail"):
            raise ValueError(f"on_fault is 'quarantine' or 'fail', not {on_fault!r}")

        def load(name: str) -> dict:
            bronze, target = self.table("bronze", name), self.table("silver", name)
            key = f"{bronze.current_path()}|{self.as_of}|{CODE_FINGERPRINT}|{width} characters|{on_fault}"
            done = self._done("silver", name, key)
            if done:
                return done
            start = time.time()
            try:
                rows = checked_silver(name, bronze.read(), self.as_of, width)
                if on_fault == "fail":
                    rows = failing_on_fault(rows, name)
                path = target.next_path()
                counts = write_checked(rows, path)
                n_in = _stored(bronze.meta().get("rows_out"), bronze.read)
                columns = [c for c in rows.columns if c != "faults"]
                notes = {"input": key, "rows_in": n_in, "rows_out": counts["accepted"], "faults": counts,
                         "folder": ACCEPTED, "columns": columns}
                target.publish(path, notes)
            except Exception as exc:
                self._audit("silver", name, None, None, time.time() - start, "failed", str(exc) or repr(exc))
                raise LoadError(f"silver.{name} failed to load: {_short(exc)}") from exc
            self._audit("silver", name, n_in, counts["accepted"], time.time() - start, "ok")
            return notes

        try:
            with split_writes(self.spark):
                done = run_together({name: (lambda n=name: load(n)) for name in SOURCE_NAMES})
        finally:
            self.flush_audit()
        rows = [
            (n, done[n]["rows_in"], done[n]["rows_out"], *(done[n]["faults"][c] for c in ("refused", *FAULTS)))
            for n in SOURCE_NAMES
        ]
        return self.spark.createDataFrame(rows, STRICT_REPORT_SCHEMA)

    def refused(self, name: str) -> DataFrame:
        """The silver rows of a table that its last strict load refused, with their `faults`."""
        table = self.table("silver", name)
        if not table.meta().get("faults", {}).get("refused"):
            return checked_silver(name, self.table("bronze", name).read(), self.as_of, 0).limit(0)
        return self.spark.read.parquet(f"{table.current_path()}/{REFUSED}")

    def quarantine(self) -> DataFrame:
        """A row per fault of every refused row: `table_name`, `column_name`, `reason` and the `row` as JSON."""
        parts = [quarantined_faults(self.refused(n), n) for n in SOURCE_NAMES if self.table("silver", n).meta().get("faults")]
        out = self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        for part in parts:
            out = out.unionByName(part)
        return out

    def _ensure_gold(self) -> dict:
        """Builds the star schema from silver as one version unless it is built from the current silver."""
        key = self._gold_key()
        star = self.gold_version()
        if star.meta().get("input") != key:
            start = time.time()
            target = star.next_path()
            try:
                silver = Silver.from_tables({n: self.read("silver", n) for n in SOURCE_NAMES})
                counts: dict = {}
                write_gold(silver, target, counts)
                star.publish(target, {"input": key, "rows": counts})
            except Exception as exc:
                self._audit("gold", "star", None, None, time.time() - start, "failed", str(exc) or repr(exc))
                raise LoadError(f"gold failed to publish: {_short(exc)}") from exc
            for t in GOLD_TABLES:
                self._audit("gold", t, None, counts[t], time.time() - start, "ok")
            self.flush_audit()
        return star.meta()["rows"]

    def _gold_key(self) -> str:
        """Names the silver versions that gold is built from."""
        silver_paths = [self.table("silver", n).current_path() for n in SOURCE_NAMES]
        return "|".join([*(str(p) for p in silver_paths), CODE_FINGERPRINT])

    def linkable(self) -> G.Gold:
        """The star schema of the current silver for a job that joins fact and dimensions anyway.

        While the fact isn't published, its silver lines take its place and only the dimensions are built.
        """
        key, dimensions = self._gold_key(), self.table("gold", "dimensions")
        if self.gold_version().meta().get("input") == key:
            return self.gold()
        silver = self.silver()
        if dimensions.meta().get("input") != key:
            target, counts = dimensions.next_path(), {}
            write_dimensions(silver, target, counts)
            dimensions.publish(target, {"input": key, "rows": counts})
        path = dimensions.current_path()
        customers, products = (self.spark.read.parquet(f"{path}/{t}") for t in ("dim_customers", "dim_products"))
        return G.Gold(customers, products, None, dimensions.meta()["rows"], ensure_parallelism(silver.sales))

    def publish_gold(self) -> DataFrame:
        """Builds the star schema from silver as one version and registers it by name."""
        counts = self._ensure_gold()
        self.register_views()
        return self.spark.createDataFrame([("gold", t, counts[t]) for t in GOLD_TABLES], COUNT_REPORT_SCHEMA)

    def ensure_silver(self, source_dir: str, source_format: str = "parquet") -> None:
        """Brings bronze and silver up to date with the source, building only what changed."""
        self._ensure_bronze(source_dir, source_format)
        self._ensure_silver()

    def ensure(self, source_dir: str, source_format: str = "parquet") -> None:
        """Brings all three layers up to date with the source, building only what changed."""
        self.ensure_silver(source_dir, source_format)
        self._ensure_gold()

    def silver(self) -> Silver:
        """The current silver tables, with the row counts recorded when they were written."""
        rows = {n: self.table("silver", n).meta().get("rows_out") for n in SOURCE_NAMES}
        return Silver.from_tables({n: self.read("silver", n) for n in SOURCE_NAMES}, rows)

    def refresh(self, source_dir: str, source_format: str = "parquet") -> DataFrame:
        """Bronze, silver and gold in order, stopping at the first failure; the rows of all 15 tables."""
        bronze = self.load_bronze(source_dir, source_format)
        silver = self.load_silver()
        gold = self.publish_gold()
        layered = bronze.unionByName(silver).select("layer", "table_name", F.col("rows_written").alias("row_count"))
        return layered.unionByName(gold)

    def register_views(self) -> None:
        """Temporary views: bronze_<source>, silver_<source>, and the gold relations by name."""
        for layer in ("bronze", "silver"):
            for name in SOURCE_NAMES:
                if self.table(layer, name).exists():
                    self.read(layer, name).createOrReplaceTempView(f"{layer}_{name}")
        if self.gold_version().exists():
            for t in GOLD_TABLES:
                self.read("gold", t).createOrReplaceTempView(t)

    def inventory(self) -> DataFrame:
        """layer, table_name and row_count of every published relation (15 after a refresh)."""
        rows = []
        for layer in ("bronze", "silver"):
            for name in SOURCE_NAMES:
                t = self.table(layer, name)
                if t.exists():
                    rows.append((layer, name, _stored(t.meta().get("rows_out"), t.read)))
        if self.gold_version().exists():
            counts = self.gold_version().meta().get("rows", {})
            for t in GOLD_TABLES:
                rows.append(("gold", t, _stored(counts.get(t), lambda t=t: self.read("gold", t))))
        return self.spark.createDataFrame(rows, COUNT_REPORT_SCHEMA)

    # Helpers.
    def _cleanser(self, bronze: VersionedTable, name: str):
        def build():
            return SILVER_BUILDERS[name](bronze.read(), self.as_of)

        return build

    def _reader(self, source_dir: str, name: str, source_format: str):
        def read():
            if source_format == "csv":
                df = read_csv_extract(self.spark, f"{source_dir.rstrip('/')}/{name}.csv", SOURCE_SCHEMAS[name])
            else:
                df = read_source(self.spark, source_dir, name)
            return ensure_parallelism(df) if name in LARGE_SOURCES else df

        return read

    def _source_key(self, source_dir: str, name: str, source_format: str) -> str:
        path = f"{source_dir.rstrip('/')}/{name}.{'csv' if source_format == 'csv' else 'parquet'}"
        sig = json.dumps([qualified(self.spark, path), file_signature(self.spark, path), CODE_FINGERPRINT])
        return hashlib.sha256(sig.encode()).hexdigest()


def _stored(rows: int | None, read) -> int:
    """A row count kept with the table, or else counted."""
    return int(read().count() if rows is None else rows)


def _short(exc: Exception) -> str:
    text = str(exc).strip().splitlines()
    return (text[0] if text else type(exc).__name__)[:500] or "".join(traceback.format_exception_only(exc))[:500]


def warehouse_for(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> Warehouse:
    """The warehouse kept for one source folder under the shared root."""
    from tallyhouse.plans.storage import shared_root

    base = (root or shared_root(spark)).rstrip("/")
    tag = hashlib.sha256(f"{qualified(spark, source_dir)}|{as_of}".encode()).hexdigest()[:16]
    return Warehouse(spark, f"{base}/tallyhouse-warehouse/{tag}", as_of)


class Layers:
    """The current silver and gold of one warehouse; each is brought up to date when first asked for."""

    def __init__(self, warehouse: Warehouse, source_dir: str):
        self._warehouse = warehouse
        self._source_dir = source_dir

    @cached_property
    def silver(self) -> Silver:
        self._warehouse.ensure_silver(self._source_dir)
        return self._warehouse.silver()

    @cached_property
    def gold(self) -> G.Gold:
        self._warehouse.ensure(self._source_dir)
        return self._warehouse.gold()

    @cached_property
    def linkable(self) -> G.Gold:
        self._warehouse.ensure_silver(self._source_dir)
        return self._warehouse.linkable()


# Layers opened in this process, by application and warehouse, with the source signature they were checked against.
_OPENED: dict[tuple, tuple[str, Layers]] = {}


def current_layers(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> Layers:
    """Silver and gold of `source_dir`, brought up to date first.

    Reports read these stored tables: the warehouse of the source folder is
    refreshed (tables already built from the same input and code are
    skipped; gold only when it is read), and the current versions are opened once per process.  While
    the source files keep their sizes and modification times, later calls in
    the same process reuse the opened versions without re-checking each table.
    """
    wh = warehouse_for(spark, source_dir, as_of, root)
    signature = "|".join(wh._source_key(source_dir, n, "parquet") for n in SOURCE_NAMES)
    key = (spark.sparkContext.applicationId, wh.root)
    opened = _OPENED.get(key)
    if opened is not None and opened[0] == signature:
        return opened[1]
    layers = Layers(wh, source_dir)
    _OPENED[key] = (signature, layers)
    return layers


__all__ = ["Warehouse", "LoadError", "warehouse_for", "current_layers", "LAYERS"]
