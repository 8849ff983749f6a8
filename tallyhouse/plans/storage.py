"""Where the warehouse writes, and how it replaces tables safely.

All writes go under a shared folder: the warehouse root the caller names, or
the cluster's `spark.checkpoint.dir`.  A table is a series of immutable
version folders plus a small pointer file per published version, the highest
being current; nothing old is removed, so a reader always sees a complete
version, and a failed write or publish leaves the old one in place.  This is not atomic across several tables.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class WarehouseNotConfigured(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    On a local master with no folder set, a new temporary folder is set as the
    checkpoint folder, since the local disk is all that local mode shares; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WarehouseNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file next to `path`, which must be new, then renames it to `path`."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")


# Folders this process created for intermediate results, the only ones it may remove.
_CREATED: set[str] = set()


def materialize(df: DataFrame, root: str | None = None) -> DataFrame:
    """Writes `df` to a new folder under the shared root and reads it back.

    This cuts the lineage and fixes any value that depends on physical
    partitioning, so two later branches of a plan see identical rows.
    """
    spark = df.sparkSession
    base = root or f"{shared_root(spark)}/tallyhouse-scratch"
    path = f"{base}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _CREATED.add(qualified(spark, path))
    return spark.read.parquet(path)


def created_here(spark: SparkSession, path: str) -> str:
    """Records `path` as a folder this process makes for intermediate results."""
    _CREATED.add(qualified(spark, path.rstrip("/")))
    return path


def remove_created(spark: SparkSession, path: str) -> bool:
    """Deletes `path` if, and only if, this process created it for intermediate results."""
    key = qualified(spark, path.rstrip("/"))
    if key not in _CREATED:
        return False
    _CREATED.discard(key)
    fs, hpath = _fs(spark, key)
    return bool(fs.delete(hpath, True))


def source_folder(df: DataFrame) -> str | None:
    """The one folder a DataFrame read straight from storage comes from, if any."""
    files = df.inputFiles()
    folders = {f.rsplit("/", 1)[0] for f in files}
    return folders.pop() if len(folders) == 1 else None


class VersionedTable:
    """A table kept as version folders `v<n>` under `path`, with a pointer file `_current-<n>` for each published one.

    A version that holds more than the table names its rows' `folder`, and its `columns`, in the notes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> int | None:
        """The highest published version."""
        fs, pattern = _fs(self.spark, f"{self.path}/_current-*")
        names = [str(st.getPath().getName()) for st in fs.globStatus(pattern) or []]
        versions = [int(n.removeprefix("_current-")) for n in names if n.removeprefix("_current-").isdigit()]
        return max(versions, default=None)

    def current_path(self) -> str | None:
        v = self.current_version()
        return None if v is None else f"{self.path}/v{v}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        p = self.current_path()
        if p is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        notes = self.meta()
        df = self.spark.read.parquet(f"{p}/{notes['folder']}" if "folder" in notes else p)
        return df.select(*notes["columns"]) if "columns" in notes else df

    def meta(self) -> dict:
        """Notes stored with the current version (empty when none)."""
        p = self.current_path()
        text = read_text(self.spark, f"{p}/_tallyhouse.json") if p else None
        return json.loads(text) if text else {}

    def next_path(self) -> str:
        version = (self.current_version() or 0) + 1
        while path_exists(self.spark, f"{self.path}/v{version}"):
            version += 1
        return f"{self.path}/v{version}"

    def publish(self, target: str, meta: dict | None = None) -> None:
        """Makes an already written version folder current."""
        if meta is not None:
            write_text_atomically(self.spark, f"{target}/_tallyhouse.json", json.dumps(meta, sort_keys=True))
        version = target.rsplit("/v", 1)[1]
        write_text_atomically(self.spark, f"{self.path}/_current-{version}", version)

    def replace(self, df: DataFrame, meta: dict | None = None) -> str:
        """Writes a new version and repoints the table to it only after success."""
        target = self.next_path()
        df.write.parquet(target)
        self.publish(target, meta)
        return target


def file_signature(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, length, modification time) of every file under `path`."""
    fs, hpath = _fs(spark, path)
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().getName(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def qualified(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath))


def conform(df: DataFrame, schema, max_text_width: int | None = None) -> DataFrame:
    """Selects the target columns by name, converted to the target types.

    With `max_text_width`, a text value longer than that many characters
    fails the job with an error naming the column, as a fixed-width text
    column would.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if max_text_width is not None and isinstance(field.dataType, StringType):
            too_wide = F.char_length(c) > max_text_width
            c = F.when(too_wide, F.raise_error(F.lit(f"{field.name} exceeds {max_text_width} characters"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
