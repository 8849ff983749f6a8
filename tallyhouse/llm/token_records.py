"""Token sequences in length-delimited binary files, with an index for reads in any order.

A record is: the payload's length (unsigned 64-bit), a masked CRC-32 of those
8 bytes, the payload, and a masked CRC-32 of the payload; all little-endian.
The payload's first byte says how many bytes an id takes (2 or 4); the ids
follow.  The index is a Parquet table with a row per record.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.texts import only, raw_texts
from tallyhouse.llm.word_tokens import word_tokens

HEAD, TAIL = struct.Struct("<QI"), struct.Struct("<I")
_INDEX = "shard int, file string, doc_id long, position long, size long, n_tokens long, tokens_before long"
_READ_BYTES = 16_000_000


class DamagedRecord(ValueError):
    pass


def store_uri(folder: str) -> str:
    """The folder's address for pyarrow, which knows S3 by another scheme than Spark."""
    scheme, separator, rest = folder.partition("://")
    return f"s3://{rest}" if separator and scheme in ("s3a", "s3n") else folder


def masked_crc(data: bytes) -> int:
    """A CRC-32, rotated and shifted so that data which itself holds checksums stays well protected."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """The record of one sequence of unsigned 32-bit ids."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(payload))
    return size + TAIL.pack(masked_crc(size)) + payload + TAIL.pack(masked_crc(payload))


def unframe(record: bytes) -> np.ndarray:
    """The ids of a record, or DamagedRecord if a length or checksum is wrong."""
    if len(record) < HEAD.size + TAIL.size:
        raise DamagedRecord("a record is cut short")
    size, check = HEAD.unpack_from(record)
    if check != masked_crc(record[:8]) or size != len(record) - HEAD.size - TAIL.size:
        raise DamagedRecord("a record's length is damaged")
    payload = record[HEAD.size : -TAIL.size]
    if TAIL.unpack(record[-TAIL.size :])[0] != masked_crc(payload):
        raise DamagedRecord("a record's payload is damaged")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4")


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokens(tokenizer_file), np.array([end_id], "<u4").tobytes()
        store, base = fs.FileSystem.from_uri(store_uri(folder))
        task = TaskContext.get()
        # A repeated attempt writes a file of its own; the index names only those of attempts that succeeded.
        name = f"{task.partitionId():06d}-{uuid.uuid4().hex}.records"
        out, position, before = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or store.open_output_stream(f"{base}/{name}")
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                record = frame(ids)
                out.write(record)
                rows.append((task.partitionId(), name, doc, position, len(record), len(ids), before))
                position, before = position + len(record), before + len(ids)
            kinds = (pa.int32(), pa.string(), *[pa.int64()] * 5)
            names = [c.split()[0] for c in _INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if out:
            out.close()

    return run


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encodes every document and writes the sequences, each closed by `end_id`, in ascending doc_id order.

    `folder` is new, or empty, in storage that all executors share and pyarrow can
    open.  It gets a file per task, numbered in order, and the folder `index`.

    Needs `doc_id` and `text`; other columns are ignored.  A null or empty text
    is the end id alone; a null doc_id comes first; repeated rows are all
    written; no rows give an empty index.
    """
    store, base = fs.FileSystem.from_uri(store_uri(folder))
    store.create_dir(base, recursive=True)
    ordered = only(docs, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(folder, tokenizer_file, end_id), _INDEX).write.parquet(f"{folder}/index")


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(store_uri(folder))
        for batch in batches:
            rows = batch.to_pylist()
            at = 0
            while at < len(rows):  # records that follow one another in a file are read together
                first, last = rows[at], at + 1
                while (
                    last < len(rows)
                    and rows[last]["file"] == first["file"]
                    and rows[last]["position"] == rows[last - 1]["position"] + rows[last - 1]["size"]
                    and rows[last]["position"] - first["position"] < _READ_BYTES
                ):
                    last += 1
                with store.open_input_file(f"{base}/{first['file']}") as f:
                    data = f.read_at(rows[last - 1]["position"] + rows[last - 1]["size"] - first["position"], first["position"])
                cut = [r["position"] - first["position"] for r in rows[at:last]]
                ids = [unframe(data[c : c + r["size"]]).tobytes() for c, r in zip(cut, rows[at:last])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[at:last] for c in ("doc_id", "start", "n_tokens")), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                at = last

    return run


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every sequence of a folder that `write_records` filled, with its checksums verified.

    Returns `doc_id`, `start` (tokens of all documents before it), `n_tokens`,
    and `ids` as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # a row per file
    starts = np.cumsum([0, *(t.n for t in totals)]).tolist()
    shards = spark.createDataFrame([(t.shard, s) for t, s in zip(totals, starts)], "shard int, shard_start long")
    placed = (
        index.join(F.broadcast(shards), "shard")
        .select("shard", "file", "doc_id", "position", "size", "n_tokens", (F.col("shard_start") + F.col("tokens_before")).alias("start"))
        .repartition(max(1, len(totals)), "shard")
        .sortWithinPartitions("shard", "position")
    )
    return placed.mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids binary")
