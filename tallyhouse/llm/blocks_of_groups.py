"""Comparing all members of a group with each other, in blocks of bounded size.

A group of any size is dealt into blocks by hash, and every pair of blocks is
one unit of work.  A task sees one unit at a time and returns at most a row per
member, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Adds `unit`, `block` and `alone`: members of a group share a unit for every pair of its blocks, which hold about `size` members.

    A member of a group with n blocks gets n rows; `alone` marks the unit that pairs a block with itself.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.count("*") / size).alias("blocks"))
    mine = F.pmod(F.xxhash64(F.col(member), F.lit(1)), F.col("blocks"))
    return (
        members.join(blocks, group)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64(group, F.least("mine", "other"), F.greatest("mine", "other")))
        .withColumn("alone", F.col("mine") == F.col("other"))
        .withColumnRenamed("mine", "block")
        .drop("blocks", "other")
    )


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit, from batches sorted by their first column, the unit."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
        if held and held[-1].column(0)[0].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(key):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def local_components(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Per node 0 to n - 1 the smallest node it reaches over the edges (i, j)."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
