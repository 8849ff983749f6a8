"""Near-duplicate vectors by binary codes of randomly rotated vectors.

A vector's code is the signs of its rotated components.  With the code goes a
correction factor, the inner product of the vector and its code.  Together they
give an unbiased estimate of the inner product with any other vector, and a
bound on its error.  Codes, factors and the rotated vectors in a byte per
component are made once and stored.  Candidates are sought in cells, runs of
signs from several rotations, and only these small forms are sent there.  Full
vectors follow for those members of a cell whose bounds leave a pair open.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks_of_groups import block_pairs, local_components, units
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.texts import only
from tallyhouse.plans.storage import materialize

_BLOCK = 400
_STEPS = 127  # a rotated component of a unit vector, as a signed byte


def cell_shape(n: int, least: float, missed: float = 1e-3) -> tuple[int, int]:
    """Signs per cell and number of cells for `n` vectors.

    Cells have about as many codes as there are vectors, so they don't fill up as
    data grow, and there are enough of them to miss a pair at `least` with a
    probability of at most `missed`.
    """
    bits = max(8, math.ceil(math.log2(max(n, 2))))
    same = (1 - math.acos(min(max(least, 0.0), 1 - 1e-9)) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - same)))


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made from the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def cell_codes(unit_vectors: np.ndarray, bits: int, cells: int) -> np.ndarray:
    """`cells` codes of `bits` signs for each vector; one rotation gives as many as it has components for."""
    size = unit_vectors.shape[1]
    codes, seed = [], 1
    while len(codes) < cells:
        # Few components make few distinct codes; what matters is that near vectors share them.
        signs = unit_vectors @ rotation(size, seed) > 0
        width = min(bits, size, 62)
        for at in range(0, size - width + 1, width):
            codes.append(signs[:, at : at + width] @ (1 << np.arange(width)))
        seed += 1
    return np.stack(codes[:cells], axis=1)


def encoded(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's code (a bit per component), correction factor, and rotated components in bytes."""
    size = unit_vectors.shape[1]
    turned = unit_vectors @ rotation(size, 0)
    factor = np.abs(turned).sum(axis=1) / np.sqrt(size)
    return np.packbits(turned > 0, axis=1), factor, np.rint(turned * _STEPS).astype(np.int8)


def estimates(codes: np.ndarray, factor: np.ndarray, turned: np.ndarray, confidence: float = 6.0) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all pairs, the columns by their codes, and the bound on each column's error.

    An error beyond the bound has about the probability of `confidence` standard deviations.
    """
    size = turned.shape[1]
    code = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    rounding = np.sqrt(size) / (2 * _STEPS)
    bound = (confidence * np.sqrt(np.maximum(1 - factor**2, 0)) / np.sqrt(max(size - 1, 1)) + rounding) / factor
    return turned.astype(np.float32) @ code.T / np.sqrt(size) / _STEPS / factor, bound


_CODED = "id long, label long, same binary, vector binary, code binary, factor double, turned binary, cells array<long>"


def _coded(bits: int, cells: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list] = {}
            for id_, label, vector in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if id_ is None or label is None or not vector or None in vector:
                    continue
                v = np.array(vector, np.float64)
                most = np.abs(v).max()
                if np.isfinite(v).all() and most:
                    v = v / most  # keeps squares within range
                    by_size.setdefault(len(v), []).append((id_, label, v / np.sqrt(v @ v)))
            for rows in by_size.values():
                ids, labels, vectors = zip(*rows)
                x = np.stack(vectors)
                code, factor, turned = encoded(x)
                whole = [v.tobytes() for v in x]
                parts = [hashlib.blake2b(v, digest_size=16).digest() for v in whole], whole, [c.tobytes() for c in code]
                columns = [pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), *(pa.array(p, pa.binary()) for p in parts), pa.array(factor)]
                columns += [pa.array([t.tobytes() for t in turned], pa.binary()), pa.array(list(cell_codes(x, bits, cells).astype(np.int64)), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _CODED.split(", ")])

    return run


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def _open_pairs(unit: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a unit that may reach `least`; those within a block only in its unit with itself."""
    guess, bound = estimates(_matrix(unit["code"], np.uint8), unit["factor"].to_numpy(), _matrix(unit["turned"], np.int8))
    maybe = guess + bound >= least
    i, j = np.nonzero(np.triu(maybe & maybe.T, 1))
    if not unit["alone"][0].as_py():
        block = unit["block"].to_numpy()
        apart = block[i] != block[j]
        i, j = i[apart], j[apart]
    return i, j


_MEMBER = "unit long, id long, cell int, block long, alone boolean"


def _undecided(least: float):
    """The members of each unit that have an open pair there."""
    names = [c.split()[0] for c in _MEMBER.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            if unit.num_rows > 1:
                members = np.unique(np.concatenate(_open_pairs(unit, least)))
                if len(members):
                    yield from unit.select(names).take(pa.array(members)).combine_chunks().to_batches()

    return run


def _linked(least: float):
    """Per member of a unit the links that no earlier cell shows, weighted by copies, and a member it is linked to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            id_, copies, cell = (unit[c].to_numpy() for c in ("id", "copies", "cell"))
            x, codes = _matrix(unit["vector"], np.float64), np.array(unit["cells"].to_pylist())
            i, j = _open_pairs(unit, least)
            near = np.concatenate([np.einsum("nd,nd->n", x[a], x[b]) >= least for a, b in zip(*(np.array_split(k, len(i) // 50_000 + 1) for k in (i, j)))])
            i, j = i[near], j[near]
            earlier = np.zeros(len(i), bool)
            for c in range(int(cell[0])):
                earlier |= codes[i, c] == codes[j, c]
            i, j = i[~earlier], j[~earlier]
            links = np.bincount(i, copies[j], len(id_)) + np.bincount(j, copies[i], len(id_))
            label = local_components(len(id_), i, j)
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(id_[some]), pa.array(links[some].astype(np.int64)), pa.array(id_[label][some])], ["id", "links", "other"]
            )

    return run


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links vectors of the same label whose cosine, in double precision, is at least `least`.

    Returns a row per row of `vectors` (`vec_id`, `embedding`, `label`; other
    columns are ignored): `vec_id`, `n_links` (other vectors linked directly),
    `component_id` (the smallest vec_id that links reach) and `kept` (whether
    that is the row itself).  Every link found is exact; a pair at `least` shares
    a cell, and so is found, with a probability of over 0.999.

    Equal vectors are compared once and their copies counted.  Rows that repeat a
    vec_id are one vector, of the smallest label and digest if they differ.  A
    vector that is null, empty or zero, or holds a null or a value that isn't
    finite, and one whose label is null, has no links.  Vectors of different
    lengths are never linked.
    """
    rows = only(vectors, "vec_id", "label", "embedding")
    most = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0]
    coded = materialize(rows.mapInArrow(_coded(*cell_shape(most or 0, least)), _CODED))
    own = coded.groupBy("id").agg(F.min(F.struct("label", "same")).alias("v")).select("id", "v.label", "v.same")
    first = materialize(own.groupBy("label", "same").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    same = materialize(own.join(first, ["label", "same"]).select("id", "first", "copies"))
    nodes = coded.join(first.withColumnRenamed("first", "id"), ["id", "label", "same"]).dropDuplicates(["id"])
    nodes = materialize(nodes)

    members = nodes.select("id", F.length("vector").alias("size"), "label", F.posexplode("cells").alias("cell", "code"))
    members = members.select("id", "cell", F.xxhash64("size", "label", "cell", "code").alias("place"))
    shared = materialize(members.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").select("place"))
    pairs = block_pairs(members.join(shared, "place"), "place", "id", _BLOCK).select("unit", "id", "cell", "block", "alone")

    def by_unit(df: DataFrame) -> DataFrame:
        return df.repartition("unit").sortWithinPartitions("unit")

    small = "code", "factor", "turned"
    undecided = by_unit(pairs.join(nodes.select("id", *small), "id").select("unit", "id", "cell", "block", "alone", *small))
    undecided = materialize(undecided.mapInArrow(_undecided(least), _MEMBER))
    whole = undecided.join(nodes.select("id", "copies", "vector", "cells", *small), "id")
    whole = by_unit(whole.select("unit", "id", "cell", "block", "alone", "copies", "vector", "cells", *small))
    met = materialize(whole.mapInArrow(_linked(least), "id long, links long, other long"))

    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    edges = met.select(F.col("id").alias("a"), F.col("other").alias("b")).union(same.select("id", "first"))
    found = connected_components(edges)
    counted = same.join(links, same["first"] == links["id"], "left").select(
        same["id"].alias("vec_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id")
        .join(counted, "vec_id", "left")
        .join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
