"""k-means of integer vectors, with the inner products of vectors and centroids kept from round to round.

Each vector keeps its exact inner product with every centroid.  When a centroid
moves, only its components that changed are multiplied again and added.  The
nearest centroid then follows from the products and two lengths.  All sums are
of integers, so results don't depend on how the vectors are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import only
from tallyhouse.plans.storage import materialize, remove_created, source_folder

SCALE = 256
# Beyond this the squared distance of two scaled vectors of 64 components may not fit 64 bits.
LARGEST = 2.0**19
_BLOCK = 4096
_STATE = "ids binary, vectors binary, products binary, sums binary"
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def scaled(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists have `size` components, all finite and below LARGEST, and those as rows of floor(SCALE * x)."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == size)
    values = column.take(pa.array(right)).flatten().cast(pa.float64())
    x = np.where(pc.is_null(values).to_numpy(zero_copy_only=False), np.nan, pc.fill_null(values, 0.0).to_numpy(zero_copy_only=False))
    x = x.reshape(-1, size)
    good = (np.abs(x) < LARGEST).all(axis=1)
    return right[good], np.floor(SCALE * x[good]).astype(np.int64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of integers; in floating point, which is faster, where every sum stays exact."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def add_changes(products: np.ndarray, vectors: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The products with the new centroids, from those with the old ones and the components that differ."""
    change = new - old
    moved = np.flatnonzero(change.any(axis=1))
    products = products.copy()
    if len(moved):
        changed = np.flatnonzero(change.any(axis=0))
        products[:, moved] += exact_products(vectors[:, changed], change[np.ix_(moved, changed)])
    return products


def nearest(products: np.ndarray, vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the nearest centroid, the smallest number on ties, and the squared distance to it."""
    apart = (centroids**2).sum(axis=1) - 2 * products
    cluster = apart.argmin(axis=1)
    return cluster, apart[np.arange(len(vectors)), cluster] + (vectors**2).sum(axis=1)


def _sums(cluster: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Per cluster how many vectors it has, and their sum."""
    out = np.zeros((k, vectors.shape[1] + 1), np.int64)
    order = np.argsort(cluster, kind="stable")
    found, first = np.unique(cluster[order], return_index=True)
    if len(found):
        out[found, 1:] = np.add.reduceat(vectors[order], first, axis=0)
        out[:, 0] = np.bincount(cluster, minlength=k)
    return out


def _state(ids: np.ndarray, vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> pa.RecordBatch:
    cluster, _ = nearest(products, vectors, centroids)
    parts = ids, vectors, products, _sums(cluster, vectors, len(centroids))
    return pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["ids", "vectors", "products", "sums"])


def _first_state(centroids: np.ndarray):
    """Blocks of vectors with their products with the first centroids, and each block's sums per cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                rows, vectors = scaled(part.column(1), centroids.shape[1])
                if len(rows):
                    # A null id takes a value that marks it, beside a flag for it.
                    ids = part.column(0).take(pa.array(rows))
                    ids = np.stack([pc.is_null(ids).to_numpy(zero_copy_only=False), pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)]).astype(np.int64)
                    yield _state(ids, vectors, exact_products(vectors, centroids), centroids)

    return run


def _arrays(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for ids, vectors, products in zip(*(batch.column(c).to_pylist() for c in range(3))):
        vectors = np.frombuffer(vectors, np.int64).reshape(-1, size)
        yield np.frombuffer(ids, np.int64).reshape(2, -1), vectors, np.frombuffer(products, np.int64).reshape(len(vectors), -1)


def _next_state(old: np.ndarray, new: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, products in _arrays(batch, new.shape[1]):
                yield _state(ids, vectors, add_changes(products, vectors, old, new), new)

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, products in _arrays(batch, centroids.shape[1]):
                cluster, distance = nearest(products, vectors, centroids)
                ids = pa.array(ids[1], mask=ids[0].astype(bool))
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _per_task(shape: tuple[int, int]):
    """Adds up the sums of a task's blocks, a row per cluster and component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for sums in batch.column(0).to_pylist():
                total += np.frombuffer(sums, np.int64).reshape(shape)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "n"])

    return run


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; an empty one stays."""
    shape = len(centroids), centroids.shape[1] + 1
    sums = np.zeros(shape, np.int64)
    for place, n in state.select("sums").mapInArrow(_per_task(shape), "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        sums.flat[place] = n
    some = sums[:, 0] > 0
    new = centroids.copy()
    new[some] = sums[some, 1:] // sums[some, :1]
    return new


def first_centroids(vectors: DataFrame, k: int, size: int, seed: int) -> np.ndarray:
    """The k vectors whose id hashes lowest with the seed, in the order of those hashes."""
    fits = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < LARGEST) & ~F.isnan(x), F.lit(False)))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where(F.size("embedding") == size).where(fits).select(key.alias("key"), "embedding")
    rows = chosen.orderBy(F.col("key").asc_nulls_last(), "embedding").limit(k).collect()
    x = np.array([r.embedding for r in rows], np.float64).reshape(-1, size)
    return np.floor(SCALE * x).astype(np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """Per vector `vec_id`, `cluster`, `distance`, `cluster_inertia`, `inertia` and `centroid_sha256`.

    A component x counts as the integer floor(256 * x).  The first centroids are
    the `k` vectors whose ids hash lowest with `seed`.  Each round moves every
    centroid to the mean of the vectors nearest to it, rounded down; one without
    vectors stays.  `distance` is the squared distance to the nearest centroid at
    the end, the inertias its sum over the cluster and over all vectors, and
    `centroid_sha256` the digest of the centroid's components as text.

    Needs `vec_id` and `embedding`; other columns are ignored.  Left out are
    vectors that are null, have another length than `size`, or hold a null, a
    value that isn't finite or one of 2^19 or more.  Equal rows are all kept;
    fewer vectors than `k` make fewer clusters, and none give no rows.
    """
    rows = only(vectors, "vec_id", "embedding")
    centroids = first_centroids(rows, k, size, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], _RESULT)
    state = materialize(rows.mapInArrow(_first_state(centroids), _STATE))
    for _ in range(rounds):
        new = _moved(state, centroids)
        if (new == centroids).all():
            break
        following = materialize(state.mapInArrow(_next_state(centroids, new), _STATE))
        remove_created(vectors.sparkSession, source_folder(state) or "")
        state, centroids = following, new

    found = state.select("ids", "vectors", "products").mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))])
    return found.select(
        "vec_id", "cluster", "distance", of_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )
