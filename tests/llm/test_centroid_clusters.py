"""Clustering with kept inner products against one that measures every distance anew.  All vectors are made up."""

import hashlib

import numpy as np

from tallyhouse.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def expected(kept, k, rounds, seed=2):
    x = np.array([np.floor(256 * np.array(v)) for _, v in kept]).astype(np.int64)
    order = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"{seed}:{kept[i][0]}".encode()).hexdigest())
    c = x[order[:k]].copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, None, :] - c[None]) ** 2).sum(2)
        own = apart.argmin(1)
        for j in range(len(c)):
            if not last and (own == j).any():
                c[j] = x[own == j].sum(0) // (own == j).sum()
    distance = apart[np.arange(len(x)), own]
    names = [hashlib.sha256(",".join(map(str, v.tolist())).encode()).hexdigest() for v in c]
    return sorted((i, int(o), int(d), int(distance[own == o].sum()), int(distance.sum()), names[o]) for (i, _), o, d in zip(kept, own, distance))


def test_clusters_match_distances_measured_anew(spark):
    r = np.random.default_rng(4)
    good = [(i, (r.standard_normal(8) + i % 5).tolist()) for i in range(400)]
    good += [(i, good[0][1]) for i in range(400, 600)]  # many copies of one vector
    good += [(600, [0.0] * 8), (600, [0.0] * 8), (601, [-300_000.5] * 8), (602, [1e-300] * 8)]
    odd = [(700, None), (701, []), (702, [1.0] * 7), (703, [1.0] * 7 + [None]), (704, [float("nan")] * 8), (705, [float("inf")] * 8), (706, [1e300] * 8)]
    df = spark.createDataFrame([(*row, "x") for row in good + odd], SCHEMA).repartition(4)
    got = centroid_clusters.cluster_vectors(df, k=7, rounds=3, size=8)
    assert sorted(map(tuple, got.collect())) == expected(good, 7, 3)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 0.25]), (2, [-1.0, 3.0])]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    assert sorted(map(tuple, centroid_clusters.cluster_vectors(df, size=2).collect())) == expected(rows, 40, 5)
    assert centroid_clusters.cluster_vectors(df, size=3).count() == 0
    assert centroid_clusters.cluster_vectors(df.where("false")).count() == 0


def test_products_stay_exact_beyond_floating_point():
    r = np.random.default_rng(5)
    x, old = r.integers(-(1 << 27), 1 << 27, (20, 64)), r.integers(-(1 << 27), 1 << 27, (6, 64))
    new = old.copy()
    new[2, 5:9] += 1
    new[4] -= 3
    assert (centroid_clusters.add_changes(x @ old.T, x, old, new) == x @ new.T).all()
    small, other = x >> 20, old >> 20
    assert (centroid_clusters.exact_products(small, other) == small @ other.T).all()
